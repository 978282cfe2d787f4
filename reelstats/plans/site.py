"""Everything stored for one movie site, kept consistent under new deliveries and erasure requests.

A site is a folder with the catalogue, the ratings (laid out by movie, and a
second copy by user), the tags, the rejects, the movie documents and the four
statistics tables.  Ratings are also kept as per-movie monthly totals, so a
delivery updates the statistics without reading older ratings again.

Every job here can be run again after a stop at any point: steps that add
rows record the delivery in the table they change and are skipped when it is
there, and all others derive their output from the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions.text import strip_field
from reelstats.operators import catalog, stats
from reelstats.plans.batches import apply_catalogue_updates, batch_fingerprint, store_catalogue
from reelstats.plans.concurrent import run_all
from reelstats.plans.load import SPREAD
from reelstats.plans.statistics import store_statistics
from reelstats.sources import lines
from reelstats.sources.documents import export_documents, refresh_documents
from reelstats.sources.tables import (
    append_table,
    cluster_by_key,
    delete_rows,
    is_committed,
    read_table,
    remove_old_versions,
    replace_table,
    table_version,
)
from reelstats.workspace import discard, run_folder

RATINGS_BY_USER = "ratings_by_user"
TOTALS = "rating_totals"
#: Layout of the tables that hold users' rows.
USER_ROWS = {
    schemas.RATINGS: ["mid", *SPREAD],
    RATINGS_BY_USER: ["uid", "mid", "timestamp"],
    schemas.TAGS: ["mid", *SPREAD],
}
_STATISTICS = (
    schemas.RATE_MORE_MOVIES, schemas.RATE_MORE_RECENTLY_MOVIES, schemas.AVERAGE_MOVIES, schemas.GENRES_TOP_MOVIES
)


def _movies(spark: SparkSession, site: str) -> DataFrame:
    return read_table(spark, f"{site}/{schemas.MOVIES}", schemas.MOVIE)


def _ratings(spark: SparkSession, site: str) -> DataFrame:
    return read_table(spark, f"{site}/{schemas.RATINGS}", schemas.RATING)


def _tags(spark: SparkSession, site: str) -> DataFrame:
    return read_table(spark, f"{site}/{schemas.TAGS}", schemas.TAG)


def build_site(movies: DataFrame, ratings: DataFrame, tags: DataFrame, site: str) -> None:
    """Store the three tables and all that follows from them, replacing what the site held."""
    spark = movies.sparkSession
    order = USER_ROWS[RATINGS_BY_USER]
    run_all(
        spark,
        {
            schemas.MOVIES: lambda: store_catalogue(movies, f"{site}/{schemas.MOVIES}"),
            schemas.RATINGS: lambda: cluster_by_key(ratings, f"{site}/{schemas.RATINGS}", ["mid"], SPREAD),
            RATINGS_BY_USER: lambda: cluster_by_key(ratings, f"{site}/{RATINGS_BY_USER}", order[:1], order[1:]),
            schemas.TAGS: lambda: cluster_by_key(tags, f"{site}/{schemas.TAGS}", ["mid"], SPREAD),
            schemas.REJECTS: lambda: replace_table(spark.createDataFrame([], schemas.REJECT), f"{site}/{schemas.REJECTS}"),
        },
    )
    _derive_all(spark, site)


def _derive_all(spark: SparkSession, site: str) -> None:
    """Make the documents, the monthly totals and the statistics afresh from the stored tables."""
    run_all(
        spark,
        {
            schemas.DOCUMENTS: lambda: export_documents(
                catalog.movie_documents(_movies(spark, site), _tags(spark, site)), f"{site}/{schemas.DOCUMENTS}"
            ),
            TOTALS: lambda: replace_table(stats.movie_month_totals(_ratings(spark, site)), f"{site}/{TOTALS}"),
        },
    )
    store_statistics(_movies(spark, site), read_table(spark, f"{site}/{TOTALS}"), site)


def apply_delivery(
    spark: SparkSession, site: str, movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame
) -> bool:
    """Add a delivery of movie, rating and tag lines to the site and bring everything else up to date.

    A delivered movie replaces all stored rows of its id; of several lines with
    one id the greatest line id wins.  Each good rating or tag line adds one row,
    bad lines go to the rejects.  A delivery is known by its lines: submitting
    it again changes nothing, also after later deliveries, and after a stop the
    same call finishes what was begun.  Returns False when it was complete before.

    Documents are made anew for the delivered and newly tagged movies only, and
    the statistics follow from the monthly totals, to which the delivery's are added.
    """
    raw = {lines.MOVIE_LINES: movie_lines, lines.RATING_LINES: rating_lines, lines.TAG_LINES: tag_lines}
    name = "/".join(batch_fingerprint(table) for table in raw.values())
    txn = {"app": f"delivery:{name}", "version": 0}
    if is_committed(spark, f"{site}/{schemas.REJECTS}", txn["app"], 0):
        return False
    folder = run_folder(spark, "delivery")
    try:
        parsed = run_all(
            spark,
            {fmt.source: lambda fmt=fmt: lines.store_parsed(raw[fmt], fmt, f"{folder}/{fmt.source}") for fmt in raw},
        )
        (movies, _), (ratings, _), (tags, _) = parsed.values()
        updates, ratings, tags = movies.withColumnRenamed("line_id", "update_id"), ratings.drop("line_id"), tags.drop("line_id")

        def append(rows: DataFrame, table: str):
            order = USER_ROWS[table]
            return lambda: append_table(rows.repartitionByRange(*order).sortWithinPartitions(*order), f"{site}/{table}", txn=txn)

        run_all(
            spark,
            {
                schemas.MOVIES: lambda: apply_catalogue_updates(spark, f"{site}/{schemas.MOVIES}", updates, txn=txn),
                schemas.RATINGS: append(ratings, schemas.RATINGS),
                RATINGS_BY_USER: append(ratings, RATINGS_BY_USER),
                schemas.TAGS: append(tags, schemas.TAGS),
                TOTALS: lambda: _add_totals(spark, f"{site}/{TOTALS}", ratings, txn),
            },
        )
        changed = movies.select("mid").union(tags.select("mid")).distinct()
        documents = catalog.movie_documents(
            _movies(spark, site).join(changed, "mid", "left_semi"), _tags(spark, site).join(changed, "mid", "left_semi")
        )
        refresh_documents(spark, f"{site}/{schemas.DOCUMENTS}", changed, documents)
        store_statistics(_movies(spark, site), read_table(spark, f"{site}/{TOTALS}"), site)
        # The rejects come last: their record of the delivery says that all of it is done.
        rejects = reduce(DataFrame.unionByName, [bad for _, bad in parsed.values()])
        append_table(rejects, f"{site}/{schemas.REJECTS}", txn=txn)
    finally:
        discard(spark, folder)
    return True


def _add_totals(spark: SparkSession, location: str, ratings: DataFrame, txn: dict) -> None:
    """Add new ratings to the stored per-movie monthly totals, once per transaction."""
    version = table_version(spark, location)
    if is_committed(spark, location, txn["app"], txn["version"]):
        return
    both = read_table(spark, location).unionByName(stats.movie_month_totals(ratings))
    summed = both.groupBy("mid", "yearmonth").agg(*[F.sum(name).alias(name) for name in ("count", "total", "numeric")])
    replace_table(summed, location, txn=txn, based_on=version)


def erase_users(spark: SparkSession, site: str, uids: Iterable[int]) -> list[str]:
    """Remove all ratings and tags of the given users, rejected lines included, from everything the site stores.

    Only data folders that hold such rows are written anew; documents and statistics are
    then made from the remaining rows, and data folders of older versions are removed.
    Users without rows change nothing, and a run after a stop completes the erasure.

    The library removes no folder that another run made.  Such folders of older versions
    are returned: the erasure is complete when the site's owner has removed them.
    """
    uids = [int(uid) for uid in uids]
    users = {name: F.col("uid").isin(uids) for name in USER_ROWS}
    # A rejected line still begins with the id of the user who sent it.
    sender = strip_field(F.get(F.split("line", ","), 0)).try_cast("bigint")
    users[schemas.REJECTS] = (F.col("source") != schemas.MOVIES) & sender.isin(uids)
    run_all(
        spark,
        {name: lambda name=name: delete_rows(spark, f"{site}/{name}", users[name], USER_ROWS.get(name, ())) for name in users},
    )
    _derive_all(spark, site)
    tables = (*users, schemas.DOCUMENTS, TOTALS, *_STATISTICS)
    return [folder for name in tables for folder in remove_old_versions(spark, f"{site}/{name}")]


def movie_overview(spark: SparkSession, site: str) -> DataFrame:
    """Every movie's document and statistics in one row: mid, name, genres, tags, count and avg."""
    documents = read_table(spark, f"{site}/{schemas.DOCUMENTS}", schemas.MOVIE_DOCUMENT, "json")
    joined = documents.select("mid", "name", "genres", "tags").join(_scores(spark, site), "mid", "left")
    return joined.fillna(0, ["count"])


def rated_or_tagged(spark: SparkSession, site: str) -> DataFrame:
    """Every movie with a rating or tag, in the catalogue or not: mid, count, avg and tags."""
    joined = _scores(spark, site).join(catalog.tags_per_movie(_tags(spark, site)), "mid", "full")
    return joined.select("mid", F.coalesce("count", F.lit(0)).alias("count"), "avg", "tags")


def _scores(spark: SparkSession, site: str) -> DataFrame:
    counts = read_table(spark, f"{site}/{schemas.RATE_MORE_MOVIES}")
    return counts.join(read_table(spark, f"{site}/{schemas.AVERAGE_MOVIES}"), "mid")

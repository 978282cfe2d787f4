"""Jobs that bring stored tables up to date with a new delivery: a rating file or catalogue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import catalog, incremental
from reelstats.sources import lines
from reelstats.sources.tables import (
    append_table,
    is_committed,
    partition_paths,
    read_table,
    replace_partitions,
    replace_table,
    table_version,
)


def batch_fingerprint(batch_lines: DataFrame) -> str:
    """A stable identity of a delivered file: its line count and an order-free hash sum.

    Computed as one aggregate; submitting the same file again gives the same
    fingerprint however it is partitioned.
    """
    row = batch_lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("line_id", "line").cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def append_rating_batch(
    spark: SparkSession,
    rating_lines: DataFrame,
    ratings_location: str,
    rejects_location: str,
    batch_id: str | None = None,
) -> bool:
    """Append a delivered rating file to the stored ratings exactly once.

    Good lines are appended to the ratings table, bad lines to the rejects
    table, each in one commit that records the batch id (by default the
    file's fingerprint).  A batch already recorded is skipped, so submitting
    it again or rerunning after a stop adds nothing.  Returns True when rows
    were appended by this call.
    """
    batch_id = batch_id or batch_fingerprint(rating_lines)
    txn = {"app": f"rating-batch:{batch_id}", "version": 0}
    appended = False
    if not is_committed(spark, ratings_location, txn["app"], 0):
        append_table(lines.ingest_ratings(rating_lines).drop("line_id"), ratings_location, txn=txn)
        appended = True
    if not is_committed(spark, rejects_location, txn["app"], 0):
        append_table(lines.bad_rows(rating_lines, lines.RATING_LINES), rejects_location, txn=txn)
    return appended


def merge_rating_counts(spark: SparkSession, counts_location: str, rating_lines: DataFrame) -> DataFrame:
    """Replace the stored per-movie counts with counts merged with a batch's good lines.

    A batch that was merged before is recorded with the table and adds nothing again.
    """
    version = table_version(spark, counts_location)
    txn = {"app": f"rating-counts:{batch_fingerprint(rating_lines)}", "version": 0}
    stored = read_table(spark, counts_location, schemas.RATING_COUNT)
    merged = incremental.merge_counts(stored, lines.ingest_ratings(rating_lines))
    replace_table(merged, counts_location, txn=txn, based_on=version)
    return read_table(spark, counts_location, schemas.RATING_COUNT)


def merge_average_scores(
    spark: SparkSession, state_location: str, averages_location: str, rating_lines: DataFrame
) -> DataFrame:
    """Merge a batch's good lines into stored mean state; replace the state and the averages.

    A batch that was merged before is recorded with the state and adds nothing
    again; a rerun after a stop between the two writes renews the averages.
    """
    version = table_version(spark, state_location)
    txn = {"app": f"score-state:{batch_fingerprint(rating_lines)}", "version": 0}
    stored = read_table(spark, state_location)
    state = incremental.merge_score_state(stored, lines.ingest_ratings(rating_lines))
    replace_table(state, state_location, txn=txn, based_on=version)
    merged = read_table(spark, state_location)
    replace_table(incremental.averages_from_state(merged), averages_location)
    return read_table(spark, averages_location)



# Buckets of a stored catalogue (hash of the movie id).
CATALOGUE_BUCKETS = 64


def _with_bucket(movies: DataFrame, buckets: int) -> DataFrame:
    return movies.withColumn("bucket", F.pmod(F.xxhash64("mid"), F.lit(buckets)).cast("int"))


def store_catalogue(movies: DataFrame, location: str, buckets: int = CATALOGUE_BUCKETS) -> list:
    """Replace the stored catalogue with ``movies``, one folder per movie-id hash bucket."""
    return replace_partitions(_with_bucket(movies, buckets), location, "bucket", whole_table=True)


def apply_catalogue_updates(
    spark: SparkSession, location: str, updates: DataFrame, buckets: int = CATALOGUE_BUCKETS, txn: dict | None = None
) -> list:
    """Upsert a batch of movie updates into the stored catalogue by movie id.

    Only the buckets of the updated ids are read and rewritten, in one commit;
    rows of every other bucket keep their files.  Within a touched bucket,
    rows of ids without updates are carried over unchanged, repeats included.
    Applying the same batch again gives the same table, and with ``txn`` changes
    nothing even after other batches.  Returns the buckets rewritten.
    """
    if txn is not None and is_committed(spark, location, txn["app"], txn["version"]):
        return []
    ids = updates.select("mid").distinct()
    touched = [r[0] for r in _with_bucket(ids, buckets).select("bucket").distinct().collect()]
    if not touched:
        return []
    version = table_version(spark, location)
    paths = partition_paths(spark, location, "bucket", touched)
    current = (
        spark.read.schema(schemas.MOVIE).parquet(*paths) if paths else spark.createDataFrame([], schemas.MOVIE)
    )
    merged = catalog.apply_movie_updates(current, updates)
    return replace_partitions(_with_bucket(merged, buckets), location, "bucket", based_on=version, txn=txn)

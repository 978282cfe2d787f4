"""Catalogue operators: tags, documents, joins with scores, dedup and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.text import contains_ignore_case, strip_field
from reelstats.functions.time import year_month
from reelstats.operators.skew import split_hot_join
from reelstats.operators.stats import average_scores
from reelstats.schemas import MOVIE, TEXT_FIELDS

MOVIE_COLUMNS = [f.name for f in MOVIE.fields]


def tags_per_movie(tags: DataFrame) -> DataFrame:
    """Distinct tags of each movie joined with ``|`` in code-point order: ``(mid, tags)``.

    Tags are kept exactly as stored: case, surrounding spaces and the empty tag
    make distinct values.  Null tags are skipped, so a movie whose tags are all
    null gets ``''``.  ``collect_set`` deduplicates inside each task before the
    shuffle, which keeps a heavily tagged movie cheap to gather.
    """
    return tags.groupBy("mid").agg(
        F.concat_ws("|", F.sort_array(F.collect_set("tag"))).alias("tags")
    )


def tag_trends(tags: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``k`` most used tags of every calendar month: ``(yearmonth, rank, tag, uses, users)``.

    Tags are stripped of white space around them and case-folded with ``lower``; null and empty tags are not counted.
    ``uses`` counts tag rows, ``users`` the distinct users behind them; ties
    in ``uses`` go to the smaller tag.  ``yearmonth`` is yyyyMM of the tag's
    epoch-seconds timestamp in ``tz``.  The ranking filter sits on the window,
    so Spark keeps at most ``k`` rows per month and task before the shuffle.
    """
    folded = tags.select(
        year_month("timestamp", tz).alias("yearmonth"), F.lower(strip_field("tag")).alias("tag"), "uid"
    ).where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    counts = folded.groupBy("yearmonth", "tag").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("uid").alias("users")
    )
    order = Window.partitionBy("yearmonth").orderBy(F.desc("uses"), F.asc("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("yearmonth", F.col("rank").cast("int"), "tag", "uses", "users")


def movies_with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Every movie row with its merged tag string; untagged movies get null."""
    return movies.join(tags_per_movie(tags), "mid", "left").select(*MOVIE_COLUMNS, "tags")


def movies_with_score(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie rows that have ratings, with their average score as ``avg``.

    Ratings are reduced to one row per movie before the join, so the join is
    balanced however the ratings are spread over movies.
    """
    return movies.join(average_scores(ratings), "mid", "inner").select(*MOVIE_COLUMNS, "avg")


def filter_by_genre(movies: DataFrame, genre: str = "Action") -> DataFrame:
    """Movie rows whose genres text contains ``genre``, ignoring case (a literal, not a pattern)."""
    return movies.where(contains_ignore_case("genres", genre))


def _greatest_version(df: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest by ``fields`` in order (strings by code point, null lowest)."""
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{f}").alias(f) for f in fields])


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One deterministic row per movie id: the greatest of its rows by the nine text fields."""
    return _greatest_version(movies, "mid", TEXT_FIELDS).select(*MOVIE_COLUMNS)


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids listed more than once: ``(mid, rows, versions)``; nulls compare equal."""
    return (
        movies.groupBy("mid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*TEXT_FIELDS)).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def known_movie_ids(movies: DataFrame) -> DataFrame:
    """The distinct movie ids of the catalogue (one row per id)."""
    return movies.select("mid").distinct()


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows whose movie is missing from the catalogue, unchanged, repeats kept."""
    return split_hot_join(ratings, known_movie_ids(movies), "mid", "left_anti").select(
        *ratings.columns
    )


def orphan_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag rows whose movie is missing from the catalogue, unchanged, repeats kept."""
    return split_hot_join(tags, known_movie_ids(movies), "mid", "left_anti").select(*tags.columns)


def latest_updates(updates: DataFrame) -> DataFrame:
    """The newest version of every movie in an update batch (greatest ``update_id``)."""
    newest = F.max(F.struct("update_id", *TEXT_FIELDS)).alias("_new")
    return (
        updates.groupBy("mid")
        .agg(newest)
        .select("mid", *[F.col(f"_new.{f}").alias(f) for f in TEXT_FIELDS])
    )


def apply_movie_updates(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch into the catalogue by movie id.

    Every row of an updated id is replaced by the id's newest update; ids new to
    the catalogue are added; all other rows, repeats included, stay as they are.
    Applying the same batch again gives the same table.
    """
    newest = latest_updates(updates)
    kept = movies.join(newest.select("mid"), "mid", "left_anti")
    return kept.select(*MOVIE_COLUMNS).unionByName(newest.select(*MOVIE_COLUMNS))


def movie_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One search document per movie id: its greatest catalogue row plus merged tags.

    ``tags`` is null for a movie with no tag row and ``''`` when all its tags
    are null; tags of ids missing from the catalogue are dropped.
    """
    return distinct_movies(movies).join(tags_per_movie(tags), "mid", "left").select(
        *MOVIE_COLUMNS, "tags"
    )


def upsert_documents(documents: DataFrame, updates: DataFrame, tags: DataFrame) -> DataFrame:
    """Merge a batch of catalogue changes into a document set by movie id.

    Updated and new ids take the newest update's text and their merged tags;
    the documents of other ids are passed through untouched.
    """
    newest = latest_updates(updates)
    changed = newest.join(tags_per_movie(tags), "mid", "left").select(*MOVIE_COLUMNS, "tags")
    untouched = documents.join(newest.select("mid"), "mid", "left_anti")
    return untouched.select(*MOVIE_COLUMNS, "tags").unionByName(changed)


def search_documents(documents: DataFrame, term: str = "the") -> DataFrame:
    """Documents whose name, description or tags contain ``term``, ignoring case: ``(mid, name)``."""
    hit = (
        contains_ignore_case("name", term)
        | contains_ignore_case("descri", term)
        | contains_ignore_case("tags", term)
    )
    return documents.where(F.coalesce(hit, F.lit(False))).select("mid", "name")


def movie_profile(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One summary row per movie id: name, genres, rating count, average and merged tags."""
    stats = ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg")
    )
    return (
        distinct_movies(movies)
        .select("mid", "name", "genres")
        .join(stats, "mid", "left")
        .join(tags_per_movie(tags), "mid", "left")
        .select("mid", "name", "genres", F.coalesce("count", F.lit(0)).alias("count"), "avg", "tags")
    )


def people_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One summary per actor and per director: ``(role, person, movies, ratings, avg, top_mid)``.

    Names are split at ``|`` and stripped; empty ones name nobody, and case and accents
    make different people.  ``avg`` is the mean over all finite scores of the person's
    movies, null without one; ``top_mid`` is the movie with the most ratings, ties to
    the smaller id.  Ratings are reduced to one row per movie before they meet people.
    """
    finite = F.when(F.abs("score") < float("inf"), F.col("score"))
    scores = ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(finite).alias("total"), F.count(finite).alias("numeric")
    )

    def named(role: str, column: str) -> DataFrame:
        names = F.array_distinct(F.transform(F.split(column, r"\|"), strip_field))
        people = distinct_movies(movies).select("mid", F.lit(role).alias("role"), F.explode(names).alias("person"))
        return people.where(F.col("person") != "")

    credits = named("actor", "actors").unionByName(named("director", "directors")).join(scores, "mid", "left")
    rows = F.coalesce("rows", F.lit(0))
    best = F.max(F.struct(rows.alias("rows"), (-F.col("mid")).alias("behind")))
    return credits.groupBy("role", "person").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum(rows).alias("ratings"),
        F.try_divide(F.sum("total"), F.sum("numeric")).alias("avg"),
        (-best["behind"]).alias("top_mid"),
    )

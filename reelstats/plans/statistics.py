"""The statistics job: stored movies and ratings in; four result tables out.

``rate_more_movies`` holds all-time rating counts per movie,
``rate_more_recently_movies`` the counts per movie and month,
``average_movies`` the mean score per movie and ``genres_top_movies`` the
best-first list of top movies per genre.  The ratings are scanned and
shuffled once, into per-movie monthly totals (count, score sum, numeric
count) that are kept across the four outputs; each table is rolled up from
them by its own Spark job (the four run concurrently) and replaced in one
atomic commit, so a rerun after a stop leaves exactly the tables of one
clean run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas
from reelstats.operators import ranking, stats
from reelstats.plans.concurrent import run_all
from reelstats.sources.tables import read_table, replace_table, scan_table


def compute_statistics(
    spark: SparkSession,
    movies_location: str,
    ratings_location: str,
    out: str,
    genres: Iterable[str] = schemas.DEFAULT_GENRES,
    k: int = 10,
    tz: str = "UTC",
) -> DataFrame:
    """Replace the four statistics tables under ``out``; return ``(output, rows)`` per table.

    Both inputs are checked against their declared records first: a missing
    or mistyped column fails the job before anything is written.
    """
    movies = scan_table(spark, movies_location, schemas.MOVIE)
    ratings = scan_table(spark, ratings_location, schemas.RATING)
    genres = tuple(genres)
    # Kept on executors (memory, then disk) for the four writers; a lost
    # block is recomputed from the ratings scan.
    totals = stats.movie_month_totals(ratings, tz).persist(StorageLevel.MEMORY_AND_DISK)
    totals.count()
    try:
        names = store_statistics(movies, totals, out, genres, k)
    finally:
        totals.unpersist()
    counts = [(name, read_table(spark, f"{out}/{name}").count()) for name in names]
    return spark.createDataFrame(counts, schemas.OUTPUT_COUNT)


def store_statistics(
    movies: DataFrame, totals: DataFrame, out: str, genres: Iterable[str] = schemas.DEFAULT_GENRES, k: int = 10
) -> list[str]:
    """Replace the four statistics tables under ``out`` from per-movie monthly totals; returns their names."""
    averages = stats.averages_from_totals(totals)
    results = {
        schemas.RATE_MORE_MOVIES: stats.counts_from_totals(totals),
        schemas.RATE_MORE_RECENTLY_MOVIES: stats.monthly_counts_from_totals(totals),
        schemas.AVERAGE_MOVIES: averages,
        schemas.GENRES_TOP_MOVIES: ranking.genre_recommendations(
            ranking.top_k_per_genre(ranking.averaged_genre_candidates(movies, averages, genres), k)
        ),
    }

    def write(name: str, result: DataFrame):
        return lambda: replace_table(result, f"{out}/{name}")

    run_all(totals.sparkSession, {name: write(name, result) for name, result in results.items()})
    return list(results)

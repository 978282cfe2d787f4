"""Per-movie and per-user rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import year_month


def rating_counts(ratings: DataFrame) -> DataFrame:
    """All-time number of rating rows per movie: ``(mid, count)``.

    Every row counts (repeats, re-ratings, odd scores); unknown movies are kept.
    The aggregate is partial per task before the shuffle, so a movie holding a
    large share of all rows still reaches the final stage as one row per task.
    """
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def ratings_with_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each rating as ``(mid, score, yearmonth)``; ``uid`` is dropped.

    ``yearmonth`` is year * 100 + month of the epoch-seconds ``timestamp`` as
    seen in ``tz``, independent of the session time zone.
    """
    return ratings.select("mid", "score", year_month("timestamp", tz).alias("yearmonth"))


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rating rows per movie and calendar month: ``(mid, count, yearmonth)``.

    Months without ratings have no row; late rows count in their own month.
    """
    return (
        ratings_with_month(ratings, tz)
        .groupBy("mid", "yearmonth")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("mid", "count", "yearmonth")
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie: ``(mid, avg)``.

    Nulls are skipped; one NaN makes the mean NaN; a movie whose scores are all
    null gets null.  No rounding, weighting, range check or minimum count.
    """
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def movie_month_totals(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings reduced to one row per movie and month: ``(mid, yearmonth, count, total, numeric)``.

    ``count`` counts rows, ``total`` sums the scores and ``numeric`` counts the
    non-null scores.  All-time counts, monthly counts and averages are exact
    roll-ups of it, so a job that needs all three scans and shuffles the
    ratings once; the table has at most one row per movie and month.
    """
    return ratings.groupBy("mid", year_month("timestamp", tz).alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("score").alias("total"), F.count("score").alias("numeric")
    )


def counts_from_totals(totals: DataFrame) -> DataFrame:
    """``rating_counts`` rolled up from ``movie_month_totals``: ``(mid, count)``."""
    return totals.groupBy("mid").agg(F.sum("count").alias("count"))


def monthly_counts_from_totals(totals: DataFrame) -> DataFrame:
    """``monthly_rating_counts`` read off ``movie_month_totals``: ``(mid, count, yearmonth)``."""
    return totals.select("mid", "count", "yearmonth")


def averages_from_totals(totals: DataFrame) -> DataFrame:
    """``average_scores`` rolled up from ``movie_month_totals``: ``(mid, avg)``.

    The sum of scores over the count of non-null scores; null when a movie
    has no non-null score, NaN when any score is NaN, as ``avg`` gives.
    """
    numeric = F.sum("numeric")
    return totals.groupBy("mid").agg((F.sum("total") / F.when(numeric > 0, numeric)).alias("avg"))


def movie_score_trend(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each movie's rating rows and mean score per calendar month: ``(mid, yearmonth, ratings, avg)``.

    Shows how a movie's reception changes over time.  Read off the per-movie
    monthly totals (one partial aggregate of the ratings); months without
    ratings have no row, and a month whose scores are all null gets null.
    """
    totals = movie_month_totals(ratings, tz)
    return totals.select(
        "mid",
        "yearmonth",
        F.col("count").alias("ratings"),
        (F.col("total") / F.when(F.col("numeric") > 0, F.col("numeric"))).alias("avg"),
    )


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating activity per user: rows, distinct movies, first and last rating time."""
    return ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("mid").alias("movies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _ranked(df: DataFrame, partition: list[str], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each partition by count descending, mid ascending.

    The filter sits directly on the ranking window, so Spark plans a
    ``WindowGroupLimit`` on both sides of the shuffle and ships at most ``k``
    rows per group and task.
    """
    order = [F.desc("count"), F.asc("mid")]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def most_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most rating rows: ``(rank, mid, count)``."""
    top = rating_counts(ratings).orderBy(F.desc("count"), F.asc("mid")).limit(k)
    return _ranked(top, [], k).select(F.col("rank").cast("int"), "mid", "count")


def monthly_most_rated(ratings: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``k`` most-rated movies of every month: ``(yearmonth, rank, mid, count)``."""
    ranked = _ranked(monthly_rating_counts(ratings, tz), ["yearmonth"], k)
    return ranked.select("yearmonth", F.col("rank").cast("int"), "mid", "count")


def recent_most_rated(ratings: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``k`` most-rated movies of the latest month with ratings.

    The latest month is a one-row global aggregate, joined back by broadcast.
    """
    monthly = ratings.select("mid", year_month("timestamp", tz).alias("yearmonth"))
    latest = monthly.agg(F.max("yearmonth").alias("yearmonth"))
    counts = (
        monthly.join(F.broadcast(latest), "yearmonth")
        .groupBy("yearmonth", "mid")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = counts.orderBy(F.desc("count"), F.asc("mid")).limit(k)
    return _ranked(top, [], k).select("yearmonth", F.col("rank").cast("int"), "mid", "count")


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie and score value: ``(mid, score, count)``.

    The histogram behind a movie page's star chart.  Every row counts; null
    scores form their own group, and so do NaN scores.
    """
    return ratings.groupBy("mid", "score").agg(F.count(F.lit(1)).alias("count"))


def rater_retention(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """How many users of each starting month still rate later: ``(cohort, months_since, users, cohort_size)``.

    A user's cohort is the month (yyyyMM in ``tz``) of its first rating.  A month in
    which nobody of a cohort rates has no row.  Ratings are reduced to one row per
    user and month first, so a user with very many ratings weighs no more than others.
    """
    active = ratings.select("uid", year_month("timestamp", tz).alias("month")).distinct()
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("uid")))
    years = F.floor(F.col("month") / 100) - F.floor(F.col("cohort") / 100)
    since = (years * 12 + F.col("month") % 100 - F.col("cohort") % 100).cast("int")
    users = first.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return users.withColumn("cohort_size", size)

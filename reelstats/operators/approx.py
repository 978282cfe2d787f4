"""Distinct-rater counts and median scores that stay cheap at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.time import year_month

# Groups whose sketch estimate is at most this are recounted exactly, so small
# counts are exact while large ones keep the sketch's bounded cost.
EXACT_BELOW = 1000

# Relative standard deviation of the HyperLogLog++ sketches (5% is 5 sigma).
SKETCH_RSD = 0.01

# Rank accuracy of the median sketch: rank error at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct users per movie: ``(mid, raters_estimate)``.

    Counted as distinct ``(mid, uid)`` pairs, then pairs per movie.  Both steps
    aggregate partially before their shuffle, and the first shuffle spreads a
    movie's users over all tasks, so a movie with a large share of the ratings
    is no bottleneck.  Per-movie sketches would cost more than the pairs they
    summarize for the many movies with few raters, and the count is exact.
    """
    pairs = ratings.select("mid", "uid").distinct()
    return pairs.groupBy("mid").agg(F.count(F.lit(1)).cast("double").alias("raters_estimate"))


def monthly_distinct_raters(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimated distinct raters per calendar month: ``(yearmonth, raters_estimate)``.

    Each month is a large group, so a HyperLogLog++ sketch per month and task
    replaces the distinct set.  Months whose estimate is small are recounted
    exactly; a 32-bit epoch-seconds time spans at most about 1,650 months,
    so that list has a proven bound and is broadcast.
    """
    monthly = ratings.select(year_month("timestamp", tz).alias("yearmonth"), "uid")
    sketched = monthly.groupBy("yearmonth").agg(
        F.approx_count_distinct("uid", SKETCH_RSD).alias("sketch")
    )
    small = sketched.where(F.col("sketch") <= EXACT_BELOW).select("yearmonth")
    exact = (
        monthly.join(F.broadcast(small), "yearmonth", "left_semi")
        .distinct()
        .groupBy("yearmonth")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return sketched.join(exact, "yearmonth", "left").select(
        "yearmonth", F.coalesce("exact", "sketch").cast("double").alias("raters_estimate")
    )


def median_score_per_movie(ratings: DataFrame) -> DataFrame:
    """Approximate median of each movie's numeric scores: ``(mid, median_score)``.

    Null and NaN scores are ignored; movies without a numeric score have no
    row.  ``percentile_approx`` keeps a bounded quantile sketch per movie and
    task and returns one of the movie's own scores.
    """
    numeric = ratings.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return numeric.groupBy("mid").agg(
        F.percentile_approx("score", 0.5, MEDIAN_ACCURACY).alias("median_score")
    )

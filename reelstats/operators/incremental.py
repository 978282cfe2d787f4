"""Mergeable per-movie state, so stored statistics can absorb a new batch without a recount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.stats import rating_counts

# Exact decimal sum of finite scores: addition is associative, so the merged
# state does not depend on how the ratings were split into batches.
SUM_TYPE = "decimal(38,12)"


def merge_counts(stored: DataFrame, batch_ratings: DataFrame) -> DataFrame:
    """Stored ``(mid, count)`` plus the counts of a batch: one row per movie in either."""
    added = rating_counts(batch_ratings)
    return (
        stored.select("mid", "count")
        .unionByName(added)
        .groupBy("mid")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def score_state(ratings: DataFrame) -> DataFrame:
    """Per-movie mean state: numeric count, exact sum, and NaN / infinity counts."""
    score = F.col("score")
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) != F.lit(float("inf")))
    return ratings.groupBy("mid").agg(
        F.count("score").alias("n"),
        F.sum(F.when(finite, score.cast(SUM_TYPE))).alias("total"),
        F.count_if(F.isnan(score)).alias("nan"),
        F.count_if(score == F.lit(float("inf"))).alias("pos_inf"),
        F.count_if(score == F.lit(float("-inf"))).alias("neg_inf"),
    )


def merge_score_state(stored: DataFrame, batch_ratings: DataFrame) -> DataFrame:
    """Add a batch's ratings to stored mean state; the result is again mergeable state."""
    both = stored.unionByName(score_state(batch_ratings))
    return both.groupBy("mid").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("total").cast(SUM_TYPE).alias("total"),
        F.sum("nan").cast("bigint").alias("nan"),
        F.sum("pos_inf").cast("bigint").alias("pos_inf"),
        F.sum("neg_inf").cast("bigint").alias("neg_inf"),
    )


def averages_from_state(state: DataFrame) -> DataFrame:
    """``(mid, avg)`` from mean state: NaN if any NaN (or both infinities), null if no score."""
    nan = F.lit(float("nan"))
    finite_mean = F.coalesce(F.col("total"), F.lit(0).cast(SUM_TYPE)).cast("double") / F.col("n")
    avg = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when((F.col("nan") > 0) | ((F.col("pos_inf") > 0) & (F.col("neg_inf") > 0)), nan)
        .when(F.col("pos_inf") > 0, F.lit(float("inf")))
        .when(F.col("neg_inf") > 0, F.lit(float("-inf")))
        .otherwise(finite_mean)
    )
    return state.select("mid", avg.alias("avg"))

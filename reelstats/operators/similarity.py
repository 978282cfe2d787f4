"""Content-based neighbours: movies with the most similar genre sets.

Similarity is the Jaccard index of two movies' genre sets, so movies with the
same set are interchangeable apart from their ids.  The job compares distinct
genre *sets* (far fewer than movies), each named by its smallest movie id, and
keeps for every set the ``k + 1`` closest sets (similarity descending, smallest
id ascending): the ``k + 1`` best candidate movies all belong to them.  Each
movie gets the first ``k`` of its set's candidates other than itself.  Sets are
compared in blocks by matrix products; no pair of sets or movies becomes a row
unless it is among the best of its block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.catalog import distinct_movies
from reelstats.workspace import shared_root

# Candidate lists of at most this many rows in total are broadcast to the
# movies; longer ones are joined by shuffle.
LIST_BROADCAST_LIMIT = 1_000_000

# Genre sets per block of the comparison.
SET_BLOCK = 2048


def genre_set(genres: F.Column) -> F.Column:
    """Genres split at '|', spaces stripped, lower-cased, without '' and '(no genres listed)'."""
    items = F.transform(F.split(genres, r"\|"), lambda g: F.lower(F.trim(g)))
    kept = F.filter(items, lambda g: (g != F.lit("")) & (g != F.lit("(no genres listed)")))
    return F.array_sort(F.array_distinct(kept))


def _closest_sets(k: int):
    """Group function: each set's ``k`` closest sets of one block, among those that share a genre with it."""

    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        names, codes = np.unique(np.concatenate(pdf["gset"].to_numpy()).astype(object), return_inverse=True)
        sizes = pdf["gset"].map(len).to_numpy()
        holds = np.zeros((len(pdf), len(names)), np.float32)
        holds[np.repeat(np.arange(len(pdf)), sizes), codes] = 1
        query = np.flatnonzero(pdf["role"] == 0)
        # In ascending id, so that a stable sort breaks ties by id.
        other = np.flatnonzero(pdf["role"] == 1)
        heads = pdf["head"].to_numpy()
        other = other[np.argsort(heads[other])]
        shared = (holds[query] @ holds[other].T).astype(np.float64)
        similarity = shared / (sizes[query][:, None] + sizes[other][None, :] - shared)
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        rows = np.repeat(np.arange(len(query)), best.shape[1])
        value = similarity[rows, best.ravel()]
        some = value > 0
        return pd.DataFrame(
            {"head": heads[query][rows][some], "other": heads[other][best.ravel()][some], "similarity": value[some]}
        )

    return top


def _best(rows: DataFrame, key: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows of each ``key`` with the greatest similarity, ties by ascending ``other``, with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), F.asc(other))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def genre_similar_movies(movies: DataFrame, k: int = 10, block: int = SET_BLOCK) -> DataFrame:
    """For each movie, the ``k`` others with the greatest genre Jaccard similarity above 0.

    Output ``(mid, rank, other_mid, similarity)``; ties by ascending ``other_mid``.
    """
    shared_root(movies.sparkSession)
    in_set = Window.partitionBy("gset")
    # Used several times below: checkpointed once instead of recomputed.
    members = (
        distinct_movies(movies)
        .select("mid", genre_set(F.col("genres")).alias("gset"))
        .where(F.size("gset") > 0)
        .select("mid", "gset", F.min("mid").over(in_set).alias("head"), F.row_number().over(in_set.orderBy("mid")).alias("pos"))
        .checkpoint()
    )
    sets = members.where("mid = head").select("head", "gset")
    blocks = max(1, math.ceil(sets.count() / block))
    sets = sets.withColumn("block", F.pmod(F.xxhash64("head"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cells = sets.select(F.col("block").alias("qb"), every.alias("ob"), F.lit(0).alias("role"), "head", "gset").unionByName(
        sets.select(every.alias("qb"), F.col("block").alias("ob"), F.lit(1).alias("role"), "head", "gset")
    )
    near = cells.groupBy("qb", "ob").applyInPandas(_closest_sets(k + 1), "head long, other long, similarity double")
    # The k + 1 smallest ids of each set are all a candidate list can need from it.
    firsts = members.where(F.col("pos") <= k + 1).select(F.col("head").alias("other"), F.col("mid").alias("other_mid"))
    candidates = _best(near, "head", "other", k + 1).drop("rank").join(firsts, "other")
    lists = _best(candidates, "head", "other_mid", k + 1).select("head", "other_mid", "similarity").checkpoint()
    if lists.count() <= LIST_BROADCAST_LIMIT:
        lists = F.broadcast(lists)
    paired = members.select("mid", "head").join(lists, "head").where(F.col("other_mid") != F.col("mid"))
    return _best(paired, "mid", "other_mid", k).select("mid", F.col("rank").cast("int"), "other_mid", "similarity")

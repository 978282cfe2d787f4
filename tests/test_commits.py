"""Commits of stored tables under stops, repeated submissions and other writers."""

import pytest
from pyspark.sql import types as T
from reelstats.operators.ranking import genre_average_scores


def test_genre_mean_leaves_out_missing_numbers(spark):
    names = ["mid", "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]
    movies = spark.createDataFrame([(1, *["x"] * 6, "Action", "x", "x")], f"{names[0]} long, " + ", ".join(f"{n} string" for n in names[1:]))
    ratings = spark.createDataFrame([(1, 1, s, 0) for s in (2.0, 3.0, float("nan"), None)], "uid long, mid long, score double, timestamp int")
    genres = spark.createDataFrame([("Action",), ("Drama",)], "genre string")
    assert sorted(map(tuple, genre_average_scores(movies, ratings, genres).collect())) == [("Action", 4, 2.5), ("Drama", 0, None)]

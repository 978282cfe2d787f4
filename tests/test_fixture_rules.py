"""Golden results on the hand-built fixture."""

import pytest

from reelstats.operators import catalog, stats
from tests.fixture import MOVIE_LINES, RATING_LINES, TAG_LINES


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_stored_tags_keep_case_spaces_empty_and_skip_nulls(spark):
    tags = spark.createDataFrame(
        [(1, 1, " noir ", 1), (2, 1, "noir", 1), (3, 1, "Noir", 1), (4, 1, "noir", 2), (1, 2, None, 1),
         (1, 3, "", 1), (2, 3, None, 1), (1, 4, "b", 1), (1, 4, "a", 1)],
        "uid long, mid long, tag string, timestamp int",
    )
    got = as_dict(catalog.tags_per_movie(tags), "mid", "tags")
    assert got == {1: " noir |Noir|noir", 2: "", 3: "", 4: "a|b"}


def test_null_scores_and_nan_propagate_in_averages(spark):
    ratings = spark.createDataFrame(
        [(1, 1, None, 1), (1, 2, float("nan"), 1), (2, 2, 3.0, 1), (1, 3, None, 1), (2, 3, 4.0, 1)],
        "uid long, mid long, score double, timestamp int",
    )
    got = as_dict(stats.average_scores(ratings), "mid", "avg")
    assert got[1] is None and str(got[2]) == "nan" and got[3] == 4.0

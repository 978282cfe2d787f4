"""Stored tables: atomic replacement, idempotent writes, schema checks and layout."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reelstats.plans import queries
from reelstats.plans.sql_views import sql_over_views
from tests.fixture import MOVIE_LINES, RATING_LINES, TAG_LINES


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _file_ranges(folder, column):
    ranges = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            values = pq.read_table(os.path.join(folder, name), columns=[column]).column(column).to_pylist()
            if values:
                assert values == sorted(values), "rows are sorted within a file"
                ranges.append((values[0], values[-1]))
    return sorted(ranges)


def test_sql_over_views_restores_other_names(spark):
    spark.createDataFrame([(7,)], "x int").createOrReplaceTempView("ratings")
    got = sql_over_views(
        spark, "SELECT count(*) AS n FROM ratings", ratings=spark.range(3).withColumn("y", F.lit(1))
    )
    assert got.first()["n"] == 3
    assert spark.table("ratings").first()["x"] == 7
    spark.catalog.dropTempView("ratings")

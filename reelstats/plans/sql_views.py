"""Caller-written SQL over DataFrames registered under names."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword DataFrame visible as a view of that name.

    The names are registered only while the query is analyzed; a temporary
    view that held one of the names before is put back afterwards, so other
    queries of the session keep seeing what they saw.  The returned DataFrame
    is already resolved and does not depend on the views any more.
    """
    with _LOCK:
        previous = {}
        for name in tables:
            if spark.catalog.tableExists(name) and _is_temp_view(spark, name):
                previous[name] = spark.table(name)
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            result = spark.sql(query)
            result.schema  # analysis binds the views now
        finally:
            for name in tables:
                if name in previous:
                    previous[name].createOrReplaceTempView(name)
                else:
                    spark.catalog.dropTempView(name)
    return result


def _is_temp_view(spark: SparkSession, name: str) -> bool:
    return any(t.name == name and t.isTemporary for t in spark.catalog.listTables())

"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    Later steps neither repeat its work nor depend on executors that made it,
    and the planner knows its size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Named queries over a folder of stored tables.

Every function here takes a ``SparkSession`` and the folder holding the tables
(``movies.parquet``, ``ratings.parquet``, ``tags.parquet``, the raw
``*_lines.parquet`` files, ``movie_updates.parquet`` and
``genre_list.parquet``), reads what it needs with the declared schemas and
returns the result DataFrame.  Queries that store tables write them under a
fresh folder of the session's shared checkpoint directory and return the rows
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import approx, catalog, ranking, search, similarity, stats
from reelstats.plans import statistics
from reelstats.plans.sql_views import sql_over_views
from reelstats.workspace import run_folder


# --- rating statistics -------------------------------------------------------


# --- catalogue ---------------------------------------------------------------


# --- genre rankings ----------------------------------------------------------


# --- raw delivery files ------------------------------------------------------


# --- quality, de-duplication and estimates -----------------------------------


# --- lookups, documents and SQL ----------------------------------------------


MONTHLY_RATINGS_SQL = (
    "SELECT yearmonth, count(mid) AS ratings FROM ratings_by_month GROUP BY yearmonth"
)


# --- stored tables -----------------------------------------------------------


# --- jobs --------------------------------------------------------------------


def compute_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics job over the stored movies and ratings: row count per result table."""
    return statistics.compute_statistics(
        spark,
        f"{folder}/{schemas.MOVIES}.parquet",
        f"{folder}/{schemas.RATINGS}.parquet",
        run_folder(spark, "statistics"),
    )


# --- movie graph -------------------------------------------------------------


# --- rating model ------------------------------------------------------------


# --- further site statistics -------------------------------------------------

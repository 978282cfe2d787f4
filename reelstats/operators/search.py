"""A weighted word index of the movie documents, stored by term."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.skew import split_hot_join
from reelstats.sources.tables import cluster_by_key, read_table
from reelstats.workspace import discard, run_folder

FIELDS = ("name", "descri", "tags")
#: A longest run of letters, marks and digits.
TERM = r"[\p{L}\p{M}\p{N}]+"


def terms(text: Column | str) -> Column:
    """The terms of a text, lower-cased, repeats included; none for null.  Accents count, case does not."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), F.array().cast("array<string>"))


def build_index(documents: DataFrame, location: str, fields: Iterable[str] = FIELDS) -> None:
    """Replace the index at ``location``: one row ``(term, mid, count, weight)`` per term and document.

    ``count`` is how often the term occurs in the fields together, and ``weight`` is
    ``count * ln(documents / documents with the term)``.  Rows are laid out by term, so a
    search reads only the files of its words; a term of very many
    documents fills several.  ``documents`` holds one row per ``mid``.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "word-counts")
    words = documents.select("mid", F.explode(F.concat(*[terms(field) for field in fields])).alias("term"))
    words.groupBy("term", "mid").agg(F.count(F.lit(1)).alias("count")).write.parquet(folder)
    try:
        counts = spark.read.parquet(folder)
        holding = counts.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
        rarity = F.log(F.lit(documents.count()) / F.col("holding"))
        weighted = split_hot_join(counts, holding, "term", "inner").select(
            "term", "mid", "count", (F.col("count") * rarity).alias("weight")
        )
        cluster_by_key(weighted, location, ["term"], ["mid"])
    finally:
        discard(spark, folder)


def search_index(spark: SparkSession, location: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that the words of ``query`` weigh most in: ``(mid, score)``, best first, ties by ``mid``."""
    wanted = spark.range(1).select(F.explode(F.array_distinct(terms(F.lit(query))))).collect()
    hits = read_table(spark, location).where(F.col("term").isin([row[0] for row in wanted]))
    return hits.groupBy("mid").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "mid").limit(k)

"""The training-data jobs as functions of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.bpe import read_vocabulary
from reelstats.llm.bytededup import remove_repeated_bytes
from reelstats.llm.centroids import cluster_vectors
from reelstats.llm.debruijn import remove_repeated_passages
from reelstats.llm.stored import stored
from reelstats.llm.tokencounts import count_tokens
from reelstats.llm.tokenfiles import read_token_files, write_token_files
from reelstats.llm.vectorsearch import nearest_neighbours
from reelstats.llm.weaklabels import quality_scores
from reelstats.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), read_vocabulary())


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the votes of simple labellers, and whether it is kept."""
    return quality_scores(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one holds already, and the hash of the rest."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in strings of 400 bytes that occur elsewhere, the hash of the rest and its text.

    Where a cut splits a character, the text holds a replacement character.
    """
    found = remove_repeated_bytes(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components after ten rounds with 8 centroids."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents written to packed files and read back: place, length and checksum of each."""
    files = run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), read_vocabulary(), files)
    return read_token_files(spark, files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

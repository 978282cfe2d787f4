"""Invented documents that the tests of this folder share."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    # Names that the operators use for columns of their own.
    T.StructField("id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("mix", T.StringType()),
    T.StructField("row", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("repeated", T.StringType()),
])


def words(seed: int, count: int, vocabulary: int = 5000) -> str:
    """Made-up prose: sentences of random words."""
    pick = random.Random(seed)
    out = []
    for place in range(count):
        word = f"w{pick.randrange(vocabulary)}"
        out.append(word + (".\n" if pick.random() < 0.03 else "." if pick.random() < 0.08 else ""))
    return " ".join(out)


ODD_TEXTS = [
    None, "", " \t\n", "one", "two words", "a   b  c\n\n  d", "x <|endoftext|> y", "é è ü　字字字字 ½ ²",
    words(1, 6000), words(1, 6000), "tie tie tie tie " * 60, "line of words\n" * 80, "don't 'S it'll   end  ",
]


def frame(spark, texts, ids=None, sources=None):
    """Documents with the given texts, numbered from 0, and clashing extra columns."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, *["other"] * 7) for i, t, s in zip(ids, texts, sources)], SCHEMA)

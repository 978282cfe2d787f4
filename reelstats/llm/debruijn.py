"""Remove passages that an earlier document holds already, found as paths of a word graph.

Every 13 words in a row are an edge of a de Bruijn graph, from their first 12
words to their last 12.  An edge that occurs in several documents is repeated, and
its source is the place where the smallest document id holds it.  Repeated edges that
follow each other in a document and in their source form a path without branches.
Such edges are compacted to one row, first where they meet their copies and then
across the whole document, so that only passages return to the texts.

Most edges occur once, so edges are compared in two steps.  Each edge has a
landmark, the smallest hash of five words in a row inside it; equal edges have
equal landmarks, and neighbouring edges mostly share theirs.  Only edges whose landmark
occurs in several documents are then compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.wordarrays import Words, find_words, mix, ngram_hashes, rolled_hashes, slices, sliding_minimum

EDGE_WORDS = 13
LANDMARK_WORDS = 5
SPANS = "array<struct<start:long,length:long,source:{id},source_start:long>>"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: n_words, n_removed, the kept text and the repeated passages.

    A word goes if it lies in 13 consecutive words that also occur in a document with a
    smaller id; all documents are judged as given, not after removal.  Words are
    split at ASCII white space and compared unchanged.  ``kept`` joins the
    other words by one space.  ``passages`` lists paths of repeated edges: the first word, the
    number of words, and the document and word where the smallest id holds them.

    A null text has no words.  Rows without an id keep all words and are no
    source.  Rows that share an id must hold the same text and get the same result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # The planner shuffles texts, landmarks and edges once each for their two uses, as long as both read
    # the same rows; the filters say what the joins would otherwise add on one side, and a column that
    # keeps its name would be read in two ways.
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    texts = docs.where("id is not null")
    landmarks = texts.mapInArrow(_landmarks, f"id {id_type}, landmark long").where("id is not null and landmark is not null")
    landmarks = landmarks.repartition("landmark")
    shared = landmarks.groupBy("landmark").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # An inner join: the planner would move a semi join below the shared shuffle.
    wanted = landmarks.join(shared.select("landmark"), "landmark")
    wanted = wanted.groupBy("id").agg(F.collect_set("landmark").alias("landmarks"))
    runs = texts.join(wanted, "id").mapInArrow(_edges, f"id {id_type}, landmark long, start long, edges array<long>")
    # Equal edges have equal landmarks, and so have most neighbours: both meet in one partition.
    edges = runs.repartition("landmark").select("id", "landmark", "start", F.posexplode("edges").alias("step", "edge"))
    edges = edges.select("id", "landmark", "edge", (F.col("start") + F.col("step")).alias("start"))
    source = F.min(F.struct("id", "start")).over(Window.partitionBy("landmark", "edge"))
    repeated = edges.withColumn("source", source).where("source.id < id").select(
        "landmark", "id", "start", F.col("start").alias("last"), F.col("source.id").alias("source"), F.col("source.start").alias("source_start")
    )
    paths = _compacted(_compacted(repeated, ["landmark", "id"]).repartition("id"), ["id"])
    length = F.col("last") - F.col("start") + EDGE_WORDS
    repeated = paths.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", length.alias("length"), "source", "source_start"))).alias("passages")
    )
    schema = f"{id_col} {id_type}, n_words long, n_removed long, kept string, passages {SPANS.format(id=id_type)}"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                yield _remove(part, id_col)

    found = texts.join(repeated, "id", "left")
    return found.unionByName(docs.where("id is null"), allowMissingColumns=True).mapInArrow(remove, schema)


def _compacted(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Join paths of edges ``start`` to ``last`` that follow each other both in the document and in the same source."""
    keys = [*keys, "source", "ahead"]
    paths = paths.withColumn("ahead", F.col("start") - F.col("source_start"))
    order = Window.partitionBy(*keys).orderBy("start")
    breaks = F.coalesce(F.col("start") > F.lag("last").over(order) + 1, F.lit(False)).cast("int")
    number = F.sum("break").over(order)
    whole = paths.withColumn("break", breaks).withColumn("number", number).groupBy(*keys, "number")
    return whole.agg(F.min("start").alias("start"), F.max("last").alias("last"), F.min("source_start").alias("source_start")).drop("ahead", "number")


def _edge_landmarks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and landmark of every edge."""
    hashes, at = ngram_hashes(words, EDGE_WORDS)
    lowest = sliding_minimum(rolled_hashes(words.hashes, LANDMARK_WORDS), EDGE_WORDS - LANDMARK_WORDS + 1)
    return hashes, at, lowest[at]


def _landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "body"):
            words = find_words(part.column("body"))
            _, at, marks = _edge_landmarks(words)
            rows = words.rows[at]
            new = np.ones(len(at), bool)
            new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])
            ids = part.column("id").take(pa.array(rows[new]))
            yield pa.RecordBatch.from_pydict({"id": ids, "landmark": marks[new].view(np.int64)})


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges whose landmark is listed with their document, neighbours with one landmark as one row."""
    for batch in batches:
        for part in slices(batch, "body"):
            words = find_words(part.column("body"))
            hashes, at, marks = _edge_landmarks(words)
            lists = part.column("landmarks")
            listed = lists.flatten().to_numpy().view(np.uint64)
            owners = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            rows = words.rows[at]
            wanted = np.isin(_of_row(marks, rows), _of_row(listed, owners))
            rows, at, hashes, marks = rows[wanted], at[wanted], hashes[wanted], marks[wanted]
            new = np.ones(len(at), bool)
            new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            runs = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(rows[first])),
                "landmark": marks[first].view(np.int64),
                "start": at[first] - words.first[rows[first]],
                "edges": runs,
            })


def _of_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes ^ mix(rows.astype(np.uint64))


def _remove(part: pa.RecordBatch, id_col: str) -> pa.RecordBatch:
    passages = pc.fill_null(part.column("passages"), pa.scalar([], part.schema.field("passages").type))
    counts, removed, kept = [], [], []
    for text, spans in zip(part.column("body"), passages):
        words = (text.as_py() or "").encode().split()  # splits bytes at ASCII white space
        counts.append(len(words))
        gone = np.zeros(len(words), bool)
        for span in spans.as_py():
            gone[span["start"] : span["start"] + span["length"]] = True
        removed.append(int(gone.sum()))
        if removed[-1]:
            words = [words[place] for place in np.flatnonzero(~gone).tolist()]
        kept.append(b" ".join(words).decode())
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), passages],
        [id_col, "n_words", "n_removed", "kept", "passages"],
    )

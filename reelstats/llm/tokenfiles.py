"""Token ids of a corpus as binary files in document order, and the way back.

A folder holds one file for each range of document ids and a table, ``files``, that
lists them.  A file is the packed blocks of its ids (see ``idblocks``), then
the start of each block, the ids of its documents and the end of each
document's tokens (8 bytes each), then five counts of 8 bytes: blocks,
documents, documents without an id (they come first), tokens, and the place
where the block starts begin.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.bpe import encoder
from reelstats.llm.idblocks import BLOCK, pack, unpack

#: Ids held before they are packed, and read back at once.
GROUP = 512 * BLOCK
_FILES = "part int, file string, documents long, tokens long"


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str, end_token: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every text and a final ``end_token`` to ``folder``, in ascending order of document ids.

    A null text counts as empty.  Documents without an id come first; those that share
    an id follow each other, repeated rows included.  Ids are whole numbers; other
    columns are not read.  ``folder`` must be new and shared by all executors.

    Every task attempt writes a file of its own, and the table names only
    those of attempts that succeeded, so lost executors leave no trace in the result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ["id", F.xxhash64("text"), "text"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(vocabulary), None
        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                writer = writer or _Writer(f"{folder}/{uuid.uuid4().hex}.ids")
                writer.add(name, np.append(encode.ids(text.as_py()), np.uint32(end_token)))
        if writer:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, **writer.close()}], pa.schema(
                [("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]
            ))

    ordered = texts.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ordered.mapInArrow(write, _FILES).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before it, and ``ids`` holds its
    tokens as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.schema(_FILES).parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    files = files.repartition(max(1, files.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["file", "start"]).to_pylist():
                yield from _documents(row["file"], row["start"])

    return files.mapInArrow(read, "id long, start long, n_tokens long, ids binary")


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class _Writer:
    def __init__(self, path: str):
        self.path = path
        files, place = _located(path)
        files.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.stream = files.open_output_stream(place)
        self.waiting: list[np.ndarray] = []
        self.held = self.tokens = self.written = self.unnamed = 0
        self.starts: list[int] = []
        self.names: list[int] = []
        self.ends: list[int] = []

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self.unnamed += name is None
        self.names.append(name or 0)
        self.tokens += len(ids)
        self.ends.append(self.tokens)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= GROUP:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK * BLOCK
            self.write(ids[:full])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def write(self, ids: np.ndarray) -> None:
        for block in pack(ids):
            self.starts.append(self.written)
            self.written += self.stream.write(block)

    def close(self) -> dict:
        self.write(np.concatenate(self.waiting))
        for numbers in (self.starts, self.names, self.ends):
            self.stream.write(np.array(numbers, "<i8").tobytes())
        counts = [len(self.starts), len(self.names), self.unnamed, self.tokens, self.written]
        self.stream.write(np.array(counts, "<i8").tobytes())
        self.stream.close()
        return {"file": self.path, "documents": len(self.names), "tokens": self.tokens}


def _documents(path: str, base: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, some at a time; only the blocks they lie in are read."""
    files, place = _located(path)
    with files.open_input_file(place) as file:
        blocks, count, unnamed, _, index = np.frombuffer(file.read_at(40, file.size() - 40), "<i8").tolist()
        numbers = np.frombuffer(file.read_at(8 * (blocks + 2 * count), index), "<i8")
        block_starts = np.append(numbers[:blocks], index)
        names, ends = numbers[blocks : blocks + count], numbers[blocks + count :]
        starts = np.append(0, ends[:-1])
        first = 0
        while first < count:
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + GROUP, side="right")))
            low, high = int(starts[first]) // BLOCK, -(-int(ends[last - 1]) // BLOCK)
            data = file.read_at(int(block_starts[high] - block_starts[low]), int(block_starts[low]))
            ids = unpack(data, block_starts[low:high] - block_starts[low])[starts[first] - low * BLOCK : ends[last - 1] - low * BLOCK]
            edges = (np.append(starts[first], ends[first:last]) - starts[first]) * 4
            texts = pa.Array.from_buffers(
                pa.binary(), last - first, [None, pa.py_buffer(edges.astype("<i4").tobytes()), pa.py_buffer(ids.tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[first:last], mask=np.arange(first, last) < unnamed), pa.array(starts[first:last] + base),
                 pa.array(ends[first:last] - starts[first:last]), texts],
                ["id", "start", "n_tokens", "ids"],
            )
            first = last

"""Remove long byte strings that occur more than once, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so equal strings are first
brought together.  Each string of the given length has a landmark: the
smallest hash of 64 bytes in a row inside it.  Equal strings have equal
landmarks, and the strings of a text that share one form a stretch.  A
stretch that occurs twice as a whole is repeated throughout.  Where a landmark
has several different stretches, one copy of each goes into a suffix array,
whose maximal repeats say which parts of them are repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored
from reelstats.llm.suffixarray import maximal_repeats
from reelstats.llm.wordarrays import mix, slices, sliding_minimum, span_hashes, text_bytes

LANDMARK_BYTES = 64
#: Strings in a stretch, at most.
STRETCH = 400
#: Bytes that a suffix array gets on average.
SHARD_BYTES = 1 << 20
#: Landmarks with more different stretches are compared string by string instead.
MOST_STRETCHES = 1000
SPAN = "array<struct<start:int,length:int>>"


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: n_bytes, n_removed, the removed spans and the bytes that are kept.

    A byte goes if it lies in ``length`` (at least 128) bytes in a row that also occur anywhere
    else, in the same text included; overlapping occurrences count, and all texts are
    judged as given.  Strings never cross documents.  ``kept`` is binary, since a
    cut may split a character.

    A null text is empty.  Rows without an id keep their bytes and repeat
    nothing.  Whole repeated rows count as one document, and rows that share an id
    must hold the same text.
    """
    if length < 2 * LANDMARK_BYTES:
        raise ValueError(f"strings of at least {2 * LANDMARK_BYTES} bytes can be compared")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _stretches(part, length)

    found = docs.where("id is not null").mapInArrow(find, f"id {id_type}, start long, count int, landmark long, content long, again boolean")
    found = stored(found.distinct(), "stretches")
    spans = found.join(_repeated_parts(docs, found, length), ["landmark", "content"]).select(
        "id", F.explode("parts").alias("part"), "start"
    )
    spans = spans.groupBy("id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("part.start")).alias("start"), F.col("part.length").alias("length"))).alias("spans")
    )
    rows = docs.join(stored(spans, "repeated-spans"), "id", "left")
    return rows.mapInArrow(
        lambda batches: (_remove(part, id_col) for batch in batches for part in slices(batch, "text")),
        f"{id_col} {id_type}, n_bytes long, n_removed long, spans array<struct<start:long,length:long>>, kept binary",
    )


def _repeated_parts(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Rows (landmark, content, parts): the repeated spans of every stretch that has any."""
    kinds = found.groupBy("landmark", "content").agg(
        F.count("*").alias("copies"),
        F.first("count").alias("count"),
        F.min(F.struct("id", "start")).alias("sample"),
        F.max("again").alias("again"),
    )
    shared = kinds.groupBy("landmark").agg(
        F.count("*").alias("kinds"), F.sum("copies").alias("all"), F.max("again").alias("any_again")
    )
    shared = shared.where("all > 1 or any_again").select("landmark", "kinds")
    kinds = stored(kinds.join(shared, "landmark"), "stretch-kinds")
    whole = kinds.where("copies > 1").select(
        "landmark", "content", F.expr(f"array(struct(0 as start, cast(count + {length - 1} as int) as length))").alias("parts")
    )
    # Only stretches that differ or hold a loop need their bytes, and only one copy of each.
    needed = kinds.where("kinds > 1 or (again and copies = 1)").groupBy("sample.id").agg(
        F.collect_list(F.struct("sample.start", "count", "landmark", "content", "copies", "kinds")).alias("cuts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _cut(part, length)

    schema = "landmark long, content long, count int, copies long, kinds long, data binary"
    pieces = stored(docs.join(needed, "id").mapInArrow(cut, schema), "stretch-bytes")
    total = pieces.where(F.col("kinds") <= MOST_STRETCHES).agg(F.sum(F.length("data"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("landmark"), F.lit(max(1, math.ceil(total / SHARD_BYTES))))
    parts = f"landmark long, content long, parts {SPAN}"
    by_suffix = (
        pieces.where(F.col("kinds") <= MOST_STRETCHES)
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(lambda table: _parts_by_suffix(table, length), parts)
    )
    # Every string of the stretches of common landmarks, by hash.
    strings = pieces.where(F.col("kinds") > MOST_STRETCHES).mapInArrow(
        lambda batches: (_strings(batch.slice(at, 500), length) for batch in batches for at in range(0, batch.num_rows, 500)),
        "landmark long, content long, start int, string long",
    )
    again = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    by_string = (
        strings.join(again, "string")
        .groupBy("landmark", "content")
        .agg(F.collect_list(F.struct("start", F.lit(length).alias("length"))).alias("parts"))
    )
    return whole.unionByName(by_suffix).unionByName(by_string)


def _stretches(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The strings of each text, as stretches with a common landmark."""
    data, offsets = text_bytes(part.column("text"))
    rows = np.repeat(np.arange(part.num_rows), np.maximum(np.diff(offsets) - length + 1, 0))
    sizes = np.bincount(rows, minlength=part.num_rows)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[rows]
    if not len(starts):
        none = pa.array([], pa.int64())
        return pa.RecordBatch.from_arrays(
            [part.column("id").slice(0, 0), none, none.cast(pa.int32()), none, none, none.cast(pa.bool_())],
            ["id", "start", "count", "landmark", "content", "again"],
        )
    places = np.arange(len(data) - LANDMARK_BYTES + 1)
    hashes = span_hashes(data, places, places + LANDMARK_BYTES)
    marks = sliding_minimum(hashes, length - LANDMARK_BYTES + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    # Loops repeat their landmark; their stretches are cut to a bounded size.
    run = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    first = np.flatnonzero(run % STRETCH == 0)
    counts = np.diff(np.append(first, len(starts)))
    begins = starts[first]
    content = span_hashes(data, begins, begins + counts + length - 1)
    # A stretch can only repeat strings of its own if its landmark occurs again.
    hashes.sort()
    again = np.isin(marks[first], hashes[1:][hashes[1:] == hashes[:-1]])
    return pa.RecordBatch.from_pydict({
        "id": part.column("id").take(pa.array(rows[first])),
        "start": begins - offsets[rows[first]],
        "count": counts.astype(np.int32),
        "landmark": marks[first].view(np.int64),
        "content": content.view(np.int64),
        "again": again,
    })


def _cut(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The bytes of the listed stretches of each text."""
    cuts = part.column("cuts")
    owners = np.repeat(np.arange(part.num_rows), cuts.value_lengths().to_numpy())
    table = pa.RecordBatch.from_struct_array(cuts.flatten())
    data, offsets = text_bytes(part.column("text"))
    raw = data.tobytes()
    begins = offsets[owners] + table["start"].to_numpy()
    ends = begins + table["count"].to_numpy() + length - 1
    pieces = [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
    names = ["landmark", "content", "count", "copies", "kinds"]
    return pa.RecordBatch.from_arrays([*(table[name] for name in names), pa.array(pieces, pa.binary())], [*names, "data"])


def _parts_by_suffix(table: pa.Table, length: int) -> pa.Table:
    """Repeated spans of the stretches of one shard, from the maximal repeats of its suffix array."""
    pieces = table["data"].to_pylist()
    counts = table["count"].to_numpy()
    data = np.frombuffer(b"\xff".join(pieces), np.uint8)
    begins = np.cumsum([0, *(len(piece) + 1 for piece in pieces[:-1])])
    owners = np.repeat(np.arange(len(pieces)), counts)
    opening = np.concatenate([[0], np.cumsum(counts)[:-1]])
    starts = np.arange(len(owners)) - opening[owners] + begins[owners]
    ends = (begins + counts + length - 1)[owners]
    is_first = np.zeros(len(owners), bool)
    is_first[opening] = True
    order, groups = maximal_repeats(data, starts, ends, is_first, length)
    reach = np.zeros(len(order), np.int32)
    for size, first, last in sorted(groups):
        reach[first : last + 1] = size
    hit = np.flatnonzero(reach)
    owner = np.searchsorted(begins, order[hit], side="right") - 1
    spans: dict[int, list] = {}
    for piece, start, size in zip(owner.tolist(), (order[hit] - begins[owner]).tolist(), reach[hit].tolist()):
        spans.setdefault(piece, []).append({"start": start, "length": size})
    # A stretch with copies is repeated as a whole already.
    copies = table["copies"].to_pylist()
    chosen = [piece for piece in spans if copies[piece] == 1]
    return pa.table({
        "landmark": table["landmark"].take(chosen) if chosen else pa.array([], pa.int64()),
        "content": table["content"].take(chosen) if chosen else pa.array([], pa.int64()),
        "parts": pa.array([spans[piece] for piece in chosen], pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
    })


def _strings(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The hash of every string in the given stretches."""
    pieces, counts = batch.column("data").to_pylist(), batch.column("count").to_numpy()
    data = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum([0, *map(len, pieces[:-1])])
    owners = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
    hashes = span_hashes(data, begins[owners] + start, begins[owners] + start + length)
    mark = batch.column("landmark").to_numpy().view(np.uint64)[owners]
    return pa.RecordBatch.from_pydict({
        "landmark": mark.view(np.int64),
        "content": batch.column("content").take(pa.array(owners)),
        "start": start.astype(np.int32),
        "string": mix(hashes ^ mark).view(np.int64),
    })


def _remove(part: pa.RecordBatch, id_col: str) -> pa.RecordBatch:
    data, offsets = text_bytes(part.column("text"))
    sizes, removed, spans, kept = np.diff(offsets), [], [], []
    for row, found in enumerate(part.column("spans")):
        text = data[offsets[row] : offsets[row + 1]]
        gone = np.zeros(len(text), bool)
        if found.is_valid:
            starts = found.values.field("start").to_numpy()
            steps = np.bincount(starts, minlength=len(text) + 1) - np.bincount(
                starts + found.values.field("length").to_numpy(), minlength=len(text) + 1
            )
            gone = np.cumsum(steps[: len(text)]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        spans.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
        removed.append(int(gone.sum()))
        kept.append(text[~gone].tobytes() if spans[-1] else text.tobytes())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
        [id_col, "n_bytes", "n_removed", "spans", "kept"],
    )

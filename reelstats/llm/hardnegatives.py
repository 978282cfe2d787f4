"""Hard negatives for contrastive training: rows of another label that score almost like a positive."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.residues import moduli, products, residues
from reelstats.llm.stored import stored

ROW_BLOCK = 32_768
ANCHOR_BLOCK = 4_096
#: Anchors scored at once against a block of rows.
SLICE = 128
_NONE = np.iinfo(np.int64).min


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    Components are rounded down after multiplication by ``scale``, and a row's
    score is its exact integer inner product with the anchor.  An anchor's
    positives are its ``positives`` best other rows of the same label.  For each,
    the ``negatives`` best rows of other labels are returned whose score lies
    between ``lowest_percent`` percent of the positive's score and that score.
    Ties go to the smaller id.  Columns: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    ``is_anchor`` is a condition on the id.  Rows without an id or label, and
    vectors that are null or hold anything but finite numbers, take no part;
    vectors are compared to those of their own length.  Of rows that share an id
    the one with the smallest label, then vector, counts.  Ids and labels are whole
    numbers; other columns are not read.  Scores beyond 2**42 raise an error.

    Anchors and rows are dealt out to blocks, and every pair of blocks is
    scored by one task: once for the positives, and again, when their scores
    are known, for the negatives.  Only the best of each pair of blocks move on.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    asked = vectors.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct()
    one = F.min(F.struct("label", "vector")).alias("row")
    rows = stored(rows.groupBy("id").agg(one).select("id", "row.*", F.size("row.vector").alias("length")), "labelled-vectors")
    anchors = stored(rows.join(asked, "id", "left_semi"), "anchor-vectors")
    row_blocks = max(1, math.ceil(rows.count() / ROW_BLOCK))
    anchor_blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))

    def pairs_of_blocks(anchor_rows: DataFrame, search, schema: str) -> DataFrame:
        cell = ["length", "anchor_block", "row_block"]
        left = anchor_rows.withColumn("anchor_block", _block("id", anchor_blocks))
        left = left.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
        right = rows.withColumn("row_block", _block("id", row_blocks))
        right = right.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
        return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, schema)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        return _positives(_Cell(left, right, scale), positives)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        return _negatives(_Cell(left, right, scale), left["positives"], negatives, lowest_percent)

    found = pairs_of_blocks(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= positives)
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    found = pairs_of_blocks(
        anchors.join(wanted, "id"), find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _block(column: str, count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")


class _Cell:
    """The scores of a block of anchors against a block of rows, some anchors at a time."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, scale: int):
        rows = rows.sort_by("id")
        self.anchor_ids, self.anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.anchors, self.rows = _whole(anchors["vector"], scale), _whole(rows["vector"], scale)

    def slices(self):
        """Numbers of some anchors, and their rows' scores made unequal: of equal ones the smaller id is greater."""
        if not len(self.anchors) or not len(self.rows):
            return
        lengths = [np.sqrt((matrix**2).sum(axis=1).max()) for matrix in (self.anchors, self.rows)]
        primes = moduli(self.rows.shape[1], lengths[0] * lengths[1] + 1)
        right = residues(self.rows, primes)
        places = np.arange(len(self.ids))[::-1]
        for start in range(0, len(self.anchors), SLICE):
            some = np.arange(start, min(start + SLICE, len(self.anchors)))
            yield some, products(residues(self.anchors[some], primes), right, primes) * len(self.ids) + places

    def best(self, keys: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``count`` greatest allowed keys of each line: line, id and score."""
        keys = np.where(allowed, keys, _NONE)
        if keys.shape[1] > count:
            keys = np.partition(keys, keys.shape[1] - count, axis=1)[:, -count:]
        line, place = np.nonzero(keys != _NONE)
        score, behind = np.divmod(keys[line, place], len(self.ids))
        return line, self.ids[len(self.ids) - 1 - behind], score


def _whole(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    lists = vectors.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(lists), -1 if len(values) else 0)


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _positives(cell: _Cell, count: int) -> pa.Table:
    parts = []
    for some, keys in cell.slices():
        same = cell.anchor_labels[some, None] == cell.labels
        other = cell.anchor_ids[some, None] != cell.ids
        line, ids, scores = cell.best(keys, same & other, count)
        parts.append((cell.anchor_ids[some][line], ids, scores))
    return _table(parts, ["anchor_id", "positive_id", "positive_score"])


def _negatives(cell: _Cell, positives: pa.ChunkedArray, count: int, lowest_percent: int) -> pa.Table:
    lists = positives.combine_chunks()
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten()
    first = np.cumsum(sizes) - sizes
    positive_ids, positive_scores = flat.field(0).to_numpy(), flat.field(1).to_numpy()
    parts = []
    for some, keys in cell.slices():
        scores = keys // len(cell.ids)
        different = cell.anchor_labels[some, None] != cell.labels
        for number in range(sizes[some].max()):
            has = np.flatnonzero(sizes[some] > number)
            at = first[some[has]] + number
            top = positive_scores[at][:, None]
            near = (100 * scores[has] >= lowest_percent * top) & (scores[has] <= top)
            line, ids, found = cell.best(keys[has], different[has] & near, count)
            parts.append((cell.anchor_ids[some[has]][line], positive_ids[at][line], positive_scores[at][line], ids, found))
    return _table(parts, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

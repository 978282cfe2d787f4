"""Cluster vectors around centroids with exact integer arithmetic.

Every vector keeps its inner product with every centroid from one step to the
next.  When a centroid moves, only the components in which it changed are
multiplied, and the products are corrected by them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.hardnegatives import finite
from reelstats.llm.stored import stored

_STATE = "id long, vector array<long>, products array<long>"
_SUMS = "cluster int, sums array<long>"


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each vector's cluster, its squared distance to the centroid, and the inertia of the cluster and of all.

    Vectors with exactly ``width`` finite components take part, each component
    rounded down after multiplication by ``scale``; rows without an id take
    none.  The first centroids are the vectors whose ids have the smallest
    SHA-256 of ``seed:id``.  Each round assigns every vector to the nearest
    centroid (the smaller number on ties) and moves every non-empty centroid to
    its vectors' mean, rounded down; then vectors are assigned once more.

    Repeated rows are clustered as often as they occur.  With fewer vectors than
    ``clusters`` there are fewer centroids, and none for an empty table.  Other
    columns are not read.  Components of 2**31 / width or more raise an error.
    Besides the ``id_col``: cluster, distance, cluster_inertia, inertia and centroid_sha256.

    What reaches the driver is one sum per centroid and component.  The products
    are cached on the executors; those of a lost one follow again from its vectors.
    """
    most = (1 << 31) // width
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) == width) & finite(F.col(vector_col)))
    kept = kept.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    too_large = F.exists("vector", lambda x: F.abs(x) >= most)
    message = F.lit(f"components must stay below {most} after scaling")
    kept = kept.withColumn("vector", F.when(too_large, F.raise_error(message)).otherwise(F.col("vector")))

    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(start, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    state = kept.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    moved, held = centroids, None
    for step in range(rounds + 1):
        state = state.mapInArrow(_corrected(moved), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
        totals = _totals(state, centroids)
        if held is not None:
            held.unpersist()
        held = state
        if step < rounds:
            means = centroids.copy()
            for cluster, (count, _, sums) in totals.items():
                means[cluster] = [total // count for total in sums]
            moved, centroids = means - centroids, means
    inertia = {cluster: distance for cluster, (_, distance, _) in totals.items()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    assigned = stored(state.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"), "clustered-vectors")
    held.unpersist()
    return assigned.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        _by_cluster([inertia.get(cluster, 0) for cluster in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        _by_cluster(digests, "string").alias("centroid_sha256"),
    )


def _by_cluster(values: list, kind: str) -> Column:
    return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _corrected(moved: np.ndarray):
    """Add to each product what the centroid's changed components contribute."""
    changed = [(number, np.flatnonzero(change)) for number, change in enumerate(moved) if change.any()]

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), moved.shape[1])
            products = _matrix(batch.column("products"), len(moved)).copy()
            for number, components in changed:
                products[:, number] += vectors[:, components] @ moved[number, components]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), _lists(products)], ["id", "vector", "products"])

    return correct


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors, the number of each one's nearest centroid, and its squared distance."""
    vectors = _matrix(batch.column("vector"), centroids.shape[1])
    beyond = (centroids**2).sum(axis=1) - 2 * _matrix(batch.column("products"), len(centroids))
    cluster = beyond.argmin(axis=1)
    return vectors, cluster, beyond[np.arange(len(cluster)), cluster] + (vectors**2).sum(axis=1)


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _nearest(batch, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
                )

    return assign


def _totals(state: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each non-empty cluster: its vectors, their summed squared distances and their component sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), 2 + centroids.shape[1]), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, cluster, distance = _nearest(batch, centroids)
                np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, vectors]))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), _lists(sums[used])], ["cluster", "sums"])

    parts = state.mapInArrow(add, _SUMS).select("cluster", F.posexplode("sums"))
    totals: dict[int, list[int]] = {}
    for row in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).orderBy("cluster", "pos").collect():
        totals.setdefault(row["cluster"], []).append(row["total"])
    return {cluster: (count, distance, sums) for cluster, (count, distance, *sums) in totals.items()}

"""Approximate nearest neighbours by inner product over a sharded graph index."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm import prunedgraph
from reelstats.llm.stored import stored

#: With larger shards graphs take longer to build and searches must be wider than the fewer shards save.
SHARD_VECTORS = 4000
QUERY_BLOCK = 20_000
#: Width of the search to begin with.  Each task doubles it until some of its queries, compared with all
#: vectors of the shard, have found this share of the nearest.
BEAM = 100
RECALL = 0.95
PROBES = 40
#: Vectors of a shard differ in length by about this factor at most.
BAND = 1.1


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Rows (query_id, rank, id, score): the ``k`` nearest vectors found for each query, without the query's own id.

    Nearness is the inner product in double precision, ties go to the smaller id.
    Vectors that are null or zero or hold anything but finite numbers take no
    part, nor do rows without an id; vectors are compared to those of their
    own length.  Rows that share an id are one item, as near as its nearest vector.
    Ids are whole numbers; other columns are not read.

    Equal vectors are indexed once, with the ``k + 1`` smallest of their ids: no
    result can hold more of them.  The distinct vectors are dealt out to shards
    of about 4,000 vectors of similar length, so that those in the direction of
    a query are also the nearest.  Every shard gets a graph of its own, and every
    block of queries searches every shard.
    """
    items = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    items = items.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()
    copies = items.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    points = copies.where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = stored(points, "distinct-vectors")
    points = points.select(F.size("vector").alias("length"), _band("vector").alias("band"), "vector", "ids")
    count = F.ceil(F.count("*") / SHARD_VECTORS).cast("int")
    shards = stored(points.groupBy("length", "band").agg(count.alias("shards")), "shard-counts")
    asked = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).alias("vector"))
    asked = stored(asked.where(F.col("query_id").isNotNull() & usable(F.col("vector"))).distinct(), "query-vectors")
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def place(column: str, count: Column) -> Column:
        return F.pmod(F.xxhash64(column), count).cast("int")

    vector_type = points.schema["vector"].dataType.simpleString()
    shard = ["length", "band", "shard"]
    index = points.join(shards, ["length", "band"]).withColumn("shard", place("vector", F.col("shards"))).drop("shards")
    index = index.groupBy(*shard).applyInArrow(
        _index_shard, f"length int, band int, shard int, node int, vector {vector_type}, ids array<long>, edges array<int>, entry boolean"
    )
    index = stored(index, "vector-index")
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.select(F.size("vector").alias("length"), place("query_id", F.lit(blocks)).alias("block"), "query_id", "vector")
    every = shards.select("length", F.explode(F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda n: F.struct("band", n.alias("shard")))))
    every = every.groupBy("length").agg(F.collect_list("col").alias("shards"))
    right = right.join(every, "length").withColumn("to", F.explode("shards")).select("length", "to.*", "block", "query_id", "vector")
    parts = [*shard, "block"]

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(graph, block, k)

    found = left.groupBy(*parts).cogroup(right.groupBy(*parts)).applyInArrow(search, "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _band(vector: str) -> Column:
    """Which factor of ``BAND`` the vector's length is nearest to."""
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") / largest, 2))
    return F.round((F.log(largest) + F.log(squares) / 2) / math.log(BAND)).cast("int")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of an array."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _index_shard(shard: pa.Table) -> pa.Table:
    graph = prunedgraph.build(_matrix(shard["vector"]))
    count = shard.num_rows
    starts = pa.array(np.arange(count + 1, dtype=np.int32) * graph.edges.shape[1])
    return pa.table({
        "length": shard["length"],
        "band": shard["band"],
        "shard": shard["shard"],
        "node": np.arange(count, dtype=np.int32),
        "vector": shard["vector"],
        "ids": shard["ids"],
        "edges": pa.ListArray.from_arrays(starts, pa.array(graph.edges.ravel())),
        "entry": np.isin(np.arange(count), graph.entries),
    })


def _search_shard(graph: pa.Table, block: pa.Table, k: int) -> pa.Table:
    rows = []
    if graph.num_rows and block.num_rows:
        graph = graph.sort_by("node")
        vectors, queries = _matrix(graph["vector"]), _matrix(block["vector"])
        index = prunedgraph.Graph(prunedgraph.unit(vectors), _matrix(graph["edges"]), np.flatnonzero(graph["entry"].to_numpy()))
        lists = graph["ids"].combine_chunks()
        counts = lists.value_lengths().to_numpy()
        ids = np.full((graph.num_rows, counts.max()), -1)
        ids[np.arange(ids.shape[1]) < counts[:, None]] = lists.flatten().to_numpy()
        beam = _wide_enough(index, vectors, queries[:PROBES], k)
        names = block["query_id"].to_numpy()
        for start in range(0, len(queries), 500):
            some = slice(start, start + 500)
            rows.append(_nearest(index, vectors, ids, queries[some], names[some], k, beam))
    columns = [np.concatenate(column) for column in zip(*rows)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def _wide_enough(index: prunedgraph.Graph, vectors: np.ndarray, probes: np.ndarray, k: int) -> int:
    """The width at which searches find the best scores of the shard."""
    scores = probes.astype(np.float64) @ vectors.T.astype(np.float64)
    last = max(0, len(vectors) - k)
    least = np.partition(scores, last, axis=1)[:, last, None]
    beam = BEAM
    while beam < len(vectors):
        nodes, _ = prunedgraph.search(index, prunedgraph.unit(probes), beam)
        found = (np.take_along_axis(scores, nodes, 1) >= least) & (nodes >= 0)
        if np.minimum(found.sum(axis=1), k).mean() >= RECALL * min(k, len(vectors)):
            break
        beam *= 2
    return beam


def _nearest(index, vectors, ids, queries, query_ids, k, beam) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest ids for each query, with exact scores."""
    exact = queries.astype(np.float64)
    nodes, _ = prunedgraph.search(index, prunedgraph.unit(queries), beam)
    scores = np.einsum("qed,qd->qe", vectors[nodes].astype(np.float64), exact)
    scores[nodes < 0] = -np.inf
    found = ids[nodes]
    owner = np.broadcast_to(np.arange(len(queries))[:, None, None], found.shape)
    scores = np.broadcast_to(scores[:, :, None], found.shape)
    wanted = (found >= 0) & (scores > -np.inf) & (found != query_ids[owner])
    owner, found, scores = owner[wanted], found[wanted], scores[wanted]
    order = np.lexsort((found, -scores, owner))
    owner, found, scores = owner[order], found[order], scores[order]
    first = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
    return query_ids[owner[first]], found[first], scores[first]

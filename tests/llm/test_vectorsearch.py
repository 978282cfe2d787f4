from collections import defaultdict

import numpy as np
import pytest

from reelstats.llm import vectorsearch

SCHEMA = "vec_id long, embedding array<float>, id string, shard string"


def exact(rows, queries, k):
    """All candidates of each query, nearest first."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float64)
    out = {}
    for query, vector in queries:
        scores = vectors @ np.array(vector, np.float64)
        order = np.lexsort((ids, -scores.round(12)))
        out[query] = [int(ids[i]) for i in order if ids[i] != query][:k]
    return out


def results(frame):
    got = defaultdict(list)
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append(r.id)
        assert r.rank == len(got[r.query_id])
    return got


def test_recall_on_stored_vectors_and_common_copies(spark, data_dir, monkeypatch):
    monkeypatch.setattr(vectorsearch, "SHARD_VECTORS", 700)
    monkeypatch.setattr(vectorsearch, "QUERY_BLOCK", 40)
    stored = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r.vec_id, r.embedding) for r in stored] + [(10_000 + i, stored[5].embedding) for i in range(500)]
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    queries = [row for row in rows if row[0] % 20 == 0]
    got = results(vectorsearch.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")))
    wanted = exact(rows, queries, 20)
    assert got.keys() == wanted.keys()
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 20 for q in wanted]) > 0.97
    assert got[10_020] == wanted[10_020]  # only copies, smallest ids first


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0, -1.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, None]),
            (8, [100.0, 1.0]), (None, [1.0, 1.0]), (9, [1.0]), (1, [1.0, 2.0]), (10, [])]
    frame = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    got = results(vectorsearch.nearest_neighbours(frame, frame, k=3))
    assert got == {1: [8, 2], 2: [8, 1], 8: [2, 1]}
    scores = {(r.query_id, r.id): r.score for r in vectorsearch.nearest_neighbours(frame, frame).collect()}
    assert scores[1, 8] == pytest.approx(102) and scores[2, 1] == pytest.approx(1)
    assert vectorsearch.nearest_neighbours(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_recall_on_random_vectors_of_unequal_length(spark, spread):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(3000, 32)) * pick.lognormal(0, spread, (3000, 1))
    rows = list(enumerate(vectors.tolist()))
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    got = results(vectorsearch.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")))
    wanted = exact(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 20 for q in wanted]) > 0.9


def test_ties_go_to_the_smallest_ids(spark):
    pick = np.random.default_rng(5)
    # The first component alone decides the score of the query.
    rows = [(int(i), [1.0, *pick.normal(size=3).round(2).tolist()]) for i in pick.permutation(np.arange(1000, 1060))]
    rows.append((20, [1.0, 0.0, 0.0, 0.0]))
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    got = results(vectorsearch.nearest_neighbours(frame, frame.where("vec_id = 20")))
    assert got == {20: list(range(1000, 1020))}

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.hardnegatives import mine_hard_negatives
from reelstats.llm.residues import moduli, products, residues

SCHEMA = "vec_id long, embedding array<double>, label int, id string, positives string"


def expected(rows, anchors):
    """Every anchor against every row with Python's whole numbers."""
    whole = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[1])]
    usable = {}
    for i, v, label in sorted(whole, key=lambda r: (r[2], r[1]), reverse=True):
        usable[i] = ([int(np.floor(256 * x)) for x in v], label)
    out = set()
    for a in anchors & usable.keys():
        vector, label = usable[a]
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (v, _) in usable.items() if i != a and len(v) == len(vector)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if usable[i][1] == label][:5]:
            near = [i for i in ranked if usable[i][1] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:5], 1)}
    return out


def mined(spark, rows):
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]


def test_equals_all_pairs_with_ties_repeats_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("reelstats.llm.hardnegatives.ROW_BLOCK", 60)
    monkeypatch.setattr("reelstats.llm.hardnegatives.ANCHOR_BLOCK", 7)
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + pick.normal(size=6) * 0.3).round(1).tolist(), i % 3) for i in range(240)]
    rows += [(i, [1.0, 2.0, 0.5], i % 2) for i in range(300, 330)]  # equal vectors of another length
    rows += [rows[10], rows[10], (20, [0.0] * 6, 2), (401, None, 1), (402, [1.0, None] * 3, 1), (403, [float("nan")] * 6, 1)]
    rows += [(404, [float("inf")] * 6, 1), (405, [1.0] * 6, None), (None, [1.0] * 6, 1), (410, [], 1), (411, [], 1), (412, [], 0)]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == expected(rows, set(range(0, 420, 10)))
    assert any(r[3] > 300 for r in got)


def test_an_empty_table_has_no_negatives(spark):
    assert mined(spark, []) == []


@pytest.mark.parametrize("width, reach", [(1, 3), (64, 300), (64, 60_000), (1000, 5000)])
def test_products_of_residues_are_exact(width, reach):
    pick = np.random.default_rng(width)
    a, b = (pick.integers(-reach, reach, (20, width), endpoint=True) for _ in range(2))
    a[0], b[0], b[1] = reach, reach, -reach
    primes = moduli(width, width * reach**2)
    assert (products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def test_scores_beyond_reach_are_refused():
    with pytest.raises(ValueError, match="scale the vectors down"):
        moduli(64, float("inf"))

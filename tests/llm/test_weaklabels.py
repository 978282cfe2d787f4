import random
from types import SimpleNamespace

import numpy as np

from reelstats.llm.weaklabels import BAD, GOOD, LABELLERS, OPEN, posteriors, quality_scores

from .texts import ODD_TEXTS, frame, words


def test_posteriors_find_the_hidden_class():
    """Invented votes of labellers with known accuracy, some often without opinion."""
    pick, patterns, truth = random.Random(5), {}, {}
    for _ in range(40_000):
        bad = pick.random() < 0.3
        code = 0
        for place in range(len(LABELLERS)):
            right = pick.random() < 0.9 - 0.05 * place
            vote = OPEN if pick.random() < 0.1 * place else BAD if bad == right else GOOD
            code += vote * 3**place
        patterns[code] = patterns.get(code, 0) + 1
        truth[code] = truth.get(code, 0) + bad
    rows = [SimpleNamespace(votes=code, documents=n) for code, n in sorted(patterns.items())]
    guess = posteriors(rows)
    right = sum(truth[r.votes] if p > 0.5 else r.documents - truth[r.votes] for r, p in zip(rows, guess))
    best = sum(max(truth[r.votes], r.documents - truth[r.votes]) for r in rows)
    assert right > 0.99 * best and np.all((guess >= 0) & (guess <= 1))


def test_agrees_with_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = quality_scores(docs).join(labels.withColumnRenamed("quality", "label"), "doc_id").collect()
    assert np.mean([r.kept == (r.label == 1) for r in rows]) > 0.93
    assert np.mean([r.kept for r in rows if r.label == 1]) > 0.99


def test_odd_texts(spark):
    docs = frame(spark, [*ODD_TEXTS, *(words(i, 100) for i in range(50)), *("$$$ %%% ### &&& " * 30 for _ in range(5))])
    rows = {r.doc_id: r for r in quality_scores(docs).collect()}
    assert len(rows) == docs.count()
    assert all(not rows[i].kept and rows[i].quality == 0 for i in range(3))
    assert all(rows[i].kept == (i < len(rows) - 5) for i in range(len(ODD_TEXTS), len(rows)))
    assert quality_scores(docs.limit(0)).count() == 0

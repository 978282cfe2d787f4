from collections import Counter

import pytest

from reelstats.llm import bytededup
from reelstats.llm.bytededup import remove_repeated_bytes

from .texts import ODD_TEXTS, frame, words


def expected(texts, length):
    """Removed spans and kept bytes, by counting every string of the length."""
    raw = {i: (text or "").encode() for i, text in texts.items()}
    counts = Counter(hash(data[at : at + length]) for data in raw.values() for at in range(len(data) - length + 1))
    out = {}
    for i, data in raw.items():
        spans = []
        for at in range(len(data) - length + 1):
            if counts[hash(data[at : at + length])] > 1:
                if spans and at <= spans[-1][1]:
                    spans[-1][1] = at + length
                else:
                    spans.append([at, at + length])
        kept, last = b"", 0
        for a, b in spans:
            kept, last = kept + data[last:a], b
        out[i] = (len(data), [(a, b - a) for a, b in spans], kept + data[last:])
    return out


def result(frame):
    rows = frame.collect()
    assert all(r.n_removed == sum(s.length for s in r.spans) for r in rows)
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows}


@pytest.mark.parametrize("most", [1000, 2])
def test_equals_counting_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(bytededup, "MOST_STRETCHES", most)
    monkeypatch.setattr(bytededup, "SHARD_BYTES", 20_000)
    shared = words(1, 60)
    texts = [words(i, 40) + shared[i * 9 : 200 + i * 13] + words(90 + i, 30) for i in range(12)]
    texts += [shared, "é" + shared + "ü" + shared, "ab" * 700, "x" * 200, "x" * 199, words(5, 80) * 2, *ODD_TEXTS]
    assert result(remove_repeated_bytes(frame(spark, texts), 200)) == expected(dict(enumerate(texts)), 200)


def test_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert result(remove_repeated_bytes(docs)) == expected({r.doc_id: r.text for r in docs.collect()}, 400)


def test_missing_and_repeated_ids(spark):
    text = words(1, 100)
    docs = frame(spark, [text, text, text], ids=[None, 3, 3])
    assert sorted(r.n_removed for r in remove_repeated_bytes(docs).collect()) == [0, 0, 0]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0

import numpy as np

from reelstats.llm import wordarrays
from reelstats.llm.wordarrays import span_hashes

# The Thue-Morse sequence and its complement: any polynomial modulo 2**64 gives both the same hash.
TWINS = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(1024)) for flip in (0, 1)]


def test_equal_spans_and_only_they_have_equal_hashes(monkeypatch):
    pick = np.random.default_rng(3)
    data = pick.integers(97, 99, 3000).astype(np.uint8)
    starts = pick.integers(0, 2900, 4000)
    ends = starts + pick.integers(0, 12, 4000)
    texts = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    hashes = span_hashes(data, starts, ends)
    assert len(set(hashes.tolist())) == len(set(texts)) == len(set(zip(hashes.tolist(), texts)))
    monkeypatch.setattr(wordarrays, "SLICE_BYTES", 1000)  # longer than the prepared powers
    assert (span_hashes(data, starts, ends) == hashes).all()

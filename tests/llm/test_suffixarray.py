import random
from collections import defaultdict

import numpy as np

from reelstats.llm.suffixarray import maximal_repeats


def expected(segments, least):
    """All maximal groups by comparing every substring, as {string: places}."""
    places = defaultdict(set)
    for number, text in enumerate(segments):
        for start in range(len(text)):
            for end in range(start + least, len(text) + 1):
                places[text[start:end]].add((number, start))
    out = {}
    for string, where in places.items():
        left = {segments[n][s - 1] if s else (n, s) for n, s in where}
        right = {segments[n][s + len(string)] if s + len(string) < len(segments[n]) else (n, s) for n, s in where}
        if len(where) > 1 and (len(left) > 1 or 0 in {s for _, s in where}) and len(right) > 1:
            out[string] = where
    return out


def test_groups_equal_brute_force():
    pick = random.Random(2)
    for least in (9, 12, 16, 20):
        blocks = [bytes(pick.choices(b"ab", k=pick.randrange(8, 30))) for _ in range(5)]
        segments = [b"".join(pick.choices(blocks, k=3)) for _ in range(5)] + [b"x" * 40]
        data = np.frombuffer(b"\xff".join(segments), np.uint8)
        offsets = np.cumsum([0, *(len(s) + 1 for s in segments[:-1])])
        starts = np.concatenate([np.arange(o, o + len(s) - least + 1) for o, s in zip(offsets, segments)])
        ends = np.concatenate([np.full(max(0, len(s) - least + 1), o + len(s)) for o, s in zip(offsets, segments)])
        order, groups = maximal_repeats(data, starts, ends, np.isin(starts, offsets), least)
        got = {}
        for length, first, last in groups:
            where = order[first : last + 1]
            owner = np.searchsorted(offsets, where, side="right") - 1
            got[data[where[0] : where[0] + length].tobytes()] = set(zip(owner.tolist(), (where - offsets[owner]).tolist()))
        assert got == expected(segments, least)


def test_nothing_to_find():
    none = np.zeros(0, np.int64)
    assert maximal_repeats(np.zeros(0, np.uint8), none, none, none.astype(bool), 10)[1] == []
    data = np.arange(60, dtype=np.uint8)
    starts = np.arange(50)
    assert maximal_repeats(data, starts, np.full(50, 60), starts == 0, 10)[1] == []

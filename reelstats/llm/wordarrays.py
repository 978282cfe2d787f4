"""Words of whole Arrow text columns as numpy arrays: positions, owners and 64-bit hashes.

A word is a longest run of bytes other than space and U+0009 to U+000D.  All
functions work on a column at once, so the cost per word is a few array
operations.  Null texts hold no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
#: Prime, base and byte values of the two polynomials that hash a span.
_FIELDS = [
    (prime, base, np.random.default_rng(base).integers(1, prime, 256, dtype=np.uint64))
    for prime, base in ((2**31 - 1, 1_283_906_671), (2**31 - 19, 745_104_823))
]
#: Bytes that separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    data: np.ndarray  # the UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end of the last
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    rows: np.ndarray  # the text of each word
    hashes: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """The number of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text and of the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo ``prime``."""
    table = np.ones(1, np.uint64)
    while len(table) < count:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
    return table[:count]


@lru_cache(maxsize=2 * len(_FIELDS))
def _usual_powers(base: int, prime: int) -> np.ndarray:
    return _powers(base, prime, 2 * SLICE_BYTES)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes anywhere.

    Each half is a polynomial over a prime field: modulo a power of two, some
    long texts that differ in every letter would get the same value.
    """
    powers = _usual_powers if len(data) < 2 * SLICE_BYTES else partial(_powers, count=len(data) + 1)
    hashes = (ends - starts).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    for prime, base, values in _FIELDS:
        field = np.uint64(prime)
        np.cumsum(values[data] * powers(base, prime)[: len(data)] % field, out=sums[1:])
        back = powers(pow(base, -1, prime), prime)[starts]
        hashes = mix(hashes) ^ ((sums[ends] - sums[starts]) % field * back % field)
    return mix(hashes)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of all texts; with ``lower``, A to Z count as a to z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~SPACE[data]
    edge = np.ones(len(data) + 1, bool)  # a word can start or end here
    edge[1:-1] = ~(inside[1:] & inside[:-1])
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(data, offsets, starts, ends, rows, span_hashes(data, starts, ends))


def rolled_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` values in a row."""
    count = max(0, len(hashes) - n + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(n):
        rolled = rolled * np.uint64(_BASE) + hashes[k : k + count]
    return mix(rolled)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``n`` consecutive words of one text, and the number of its first word."""
    rolled = rolled_hashes(words.hashes, n)
    at = np.flatnonzero(words.rows[: len(rolled)] == words.rows[n - 1 : n - 1 + len(rolled)])
    return rolled[at], at


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[: len(values) - step], values[step:])
        reach += step
    return values


def covered(starts: np.ndarray, length: np.ndarray | int, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in a span that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=count + 1) - np.bincount(starts + length, minlength=count + 1)
    return np.cumsum(steps[:count]) > 0

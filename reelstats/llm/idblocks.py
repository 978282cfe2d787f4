"""Whole numbers in blocks packed at few bits each, with exceptions for the large ones.

A block holds 1,024 numbers less their minimum.  They are packed at the width
that fits nine in ten of them; the others keep their low bits in place and
are listed behind with their positions.  All numbers are little-endian:
minimum (4 bytes), width (2), exceptions (2), packed numbers (128 bytes for
each bit of width), exceptions' positions (2 each) and values (4 each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Share of a block's numbers, in percent, that its width must fit.
FITTING = 90
_HEAD = np.dtype([("minimum", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
_WORD = 64


def pack(values: np.ndarray) -> list[bytes]:
    """The blocks of numbers below 2**32; a last block that is not full repeats its last number."""
    if not len(values):
        return []
    blocks = np.pad(values.astype(np.uint64), (0, -len(values) % BLOCK), mode="edge").reshape(-1, BLOCK)
    heads = np.zeros(len(blocks), _HEAD)
    heads["minimum"] = blocks.min(axis=1)
    rest = blocks - heads["minimum"][:, None].astype(np.uint64)
    fitted = np.partition(rest, BLOCK * FITTING // 100, axis=1)[:, BLOCK * FITTING // 100]
    heads["width"] = np.frexp(fitted.astype(np.float64))[1]  # the bits of the greatest number that must fit
    outside = rest >> heads["width"][:, None].astype(np.uint64) > 0
    heads["exceptions"] = outside.sum(axis=1)
    packed: list = [b""] * len(blocks)
    for width in np.unique(heads["width"]).tolist():
        chosen = np.flatnonzero(heads["width"] == width)
        for number, words in zip(chosen.tolist(), _pack_words(rest[chosen] & np.uint64((1 << width) - 1), width)):
            packed[number] = words.tobytes()
    return [
        b"".join((heads[n].tobytes(), packed[n], np.flatnonzero(out).astype("<u2").tobytes(), rest[n][out].astype("<u4").tobytes()))
        for n, out in enumerate(outside)
    ]


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The numbers of the blocks that begin at ``starts`` in ``data``."""
    heads = [np.frombuffer(data, _HEAD, 1, start)[0] for start in starts.tolist()]
    widths = np.array([head["width"] for head in heads], np.int64)
    values = np.zeros((len(heads), BLOCK), np.uint64)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        count = BLOCK // _WORD * width
        words = [np.frombuffer(data, "<u8", count, start + _HEAD.itemsize) for start in starts[chosen].tolist()]
        values[chosen] = _unpack_words(np.stack(words), width)
    for number, (head, start) in enumerate(zip(heads, starts.tolist())):
        if count := int(head["exceptions"]):
            places = start + _HEAD.itemsize + BLOCK // 8 * int(head["width"])
            values[number, np.frombuffer(data, "<u2", count, places)] = np.frombuffer(data, "<u4", count, places + 2 * count)
        values[number] += np.uint64(head["minimum"])
    return values.ravel().astype("<u4")


def _pack_words(values: np.ndarray, width: int) -> np.ndarray:
    """Every 64 numbers of ``width`` bits as ``width`` words, for all blocks at once."""
    lanes = values.reshape(len(values), -1, _WORD)
    words = np.zeros((*lanes.shape[:2], width), "<u8")
    for lane in range(_WORD if width else 0):
        word, shift = divmod(lane * width, _WORD)
        words[..., word] |= lanes[..., lane] << np.uint64(shift)
        if shift + width > _WORD:
            words[..., word + 1] |= lanes[..., lane] >> np.uint64(_WORD - shift)
    return words.reshape(len(values), -1)


def _unpack_words(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(len(words), -1, width) if width else words
    lanes = np.zeros((len(words), BLOCK // _WORD, _WORD), np.uint64)
    for lane in range(_WORD if width else 0):
        word, shift = divmod(lane * width, _WORD)
        lanes[..., lane] = words[..., word] >> np.uint64(shift)
        if shift + width > _WORD:
            lanes[..., lane] |= words[..., word + 1] << np.uint64(_WORD - shift)
    return (lanes & np.uint64((1 << width) - 1)).reshape(len(words), -1)

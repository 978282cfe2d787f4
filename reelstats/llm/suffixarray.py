"""Maximal repeats of byte segments from an enhanced suffix array."""

from __future__ import annotations

import numpy as np

_LEVELS = (8, 16, 32, 64, 128, 256)
#: Repeats are told apart up to this many bytes beyond the least length.
MOST_BEYOND = 500
_PADDING = 1024


def maximal_repeats(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, openings: np.ndarray, least: int
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Groups of equal strings of at least ``least`` bytes that begin at the given ``starts``.

    ``ends`` says where the segment of each start ends, and ``openings`` marks
    starts with nothing before them.  Returns the starts in suffix order and
    groups (length, first, last): the starts from number first to last of that order share exactly
    that many bytes, and they do not all follow the same byte, so the group
    cannot be made longer on either side.
    """
    data = np.concatenate([data, np.full(_PADDING, 255, np.uint8)])  # no UTF-8 text holds byte 255
    ranks = _prefix_ranks(data)
    order, classes = _equal_prefixes(ranks, starts, least)
    starts, ends, openings = starts[order], ends[order], openings[order]
    before = np.where(openings, 256, data[np.maximum(starts - 1, 0)].astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]])) if len(classes) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(classes)))
    if not len(first):
        return starts, []
    varied = np.logical_or.reduceat(openings, first) | (np.minimum.reduceat(before, first) != np.maximum.reduceat(before, first))
    wanted = np.repeat((sizes > 1) & varied, sizes)
    starts, ends, before, classes = starts[wanted], ends[wanted], before[wanted], classes[wanted]
    order = np.lexsort((ranks[256][starts + least + 256], ranks[256][starts + least], classes))
    starts, ends, before, classes = starts[order], ends[order], before[order], classes[order]
    common = least + _common_prefix(data, ranks, starts[:-1] + least, starts[1:] + least)
    common = np.minimum(common, np.minimum((ends - starts)[:-1], (ends - starts)[1:]))
    common[classes[1:] != classes[:-1]] = 0
    return starts, _varied_intervals(common.tolist(), before.tolist())


def _prefix_ranks(data: np.ndarray) -> dict[int, np.ndarray]:
    """For 8, 16, ... 256 bytes: the rank of the bytes at each position among all; equal bytes, equal rank."""
    keys = np.zeros(len(data), np.int64)
    for k in range(4):
        keys = (keys << 8) | np.roll(data, -k)
    half, ranks = _dense_ranks(keys, 32), {}
    for level in _LEVELS:
        bits = len(data).bit_length()
        half = ranks[level] = _dense_ranks((half.astype(np.int64) << bits) | np.roll(half, -(level // 2)), 2 * bits)
    return ranks


def _dense_ranks(keys: np.ndarray, bits: int) -> np.ndarray:
    """The rank of each key of at most so many bits among the distinct keys."""
    index_bits = len(keys).bit_length()
    if bits + index_bits < 64:  # sorting plain numbers is several times faster than sorting places
        packed = np.sort((keys << index_bits) | np.arange(len(keys)))
        order, ordered = packed & ((1 << index_bits) - 1), packed >> index_bits
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


def _equal_prefixes(ranks: dict[int, np.ndarray], starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the starts by their first ``least`` bytes, and which of them are equal there."""
    classes, done, bits = np.zeros(len(starts), np.int64), 0, len(ranks[8]).bit_length()
    while done < least:
        level = max((level for level in _LEVELS if done + level <= least), default=8)
        done = min(done, least - level)  # the last piece may overlap the one before
        classes = _dense_ranks((classes << bits) | ranks[level][starts + done], 2 * bits).astype(np.int64)
        done += level
    order = np.argsort(classes, kind="stable")
    return order, classes[order]


def _common_prefix(data: np.ndarray, ranks: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many bytes are equal from each pair of places on, up to ``MOST_BEYOND``."""
    shared = np.zeros(len(left), np.int64)
    for level in reversed(_LEVELS):
        shared += level * (ranks[level][left + shared] == ranks[level][right + shared])
    going = np.ones(len(left), bool)
    for _ in range(7):
        going &= data[left + shared] == data[right + shared]
        shared += going
    return shared


def _varied_intervals(common: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """Intervals of the common-prefix tree whose members follow different bytes.

    ``common`` holds the common prefix of each member and the next, 0 where a
    group of equal prefixes ends.  The stack holds the open intervals, each with its
    length, first member and the byte before all its members (-1: different bytes).
    """
    groups, stack = [], []
    for place, shared in enumerate([*common, 0] if before else []):
        first, byte = place, before[place] if before[place] < 256 else -1
        while stack and stack[-1][0] > shared:
            length, first, own = stack.pop()
            byte = own if own == byte else -1
            if byte < 0:
                groups.append((length, first, place))
        if shared and (not stack or stack[-1][0] < shared):
            stack.append([shared, first, byte])
        elif stack:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else -1
    return groups

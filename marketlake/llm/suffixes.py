"""Suffix order, Burrows-Wheeler transform and threshold-bounded common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of the bytes, in sorted order (prefix doubling on tied suffixes)."""
    size = len(text)
    key = text.astype(np.uint64)
    for width in (1, 2, 4):   # eight bytes at each place as one number
        key = (key << np.uint64(8 * width)) | np.r_[key[width:], np.zeros(min(width, size), np.uint64)][:size]
    order = np.argsort(key)
    sorted_key = key[order]
    first = np.r_[True, sorted_key[1:] != sorted_key[:-1]]
    group = np.maximum.accumulate(np.where(first, np.arange(size), 0))
    rank = np.zeros(size + 1, np.int64)    # 0 stands for the end of the text
    rank[order] = group + 1
    width = 8
    while len(tied := np.flatnonzero(~(first & np.r_[first[1:], True]))):
        place = order[tied]
        key = (group[tied] << 32) | rank[np.minimum(place + width, size)]
        again = np.argsort(key)
        order[tied], key = place[again], key[again]
        first[tied] = differs = np.r_[True, key[1:] != key[:-1]]
        group[tied] = np.maximum.accumulate(np.where(differs, tied, 0))
        rank[order[tied]] = group[tied] + 1
        width *= 2
    return order


def prefix_intervals(bwt: np.ndarray, depth: int) -> np.ndarray:
    """First rows of the intervals of suffixes that share their first ``depth`` symbols.

    All intervals grow together, breadth first: putting a symbol in front of the
    strings of one length maps their intervals, through the transform, to those
    of the next.  Neighbouring rows whose continuations part at this step have
    the step's number as their longest common prefix, so these values appear in
    increasing order and the search ends at ``depth``, never looking further.
    """
    follow = np.argsort(bwt, kind="stable")   # row of the suffix one symbol further on
    symbol = bwt[follow]
    starts = np.r_[True, symbol[1:] != symbol[:-1]]
    rows = np.flatnonzero(~starts)
    above, here = follow[rows - 1], follow[rows]
    for _ in range(1, depth):
        interval = np.cumsum(starts, dtype=np.int32)
        parts = interval[above] != interval[here]
        if not parts.any():
            break
        starts[rows[parts]] = True
        rows, above, here = rows[~parts], above[~parts], here[~parts]
    return np.flatnonzero(starts)


def smallest_owner(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the strings, the smallest owner of a string holding the
    ``length`` bytes that start there; and each string's first place.

    Places in the last length - 1 bytes of a string have no meaning.  Bytes of
    UTF-8 stay below 0xF8, which leaves room for two end marks.
    """
    sizes = np.array([len(s) + 1 for s in strings], np.int64)
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\xff".join(strings) + b"\xff\xfe", np.uint8) + np.uint8(2)  # ends: 1, then 0
    order = suffix_array(text)
    first = prefix_intervals(text[order - 1], length)
    owner = np.r_[np.repeat(owners, sizes), np.iinfo(np.int64).max][order]
    smallest = np.empty(len(text), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.r_[first, len(text)]))
    return smallest, starts

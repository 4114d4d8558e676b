"""Small numpy helpers shared by operators that work on flattened batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after another: start, start+1, ... per range."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut consecutive items into slices of about ``limit`` summed size, one item at least."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(first, i)
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield slice(first, len(sizes))

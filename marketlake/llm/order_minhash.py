"""Order MinHash fingerprints, whose likeness follows the edit distance of texts.

The k-mers of a text are numbered by occurrence, so that repeats count.  Each
component of a fingerprint orders them by a hash of its own, selects the two
smallest, and hashes them in the order in which the text holds them.  Texts agree
in a component only if they share both k-mers in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType

KMER = 12
COMPONENTS = 64
CELLS_AT_ONCE = 1 << 16
_RANDOM = np.random.default_rng(2019)
FACTORS = _RANDOM.integers(0, 2**31, COMPONENTS, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def numbered_kmers(text: str, size: int = KMER) -> np.ndarray:
    """Hashes of the text's k-mers with their occurrence numbers, in text order.

    A text shorter than a k-mer is one k-mer; an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(points):
        return points
    size = min(size, len(points))
    power, width, done = np.full(1, MIX), 1, 0
    kmers = np.zeros(len(points) - size + 1, np.uint64)
    while width <= size:
        if size & width:
            kmers = kmers * power + points[done:done + len(kmers)]
            done += width
        if 2 * width <= size:
            points = points[:-width] * power + points[width:]
        power, width = power * power, 2 * width
    kmers = _mixed(kmers)
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    at = np.arange(len(kmers))
    first = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], at, 0))
    kmers[order] = _mixed(ordered + (at - first).astype(np.uint64) * MIX)
    return kmers


def sketch(text: str | None) -> np.ndarray:
    """The fingerprint's components, numbers from 1 to 65536; zeros for an empty text."""
    kmers = numbered_kmers(text or "")
    if not len(kmers):
        return np.zeros(COMPONENTS, np.int32)
    keys, chosen = (kmers >> np.uint64(32)).astype(np.uint32), []
    for at in range(0, COMPONENTS, step := max(1, CELLS_AT_ONCE // len(keys))):
        ranks = keys[None, :] * FACTORS[at:at + step, None]
        rows, first = np.arange(len(ranks)), ranks.argmin(axis=1)
        ranks[rows, first] = np.uint32(0xFFFFFFFF)
        chosen.append(np.sort(np.stack([first, ranks.argmin(axis=1)]), axis=0))
    first, second = kmers[np.concatenate(chosen, axis=1)]
    return (_mixed(_mixed(first) + second) >> np.uint64(48)).astype(np.int32) + 1


def fingerprint(text: Column) -> Column:
    """Order MinHash (array<int>) of each whole text; null counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [sketch(t.as_py()) for t in texts]
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, COMPONENTS, dtype=np.int32)), pa.array(flat))

    return F.arrow_udf(run, ArrayType(IntegerType()))(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two fingerprints, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(COMPONENTS))

"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are rounded to integers and packed into blocks with a one-bit code each:
the signs of the vector after a random rotation.  Beside a code lies its
alignment, the vector's component along the code, and the length of the
residual.  For an anchor, popcounts of the codes with the bits of its rotated
vector give the inner product with the aligned part, and by Cauchy-Schwarz the
residual changes it by a known amount at most.  Only rows whose interval reaches
into the wanted range are scored in integers, so results are exact.

Every block of anchors meets every block of rows, and each task keeps only the best
rows of the anchors it saw.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.arrays import slices
from marketlake.operators.aggregate import rank_within
from marketlake.session import materialize

BLOCK_BYTES = 2 << 20     # components of one block of rows, at eight bytes each
ANCHORS_AT_ONCE = 256
PLANES = 8                # bits that an anchor's rotated components are rounded to


@cache
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _codes(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., :packed.shape[-1]] = packed
    return words.view(np.uint64)


def _packed(values: np.ndarray) -> dict:
    """Integer vectors with their codes, alignments and residual lengths."""
    rotated = values @ _rotation(values.shape[1])
    alignment = np.abs(rotated).sum(1) / np.sqrt(values.shape[1])
    residual = np.sqrt(np.maximum((rotated ** 2).sum(1) - alignment ** 2, 0))
    small = np.result_type(np.min_scalar_type(int(values.min())), np.min_scalar_type(int(values.max())), np.int8)
    return {"size": values.shape[1], "kind": small.str, "vectors": values.astype(small).tobytes(),
            "codes": _codes(rotated > 0).tobytes(), "alignment": alignment.tobytes(), "residual": residual.tobytes()}


BLOCK = ("block string, ids binary, labels binary, size int, kind string, vectors binary, codes binary, "
         "alignment binary, residual binary, positives binary, scores binary, counts binary")
BLOCK_SCHEMA = pa.schema([(name, {"string": pa.string(), "int": pa.int32(), "binary": pa.binary()}[kind])
                          for name, kind in (column.split() for column in BLOCK.split(", "))])


def _pack(rows: DataFrame, scale: int, at_once: int | None) -> DataFrame:
    """Blocks of rows (id, label, vector, positives), stored."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_pylist()
            limit = at_once * sizes[0] * 8 if at_once and sizes else BLOCK_BYTES
            for part in slices([8 * s for s in sizes], limit):
                some = batch.slice(part.start, part.stop - part.start)
                if len(set(sizes[part])) > 1:
                    raise ValueError("vectors differ in length")
                flat = some.column("vector").flatten().to_numpy(zero_copy_only=False)
                values = np.floor(scale * flat.reshape(len(some), -1)).astype(np.int64)
                found = some.column("positives").to_pylist()
                numbers = lambda kept: np.array(kept, np.int64).tobytes()
                yield pa.RecordBatch.from_pylist([{
                    "block": uuid.uuid4().hex, "ids": numbers(some.column("id")), "labels": numbers(some.column("label")),
                    **_packed(values), "positives": numbers([p["id"] for f in found for p in f]),
                    "scores": numbers([p["score"] for f in found for p in f]), "counts": numbers(list(map(len, found)))}],
                    schema=BLOCK_SCHEMA)

    return materialize(rows.mapInArrow(pack, BLOCK), "vector-blocks")


class _Vectors:
    """An opened block."""

    def __init__(self, row: dict):
        number = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
        self.ids, self.labels = number("ids"), number("labels")
        self.values = number("vectors", row["kind"]).reshape(len(self.ids), row["size"])
        self.codes = number("codes", np.uint64).reshape(len(self.ids), -1)
        self.alignment, self.residual = number("alignment", float), number("residual", float)
        self.length = np.hypot(self.alignment, self.residual)
        self.positives, self.scores, self.counts = number("positives"), number("scores"), number("counts")


def _intervals(anchors: _Vectors, rows: _Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner product of every anchor with every row."""
    size = anchors.values.shape[1]
    rotated = anchors.values @ _rotation(size)
    low = rotated.min(1, keepdims=True)
    step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), 1e-9) / (2 ** PLANES - 1)
    steps = np.rint((rotated - low) / step).astype(np.int64)
    rounded = low + step * steps
    lost = np.linalg.norm(rotated - rounded, axis=1, keepdims=True)
    weighted = np.zeros((len(anchors.ids), len(rows.ids)), np.int64)
    for plane in range(PLANES):
        bits = _codes(steps >> plane & 1)
        for word in range(bits.shape[1]):
            weighted += np.bitwise_count(bits[:, word, None] & rows.codes[None, :, word]).astype(np.int64) << plane
    ones = np.bitwise_count(rows.codes).sum(1, dtype=np.int64)
    along = (2 * (low * ones + step * weighted) - rounded.sum(1, keepdims=True)) / np.sqrt(size)
    across = np.sqrt(np.maximum((rounded ** 2).sum(1, keepdims=True) - along ** 2, 0))
    middle = rows.alignment * along
    reach = rows.residual * across + rows.length * (lost + 1e-9 * anchors.length[:, None]) + 1e-6
    return middle - reach, middle + reach


class _Best:
    """The best rows so far of one block of anchors: ``keep`` for each of its searches."""

    def __init__(self, anchors: _Vectors, keep: int, band: tuple[int, int] | None):
        self.anchors, self.keep, self.same = anchors, keep, band is None
        if band is None:      # the nearest rows of the same label, one search for each anchor
            self.of, self.low, self.high = np.arange(len(anchors.ids)), None, None
        else:                 # one search for each positive, between two shares of its score
            self.of = np.repeat(np.arange(len(anchors.ids)), anchors.counts)
            self.low, self.high = -(-band[0] * anchors.scores // 100), band[1] * anchors.scores // 100
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.of)

    def add(self, rows: _Vectors) -> None:
        if rows.values.shape[1] != self.anchors.values.shape[1]:
            raise ValueError("vectors differ in length")
        least, most = _intervals(self.anchors, rows)
        for search, anchor in enumerate(self.of.tolist()):
            fits = (rows.labels == self.anchors.labels[anchor]) == self.same
            fits &= rows.ids != self.anchors.ids[anchor]
            below, above = least[anchor], most[anchor]
            scores, ids = self.found[search]
            surely = fits
            if self.low is not None:
                fits &= (above >= self.low[search]) & (below <= self.high[search])
                surely = fits & (below >= self.low[search]) & (above <= self.high[search])
            # rows that can't reach the last place among those sure to be in range drop out
            sure = below[surely]
            if len(sure) >= self.keep:
                fits &= above >= np.partition(sure, -self.keep)[-self.keep]
            if len(scores) == self.keep:
                fits &= above >= scores[-1]
            chosen = np.flatnonzero(fits)
            if not len(chosen):
                continue
            exact = rows.values[chosen].astype(np.int64) @ self.anchors.values[anchor].astype(np.int64)
            if self.low is not None:
                within = (exact >= self.low[search]) & (exact <= self.high[search])
                chosen, exact = chosen[within], exact[within]
            scores, ids = np.r_[scores, exact], np.r_[ids, rows.ids[chosen]]
            first = np.lexsort((ids, -scores))[:self.keep]
            self.found[search] = scores[first], ids[first]

    def table(self) -> pa.RecordBatch:
        counts = [len(ids) for _, ids in self.found]
        every = lambda values: np.repeat(values, counts)
        scores, ids = (np.concatenate([f[i] for f in self.found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        none = np.zeros(len(self.of), np.int64)
        return pa.RecordBatch.from_pydict({
            "anchor_id": every(self.anchors.ids[self.of]), "label": every(self.anchors.labels[self.of]),
            "positive_id": every(none if self.same else self.anchors.positives),
            "positive_score": every(none if self.same else self.anchors.scores), "id": ids, "score": scores})


def _search(anchors: DataFrame, rows: DataFrame, keep: int, band: tuple[int, int] | None) -> DataFrame:
    """The best rows that each task found for each search."""
    spark = rows.sparkSession
    spread = rows.select(F.struct("*").alias("rows")).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "rows.block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, _Best] = {}
        for batch in batches:
            for i in range(len(batch)):
                pair = batch.slice(i, 1).to_pylist()[0]
                block = pair["anchors"]["block"]
                if block not in best:
                    best[block] = _Best(_Vectors(pair["anchors"]), keep, band)
                best[block].add(_Vectors(pair["rows"]))
        yield from (found.table() for found in best.values())

    return spread.crossJoin(anchors.select(F.struct("*").alias("anchors"))).mapInArrow(
        search, "anchor_id long, label long, positive_id long, positive_score long, id long, score long")


def hard_negatives(rows: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels.

    Components become floor(scale * x), and a row's score is its integer inner
    product with the anchor.  Positives are the highest-scoring other rows of the
    anchor's label; negatives score between ``band`` percent of the positive's
    score, both ends included.  Equal scores go by smaller id.  ``rank`` counts
    from 1 for each positive; a positive without negatives gives no row.

    Ids must be unique whole numbers and labels whole numbers.  Rows with a null
    id or label, or with a null, empty or non-finite vector take no part; vectors
    of different lengths are an error.  Other columns are ignored.
    """
    usable = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), anchors.alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    none_yet = usable.withColumn("positives", F.expr("slice(array(struct(0L AS id, 0L AS score)), 1, 0)"))
    blocks = _pack(none_yet.drop("anchor"), scale, None)
    chosen = none_yet.where("anchor").drop("anchor")
    nearest = rank_within(_search(_pack(chosen, scale, ANCHORS_AT_ONCE), blocks, positives, None),
                          ["anchor_id"], [F.desc("score"), F.asc("id")], positives)
    with_positives = chosen.drop("positives").join(
        nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")), "id")
    found = _search(_pack(with_positives.select("id", "label", "vector", "positives"), scale, ANCHORS_AT_ONCE),
                    blocks, negatives, band)
    ranked = rank_within(found, ["anchor_id", "positive_id"], [F.desc("score"), F.asc("id")], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))

"""Hard negatives against a direct search over all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def direct(rows, step):
    usable = []
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int), label))
    out = []
    for a, anchor, label in usable:
        if a % step:
            continue
        scored = sorted((-int(v @ anchor), i, other) for i, v, other in usable if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, -s) for s, n, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(a, p, rank, n, -score, s) for rank, (n, s) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,block", [(64, negatives.BLOCK_BYTES), (10, 8 * 10 * 40), (70, 8 * 70 * 30)])
def test_against_direct_search(spark, monkeypatch, size, block):
    monkeypatch.setattr(negatives, "BLOCK_BYTES", block)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(size)
    rows = []
    for i in range(400):
        vector = rng.normal(size=size) / math.sqrt(size) if i % 3 or not rows else \
            np.array(rows[0][1]) + rng.normal(size=size) * rng.choice([0, 0.01, 0.1])   # copies and near copies
        rows.append((i, [float(np.float32(x)) for x in vector], int(rng.integers(3)), "clash"))
    spoil = lambda value: [value, *rows[5][1][1:]]
    rows += [(500, None, 1, None), (510, rows[0][1], None, None), (520, [], 1, None), (530, spoil(None), 1, None),
             (540, spoil(math.nan), 1, None), (550, spoil(math.inf), 1, None), (560, [0.0] * size, 1, None),
             (570, rows[0][1], 9, None), (None, rows[0][1], 1, None)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == direct(rows, 10)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(4)
    values = rng.integers(-300, 300, (300, 33))
    values[::7] = values[0] + rng.integers(-2, 3, (43, 33))

    def opened(some):
        numbers = np.arange(len(some), dtype=np.int64).tobytes()
        return negatives._Vectors({"ids": numbers, "labels": numbers, "positives": b"", "scores": b"", "counts": b"",
                                   **negatives._packed(some)})

    least, most = negatives._intervals(opened(values[:50]), opened(values))
    exact = values[:50] @ values.T
    assert (least <= exact).all() and (exact <= most).all()
    assert (most - least).mean() < 2 * np.linalg.norm(values, axis=1).max() ** 2


def test_odd_tables(spark):
    mine = lambda rows: negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert mine([]) == []
    assert mine([(1, [1.0], 1, None), (2, [1.0], 1, None)]) == []
    with pytest.raises(Exception, match="differ in length"):
        mine([(1, [1.0], 1, None), (2, [1.0, 2.0], 1, None)])

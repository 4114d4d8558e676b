"""Order MinHash likeness: order and repeats matter, equal texts agree."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import order_minhash as omh

RNG = random.Random(9)
TEXT = "".join(RNG.choice("abcdefgh é") for _ in range(3000))


def near(a, b):
    return float(np.mean(omh.sketch(a) == omh.sketch(b)))


def test_likeness_falls_with_edits():
    one = TEXT[:1500] + "X" + TEXT[1501:]
    half = TEXT[:1500] + "".join(RNG.choice("ijklmnop") for _ in range(1500))
    swapped = TEXT[1500:] + TEXT[:1500]
    other = "".join(RNG.choice("abcdefgh é") for _ in range(3000))
    assert near(TEXT, TEXT) == 1
    assert near(TEXT, one) > .9 > .4 > near(TEXT, half) > .02
    assert .25 < near(TEXT, swapped) < .75      # the same k-mers, half of the pairs in another order
    assert near(TEXT, other) < .05


def test_repeats_and_short_texts():
    assert near("abcdefghijklmnop" * 3, "abcdefghijklmnop" * 30) < .5
    assert near("short", "short") == 1 and near("short", "shorT") == 0
    assert not omh.sketch(None).any() and not omh.sketch("").any()


def test_occurrence_numbers():
    """Against counting each k-mer directly."""
    text = "abababababab" + "zz" * 9 + "abababab"
    got = omh.numbered_kmers(text, 3)
    seen, want = {}, {}
    for i in range(len(text) - 2):
        k = text[i:i + 3]
        seen[k] = seen.get(k, -1) + 1
        want.setdefault((k, seen[k]), got[i])
        assert want[k, seen[k]] == got[i]
    assert len(set(got.tolist())) == len(got)


def test_columns(spark):
    rows = spark.createDataFrame([("a" * 50, "a" * 50), (None, ""), ("", "x"), (TEXT, TEXT[:2900])], "a string, b string")
    got = [r.n for r in rows.select(omh.likeness(omh.fingerprint(F.col("a")), omh.fingerprint(F.col("b"))).alias("n")).collect()]
    assert got[:3] == [1, 1, 0] and got[3] > .8
    assert rows.limit(0).select(omh.fingerprint(F.col("a"))).count() == 0

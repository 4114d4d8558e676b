"""Every source stays less than one block off its target, and no row is lost."""

import numpy as np
import pytest

from marketlake.llm import mixing


@pytest.mark.parametrize("weights", [
    {"a": 1, "b": 1, "c": 1}, {"a": 70, "b": 20, "c": 9, None: 1}, {"a": 1}, {"a": 0.3, "b": 2 ** 0.5},
    {"large": 10 ** 0.5} | {i: 1 for i in range(20)}, {"large": 20} | {i: 1 for i in range(20)}])
def test_deviation_from_exact_weights(weights):
    total = sum(weights.values())
    slots = mixing.schedule({s: 1 + int(50_000 * w / total) for s, w in weights.items()}, weights)
    placed = np.sort(np.concatenate(list(slots.values())))
    assert (placed == np.arange(len(placed))).all()
    end = min(own[-1] for own in slots.values()) + 1      # until the first source runs out
    assert end > 45_000
    for source, own in slots.items():
        given = np.searchsorted(own, np.arange(end + 1))
        assert np.abs(given - np.arange(end + 1) * weights[source] / total).max() < 1


def test_sources_run_out_one_after_another():
    blocks, weights = {"a": 700, "b": 40, "c": 5}, {"a": 1, "b": 2, "c": 3}
    slots = {int(slot): source for source, own in mixing.schedule(blocks, weights).items() for slot in own}
    assert sorted(slots) == list(range(745))
    order = [slots[i] for i in range(745)]
    assert order[:10].count("c") in (4, 5) and order[-600:] == ["a"] * 600


def test_thousands_of_sources():
    slots = mixing.schedule({i: 1 for i in range(5000)}, {i: 1 + i % 3 for i in range(5000)})
    assert sorted(int(own[0]) for own in slots.values()) == list(range(5000))


def test_no_weight_comes_last():
    slots = mixing.schedule({"a": 3, "b": 2, None: 2, "None": 2}, {"a": 0, "b": 1, None: 1, "None": 1})
    assert slots["a"].tolist() == [6, 7, 8]


def test_mix_keeps_all_rows_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_SIZE", 4000)
    rows = [(i, "x" * 100, "big" if i % 3 else "small") for i in range(3000)] + [
        (None, None, None), (7, "", None), (7, "", None), (8, "y" * 5000, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table, {"big": 1, "small": 1, None: 1, "": 1}, block_size=1000).collect()
    assert sorted(map(str, (r[:3] for r in got))) == sorted(map(str, rows))
    early = [r.source for r in got if r.mix_slot < 150]
    assert abs(early.count("big") - early.count("small")) <= 30    # within a block and a document
    again = mixing.mix(table.repartition(5), {"big": 1, "small": 1, None: 1, "": 1}, block_size=1000).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mix(table.limit(0)).count() == 0


def test_columns_of_any_name_and_many_sources(spark):
    """Columns named like helpers come back unchanged, and thousands of sources are mixed."""
    names = ["row", "size", "order", "none", "part", "sum", "start", "last", "at", "block", "slot", "_size", "_source"]
    table = spark.range(12_000).selectExpr(
        "id AS doc_id", "'some words' AS text", "concat('host ', id % 10000) AS source", *(f"id + {i} AS {n}" for i, n in enumerate(names)))
    got = mixing.mix(table).collect()
    assert len(got) == 12_000 and sorted({r.mix_slot for r in got}) == list(range(10_000))
    assert all(r[n] == r.doc_id + i for r in got for i, n in enumerate(names))

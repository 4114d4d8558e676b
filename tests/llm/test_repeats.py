"""Removed passages against a direct search over all strings."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from marketlake.llm import repeats, suffixes


def direct(rows, length):
    """kept bytes and removed ranges of each row, from a table of all strings."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            if i is not None:
                first[data[p:p + length]] = min(i, first.get(data[p:p + length], i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if i is not None and first[data[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        edges = [p for p in range(len(data) + 1)
                 if (p > 0 and gone[p - 1]) != (p < len(data) and gone[p])]
        out.append((bytes(b for b, g in zip(data, gone) if not g), edges))
    return out


@pytest.mark.parametrize("sampled", [repeats.SAMPLED, 4])     # without and with frequent fragments
def test_against_direct_search(spark, monkeypatch, sampled):
    monkeypatch.setattr(repeats, "SAMPLED", sampled)
    monkeypatch.setattr(repeats, "BATCH_BYTES", 3000)
    monkeypatch.setattr(repeats, "DEAL_BYTES", 3000)
    monkeypatch.setattr(repeats, "SEARCHED_BYTES", 500)
    rng = random.Random(2)
    passages = ["".join(rng.choice("abé ") for _ in range(rng.randrange(40, 160))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < .5 else
                 "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(5, 90))) for _ in range(5)]
        rows.append((rng.choice([i, i, i, 7, None]), "".join(parts)))
    rows += [(90, rows[3][1]), (91, rows[3][1]), (92, None), (93, ""), (94, "xy" * 600), (95, "xy" * 300),
             (96, "z" * 49), (97, "z" * 49), (98, "z" * 50), (99, "z" * 51), (2, rows[3][1])]
    table = spark.createDataFrame([(i, t, "clash", k) for k, (i, t) in enumerate(rows)],
                                  "doc_id long, text string, kept string, at int").repartition(3)
    got = {r.at: (bytes(r.kept), r.removed) for r in repeats.remove_repeats(table).collect()}
    want = direct(rows, 50)
    assert len(got) == len(rows)
    for k, (kept, edges) in enumerate(want):
        assert got[k] == (kept, edges), k


def test_edges_of_a_popular_passage_stay_apart():
    """What is dealt out for one popular passage does not grow with the documents around it."""
    rng = random.Random(5)
    some = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    passage = some("abcdefgh ", 90)
    texts = [some("abcdefghijklmnopqrstuvwxyz ", 60) + passage + some("abcdefghijklmnopqrstuvwxyz ", 60) for _ in range(3000)]
    batch = repeats._pack(pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": texts}))
    places, counts = np.unique(repeats._sample(np.frombuffer("".join(texts).encode(), np.uint8), 50, 16), return_counts=True)

    def largest_group(frequent):
        own = repeats._Batch(batch, "doc_id", "text", 50, 1, frequent)
        keys, counts = np.unique(own.key, return_counts=True)
        first, _, slot, pieces, _ = own.repeated(keys[counts > 1], 50)
        key = dict(zip(own.first.tolist(), own.key.tolist()))
        return max(Counter(dict(zip(slot.tolist(), (key[f] for f in first.tolist()))).values()).values())

    assert largest_group(places[:0]) > 2000
    assert largest_group(places[counts >= repeats.OFTEN]) < 300


def test_text_drops_only_cut_characters(spark):
    shared = "x" * 60
    rows = spark.createDataFrame([(1, shared + "é"), (2, shared + "è end")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in repeats.remove_repeats(rows, as_text=True).collect()}
    assert got == {1: shared + "é", 2: " end"}   # è shares its first byte with é


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(rows).count() == 0


def test_suffix_arrays_stay_small(monkeypatch):
    """However much text a share holds, one suffix array takes a bounded number of bytes."""
    sizes, search = [], repeats.smallest_owner
    monkeypatch.setattr(repeats, "SEARCHED_BYTES", 20_000)
    monkeypatch.setattr(repeats, "smallest_owner", lambda pieces, *rest: (
        sizes.append(sum(map(len, pieces))), search(pieces, *rest))[1])
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(50_000)) for _ in range(3)] * 2
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(6)), "text": texts})
    own = repeats._Batch(repeats._pack(batch), "doc_id", "text", 50, 1, np.zeros(0, np.int64))
    _, document, slot, pieces, key = own.repeated(np.unique(own.key), 50)
    of = np.zeros(len(pieces), np.int64)
    of[slot] = key % repeats.PARTS
    order = np.argsort(of, kind="stable")
    some = [pieces[i] for i in order]
    packed = lambda values, kind: pa.array([np.array(values, kind).tobytes()], pa.binary())
    answers = repeats._owners_of_pieces(pa.table({
        "share": [0], "batch": ["b"], "text": pa.array([pa.compress(b"".join(some), "zstd", asbytes=True)], pa.binary()),
        "sizes": packed(list(map(len, some)), "<u4"), "slots": packed(order, "<u4"), "parts": packed(of[order], np.uint8),
        "owners": packed([0] * len(some), "<i8"), "single": packed([False] * len(some), "?")}), 50)
    assert len(np.frombuffer(answers["slots"][0].as_py(), "<u4")) == len(pieces)
    assert sum(sizes) > 150_000 and max(sizes) < 30_000


@settings(max_examples=100, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=30).map(lambda b: bytes(97 + x % 3 for x in b)),
                min_size=1, max_size=8, unique=True), st.integers(1, 6))
def test_smallest_owner(strings, length):
    owners = np.arange(len(strings), dtype=np.int64)[::-1].copy()
    smallest, starts = suffixes.smallest_owner(strings, owners, length)
    for s, start in zip(strings, starts.tolist()):
        for p in range(len(s) - length + 1):
            want = min(o for t, o in zip(strings, owners.tolist()) if s[p:p + length] in t)
            assert smallest[start + p] == want


@settings(max_examples=60, deadline=None)
@given(st.text("ab", min_size=1, max_size=60))
def test_suffix_array(text):
    data = text.encode()
    assert suffixes.suffix_array(np.frombuffer(data, np.uint8)).tolist() == \
        sorted(range(len(data)), key=lambda i: data[i:])

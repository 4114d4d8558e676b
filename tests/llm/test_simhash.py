"""Fingerprints and links against a direct computation over all pairs."""

import random
import re

import numpy as np
import xxhash

from marketlake.llm import simhash


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest index reached from each, by a search over all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= max_bits)
                for i in range(len(prints))]
    return root


def test_documents(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("red blue Green FAST slow big").lower() + str(rng.randrange(90)) for _ in range(200))
            for _ in range(6)]
    texts = [*base, *(t + " tail" for t in base), base[0], base[0], None, "", "one", "One Two", "É É é\x1fz"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = {r.id: r for r in simhash.near_duplicates(rows).collect()}
    prints = [direct(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == components(prints, 2)


def test_every_close_pair_is_connected(spark):
    """Chains and dense balls of fingerprints, for several distances."""
    rng = random.Random(7)
    prints = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(12):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3])))
            prints.add(at)
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "p long")
    for bits in (1, 2, 3):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.link_fingerprints(rows, "p", bits).collect()]
        want = components(prints, bits)
        reached = {p: i for i, p in enumerate(prints)}
        for _ in prints:
            for a, b in links:
                reached[a] = reached[b] = min(reached[a], reached[b])
        assert [reached[p] for p in prints] == want


def test_large_files_are_divided_without_losing_links(spark):
    """Fingerprints in one dense ball share files; limits below their size give the same components."""
    rng = random.Random(11)
    prints = sorted({(0xA5 << 56) ^ sum(1 << b for b in rng.sample(range(22), 4)) for _ in range(150)})
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "p long")
    for bits in (1, 2):
        want = components(prints, bits)
        for limit in (1, 20):
            links = [(r.a % 2**64, r.b % 2**64)
                     for r in simhash.link_fingerprints(rows, "p", bits, large_file=limit).collect()]
            reached = {p: i for i, p in enumerate(prints)}
            for _ in prints:
                for a, b in links:
                    reached[a] = reached[b] = min(reached[a], reached[b])
            assert all((a ^ b).bit_count() > 0 for a, b in links)
            assert [reached[p] for p in prints] == want


def test_pivot_table_keeps_exactly_the_close_pairs():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 40, np.uint64)
    prints = np.unique(np.r_[prints, prints ^ np.uint64(5), prints ^ np.uint64(1 << 40)])
    group = np.arange(len(prints)) % 2
    a, b = simhash.linked_pairs(group, prints, 2)
    of = dict(zip(prints.tolist(), group.tolist()))
    want = {frozenset((x, y)) for x in of for y in of
            if x != y and of[x] == of[y] and (x ^ y).bit_count() <= 2}
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == want


def test_null_ids_repeats_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "q r s t u")],
                                 "doc_id long, text string")
    got = sorted(((r.id, r.component_id) for r in simhash.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(3, 3), (3, 3), (None, 3), (None, None)], key=str)
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_one_of_each_keeps_columns_of_any_name(spark):
    """Of equal texts the smallest id stays, with every column as it was."""
    names = ["row", "doc", "id", "copy", "kept_id", "kept_row", "fingerprint", "_row", "_copy"]
    texts = [(3, "same words here"), (1, "same words here"), (1, "same words here"), (2, "quite another text"),
             (None, "quite another text"), (9, None), (8, "")]
    table = spark.createDataFrame([(*row, *range(len(names))) for row in texts],
                                  "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    got = simhash.keep_one_of_each(table).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 8]
    assert all([r[n] for n in names] == list(range(len(names))) for r in got)

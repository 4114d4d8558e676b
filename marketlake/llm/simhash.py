"""SimHash near-duplicates, linked with tables of distances to pivot fingerprints.

A fingerprint has 64 bits.  Two fingerprints that differ in at most b bits
agree on all but b of any set of blocks, so each distinct fingerprint is filed
once under every choice of agreeing blocks; no linked pair can miss each other.
The free bits bound how many fingerprints one file can hold, and large files
are divided once more by the bits left free.  Inside a file, a table keeps each
fingerprint's Hamming distances to a set of pivots: by the triangle inequality
linked fingerprints differ by at most b in every column, so pairs that differ
more are discarded and only the survivors' bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from marketlake.llm.components import connected_components
from marketlake.session import materialize

SEED = 42
SPARE_BLOCKS = 4    # blocks that linked fingerprints agree on
LARGE_FILE = 1 << 12  # fingerprints in a file that is compared without dividing it
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    Only A-Z are lower-cased; words are separated by ASCII white space.
    Repeated shingles count each time; a text with fewer words than a shingle
    is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*runs))], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash (long) of each whole text."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(run, LongType())(text)


def linked_pairs(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the same group whose fingerprints differ in at most max_bits bits.

    Fingerprints lie sorted by group and by distance to the first pivot, so the
    partners of each are the places that follow it, up to a distance too far.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    left, found = np.arange(len(prints)), []
    for step in range(1, len(prints)):
        left = left[left + step < len(prints)]
        right = left + step
        left = left[(group[left] == group[right]) & (table[right, 0] - table[left, 0] <= max_bits)]
        if not len(left):
            break
        kept = left
        for column in range(1, table.shape[1]):
            kept = kept[np.abs(table[kept, column] - table[kept + step, column]) <= max_bits]
        kept = kept[np.bitwise_count(prints[kept] ^ prints[kept + step]) <= max_bits]
        found.append((prints[kept], prints[kept + step]))
    if not found:
        return prints[:0], prints[:0]
    return tuple(np.concatenate(side) for side in zip(*found))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one link for each node: to the smallest it reaches."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            others = root != np.arange(len(nodes))
            return nodes[others], nodes[root[others]]


def _masks(places: Sequence[int], parts: int, agreeing: int) -> list[int]:
    """Masks for every choice of agreeing parts, with the bit places cut into even parts."""
    edges = [len(places) * i // parts for i in range(parts + 1)]
    return [sum(1 << b for i in chosen for b in places[edges[i]:edges[i + 1]])
            for chosen in combinations(range(parts), agreeing)]


def _literals(masks: list[int]) -> Column:
    return F.array(*(F.lit(m - (m >> 63 << 64)).cast("long") for m in masks))


def _files(prints: DataFrame) -> DataFrame:
    """Fingerprints that agree on the bits of a mask, in lists of two or more."""
    return (prints.groupBy("choice", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("agreed"))
            .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))


def link_fingerprints(prints: DataFrame, column: str, max_bits: int, large_file: int = LARGE_FILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most max_bits bits apart.

    Not every close pair is returned, but every close pair is connected.  Files
    of more than large_file fingerprints are filed again: of their free bits, cut
    into max_bits + 2 parts, close fingerprints agree on two parts at least.
    """
    masks = _masks(range(64), max_bits + SPARE_BLOCKS, SPARE_BLOCKS)
    finer = [[mask | more for more in _masks([b for b in range(64) if not mask >> b & 1], max_bits + 2, 2)]
             for mask in masks]
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # each fingerprint grows to a row for each mask, so even few of them are spread over all tasks
    distinct = prints.select(F.col(column).alias("print")).distinct().repartition(tasks)
    files = _files(distinct.select("print", F.posexplode(_literals(masks)).alias("choice", "mask")))
    split = _files(files.where(F.size("prints") > large_file)
                   .select("choice", F.explode("prints").alias("print"))
                   .select("choice", "print", F.explode(F.element_at(
                       F.array(*map(_literals, finer)), F.col("choice") + 1)).alias("mask")))
    files = files.where(F.size("prints") <= large_file).select("prints").unionByName(split.select("prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            group = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            a, b = linked_pairs(group, flat, max_bits)
            a, b = _forest(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return files.mapInArrow(run, "a long, b long")


def _named_components(stored: DataFrame, max_bits: int) -> DataFrame:
    """Columns fingerprint and component_id (the smallest id reached) of stored ids and fingerprints."""
    firsts = stored.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = link_fingerprints(stored, "fingerprint", max_bits)
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = materialize(roots.join(firsts, "fingerprint"), "roots")
    components = rooted.groupBy("root").agg(F.min("first").alias("reached"))
    reached = rooted.join(components, "root").select("fingerprint", "root", "reached")
    return firsts.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("reached", "first").alias("component_id"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns id, fingerprint (long) and component_id, one row per document.

    component_id is the smallest id among all documents that are reached over
    links of at most max_bits differing bits.  Null and empty texts share
    fingerprint 0 and are linked like any others; rows with a null id get the
    component of their fingerprint but never name it, unless it has no other.
    Repeated rows are returned as often as they occur.  Other columns of the
    input are neither read nor returned.
    """
    stored = materialize(docs.select(
        F.col(id_column).alias("id"),
        fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    return stored.join(_named_components(stored, max_bits), "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of docs without near-duplicates: of each component the row with the smallest id.

    Rows with a null id only stay where their component has no other; of rows
    that are equal in every column one stays.
    """
    # the input travels as one column, apart from those made here
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_column).alias("id"), F.xxhash64(*docs.columns).alias("row"))
    stored = materialize(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(*docs.columns).alias("row"),
        fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    kept = (stored.join(_named_components(stored, max_bits), "fingerprint").groupBy("root")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("kept"))
            .select(F.col("kept.id").alias("kept_id"), F.col("kept.row").alias("kept_row")))
    found = rows.join(kept, (F.col("row") == F.col("kept_row")) & F.col("id").eqNullSafe(F.col("kept_id")))
    equal = Window.partitionBy("row", "id").orderBy("row")
    return found.withColumn("copy", F.row_number().over(equal)).where("copy = 1").select("doc.*")

"""Removing passages that repeat across documents, found with suffix arrays.

Documents are packed into batches of a few megabytes, stored once.  A string of
``length`` bytes can only repeat where its smallest hashed fragment repeats, so
a first pass finds the fragments that occur in two documents.  The text around
them is dealt out by fragment, each different piece once per batch, and a
suffix array with its Burrows-Wheeler transform finds which pieces share
strings of that length and the smallest document that holds them.  A last pass
over the batches removes the covered bytes.  Popular passages travel once per
batch, not once per document.

Fragments that a sample finds very often rank last when the smallest is chosen.
A string at the edge of a popular passage is so filed under the text beside the
passage, which differs between documents, and not with all other such edges.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from marketlake.llm.arrays import slices, spans
from marketlake.llm.suffixes import smallest_owner
from marketlake.session import materialize

BATCH_BYTES = 4 << 20     # text packed into one batch
DEAL_BYTES = 8 << 20      # text that a share of the fragments stands for
SEARCHED_BYTES = 1 << 20  # pieces in one suffix array; each byte takes about 75 bytes of memory
PARTS = 256               # a share's pieces lie in so many parts, by their fragment
HASHED_AT_ONCE = 1 << 16
SAMPLED = 1 << 12         # one of so many fragments is sampled
OFTEN = 8                 # times that a frequent fragment is in the sample
FILTER_BITS = 22          # frequent fragments are known by so many bits of their hash
MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _fragment_hashes(text: np.ndarray, fragment: int) -> np.ndarray:
    """Hash of the ``fragment`` bytes from each place on."""
    part = text.astype(np.uint64) + np.uint64(1)
    count = len(part) - fragment + 1
    power, width, hashed, done = np.full(1, MIX), 1, np.zeros(count, np.uint64), 0
    while width <= fragment:        # a polynomial hash, assembled from powers of two
        if fragment & width:
            hashed = hashed * power + part[done:done + count]
            done += width
        if 2 * width <= fragment:
            part = part[:-width] * power + part[width:]
        power, width = power * power, 2 * width
    hashed = (hashed ^ (hashed >> np.uint64(31))) * MIX
    hashed ^= hashed >> np.uint64(32)
    return hashed


def _filed(hashed: np.ndarray) -> np.ndarray:
    """Place of each hash in the filter of frequent fragments."""
    return (hashed & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _sample(text: np.ndarray, length: int, one_of: int) -> np.ndarray:
    """Filter places of fragments drawn evenly from the text."""
    fragment = length // 2 - 1
    places = len(text) - fragment + 1
    if places < 1:
        return np.zeros(0, np.int64)
    rng = np.random.default_rng()
    at = rng.integers(0, places, rng.poisson(places / one_of))
    drawn = text[at[:, None] + np.arange(fragment)].ravel()
    return _filed(_fragment_hashes(drawn, fragment)[::fragment]) if len(at) else at


def _window_minima(text: np.ndarray, length: int, frequent: np.ndarray) -> np.ndarray:
    """Smallest fragment hash within each string of ``length`` bytes; those of frequent fragments rank last."""
    fragment = length // 2 - 1
    last = np.zeros(1 << FILTER_BITS if len(frequent) else 0, np.uint64)
    last[frequent] = np.uint64(1 << 63)
    found = []
    for at in range(0, len(text) - length + 1, HASHED_AT_ONCE):
        hashed = _fragment_hashes(text[at:at + HASHED_AT_ONCE + length - 1], fragment)
        if len(frequent):
            hashed = (hashed >> np.uint64(1)) | last[_filed(hashed)]
        window, width = length - fragment + 1, 1
        low = hashed
        while 2 * width <= window:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        rest = window - width
        found.append(np.minimum(low[:len(low) - rest], low[rest:]) if rest else low)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _text_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


class _Batch:
    """A packed batch with its pieces: runs of strings that share their smallest fragment."""

    def __init__(self, data: bytes, id_column: str, text_column: str, length: int, shares: int,
                 frequent: np.ndarray):
        self.rows = _unpack(data)
        self.text, self.offsets = _text_of(self.rows.column(text_column))
        ids = self.rows.column(id_column)
        self.ids = ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
        sizes = np.diff(self.offsets)
        document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        low = _window_minima(self.text, length, frequent)
        named = ids.is_valid().to_numpy(zero_copy_only=False)
        whole = document[:len(low)] == document[length - 1:]
        whole &= named[document[:len(low)]]
        new = np.r_[True, (low[1:] != low[:-1]) | ~whole[1:] | ~whole[:-1]] if len(low) else whole
        first = np.flatnonzero(new)
        count = np.diff(np.r_[first, len(low)])
        kept = whole[first]
        self.first, self.count = first[kept], count[kept]
        self.document = document[self.first]
        low = low[self.first]
        self.share = ((low >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)
        self.fragment = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.key = (self.share << 32) | self.fragment

    def repeated(self, keys: np.ndarray, length: int):
        """Pieces around the given fragments: their places and documents, and each different piece once."""
        keys = np.sort(keys)
        at = np.minimum(np.searchsorted(keys, self.key), max(len(keys) - 1, 0))
        chosen = np.flatnonzero(keys[at] == self.key) if len(keys) else np.zeros(0, np.int64)
        first, document = self.first[chosen], self.document[chosen]
        data, slots = self.text.tobytes(), {}
        slot = np.array([slots.setdefault(data[a:b], len(slots)) for a, b in zip(
            first.tolist(), (first + self.count[chosen] + length - 1).tolist())], np.int64)
        return first, document, slot, list(slots), self.key[chosen]


def _by_share(share: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(share[part[0]]), part


def _numbers(data: pa.Scalar | bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, kind)


def _shared_fragments(table: pa.Table) -> pa.Table:
    """Of one share of the fragments: those that two documents hold, for each batch."""
    own = [_numbers(b, "<u4") for b in table.column("fragments").to_pylist()]
    source = np.repeat(np.arange(len(own), dtype=np.int32), [len(o) for o in own])
    value = np.concatenate(own)
    order = np.argsort(value)
    value, source = value[order], source[order]
    equal = value[1:] == value[:-1]
    shared = np.r_[equal, False] | np.r_[False, equal]
    value, source = value[shared], source[shared]
    order = np.argsort(source, kind="stable")
    cuts = np.r_[0, np.cumsum(np.bincount(source, minlength=len(own)))].tolist()
    data = value[order].tobytes()
    return table.set_column(table.schema.get_field_index("fragments"), "fragments", pa.array(
        [data[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])], pa.binary())).select(["batch", "share", "fragments"])


class _Pieces:
    """Different pieces that one batch sent to a share, sorted by part, and the answers to them."""

    def __init__(self, row: dict):
        self.batch = row["batch"]
        self.slots, self.owners = _numbers(row["slots"], "<u4"), _numbers(row["owners"], "<i8")
        self.single = _numbers(row["single"], "?")
        self.cuts = np.r_[0, np.cumsum(_numbers(row["sizes"], "<u4"), dtype=np.int64)]
        self.text = pa.decompress(row["text"], int(self.cuts[-1]), "zstd", asbytes=True)
        self.ends = np.r_[0, np.cumsum(np.bincount(_numbers(row["parts"], np.uint8), minlength=PARTS))]
        self.answers: list[tuple[np.ndarray, ...]] = []


def _search(batches: list[_Pieces], parts: slice, length: int) -> None:
    """Find who first holds each string of the pieces in some parts, and note it for their batches."""
    slots, own = {}, []
    chosen = [slice(int(b.ends[parts.start]), int(b.ends[parts.stop])) for b in batches]
    for batch, some in zip(batches, chosen):
        cuts = batch.cuts[some.start:some.stop + 1].tolist()
        own.append(np.array([slots.setdefault(batch.text[a:b], len(slots)) for a, b in zip(cuts, cuts[1:])], np.int64))
    if not slots:
        return
    first = np.full(len(slots), np.iinfo(np.int64).max)
    for batch, some, source in zip(batches, chosen, own):
        np.minimum.at(first, source, batch.owners[some])
    pieces = list(slots)
    smallest, starts = smallest_owner(pieces, first, length)
    counts = np.array([len(p) for p in pieces], np.int64) - length + 1
    value = smallest[spans(starts, counts)]
    piece = np.repeat(np.arange(len(pieces)), counts)
    step = np.arange(len(value)) - np.repeat(np.cumsum(counts) - counts, counts)
    run = np.flatnonzero((step == 0) | np.r_[True, value[1:] != value[:-1]])
    value, step = value[run], step[run]
    runs = np.bincount(piece[run], minlength=len(pieces))
    first_run = np.cumsum(runs) - runs
    for batch, some, source in zip(batches, chosen, own):
        # a piece that one document of the batch holds, and no smaller one elsewhere, stays
        idle = batch.single[some] & (runs[source] == 1) & (value[first_run[source]] == batch.owners[some])
        source = source[~idle]
        at = spans(first_run[source], runs[source])
        batch.answers.append((batch.slots[some][~idle], runs[source].astype("<u4"), step[at].astype("<u4"), value[at]))


def _owners_of_pieces(table: pa.Table, length: int) -> pa.Table:
    """Of one share of the pieces: who first holds each string, told to every batch that asked.

    The answer for a piece is a list of runs: from which string on, and the
    smallest document id that holds the strings of the run.  Equal strings lie in one
    part, so parts are searched one after another, a bounded number of bytes at a time.
    """
    batches = [_Pieces(table.slice(i, 1).to_pylist()[0]) for i in range(len(table))]
    sizes = sum(np.diff(b.cuts[b.ends]) for b in batches)
    for parts in slices(sizes.tolist(), SEARCHED_BYTES):
        _search(batches, parts, length)
    answers = defaultdict(list)
    for batch in batches:
        answers["batch"].append(batch.batch)
        for name, found in zip(("slots", "runs", "steps", "owners"), zip(*batch.answers)):
            answers[name].append(np.concatenate(found).tobytes())
    return pa.table({k: pa.array(v, pa.string() if k == "batch" else pa.binary()) for k, v in answers.items()})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50,
                   as_text: bool = False) -> DataFrame:
    """All rows and columns of docs, with ``kept`` and ``removed`` added.

    A byte is removed if a string of ``length`` bytes covering it also starts in
    a document with a smaller id; strings never cross documents and are judged
    on the input.  ``kept`` holds the remaining bytes, or with as_text their
    text without characters that were cut apart; ``removed`` lists the
    removed byte ranges as alternating starts and ends.  Null texts count as
    empty; rows with a null id are neither searched nor cut, and rows with
    equal ids don't cut each other.  Columns of docs named kept or removed are replaced.
    """
    docs = docs.drop("kept", "removed")
    schema = StructType([*docs.schema.fields, StructField("kept", docs.schema[text_column].dataType if as_text
                                                          else BinaryType()),
                         StructField("removed", ArrayType(LongType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(batch.schema.get_field_index(text_column)))
            sizes = sizes.fill_null(0).to_pylist()
            for part in slices(sizes, BATCH_BYTES):
                some = batch.slice(part.start, part.stop - part.start)
                text, _ = _text_of(some.column(some.schema.get_field_index(text_column)))
                yield pa.RecordBatch.from_pydict({
                    "batch": [uuid.uuid4().hex], "bytes": pa.array([sum(sizes[part])], pa.int64()),
                    "sample": pa.array([_sample(text, length, SAMPLED)], pa.list_(pa.int64())),
                    "data": pa.array([_pack(some)], pa.binary())})

    packed = materialize(docs.mapInArrow(pack, "batch string, bytes long, sample array<long>, data binary"), "packed")
    total = packed.agg(F.sum("bytes")).first()[0] or 0
    shares = 1 + total // DEAL_BYTES
    often = (packed.select(F.explode("sample").alias("place")).groupBy("place").count()
             .where(F.col("count") >= OFTEN).select("place").toPandas())
    frequent = often["place"].to_numpy(np.int64)

    def opened(row: dict) -> _Batch:
        return _Batch(row["data"], id_column, text_column, length, shares, frequent)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                own = opened(row)
                # a fragment once for each document that holds it, but not more than twice
                order = np.lexsort((own.document, own.key))
                key, document = own.key[order], own.document[order]
                key = key[np.r_[True, (key[1:] != key[:-1]) | (document[1:] != document[:-1])][:len(key)]]
                key = key[np.r_[True, True, key[2:] != key[:-2]][:len(key)]]
                parts = list(_by_share(key >> 32))
                yield pa.RecordBatch.from_pydict({
                    "batch": pa.array([row["batch"]] * len(parts), pa.string()),
                    "share": pa.array([s for s, _ in parts], pa.int64()),
                    "fragments": pa.array([(key[p] & 0xFFFFFFFF).astype("<u4").tobytes() for _, p in parts],
                                          pa.binary())})

    shared = (packed.select("batch", "data").mapInArrow(fragments, "batch string, share long, fragments binary")
              .groupBy("share").applyInArrow(_shared_fragments, "batch string, share long, fragments binary")
              .where(F.length("fragments") > 0)
              .groupBy("batch").agg(F.collect_list(F.struct("share", "fragments")).alias("shared")))
    searched = materialize(shared, "shared-fragments")

    def wanted(row: dict) -> np.ndarray:
        parts = [(s["share"] << 32) | _numbers(s["fragments"], "<u4").astype(np.int64) for s in row["shared"] or []]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                own = opened(row)
                _, document, slot, texts, key = own.repeated(wanted(row), length)
                low = np.full(len(texts), np.iinfo(np.int64).max)
                high = np.full(len(texts), np.iinfo(np.int64).min)
                np.minimum.at(low, slot, own.ids[document])
                np.maximum.at(high, slot, own.ids[document])
                of = np.zeros(len(texts), np.int64)
                of[slot] = key
                for number, part in _by_share(of >> 32):
                    part = part[np.argsort(of[part] % PARTS, kind="stable")]
                    some = [texts[p] for p in part.tolist()]
                    yield pa.RecordBatch.from_pydict({
                        "share": pa.array([number], pa.int64()), "batch": [row["batch"]],
                        "text": pa.array([pa.compress(b"".join(some), "zstd", asbytes=True)], pa.binary()),
                        "sizes": pa.array([np.array([len(s) for s in some], "<u4").tobytes()], pa.binary()),
                        "slots": pa.array([part.astype("<u4").tobytes()], pa.binary()),
                        "parts": pa.array([(of[part] % PARTS).astype(np.uint8).tobytes()], pa.binary()),
                        "owners": pa.array([low[part].astype("<i8").tobytes()], pa.binary()),
                        "single": pa.array([(low == high)[part].tobytes()], pa.binary())})

    answers = (packed.select("batch", "data").join(searched, "batch")
               .mapInArrow(pieces, "share long, batch string, text binary, sizes binary, slots binary, "
                                   "parts binary, owners binary, single binary")
               .groupBy("share").applyInArrow(lambda table: _owners_of_pieces(table, length),
                                              "batch string, slots binary, runs binary, steps binary, owners binary")
               .where(F.length("slots") > 0)
               .groupBy("batch").agg(F.collect_list(F.struct("slots", "runs", "steps", "owners")).alias("answers")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                own = opened(row)
                yield _without(own, _covered(own, wanted(row), row["answers"] or [], length), as_text, out_schema)

    out_schema = to_arrow_schema(schema)
    return (packed.select("batch", "data").join(searched, "batch", "left").join(answers, "batch", "left")
            .mapInArrow(cut, schema))


def _covered(own: _Batch, keys: np.ndarray, answers: list[dict], length: int) -> np.ndarray:
    """Which bytes of the batch a string of a smaller document covers."""
    change = np.zeros(len(own.text) + 1, np.int32)
    if answers:
        first, document, slot, texts, _ = own.repeated(keys, length)
        slots, runs, steps, owners = (np.concatenate([_numbers(a[k], t) for a in answers]) for k, t in (
            ("slots", "<u4"), ("runs", "<u4"), ("steps", "<u4"), ("owners", "<i8")))
        count, start = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        count[slots], start[slots] = runs, np.cumsum(runs, dtype=np.int64) - runs
        size = np.array([len(t) for t in texts], np.int64) - length + 1
        at = spans(start[slot], count[slot])
        piece = np.repeat(np.arange(len(slot)), count[slot])
        begin = steps[at].astype(np.int64)
        last = np.r_[piece[1:] != piece[:-1], True] if len(piece) else np.zeros(0, bool)
        end = np.where(last, size[slot[piece]], np.r_[begin[1:], 0][:len(begin)])
        cut = owners[at] < own.ids[document[piece]]
        np.add.at(change, (first[piece] + begin)[cut], 1)
        np.add.at(change, (first[piece] + end + length - 1)[cut], -1)
    return np.cumsum(change[:-1]) > 0


def _without(own: _Batch, covered: np.ndarray, as_text: bool, schema: pa.Schema) -> pa.RecordBatch:
    kept = own.text[~covered].tobytes()
    cuts = np.r_[0, np.cumsum(~covered)][own.offsets].tolist()
    parts = [kept[a:b] for a, b in zip(cuts, cuts[1:])]
    inner = np.zeros(len(covered) + 1, bool)     # a range ends where its document ends
    inner[own.offsets] = True
    before = np.r_[False, covered]
    after = np.r_[covered, False]
    starts = np.flatnonzero(after & (~before | inner))
    ends = np.flatnonzero(before & (~after | inner))
    document = np.searchsorted(own.offsets, starts, side="right") - 1
    ranges = np.column_stack([starts, ends]) - own.offsets[document][:, None]
    counts = np.bincount(document, minlength=len(parts)) * 2
    removed = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)),
                                       pa.array(ranges.ravel().astype(np.int64)))
    columns = [*own.rows.columns, pa.array([p.decode("utf-8", "ignore") for p in parts] if as_text else parts), removed]
    return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

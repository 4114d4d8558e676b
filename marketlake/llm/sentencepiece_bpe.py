"""SentencePiece BPE encoding that keeps every piece's place in the original text.

A text is normalised first: at each place the longest entry of the model's
compiled character map is replaced, and each character written remembers the
byte of the source it came from.  The normalised text is cut into words where no
piece can join them, and the pieces of a word are projected through that
alignment to spans of source bytes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from marketlake.llm.arrays import slices, spans

SPACE = "▁"          # stands for a space in pieces
WORDS_KEPT = 400_000      # a worker forgets its encoded words beyond this many
TEXT_AT_ONCE = 1 << 19    # characters or pieces handled together
LONG = 48                 # longer words merge one by one
NO_PAIR = np.iinfo(np.int64).max
LETTER = r"[^\W\d_%s]"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)    # kinds of pieces in a model file
PIECES = StructType([StructField(name, ArrayType(IntegerType())) for name in ("ids", "starts", "ends")])


class CharacterMap:
    """The compiled map of a model: a double-array trie of UTF-8 strings, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[str, int] | None:
        """Replacement and length in bytes of the longest entry that the text has at this place."""
        units, found = self.units, None
        place = _child_base(units[0])
        for end in range(at, len(text)):
            place ^= text[end]
            if place >= len(units) or units[place] & 0x800000FF != text[end]:
                break
            unit = units[place]
            place ^= _child_base(unit)
            if unit >> 8 & 1:          # an entry ends here; its value lies at the base of the children
                found = units[place] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start = found[0]
        return self.replacements[start:self.replacements.index(b"\0", start)].decode(), found[1]


def _child_base(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


@dataclass(frozen=True)
class Model:
    """What a SentencePiece BPE model file holds."""

    pieces: list[str]
    kinds: list[int]
    scores: dict[str, tuple[float, int]]    # of pieces that text can merge into: score and id
    unknown: int
    byte_ids: list[int]                     # id of each byte, empty without byte fallback
    unknown_text: str
    add_prefix: bool                        # a space goes before the text
    trim: bool                              # spaces at the ends go, and runs become one
    compiled_map: bytes
    word: str                               # pattern of the words that no piece reaches across

    @classmethod
    def read(cls, path: str) -> Model:
        """Read a model file; only BPE models with escaped spaces and without user-defined pieces fit."""
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
        kinds = [p.type for p in proto.pieces]
        if (trainer.model_type != trainer.BPE or trainer.treat_whitespace_as_suffix
                or not normalizer.escape_whitespaces or USER_DEFINED in kinds or UNUSED in kinds):
            raise ValueError(f"{path} is no plain BPE model")
        pieces = [p.piece for p in proto.pieces]
        ids = {p: i for i, p in enumerate(pieces)}
        return cls(
            pieces=pieces, kinds=kinds, unknown=kinds.index(UNKNOWN),
            scores={p.piece: (p.score, i) for i, p in enumerate(proto.pieces) if p.type == NORMAL},
            byte_ids=[ids[f"<0x{b:02X}>"] for b in range(256)] if trainer.byte_fallback else [],
            unknown_text=trainer.unk_surface, add_prefix=normalizer.add_dummy_prefix,
            trim=normalizer.remove_extra_whitespaces, compiled_map=normalizer.precompiled_charsmap,
            word=word_pattern(pieces))


def word_pattern(pieces: list[str]) -> str:
    """Pattern that cuts a text where no piece has such neighbours: before spaces, and
    between letters and other characters."""
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        return "(?s:.+)"
    letter = re.compile(LETTER % "")
    joined = {pair for p in pieces for pair in zip(p, p[1:]) if pair[0] != SPACE}
    mixed = {c for pair in joined for c in pair if not letter.match(c)}
    while touching := {c for pair in joined if mixed & set(pair) for c in pair} - mixed:
        mixed |= touching      # letters that pieces join to other characters count as such
    odd = re.escape("".join(sorted(c for c in mixed if letter.match(c))))
    return rf"{SPACE}*(?:{LETTER % odd}+|(?:[^\w{SPACE}]+|[\d_{odd}]+)+)|{SPACE}+"


def merge(word: str, scores: dict[str, tuple[float, int]]) -> list[str]:
    """Pieces of a word: the neighbours that join into the best-scored piece merge first, ties from the left."""
    symbols = list(word)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols)))

    def joined(left: int) -> tuple[float, int, str] | None:
        right = after[left]
        both = symbols[left] + symbols[right] if right < len(symbols) else ""
        return (-scores[both][0], left, both) if both in scores else None

    waiting = [pair for pair in map(joined, range(len(symbols))) if pair]
    heapify(waiting)
    while waiting:
        _, left, both = heappop(waiting)
        right = after[left]
        if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != both:
            continue    # one of the two has merged since
        symbols[left], symbols[right] = both, ""
        after[left] = after[right]
        before[after[left]] = left
        for place in (before[left], left):
            if place >= 0 and (pair := joined(place)):
                heappush(waiting, pair)
    return [s for s in symbols if s]


class Merger:
    """Merges many words at once: in each round, the best pair of every word, the leftmost of equals."""

    def __init__(self, model: Model):
        self.scores = model.scores
        self.of_character = np.full(0x110000, -1, np.int64)
        for piece, (_, i) in model.scores.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        pairs = [(model.scores[p[:cut]][1] << 32 | model.scores[p[cut:]][1], -score, i)
                 for p, (score, i) in model.scores.items() for cut in range(1, len(p))
                 if p[:cut] in model.scores and p[cut:] in model.scores]
        keys, costs, ids = (np.array(column) for column in zip(*pairs))
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.ranks = np.unique(costs, return_inverse=True)[1][order]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id (-1: an unknown character) and width of each symbol, and its word."""
        symbols = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        width = np.ones(len(symbols), np.int64)
        merged = np.zeros(len(symbols), np.int64)
        done = []

        def rank(at: np.ndarray) -> np.ndarray:
            right = np.minimum(at + 1, len(symbols) - 1)
            key = symbols[at] << 32 | symbols[right]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            merged[at] = self.ids[place]
            fits = (self.keys[place] == key) & (owner[at] == owner[right]) & (right > at)
            return np.where(fits, self.ranks[place], NO_PAIR)

        ranks = rank(np.arange(len(symbols))) if len(symbols) else symbols
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[first, len(symbols)])
            best = np.minimum.reduceat(ranks, first)
            over = np.repeat(best == NO_PAIR, lengths)
            if over.any():     # words without a pair to merge leave the arrays
                done.append((symbols[over], width[over], owner[over]))
                symbols, width, owner, ranks, merged = (x[~over] for x in (symbols, width, owner, ranks, merged))
                continue
            equal = np.flatnonzero(ranks == np.repeat(best, lengths))
            at = equal[np.r_[True, owner[equal[1:]] != owner[equal[:-1]]]]
            symbols[at] = merged[at]
            width[at] += width[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, width, owner, ranks, merged = (x[keep] for x in (symbols, width, owner, ranks, merged))
            at -= np.arange(len(at))      # one symbol went before each later place
            before = at[at > 0] - 1
            ranks[at], ranks[before] = rank(at), rank(before)
        symbols, width, owner = map(np.concatenate, zip(*done)) if done else (symbols, width, owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order], width[order], owner[order]


class Encoder:
    """Encodes texts, remembering the words met before (a bounded number of them)."""

    def __init__(self, model: Model):
        self.model = model
        self.map = CharacterMap(model.compiled_map) if model.compiled_map else None
        self.words = re.compile(model.word if model.byte_ids else "(?s:.+)")
        self.merger = Merger(model)
        self._forget()

    def _forget(self) -> None:
        self.slots = defaultdict(count().__next__)    # a new word takes the next slot
        self.ids, self.widths = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.counts, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _mapped(self, text: str) -> Iterator[tuple[str, int]]:
        """What stands for each stretch of the text, and the stretch's length in bytes."""
        data, at = text.encode(), 0
        while at < len(data):
            entry = self.map.longest_prefix(data, at)
            if entry is None:
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                entry = data[at:at + width].decode(), width
            yield entry
            at += entry[1]

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte of each of its characters and of its end."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.map is None and not self.model.trim:
            data = np.frombuffer(text.encode(), np.uint8)
            source = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
            out = text.replace(" ", SPACE)
            return (SPACE + out, np.r_[0, source]) if self.model.add_prefix else (out, source)
        stretches = self._mapped(text) if self.map else ((c, len(c.encode())) for c in text)
        written, source, at, spaced = [], [], 0, self.model.trim
        for replacement, width in stretches:
            if spaced:
                replacement = replacement.lstrip(" ")
            if replacement:
                if not written and self.model.add_prefix:
                    written.append(" ")
                    source.append(at)
                written += replacement
                source += [at] * len(replacement)
                spaced = self.model.trim and replacement.endswith(" ")
            at += width
        while self.model.trim and written and written[-1] in (" ", SPACE):
            written.pop()
            at = source.pop()
        return "".join(written).replace(" ", SPACE), np.array([*source, at], np.int64)

    def _learn(self, words: list[str]) -> None:
        """Add the pieces of new words: their ids, and how many characters each covers."""
        model, scores = self.model, self.model.scores
        short = [i for i, w in enumerate(words) if len(w) <= LONG]
        symbols, width, owner = self.merger([words[i] for i in short])
        parts = [(symbols, width, np.array(short, np.int64)[owner])]
        for i, word in enumerate(words):
            if len(word) > LONG:
                pieces = merge(word, scores)
                parts.append((np.array([scores[p][1] if p in scores else -1 for p in pieces]),
                              np.array(list(map(len, pieces))), np.full(len(pieces), i)))
        symbols, width, owner = map(np.concatenate, zip(*parts))
        order = np.argsort(owner, kind="stable")
        symbols, width, owner = symbols[order], width[order], owner[order]
        unknown = symbols < 0
        if model.byte_ids:       # an unknown character becomes its bytes, of which the last covers it
            text = "".join(words)
            data = "".join([text[i] for i in (np.cumsum(width) - width)[unknown].tolist()]).encode()
            lead = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            copies = np.ones(len(symbols), np.int64)
            copies[unknown] = np.diff(np.r_[lead, len(data)])
            last = np.cumsum(copies) - 1
            symbols, owner = np.repeat(symbols, copies), np.repeat(owner, copies)
            symbols[symbols < 0] = np.array(model.byte_ids)[np.frombuffer(data, np.uint8)]
            covered, width = width, np.zeros(len(symbols), np.int64)
            width[last] = covered
        elif unknown.any():      # unknown characters in a row are one piece
            follows = unknown & np.r_[False, unknown[:-1] & (owner[1:] == owner[:-1])]
            width = np.add.reduceat(width, np.flatnonzero(~follows))
            symbols, owner = np.where(unknown, model.unknown, symbols)[~follows], owner[~follows]
        self.ids = np.concatenate([self.ids, symbols.astype(np.int32)])
        self.widths = np.concatenate([self.widths, width.astype(np.int32)])
        self.counts = np.concatenate([self.counts, np.bincount(owner, minlength=len(words))])
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts one after another, the source bytes where each piece starts and
        ends, and the number of pieces of each text."""
        if len(self.slots) > WORDS_KEPT:
            self._forget()
        known, places, words, sources, lengths = len(self.slots), [], [], [], []
        for text in texts:
            normalised, source = self.normalise(text)
            found = self.words.findall(normalised)
            places += map(self.slots.__getitem__, found)
            words.append(len(found))
            sources.append(source)
            lengths.append(len(source))
        if len(self.slots) > known:
            self._learn(list(islice(self.slots, known, None)))
        place = np.array(places, np.int64)
        at = spans(self.starts[place], self.counts[place])
        ends = np.r_[0, np.cumsum(self.counts[place])][np.cumsum([0, *words])]
        pieces = np.diff(ends)
        # characters before each piece, shifted by one for the end that closes each text's alignment
        width = self.widths[at].astype(np.int64)
        end = np.cumsum(width) + np.repeat(np.arange(len(texts)), pieces)
        source = np.concatenate(sources) if sources else np.zeros(0, np.int64)
        return self.ids[at], source[end - width], source[end], pieces


def _pieces(encoder: Encoder, texts: pa.Array) -> Iterator[pa.StructArray]:
    """Pieces of the texts, a bounded amount of text at a time."""
    for part in slices(pc.binary_length(texts).fill_null(0).to_pylist(), TEXT_AT_ONCE):
        *columns, counts = encoder.encode([t or "" for t in texts[part].to_pylist()])
        offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32))) for c in columns], PIECES.names)


def encode(docs: DataFrame, model: Model, text_column: str = "text", column: str = "pieces") -> DataFrame:
    """All rows and columns of docs, with the pieces of each whole text in ``column``.

    There are no begin or end marks, and a null or empty text has no pieces.  The struct
    holds ``ids``, and ``starts`` and ``ends``: the bytes of the UTF-8 text that each piece
    stands for.  Of a character written as several byte pieces, the last one
    covers it and the others are empty spans before it.  A column of docs with the
    new one's name is replaced.  Long texts leave a task in small batches.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.struct(*(c for c in docs.columns if c != column)).alias("row"))
    schema = StructType([texts.schema["row"], StructField(column, PIECES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            at = 0
            for pieces in _pieces(encoder, batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("row")[at:at + len(pieces)], pieces], ["row", column])
                at += len(pieces)

    return texts.mapInArrow(run, schema).select("row.*", column)


def decode_ids(ids: list[int], model: Model) -> str:
    """Text of the pieces: spaces for their marks, without the one put before the text.

    Byte pieces that form no UTF-8 become U+FFFD, one for each byte.
    """
    parts, raw, opening = [], bytearray(), model.add_prefix or model.trim
    to_byte = {i: b for b, i in enumerate(model.byte_ids)}
    for i in ids:
        if i in to_byte:
            raw.append(to_byte[i])
            continue
        if raw:
            parts.append(_whole_characters(bytes(raw)))
            raw.clear()
            opening = False
        kind, piece = model.kinds[i], model.pieces[i]
        if kind == CONTROL:
            continue
        if kind == UNKNOWN:
            parts.append(model.unknown_text.encode())
            opening = False
            continue
        if opening and piece.startswith(SPACE):
            piece = piece[1:]
            opening = model.trim and not piece
        elif piece:
            opening = False
        parts.append(piece.replace(SPACE, " ").encode())
    parts.append(_whole_characters(bytes(raw)))
    return b"".join(parts).decode()


def _whole_characters(data: bytes) -> bytes:
    """The same bytes with U+FFFD for each one that belongs to no whole character."""
    try:
        data.decode()
        return data
    except UnicodeDecodeError as error:
        good, rest = data[:error.start], data[error.start + 1:]
        return good + "�".encode() + _whole_characters(rest)


def decode(ids: Column, model: Model) -> Column:
    """Text of each array of piece ids; null counts as no pieces."""
    data = [b"" if kind == CONTROL else model.unknown_text.encode() if kind == UNKNOWN
            else piece.replace(SPACE, " ").encode() for piece, kind in zip(model.pieces, model.kinds)]
    for byte, i in enumerate(model.byte_ids):
        data[i] = bytes([byte])

    def text_of(some: list[int]) -> str:
        if some and model.kinds[some[0]] == NORMAL and not model.trim:
            try:    # almost every text: whole characters after an ordinary first piece
                text = b"".join(map(data.__getitem__, some)).decode()
                return text[1:] if model.add_prefix and text.startswith(" ") else text
            except UnicodeDecodeError:
                pass
        return decode_ids(some, model)

    def run(lists: pa.Array) -> pa.Array:
        texts = []
        sizes = lists.value_lengths().fill_null(0).to_pylist()
        flat, at = lists.flatten(), 0
        for part in slices(sizes, TEXT_AT_ONCE):
            ends = np.cumsum([0, *sizes[part]]).tolist()
            some = flat[at:at + ends[-1]].to_numpy(zero_copy_only=False).tolist()
            texts += [text_of(some[a:b]) for a, b in zip(ends, ends[1:])]
            at += ends[-1]
        return pa.array(texts, pa.string())

    return F.arrow_udf(run, StringType())(ids)

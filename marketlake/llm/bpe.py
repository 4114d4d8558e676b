"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

Texts are split into words by the tokenizer's pattern.  The words that a
worker has not met yet are merged together: the symbols of all of them lie in
one flat array, each round finds every word's lowest-ranked neighbouring pair
by binary search over the sorted pair keys and merges it everywhere at once.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from marketlake.llm.arrays import slices, spans

# The split pattern of byte-level BPE vocabularies of this family.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts of ASCII and accented Latin letters only, whose classes are
# short enough to spell out; the standard library matches them several times faster.
_LETTER, _SPACE = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", "\t-\r \u0085\u00a0"
_OTHER_NUMBER = "\u00b2\u00b3\u00b9\u00bc-\u00be"
LATIN_WORDS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9{_OTHER_NUMBER}]+"
    f"| ?[^{_SPACE}{_LETTER}0-9{_OTHER_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
BEYOND_LATIN = re.compile("[^\u0000-\u00ff]")
SHIFT = 1 << 20          # a pair key is left * SHIFT + right
NO_PAIR = np.iinfo(np.int64).max
WORDS_KEPT = 400_000     # a worker forgets its encoded words beyond this many
TEXT_AT_ONCE = 1 << 20   # characters split and encoded together


def _byte_symbols() -> dict[str, int]:
    """The vocabulary writes each byte as one printable character; this maps it back.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a tokenizer file, as arrays of fixed size."""

    byte_ids: np.ndarray      # id of each single byte
    pair_keys: np.ndarray     # sorted keys of all pairs that merge
    pair_ranks: np.ndarray    # merge priority of each key
    pair_ids: np.ndarray      # id that each key merges into
    token_bytes: bytes        # bytes of all ids, one after another
    token_starts: np.ndarray
    token_lengths: np.ndarray
    special: dict[str, int]   # strings that are tokens of their own

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE vocabulary from a tokenizers JSON file."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        to_byte = _byte_symbols()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * SHIFT + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(to_byte[c] for c in word) for word, i in ids.items()}
        tokens |= {i: word.encode() for word, i in special.items()}
        size = max(tokens) + 1
        lengths = np.array([len(tokens.get(i, b"")) for i in range(size)], np.int64)
        return cls(
            byte_ids=np.array([ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]),
            pair_keys=keys[order], pair_ranks=order.astype(np.int64),
            pair_ids=np.array([ids[a + b] for a, b in pairs], np.int64)[order],
            token_bytes=b"".join(tokens.get(i, b"") for i in range(size)),
            token_starts=np.cumsum(lengths) - lengths, token_lengths=lengths, special=special)


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and the number of ids of each word."""
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    sizes = np.array([len(r) for r in raw], np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    keys, ranks = vocabulary.pair_keys, vocabulary.pair_ranks
    found = np.zeros(len(symbols), np.int64)   # where a pair's key lies among the keys

    def rank_pairs(at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place; NO_PAIR if it doesn't merge."""
        if not len(at):
            return np.zeros(0, np.int64)
        right = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * SHIFT + symbols[right]
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found[at] = place
        joined = (keys[place] == key) & (owner[at] == owner[right]) & (right > at)
        return np.where(joined, ranks[place], NO_PAIR)

    rank = rank_pairs(np.arange(len(symbols)))
    done_owner, done_symbols = [], []
    while len(symbols):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        length = np.diff(np.r_[first, len(symbols)])
        best = np.repeat(np.minimum.reduceat(rank, first), length)
        over = best == NO_PAIR
        if over.any():   # words without a pair to merge leave the arrays
            done_owner.append(owner[over])
            done_symbols.append(symbols[over])
            symbols, owner, rank, found, best = (
                x[~over] for x in (symbols, owner, rank, found, best))
            if not len(symbols):
                break
        merge = rank == best
        twice = merge[1:] & merge[:-1]
        if twice.any():  # in a run such as "aaaa" every second pair merges, from the left
            at = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge & ~np.r_[False, merge[:-1]], at, 0))
            merge &= (at - run) % 2 == 0
        symbols[merge] = vocabulary.pair_ids[found[merge]]
        keep = ~np.r_[False, merge[:-1]]
        changed = (merge | np.r_[merge[1:], False] | np.r_[merge[2:], False, False][:len(merge)])[keep]
        symbols, owner, rank, found = (x[keep] for x in (symbols, owner, rank, found))
        at = np.flatnonzero(changed)
        rank[at] = rank_pairs(at)
    if not done_owner:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    owner, symbols = np.concatenate(done_owner), np.concatenate(done_symbols)
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.bincount(owner, minlength=len(words))


class Encoder:
    """Encodes texts, remembering the words met before (a bounded number of them)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = None
        if vocabulary.special:
            longest_first = sorted(vocabulary.special, key=len, reverse=True)
            self.split = regex.compile("|".join(map(regex.escape, longest_first)))
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.slots = defaultdict(count(len(special)).__next__)   # a new word takes the next slot
        self.slots.update((word, i) for i, word in enumerate(special))
        self.ids = np.array(list(self.vocabulary.special.values()), np.int64)
        self.lengths = np.ones(len(self.slots), np.int64)

    def _words(self, text: str) -> list[str]:
        if self.split is None or not self.split.search(text):
            return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)
        words, at = [], 0
        for special in self.split.finditer(text):
            words += WORDS.findall(text[at:special.start()])
            words.append(special.group())
            at = special.end()
        return words + WORDS.findall(text[at:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        if len(self.slots) > WORDS_KEPT:
            self._forget()
        slots, known, places, counts = self.slots, len(self.slots), [], []
        for text in texts:
            words = self._words(text)
            places += map(slots.__getitem__, words)
            counts.append(len(words))
        if len(slots) > known:
            new = list(islice(slots, known, None))
            ids, lengths = merge_words(self.vocabulary, new)
            self.ids = np.concatenate([self.ids, ids])
            self.lengths = np.concatenate([self.lengths, lengths])
        starts = np.cumsum(self.lengths) - self.lengths
        place = np.array(places, np.int64)
        ids = self.ids[spans(starts[place], self.lengths[place])]
        ends = np.r_[0, np.cumsum(self.lengths[place])][np.cumsum([0, *counts])]
        return ids, np.diff(ends)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids (array<int>) of each whole text; a null text has none."""
    encoder = None

    def run(texts: pa.Array) -> pa.Array:
        nonlocal encoder
        encoder = encoder or Encoder(vocabulary)
        values = [t or "" for t in texts.to_pylist()]
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for part in slices([len(v) for v in values], TEXT_AT_ONCE):
            got, counts = encoder.encode(values[part])
            ids.append(got.astype(np.int32))
            lengths.append(counts)
        offsets = np.r_[0, np.cumsum(np.concatenate(lengths))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    return F.arrow_udf(run, ArrayType(IntegerType()))(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of each array of token ids; bytes that are no UTF-8 become U+FFFD."""

    def run(lists: pa.Array) -> pa.Array:
        tokens = np.frombuffer(vocabulary.token_bytes, np.uint8)
        texts = []
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        for part in slices(sizes.tolist(), TEXT_AT_ONCE):
            first = ends[part.start] - sizes[part.start]
            some = flat[first:ends[part.stop - 1]]
            lengths = vocabulary.token_lengths[some]
            data = tokens[spans(vocabulary.token_starts[some], lengths)].tobytes()
            cuts = np.r_[0, np.cumsum(lengths)][np.r_[0, ends[part] - first]]
            texts += [data[a:b].decode("utf-8", "replace")
                      for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        return pa.array(texts, pa.string())

    return F.arrow_udf(run, StringType())(ids)

"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits standing for letters replaced, everything that is no letter a space.  The
lexicon holds stems, matched where a word begins, with or without its accents.
Some offensive stems are given; others are learned from labelled documents, as
the word beginnings that toxic documents hold, or hold repeatedly, far more
often than chance allows.  Phrases that use a stem harmlessly are exceptions:
the longer match wins, and weighs nothing.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from marketlake.session import materialize

# Offensive English stems known without any labels.
OFFENSIVE = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting",
             "trash", "clown", "imbecile", "dumbass", "bastard", "asshole", "bitch", "retard")
# Harmless phrases that hold one of them.
HARMLESS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown",
            "idiot proof", "sore loser", "pond scum", "soap scum", "scum of the pond")
# Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁαβεηικνορτυχ",
                      "abeikmhopctyxsjdabenikvoptux"))
# Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
STEM_LENGTHS = range(4, 11)
SKETCH_SEEDS = 2        # hashes that near copies share


class _Fold(dict):
    """Maps code points when they are first met."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        plain = LOOKALIKES.get(char) or SUBSTITUTES.get(char)
        if plain is None:
            base = unicodedata.normalize("NFKC", char).lower()
            plain = LOOKALIKES.get(base, base) if base.isalnum() else " "
        self[point] = plain
        return plain


FOLD = _Fold()


def fold(text: str) -> str:
    """The text's words in their plain spelling, one space before each."""
    words = text.lower().translate(FOLD).split()
    return " " + " ".join(words) if words else ""


def without_accents(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


@dataclass(frozen=True)
class Lexicon:
    """Stems, each with its weight and how often a text must hold it to count, and
    the logistic curve that turns a text's weight into a score."""

    stems: dict[str, tuple[float, int]]
    harmless: tuple[str, ...] = HARMLESS
    curve: tuple[float, float, float] = (-3.0, 2.0, 0.0)   # base, total weight, weight per word

    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for stem in self.stems:
            built.add_word(" " + stem, stem)
        for phrase in self.harmless:
            built.add_word(" " + phrase, None)
        built.make_automaton()
        return built

    def weight(self, text: str, automaton: ahocorasick.Automaton) -> float:
        """Summed weight of the matches in a folded text."""
        counts = Counter(stem for _, stem in automaton.iter_long(text))
        if not text.isascii():   # accents can disguise a stem, or belong to it
            counts |= Counter(stem for _, stem in automaton.iter_long(without_accents(text)))
        del counts[None]
        return sum(self.stems[s][0] * n for s, n in counts.items() if n >= self.stems[s][1])

    def measures(self, texts: list[str | None]) -> np.ndarray:
        """For each text its weight, and its weight per thousand words; both as logarithms."""
        automaton, out = self.automaton(), np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            folded = fold(text or "")
            if folded:
                total = self.weight(folded, automaton)
                out[i] = total, 1000 * total / max(folded.count(" "), 20)
        return np.log1p(out)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        base, total, density = self.curve
        return 1 / (1 + np.exp(-(base + measures @ np.array([total, density]))))


def score(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity from 0 to 1 of each whole text; null and empty texts get the lowest score."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(lexicon.scores(lexicon.measures(texts.to_pylist())))

    return F.arrow_udf(run, DoubleType())(text)


def _stems(text: str | None) -> set[tuple[str, int]]:
    """Beginnings of the text's words, with 1, and with 2 if more than one word has it."""
    counts = Counter(w[:n] for w in fold(text or "").split() for n in STEM_LENGTHS if n <= len(w))
    return {(s, 1) for s in counts} | {(s, 2) for s, n in counts.items() if n > 1}


def _sketch(text: str | None) -> str:
    """The smallest hashes of the text's three-word shingles, under a few seeds.

    Near copies mostly share all of them, and texts that only share words do not.
    """
    words = fold(text or "").split()
    shingles = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
    return " ".join(str(min(xxhash.xxh64_intdigest(s, seed) for s in shingles)) for seed in range(SKETCH_SEEDS))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_rows: int = 10_000, offensive: tuple[str, ...] = OFFENSIVE,
          harmless: tuple[str, ...] = HARMLESS, chance: float = 1e-8) -> Lexicon:
    """Learn stems, weights and the score's curve from at most max_rows labelled documents.

    The rows are those with the smallest hashes of their ids.  Near copies count
    once, so that words of a document copied many times aren't taken for toxic.
    A stem enters the lexicon if its share of toxic documents has a probability
    below ``chance`` under no relation (Chernoff bound).  Null labels are
    ignored; of an id's different labels the highest counts.  Without labels of
    both kinds the given stems and a fixed curve are used.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[int(toxic > 0)].update(_stems(text))
            yield pd.DataFrame([(*s, n, counts[0][s]) for s, n in counts[1].items()] +
                               [(*s, 0, n) for s, n in counts[0].items() if s not in counts[1]],
                               columns=["stem", "times", "toxic", "clean"])

    sketch = F.udf(lambda text: _sketch(text), "string")
    once = materialize(rows.withColumn("sketch", sketch("text")).groupBy("sketch", "toxic")
                       .agg(F.min_by("text", "id").alias("text")), "labelled")
    totals = once.agg(F.sum((F.col("toxic") > 0).cast("long")), F.count("toxic")).first()
    toxic, total = totals[0] or 0, totals[1]
    lexicon = {stem: (3.0, 1) for stem in offensive}
    if not 0 < toxic < total:
        return Lexicon(lexicon, harmless)
    share = toxic / total
    seen = F.col("toxic") + F.col("clean")
    rate = F.col("toxic") / seen
    surprise = seen * (rate * F.log(rate / share) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share)))
                       .otherwise(0.0))
    table = (once.mapInPandas(stems, "stem string, times int, toxic long, clean long")
             .groupBy("stem", "times").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") > 0) & (rate > max(0.5, share)))
             .withColumn("surprise", surprise).where(F.col("surprise") > -np.log(chance)).toPandas())
    table["length"] = table["stem"].str.len()
    learned: list[str] = []
    for row in table.sort_values(["surprise", "length", "stem", "times"], ascending=[False, False, True, True]).itertuples():
        if not any(s.startswith(row.stem) or row.stem.startswith(s) for s in learned):  # of nested stems, the most telling
            learned.append(row.stem)
            lexicon[row.stem] = float(np.log((row.toxic + .5) / (row.clean + .5) * (1 - share) / share)), row.times
    return _fit_curve(Lexicon(lexicon, harmless), once)


def _fit_curve(lexicon: Lexicon, rows: DataFrame) -> Lexicon:
    """Ridge logistic regression of the labels on the two measures, by Newton's method."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(lexicon.measures(batch["text"].tolist()), columns=["total", "density"]).assign(
                toxic=(batch["toxic"] > 0).astype(float).to_numpy())

    data = rows.mapInPandas(measured, "total double, density double, toxic double").toPandas().to_numpy()
    x, y = np.column_stack([np.ones(len(data)), data[:, :2]]), data[:, 2]
    w, ridge = np.zeros(3), np.diag([1e-3, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return Lexicon(lexicon.stems, lexicon.harmless, tuple(map(float, w)))

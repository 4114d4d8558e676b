"""Lexicon matching, and accuracy on labelled texts that the lexicon never saw."""

import random

from pyspark.sql import functions as F

from marketlake.llm import toxicity
from marketlake.llm.toxicity import Lexicon, fold


def weight(text, lexicon):
    return lexicon.weight(fold(text), lexicon.automaton())


def test_disguises_and_exceptions():
    lexicon = Lexicon({"idiot": (2.0, 1), "trash": (1.0, 1), "réx": (5.0, 2)})
    assert weight("You IDIOT!", lexicon) == 2
    assert weight("1d10t, ídiot and іdіоt", lexicon) == 6       # digits, an accent, Cyrillic letters
    assert weight("the trash can is full of trash", lexicon) == 1
    assert weight("unidiot", lexicon) == 0                      # stems begin words
    assert weight("réxa", lexicon) == 0 and weight("réxa réxb", lexicon) == 10
    assert weight("rexa rexb", lexicon) == 0                    # the accent belongs to this stem


def test_longer_texts_dilute_a_match():
    lexicon = Lexicon({"idiot": (2.0, 1)}, curve=(-3.0, 0.0, 1.0))
    short, long, none, empty = lexicon.scores(lexicon.measures(
        ["idiot " + "word " * 30, "idiot " + "word " * 3000, "word", None]))
    assert short > long > none == empty


def test_learned_stems_hold_on_unseen_texts(spark):
    """Made-up texts; toxic ones hold words that begin with zorg, which no given stem covers."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioumnrst") for _ in range(6))
    rows = []
    for i in range(900):
        words, toxic = [word() for _ in range(60)], rng.random() < .2
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(60), "zorg" + word()[:3])
        rows.append((i, " ".join(words), int(toxic)))
    copied = " ".join(word() for _ in range(60)) + " idiot"       # one toxic text, many near copies
    rows += [(1000 + i, copied + f" {i}", 1) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(table, table.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    assert "zorg" in lexicon.stems
    assert not set(w[:n] for w in copied.split()[:-1] for n in range(4, 7)) & set(lexicon.stems)
    unseen = table.where("doc_id % 3 = 0").select("toxic", toxicity.score(F.col("text"), lexicon).alias("s")).collect()
    assert all((r.s >= .7) == (r.toxic == 1) for r in unseen)


def test_few_or_null_labels(spark):
    docs = spark.createDataFrame([(1, "fine words"), (None, None), (2, ""), (2, "idiot moron scum")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        lexicon = toxicity.learn(docs, given)
        scores = [r.s for r in docs.select(toxicity.score(F.col("text"), lexicon).alias("s")).collect()]
        assert scores[3] >= .7 > scores[0] == scores[1] == scores[2]

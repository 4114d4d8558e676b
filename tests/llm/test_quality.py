"""Measures against plain Python, exact tails, and few good documents rejected."""

import math
import random
import re

from pyspark.sql import functions as F

from marketlake.llm import quality


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x " * 40, "é ü | # line\n\nline\nline\r\n \nline", "a\x0bb\x1cc d"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "d\n", "## "]) for _ in range(n)) for n in range(1, 120, 5)]
    rows = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, id int")
    for r in quality.measures(rows, "doc_id", "text", "lang").collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == direct(texts[r.id]), texts[r.id]
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_binomial_tail(spark):
    cases = [(0, 100), (3, 100), (40, 9000), (0, 1), (5, 5)]
    rows = spark.createDataFrame(cases, "wrong long, trials long")
    got = rows.select("*", quality.binomial_tail(F.col("wrong"), F.col("trials"), 0.005).alias("p")).collect()
    for r in got:
        want = sum(math.comb(r.trials, k) * 0.005**k * 0.995**(r.trials - k) for k in range(r.wrong + 1))
        assert math.isclose(r.p, want, rel_tol=1e-9)


def test_cutoffs_reject_bad_and_spare_good(spark):
    """Made-up documents: bad ones hold many symbols; a tenth of language b's good ones hold some."""
    rng = random.Random(3)
    rows = []
    for i in range(9000):
        lang, good = rng.choice("ab"), rng.random() < .8
        share = 0.9 if not good else 0.25 if lang == "b" and rng.random() < .1 else 0.0
        words = ["w%d" % rng.randrange(10**6) for _ in range(25)]
        rows.append((i, " ".join(w + "#" * (rng.random() < share) for w in words), lang, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality.judge(table.drop("quality"), table.select("doc_id", "quality")).alias("j")
    counts = {(r.lang, r.quality): r.kept for r in table.join(judged, F.col("doc_id") == F.col("j.id"))
              .groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert counts["a", 0] == 0 and counts["a", 1] >= .98
    assert counts["b", 0] < .05 and counts["b", 1] >= .98


def test_without_labels_only_base_rules_reject(spark):
    rows = spark.createDataFrame([(1, "# " * 3, None), (None, " ".join(map(str, range(30))) + "#" * 99, "x")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.id: r.kept for r in quality.judge(rows, labels).collect()} == {1: False, None: True}
    assert quality.judge(rows.limit(0), labels).count() == 0

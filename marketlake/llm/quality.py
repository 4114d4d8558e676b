"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule rejects documents whose measure lies above a cutoff.  Documents labelled
good are the holdout.  In each stratum a rule's cutoffs are tested from the most
lenient on: a cutoff is certified while the exact binomial tail says that its true
rate of false rejections exceeds the allowed one with a probability below the
test's level.  The first failure ends the sequence, so a rule needs no correction
for its number of cutoffs; the level is shared among rules and strata (Bonferroni),
and the allowed rate among the rules.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.session import materialize

SPACE = r"\x20\x09-\x0D"
WINDOW_WORDS = 5
# Cutoffs of each rule, from lenient to strict.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_lines": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_words": (0.18, 0.15, 0.12, 0.09, 0.06, 0.03),
    "word_length": (14.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5, 6.0),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once per row however often use mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more."""
    def of_windows(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            _let(placed, of_sorted))

    def of_sorted(placed: Column) -> Column:
        twice = F.filter(placed, lambda p, k: F.get(placed, k - 1)["h"].eqNullSafe(p["h"])
                         | F.get(placed, k + 1)["h"].eqNullSafe(p["h"]))
        starts = F.array_sort(F.transform(twice, lambda p: p["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda seen, i: F.struct((seen["words"] + i + WINDOW_WORDS - F.greatest(i, seen["end"])).alias("words"),
                                     (i + WINDOW_WORDS).alias("end")),
            lambda seen: seen["words"])

    def windows_of(hashes: Column) -> Column:
        count = F.size(hashes) - WINDOW_WORDS
        return F.when(count < 1, F.lit(0)).otherwise(_let(F.transform(
            F.sequence(F.lit(0), count), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS)))),
            of_windows))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), windows_of)


def measures(docs: DataFrame, id_column: str, text_column: str, stratum_column: str) -> DataFrame:
    """Counts of each whole text: words, their characters, symbols, repeated lines and words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return (docs.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"), text.alias("text"))
            .select("id", "stratum",
                    F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                    _let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"),
                                                   F.size(x).alias("all"))).alias("lines"),
                    _let(words, lambda x: F.struct(_repeated_window_words(x).cast("long").alias("repeated"),
                                                   F.size(x).cast("long").alias("all"))).alias("words"))
            .select("id", "stratum", F.col("words.all").alias("n_words"), "word_chars", "n_symbols",
                    F.col("lines.repeated").alias("n_dup_lines"), F.col("words.repeated").alias("n_repeat_words"),
                    F.col("lines.all").alias("n_lines"))
            .withColumn("base_failed", (F.col("n_words") < 10)
                        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


def _ratios() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeated_lines": F.col("n_dup_lines") / lines,
            "repeated_words": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def binomial_tail(wrong: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``wrong`` successes in ``trials`` at the given rate.

    Terms are summed from their logarithms, each from the one before it.
    """
    first = trials * F.log1p(F.lit(-rate))
    step = F.log(F.lit(rate)) - F.log1p(F.lit(-rate))
    zero = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(seen: Column, k: Column) -> Column:
        log = seen["log"] + F.log((trials - k + 1) / k) + step
        return F.struct(log.alias("log"), (seen["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(wrong > 0, F.sequence(F.lit(1).cast("long"), wrong)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, zero, add, lambda seen: F.least(seen["sum"], F.lit(1.0)))


def certify(holdout: DataFrame, false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """Columns stratum, rule, cutoff: the strictest certified cutoff of each rule.

    holdout has a row per good document: its stratum and a column for each rule.
    With probability 1 - error, no stratum loses more than the share
    false_rejections of its good documents to all rules together.  Rules
    without a certified cutoff are missing: too few labels certify nothing.
    """
    tests = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(order).alias("order"),
                                         F.lit(float(cutoff)).alias("cutoff"),
                                         (F.col(rule) > cutoff).cast("long").alias("wrong"))
                                for rule, cutoffs in CUTOFFS.items() for order, cutoff in enumerate(cutoffs))))
    counted = (holdout.select("stratum", tests.alias("test")).groupBy("stratum", "test.rule", "test.order", "test.cutoff")
               .agg(F.sum("test.wrong").alias("wrong"), F.count(F.lit(1)).alias("good")))
    strata = holdout.agg(F.count_distinct(F.coalesce("stratum", F.lit(""))).alias("strata"))
    rate = false_rejections / len(CUTOFFS)
    # with more wrong than expected a cutoff can't pass, and needs no sum
    chance = F.when(F.col("wrong") > rate * F.col("good"), F.lit(1.0)).otherwise(
        binomial_tail(F.col("wrong"), F.col("good"), rate))
    passed = counted.join(F.broadcast(strata)).withColumn("passed", chance <= error / (len(CUTOFFS) * F.col("strata")))
    so_far = Window.partitionBy("stratum", "rule").orderBy("order")
    return (passed.withColumn("passed", F.min("passed").over(so_far)).where("passed")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          stratum_column: str = "lang", label_column: str = "quality", false_rejections: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """One row per document with its measures, base_failed and kept.

    base_failed documents have fewer than ten words, or over a fifth of them in
    repeated five-word windows.  The others are kept unless a certified cutoff of
    their stratum rejects them.  Documents labelled 1 that pass the base rules
    are the holdout.  Null texts are empty; null strata form a stratum of their
    own; null labels and labels without a document are ignored, and of an id's
    different labels the lowest counts.  Repeated rows are judged alike.
    """
    measured = materialize(measures(docs, id_column, text_column, stratum_column), "measures")
    good = (labels.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("label"))
            .where("label = 1").select("id"))
    ratios = _ratios()
    holdout = (measured.where(~F.col("base_failed")).join(good, "id", "left_semi")
               .select("stratum", *(ratio.alias(rule) for rule, ratio in ratios.items())))
    cutoffs = (certify(holdout, false_rejections, error).groupBy(F.col("stratum").alias("of"))
               .agg(*(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"cut_{rule}") for rule in CUTOFFS)))
    rejected = F.lit(False)
    for rule, ratio in ratios.items():
        rejected = rejected | F.coalesce(ratio > F.col(f"cut_{rule}"), F.lit(False))
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")))

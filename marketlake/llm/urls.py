"""URL filter: names in urls cut into words, then a naive Bayes verdict on the words.

Names in hosts and paths, such as ``freebets``, join words without a mark.  A unigram
model of the pages' own words finds the likeliest cut of each different name by Viterbi
search; the candidates of a name meet the word counts in a join, so the
vocabulary is never held in one place.  Multinomial naive Bayes then scores the
words of host and path.  It learns from all urls: those whose words name an
unwanted topic are its examples to block, so that words which keep such company
count too.  Allow and block rules for domains come before the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.session import materialize

# Words that name topics to block.
UNWANTED = ("casino", "bet", "bets", "betting", "poker", "slots", "jackpot", "gambling", "porn", "xxx", "sex",
            "adult", "escort", "pills", "viagra", "pharma", "spam", "ads", "ad", "popup", "warez", "torrent", "crack")
# Everyday words of host names, which page texts may lack.
EVERYDAY = ("www", "blog", "shop", "news", "free", "win", "cheap", "track", "farm", "online", "store", "best", "my",
            "the", "web", "info", "home", "forum", "wiki", "mail", "cdn", "img", "app", "example", "com", "net", "org")
LONGEST_WORD = 20
# Letters of any script, and short numbers right after letters, as in bet365.  Other numbers tell pages apart, not topics.
NAME = r"[\p{L}\p{M}]{2,}|(?<=[\p{L}\p{M}])\p{Nd}{2,4}(?!\p{Nd})"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, where the path starts as given."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, allow) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Likeliest words of a name: Viterbi search over unigram probabilities.

    A string that is no known word has a probability that falls tenfold with
    each letter, so unknown names stay in one piece rather than fall apart.
    """
    best, cut = [0.0] + [-np.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - LONGEST_WORD), end)
        for start in starts if end < len(name) or 0 in starts else (0, *starts):   # the whole name may be one word
            word = name[start:end]
            size = end - start
            known = counts.get(word, 0)
            chance = np.log(known / total) if known else -np.log(total) - size * np.log(10)
            if best[start] + chance > best[end]:
                best[end], cut[end] = best[start] + chance, start
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def word_counts(pages: DataFrame, html_column: str) -> DataFrame:
    """How often each word occurs in the text of all pages."""
    text = F.regexp_replace(F.lower(F.col(html_column)), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return (pages.select(F.explode(F.regexp_extract_all(text, F.lit(rf"[\p{{L}}\p{{M}}]{{2,{LONGEST_WORD}}}"), 0)).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def segment_texts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Columns text and words (array) of different texts with their names, given a table of word counts."""
    words = materialize(words, "words")
    total = 1 + (words.agg(F.sum("n")).first()[0] or 0)
    given = {w: max(2, total // 10_000) for w in (*UNWANTED, *EVERYDAY)}
    names = texts.select("text", F.posexplode("names").alias("at", "name"))
    size = F.length("name")
    starts = F.sequence(F.lit(1), size - 1)
    parts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(2), F.least(F.lit(LONGEST_WORD), size - i + 1)), lambda n: F.substring("name", i, n))))
    candidates = names.select("name").distinct().select("name", F.explode(F.array_distinct(parts)).alias("word"))
    known = (candidates.join(words, "word").groupBy("name")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [{**dict(c or {}), **given} for c in batch["counts"]]
            yield pd.DataFrame({"name": batch["name"], "words": [
                segment(n, c, total) for n, c in zip(batch["name"], counts)]})

    cuts = (names.select("name").distinct().join(known, "name", "left")
            .mapInPandas(cut, "name string, words array<string>"))
    found = names.join(cuts, "name").groupBy("text").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "words"))), lambda part: part["words"])).alias("words"))
    return texts.join(found, "text", "left").select("text", F.coalesce("words", F.array().cast("array<string>")).alias("words"))


def word_odds(words: DataFrame) -> DataFrame:
    """Columns word and odds, the log-odds for blocking, given how often each class has a word."""
    counts = materialize(words.groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow")), "word-classes")
    total = counts.agg(F.coalesce(F.sum("block"), F.lit(0)).alias("block"), F.coalesce(F.sum("allow"), F.lit(0)).alias("allow"),
                       F.greatest(F.count(F.lit(1)), F.lit(1)).alias("used")).first()
    chance = lambda name: F.log((F.col(name) + 1) / F.lit(float(total[name] + total["used"])))
    return counts.select("word", (chance("block") - chance("allow")).alias("odds"))


def judge(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url",
          html_column: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, words and score.

    verdict is the longest fitting rule's, else block if the model gives blocking
    a higher probability.  score is the log-odds for blocking.  Urls that are null
    or have no ``://`` have an empty host and path, no words, and only the
    classes' shares for a score.  Repeated rows are judged alike.
    """
    pages = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"),
                         path_of(F.col(url_column)).alias("path"), F.col(html_column).alias("html"))
    readable = F.lower(F.coalesce(F.try_url_decode("text"), "text"))     # paths spell most scripts as %C3%A9
    names = F.regexp_extract_all(readable, F.lit(NAME), 0)
    hosts = pages.select(F.col("host").alias("text")).distinct().withColumn("names", F.array_distinct(names))
    paths = pages.select(F.lower("path").alias("text")).where("text != ''").distinct().withColumn("names", names)
    texts = segment_texts(hosts.unionByName(paths), word_counts(pages, "html"))
    mark = F.when(F.col("text").startswith("/"), "/").otherwise("")     # starts every path but no host
    texts = materialize(texts.select("text", F.transform("words", lambda w: F.concat(mark, w)).alias("words")), "url-words")
    unwanted = F.array(*(F.lit(slash + word) for word in UNWANTED for slash in ("", "/")))
    pages = pages.drop("html").withColumn("_path", F.lower("path"))

    def with_texts(found: DataFrame, *columns: str) -> DataFrame:
        """pages with the given columns of their host, and of their path after ``path_``."""
        of_host = found.select(F.col("text").alias("host"), *columns)
        of_path = found.select(F.col("text").alias("_path"), *(F.col(c).alias(f"path_{c}") for c in columns))
        return pages.join(of_host, "host").join(of_path, "_path", "left")

    named = with_texts(texts.select("text", F.arrays_overlap("words", unwanted).alias("named")), "named").select(
        "host", "_path", (F.col("named") | F.coalesce("path_named", F.lit(False))).alias("block"))
    classes = named.agg(F.count_if("block"), F.count_if(~F.col("block"))).first()
    prior = math.log((classes[0] + 1) / (classes[1] + 1))
    held = (named.select("block", F.explode(F.array("host", "_path")).alias("text")).where("text != ''").groupBy("text")
            .agg(F.count_if("block").alias("block"), F.count_if(~F.col("block")).alias("allow")))
    words = texts.select("text", F.explode("words").alias("word"))
    odds = word_odds(held.join(words, "text").select("word", "block", "allow"))
    sums = words.join(odds, "word").groupBy("text").agg(F.aggregate(     # sorted, so that equal words have equal sums
        F.array_sort(F.collect_list("odds")), F.lit(0.0), lambda total, x: total + x).alias("odds"))
    judged = materialize(texts.join(sums, "text", "left").select("text", "words", F.coalesce("odds", F.lit(0.0)).alias("odds")),
                         "url-odds")
    scored = with_texts(judged, "words", "odds").select(
        "id", "host", "path", F.concat("words", F.coalesce("path_words", F.array().cast("array<string>"))).alias("words"),
        (F.lit(prior) + F.col("odds") + F.coalesce("path_odds", F.lit(0.0))).alias("score"))
    ruled = scored.withColumn("match", match_rules(F.col("host"), F.col("path"), rules))
    allowed = F.coalesce("match.allow", F.col("score") <= 0)
    return ruled.select("id", "host", "path", F.col("match.rule").alias("rule"),
                        F.when(allowed, "allow").otherwise("block").alias("verdict"), "words", "score")

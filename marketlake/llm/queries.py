"""Training-data jobs over a folder of Parquet tables, one function each.

Every function takes the session and the folder, reads whole tables and
returns one row per document, page or message.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlake.llm import bpe, mixing, quality, repeats, sentencepiece_bpe, simhash, toxicity, urls, warc


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """A byte-level BPE file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(text: Column, path: str | None = None) -> Column:
    return bpe.encode(text, vocabulary(path))


def bpe_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they decode to."""
    encoded = read(spark, folder, "documents").select("doc_id", token_ids(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary(path)), 256).alias("decoded_sha256"))


def sentencepiece_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token count of each document under a SentencePiece model, with digests of ids and decoded text.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    model = sentencepiece_bpe.Model.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("pieces.ids", ","), 256).alias("ids_sha256"),
        F.sha2(sentencepiece_bpe.decode(F.col("pieces.ids"), model), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document and the smallest doc_id that near-duplicate links reach."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once 50-byte strings of documents with smaller ids go."""
    cut = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"), length=50)
    removed = F.aggregate(F.transform("removed", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      removed.alias("n_removed"), (F.size("removed") / 2).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


TOXIC_FROM = 0.7


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Lexicon learned from the labels of documents that aren't held out."""
    return toxicity.learn(docs, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; predicted is 1 from a score of 0.7 on."""
    docs = read(spark, folder, "documents")
    lexicon = toxicity_lexicon(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs certified for each language."""
    judged = quality.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.withColumnRenamed("id", "doc_id").withColumnRenamed("stratum", "lang")


# Domain rules in order of their length; the longest that fits decides.
URL_RULES = (
    urls.Rule("com", "/", True), urls.Rule("net", "/es/", False), urls.Rule("net", "/fr/", False),
    urls.Rule("example.com", "/en/", False), urls.Rule("www.example.com", "/en/", True))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed: by a domain rule, else by the words of its host and path."""
    judged = urls.judge(read(spark, folder, "pages"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and read the records back."""
    archives = warc.archive_pages(read(spark, folder, "pages"), min_bytes=0)
    records = warc.read_archives(archives, payload=False)
    page = lambda c: F.expr(f"try_cast({c} AS BIGINT)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "url")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in a mix of all sources, weighted by the square roots of their sizes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("size"))
    return mixing.mix(docs, size=F.col("size"))

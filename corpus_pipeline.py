"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  run() stores every stage's result as Parquet and hands
it to the next, so a failed run can go on from the last stage that ended.

Null texts count as empty everywhere and stay null.  They are never toxic, hold no
repeats and have no tokens.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm import mixing, queries, repeats, simhash, toxicity
from marketlake.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7; repeated rows are scored alike."""
    lexicon = queries.toxicity_lexicon(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), lexicon) < queries.TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that SimHash links: three-word shingles, at most two differing bits.

    The smallest doc_id stays.  Repeated rows are one group, and so are all texts without words.
    """
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the 50-byte strings that documents with smaller ids hold.

    Rows with equal or null ids don't cut each other.
    """
    cut = repeats.remove_repeats(docs, length=50, as_text=True)
    return cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept"))).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their mix_slot: read in its order, sources keep to their target weights.

    A null source is one of its own; documents of one block share a slot.
    """
    mixed = mixing.mix(docs)
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot").select(
        *(c for c in docs.columns if c != "mix_slot"), "mix_slot")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, mix_slot and token ids of each document; mix_slot restores the mix from files in any order."""
    return docs.select("doc_id", "source", "mix_slot", queries.token_ids(F.col("text")).alias("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_by_source),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the corpus that all stages leave of the documents in sf_dir."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""The corpus keeps what the mix decided, whatever order its files are read in."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import bpe, mixing, queries


def test_tokens_keep_the_place_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(queries, "token_ids", F.length)     # a stand-in that needs no vocabulary
    docs = spark.createDataFrame([(i, "x" * 300_000, "ab"[i % 4 == 0]) for i in range(40)],
                                 "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_by_source(spark, docs, "")
    got = corpus_pipeline.token_ids(spark, mixed, "").collect()
    want = {r.doc_id: r.mix_slot for r in mixing.mix(docs).collect()}
    assert {r.doc_id: r.mix_slot for r in got} == want and len(set(want.values())) > 30


def test_whole_run(spark, tmp_path):
    """Toxic texts, near copies and shared passages go; null, empty and clean texts have their defined result."""
    rng = random.Random(8)
    words = lambda count: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count))
    passage, text = words(30), words(80)
    rows = [(1, text, "a"), (2, text, "a"), (2, text, "a"), (3, None, "b"), (4, "", None), (5, words(40) + " " + passage, "b"),
            (6, passage + " " + words(40), None), (7, "You idiot, you worthless pathetic scum, you moron", "a")]
    table = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    folders = {"full": table, "empty": table.limit(0)}
    for name, docs in folders.items():
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / name / "labels.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()}
    assert sorted(got) == [1, 3, 5, 6]                   # 3 and 4 both have no words
    assert list(got[3].ids) == [] and got[1].source == "a"
    decoded = spark.createDataFrame([(i, r.ids) for i, r in got.items()], "id long, ids array<int>").select(
        "id", bpe.decode(F.col("ids"), queries.vocabulary()).alias("text")).collect()
    texts = {r.id: r.text for r in decoded}
    assert texts[1] == text and texts[5] == rows[5][1] and texts[6].strip() == rows[6][1][len(passage):].strip()
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0

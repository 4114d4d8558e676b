"""BPE ids equal the tokenizers library's, and decoding gives the text back."""

import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
VOCABULARY = bpe.Vocabulary.read(PATH)
LIBRARY = Tokenizer.from_file(PATH)
# texts made up for this test: runs, marks, odd white space, other scripts
ODD = ["", " ", "aaaaaaa aaa", "it's they'll 'S", "a<|endoftext|> b<|endoftext|><|endoftext|>", "x  \n\n y",
       "a\x1c\x1db\x85c　d e ​", "漢字かな 🙂🙂 ١٢٣ ½²ª é", "\t\ta  ", "-" * 70 + "word" * 500]


def test_ids_match_the_library_and_texts_come_back(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None, ODD[2]])], "id int, text string")
    got = (rows.select("id", "text", bpe.encode(F.col("text"), VOCABULARY).alias("ids"))
           .select("*", bpe.decode(F.col("ids"), VOCABULARY).alias("back")).collect())
    assert len(got) == len(ODD) + 2
    for row in got:
        assert row.ids == LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aeth's 1½é\n\t漢🙂<|>., \x1f")), max_size=6))
def test_any_text(texts):
    ids, counts = bpe.Encoder(VOCABULARY).encode(texts)
    want = [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 3)
    encoder = bpe.Encoder(VOCABULARY)
    for text in ["one two three four five", "six seven one two", "three six"]:
        assert encoder.encode([text])[0].tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(bpe.encode(F.col("text"), VOCABULARY)).count() == 0


def test_missing_file_is_an_error():
    with pytest.raises(FileNotFoundError):
        bpe.Vocabulary.read("/no/such/file.json")

"""Ids, byte spans and decoded texts equal the sentencepiece library's."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from marketlake.llm import sentencepiece_bpe as own

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# made up for this test: spaces, marks, odd white space, unknown and decomposable characters
LETTERS = [" ", " ", "a", "b", "the", "é", "À", "ｱ", "㍿", "　", "漢", "\n", "▁", "\0", "🙂", "<s>", "�", "ﬁ", "1", "½"]
ODD = ["", " ", "   ", "a", "  a  ", "a" * 300, "x" + " " * 90 + "y", "-" * 70 + "word" * 500, "漢字" * 200]


def texts(seed, count):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choices(LETTERS, k=rng.randrange(12))) for _ in range(count)]


def model_file(folder, rule, trim, prefix, byte_fallback=True):
    """The model with another character map and other rules for spaces."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(PATH, "rb") as file:
        proto.ParseFromString(file.read())
    if rule:
        map_only = sentencepiece_model_pb2.ModelProto()
        map_only.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = map_only.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = trim
    proto.normalizer_spec.add_dummy_prefix = prefix
    if not byte_fallback:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == own.BYTE:
                piece.type, piece.piece = own.NORMAL, "" + piece.piece
    path = os.path.join(folder, "variant.model")
    with open(path, "wb") as file:
        file.write(proto.SerializeToString())
    return path


@pytest.mark.parametrize("rules", [
    None, (None, True, True), (None, False, False), ("nfkc", False, True), ("nmt_nfkc", True, True),
    ("nmt_nfkc_cf", True, False), ("nmt_nfkc", True, True, False)])
def test_pieces_and_their_places_match_the_library(tmp_path, rules):
    path = model_file(tmp_path, *rules) if rules else PATH
    library, encoder = SentencePieceProcessor(model_file=path), own.Encoder(own.Model.read(path))
    some = texts(1, 400)
    ids, starts, ends, counts = (x.tolist() for x in encoder.encode(some))
    at = 0
    for text, count in zip(some, counts):
        want = library.encode(text, return_type="proto").pieces
        got = list(zip(ids, starts, ends))[at:at + count]
        assert got == [(p.id, p.begin, p.end) for p in want], text
        at += count
    assert at == len(ids)


@pytest.mark.parametrize("rules", [None, (None, True, True), (None, False, False)])
def test_any_ids_decode_as_in_the_library(spark, tmp_path, rules):
    path = model_file(tmp_path, *rules) if rules else PATH
    library, model = SentencePieceProcessor(model_file=path), own.Model.read(path)
    rng = random.Random(2)
    pick = lambda: rng.choice([0, 1, 2, 3 + rng.randrange(256), 259 + rng.randrange(400), 29000, 28705])
    lists = [[pick() for _ in range(rng.randrange(7))] for _ in range(800)]
    rows = spark.createDataFrame(list(enumerate(lists)), "id int, ids array<int>")
    for row in rows.select("ids", own.decode(F.col("ids"), model).alias("text")).collect():
        assert row.text == library.decode(row.ids), row.ids


def test_columns(spark):
    """Null and empty texts have no pieces; repeated rows and other columns stay."""
    library, model = SentencePieceProcessor(model_file=PATH), own.Model.read(PATH)
    some = [*texts(3, 50), None, ODD[4]]
    rows = spark.createDataFrame([(t, i, i) for i, t in enumerate(some)], "text string, row int, pieces int").repartition(3)
    got = own.encode(rows, model).collect()
    assert sorted(r.row for r in got) == list(range(len(some)))
    for row in got:
        assert row.text == some[row.row]
        assert row.pieces.ids == library.encode(row.text or "")
        data = (row.text or "").encode()
        assert b"".join(data[a:b] for a, b in zip(row.pieces.starts, row.pieces.ends)) == data
    assert own.encode(rows.limit(0), model).count() == 0


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(own, "WORDS_KEPT", 3)
    library, encoder = SentencePieceProcessor(model_file=PATH), own.Encoder(own.Model.read(PATH))
    for text in ["one two three four five", "six seven one two", "three six"]:
        assert encoder.encode([text])[0].tolist() == library.encode(text)


def test_other_models_are_refused(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError):
        own.Model.read(str(path))

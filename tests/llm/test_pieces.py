"""Piece ids against the library that defines the model format."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from matchlake.llm.pieces import PieceModel, decode_pieces, encode_pieces

TEXTS = ["", " ", "   ", "a", "  a  b ", "\n x\ty", "é ① 語 ", "\x00a", "<s>a</s>", "ab" * 3000, "x" * 500,
         "The same words, the same words, the same words."]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_round_trip(spark, model_file):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("aeinrst  .,-é\n") for _ in range(rng.randint(1, 90))) for _ in range(300)]
    expected = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(texts)
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(None, None, None, None), (0, texts[0], 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, row string").repartition(3)
    found = decode_pieces(encode_pieces(docs, model_file), model_file).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.decoded == r.text
        assert r.ids == (None if r.text is None else expected[r.doc_id])
    assert encode_pieces(docs.limit(0), model_file).count() == 0


def test_unigram_segmentation_is_the_best(model_file, tmp_path):
    """The same pieces, declared as a unigram model with made-up scores."""
    rng = random.Random(5)
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.uniform(5, 15)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    texts = [" ".join("".join(rng.choice("aeinrstlo") for _ in range(rng.randint(1, 14))) for _ in range(30))
             for _ in range(60)] + TEXTS[:-3]
    assert [i.tolist() for i in PieceModel(str(path), unigram=True).encode(texts)] == \
        sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)


def test_words_met_again_are_not_merged_again(model_file, monkeypatch):
    model = PieceModel(model_file)
    first, long = model.encode(["the same words", None, "x" * 500])[0], model.encode(["x" * 500])[0]
    assert all(len(word) < 100 for word in model.seen) and len(long)
    monkeypatch.setattr(model, "_word_ids", None)
    assert model.encode(["the same words the same"])[0].tolist() == [*first, *first[:2]]

"""SentencePiece ids against the library's own on whole texts."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from meteolake.llm.queries import piece_round_trip
from meteolake.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces, words_are_separate

from .rows import documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  two  spaces\n\n\tand tabs ", "▁a▁▁b ▁ c", "<s> </s> <unk> <0x41>", "é東京 🙂", "\x00x\x01", "aaaa" * 900,
         " " * 70 + "x" + " " * 33, "a ▁", prose(1, 300)]


def library_ids(model: bytes, texts):
    return sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts, add_bos=True, add_eos=True)


def random_texts(n: int) -> list[str]:
    pick = random.Random(4)
    return ["".join(pick.choices(" ▁ ab\nthe<s>é1🙂", k=pick.randrange(12))) for _ in range(n)]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(MODEL, "rb") as file:
        return file.read()


def test_same_ids_as_the_library(model):
    texts = TEXTS + random_texts(3000)
    encoder = PieceEncoder(model)
    assert encoder.separate
    for _ in range(2):  # the second time from the table
        assert [ids.tolist() for ids in encoder.encode(texts)] == library_ids(model, texts)


def test_a_model_that_trims_texts_segments_them_whole(model):
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    changed.normalizer_spec.remove_extra_whitespaces = True
    trims = changed.SerializeToString()
    assert not words_are_separate(trims)
    assert [ids.tolist() for ids in PieceEncoder(trims).encode(TEXTS)] == library_ids(trims, TEXTS)


def test_pieces_with_a_mark_inside_join_words(model):
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    changed.pieces.add(piece="▁of▁the", score=-1.0)
    assert not words_are_separate(changed.SerializeToString())


def test_round_trip_of_odd_rows(spark, model):
    docs = documents(spark, [*TEXTS, None, TEXTS[3]], piece_ids="old", decoded="old")
    rows = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = np.frombuffer(row["piece_ids"], "<u4").tolist()
        assert ids == library_ids(model, [row["text"] or ""])[0] and row["decoded"] == library.decode(ids)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_every_document_of_the_table_has_a_row(spark, sf0001):
    rows = piece_round_trip(spark, sf0001)
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    with open(MODEL, "rb") as file:
        sizes = dict(zip(texts, map(len, library_ids(file.read(), [t or "" for t in texts.values()])), strict=True))
    assert {r["doc_id"]: r["n_tokens"] for r in rows.collect()} == sizes

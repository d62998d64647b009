"""Byte-pair encoding against the tiktoken library, and exact round trips."""

import os

import numpy as np
import pytest
import tiktoken

from meteolake.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, decode_documents, encode_documents, read_ranks

from .rows import documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", " ", "a", "  two  spaces\n\n\tand tabs ", "it's we'll I'D", prose(1, 500), "aaaa" * 900, "ab" * 700 + " end",
         "déjà vu – 東京 🙂🙂 ½ ²", "\x00\x01\x7f", "12345 67-89", "<|endoftext|>", "=" * 300 + "-" * 300]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(RANKS)


def test_same_ids_as_the_library(ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = BytePairEncoder(ranks)
    for _ in range(2):  # the second time from the cache
        assert [ids.tolist() for ids in encoder.encode(TEXTS)] == [library.encode_ordinary(t) for t in TEXTS]


def test_round_trip_of_odd_rows(spark):
    docs = documents(spark, [*TEXTS, None], token_ids="old", n_tokens="old")
    encoded = encode_documents(docs, RANKS)
    rows = decode_documents(encoded, RANKS).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
        assert row["n_tokens"] == len(np.frombuffer(row["token_ids"], "<u4"))


def test_empty_table(spark):
    assert encode_documents(documents(spark, ["x"]).limit(0), RANKS).count() == 0

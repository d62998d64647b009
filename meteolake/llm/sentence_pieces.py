"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece marks white space and prepends one mark to every text. When no piece of a
model holds a mark after another character, pieces cannot cross from one marked word into
the next. Each distinct marked word is then segmented once per worker, and the ids of a
text are joined back from that table by the words' positions. Models for which this does
not hold (or that change the text before segmenting) segment every distinct text whole.

Defined results: null text is the empty text, of the begin and end ids alone. Texts of any
length are encoded whole. Null ids decode to the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from meteolake.llm.byte_bpe import PieceCache

MARK = "▁"
#: White space or marks and what follows them up to the next white space or mark.
MARKED_WORD = f"[ {MARK}]+[^ {MARK}]*"
WHOLE_TEXT = r"(?s).+"


def words_are_separate(model: bytes) -> bool:
    """Whether marked words can be segmented on their own: pieces have marks only in front, and texts stay as they are."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, user_defined = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    return (plain and not spec.trainer_spec.treat_whitespace_as_suffix and any(piece.piece == MARK for piece in spec.pieces)
            and all(MARK not in piece.piece.lstrip(MARK) and piece.type != user_defined for piece in spec.pieces))


class PieceEncoder:
    """Encodes and decodes with one model; lives in a Python worker."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.separate = words_are_separate(model)
        self.table = PieceCache(self._segment, MARKED_WORD if self.separate else WHOLE_TEXT)
        self.first, self.last = ([i] if i >= 0 else [] for i in (self.library.bos_id(), self.library.eos_id()))

    def _segment(self, words: list[str]) -> list[list[int]]:
        # The library prepends a mark, which stands for the one that each word has in front; but it finds nothing in no text.
        found = self.library.encode([word[1:] for word in words], num_threads=1)
        return [ids or [self.library.piece_to_id(MARK)] for ids in found] if self.separate else found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids (unsigned 32-bit) of every text between the begin and end ids."""
        found = self.table.encode([text and " " + text for text in texts])
        return [np.concatenate([self.first, ids, self.last]).astype("<u4") for ids in found]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([row.tolist() for row in ids], num_threads=1)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder; its next task starts with the words already known."""
    return PieceEncoder(model)


class PieceModel:
    """Column functions for one model file, which is read where the job is planned and broadcast (under a megabyte)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            model = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(model.value)
            for texts in batches:
                yield pd.Series([ids.tobytes() for ids in encoder.encode([t if t is not None else "" for t in texts])], dtype=object)

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(model.value)
            for rows in batches:
                yield pd.Series(encoder.decode([np.frombuffer(ids or b"", "<u4") for ids in rows]), dtype=object)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Piece ids as little-endian unsigned 32-bit integers, end to end."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def encode_pieces(docs: DataFrame, model_path: str, *, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in ``ids`` (replaced if it exists)."""
    return docs.withColumn(ids, PieceModel(docs.sparkSession, model_path).encode(F.col(text)))


def decode_pieces(docs: DataFrame, model_path: str, *, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for in ``out``."""
    return docs.withColumn(out, PieceModel(docs.sparkSession, model_path).decode(F.col(ids)))

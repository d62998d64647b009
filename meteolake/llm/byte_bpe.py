"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is cut by the tokenizer's split pattern; every distinct piece is encoded once
per worker and cached. Pieces of similar length form one padded matrix of token ids.
In each round every row merges its leftmost pair of lowest rank, found through a hashed
pair table; finished rows leave the matrix and the others close the gap, so the matrix
shrinks by one column a round.

Null text is the empty text and has no tokens. Texts of any length are encoded whole;
single pieces longer than ``LONGEST_ROW`` bytes merge through a heap instead, which gives
the same ids without a round per merge.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.plain_pieces import NOT_PLAIN, PlainPieces

#: How the published byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pattern spelled out for texts in Latin script, which Python's own engine splits
#: about twice as fast: letters and numbers up to U+024F.
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
LATIN_PATTERN = (SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{LATIN_LETTERS}{LATIN_NUMBERS}]")
                 .replace(r"\p{L}", f"[{LATIN_LETTERS}]").replace(r"\p{N}", f"[{LATIN_NUMBERS}]"))
#: Characters beyond, and the separators that the two engines class differently.
NOT_LATIN = re.compile("[\x1c-\x1f\u0250-\U0010ffff]")

LONGEST_ROW = 256        # bytes of a piece that is encoded in a matrix
ROWS_PER_MATRIX = 20_000
SPLIT_TOGETHER = 500_000 # characters of plain texts that are split together
CACHED_PIECES = 400_000  # distinct pieces a worker remembers before it starts afresh
NO_RANK = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their union."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, ids = np.array([p[0] for p in pairs], np.int64), np.array([p[1] for p in pairs], np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]      # of several claims to a slot one stays
            placed = self.keys[slots] == keys
            self.ids[slots[placed]] = ids[placed]
            keys, ids, slots = keys[~placed], ids[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the united pairs; ``NO_RANK`` where a pair does not merge (or a side is padding)."""
        keys = left.astype(np.int64) << 32 | (right.astype(np.int64) & 0xFFFFFFFF)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ids[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -2))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ids[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class PieceCache:
    """Encodes texts piece by piece and remembers the ids of every distinct piece.

    ``encode_pieces`` returns the token ids of new pieces. The memory is bounded: after
    ``remembered`` pieces a worker starts afresh.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], pattern: str = SPLIT_PATTERN, remembered: int = CACHED_PIECES):
        self.remembered, self.encode_pieces, self.split_any = remembered, encode_pieces, regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self.split_any
        self.may_be_plain = pattern == SPLIT_PATTERN
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.plain = PlainPieces(self.known.__getitem__)
        self.flat, self.starts, self.sizes = (np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of every text."""
        if len(self.known) > self.remembered:
            self._forget()
        numbers: list = [None] * len(texts)
        plain, characters = [], 0
        for i, text in enumerate(texts):
            if self.may_be_plain and not NOT_PLAIN.search(text):
                plain.append(i)
                characters += len(text)
                if characters >= SPLIT_TOGETHER:
                    self._number_plain(texts, plain, numbers)
                    plain, characters = [], 0
                continue
            pieces = (self.split_any if NOT_LATIN.search(text) else self.split_latin)(text)
            numbers[i] = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        if plain:
            self._number_plain(texts, plain, numbers)
        if self.known.new:
            self._remember(self.encode_pieces(self.known.new))
            self.known.new = []
        return [self._gather(n) for n in numbers]

    def _number_plain(self, texts: list[str], plain: list[int], numbers: list) -> None:
        for i, found in zip(plain, self.plain.numbers([texts[i] for i in plain]), strict=True):
            numbers[i] = found

    def _remember(self, encoded: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat])

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[numbers] - ends + sizes, sizes)
        return self.flat[shift + np.arange(len(shift))]


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; lives in a Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.encode = PieceCache(self._encode_pieces, pattern).encode

    def _encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """Token ids of distinct pieces, one matrix per length bucket."""
        pieces = [text.encode() for text in texts]
        encoded: list = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                encoded[i] = [self.ranks[piece]]
            elif len(piece) > LONGEST_ROW:
                encoded[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for rows in buckets.values():
            for at in range(0, len(rows), ROWS_PER_MATRIX):
                part = rows[at : at + ROWS_PER_MATRIX]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part]), strict=True):
                    encoded[i] = ids
        return encoded

    def _merge_rows(self, pieces: list[bytes]) -> list[list[int]]:
        """Merge the rows of one length bucket together, one pair per row and round."""
        width = max(map(len, pieces))
        ids = np.full((len(pieces), width), -1, np.int32)
        for i, piece in enumerate(pieces):
            ids[i, : len(piece)] = self.byte_ids[np.frombuffer(piece, np.uint8)]
        out: list = [None] * len(pieces)
        rows = np.arange(len(pieces))
        union = self.pairs.union(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = union.argmin(1) if union.shape[1] else np.zeros(len(rows), np.int64)
            best = union[np.arange(len(rows)), at] if union.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                for i, row in zip(rows[done], ids[done].tolist(), strict=True):
                    out[i] = [x for x in row if x >= 0]
                rows, ids, union, at, best = rows[~done], ids[~done], union[~done], at[~done], best[~done]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            columns = columns[:-1]
            union = np.take_along_axis(union, columns + (columns >= at[:, None]), 1)
            right = at < ids.shape[1] - 1
            union[each[right], at[right]] = self.pairs.union(ids[each[right], at[right]], ids[each[right], at[right] + 1])
            left = at > 0
            union[each[left], at[left] - 1] = self.pairs.union(ids[each[left], at[left] - 1], ids[each[left], at[left]])
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one very long piece: a heap of pairs over a linked list."""
        ranks, n = self.ranks, len(piece)
        ends = list(range(1, n + 1))             # where the part that starts at i ends; 0: merged away
        before = list(range(-1, n - 1))

        def offer(i: int) -> None:
            if ends[i] < n and (rank := ranks.get(piece[i : ends[ends[i]]])) is not None:
                heapq.heappush(heap, (rank, i, ends[ends[i]]))

        heap: list[tuple[int, int, int]] = []
        for i in range(n):
            offer(i)
        while heap:
            _, i, end = heapq.heappop(heap)
            if not ends[i] or ends[i] >= n or ends[ends[i]] != end:
                continue                         # one of the two parts has changed since
            ends[ends[i]], ends[i] = 0, end
            if end < n:
                before[end] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : ends[i]]])
            i = ends[i]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class _Numbered(dict):
    """Numbers pieces in the order they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


_encoders: dict[tuple, BytePairEncoder] = {}


def _encoder(vocabulary, pattern: str) -> BytePairEncoder:
    """The worker's encoder for a broadcast vocabulary, built on first use."""
    key = (vocabulary.id, pattern) if hasattr(vocabulary, "id") else (id(vocabulary), pattern)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(vocabulary.value, pattern)
    return _encoders[key]


class Tokenizer:
    """Column functions for one vocabulary file; the file is read where the job is planned.

    The vocabulary (a fixed file of about a megabyte) is broadcast to the workers.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(vocabulary, pattern)
            for texts in batches:
                texts = [t if t is not None else "" for t in texts]
                yield pd.Series([ids.tobytes() for ids in encoder.encode(texts)], dtype=object)

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(vocabulary, pattern)
            for rows in batches:
                yield pd.Series([encoder.decode(np.frombuffer(r or b"", "<u4")) for r in rows], dtype=object)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids as little-endian unsigned 32-bit integers, end to end."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for."""
        return self._decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str, *, text: str = "text", ids: str = "token_ids",
                     count: str = "n_tokens") -> DataFrame:
    """``docs`` with the token ids of ``text`` and their number; existing columns of these names are replaced."""
    tokenizer = Tokenizer(docs.sparkSession, ranks_path)
    encoded = docs.withColumn(ids, tokenizer.encode(F.col(text)))
    return encoded.withColumn(count, (F.octet_length(ids) / 4).cast("long"))


def decode_documents(docs: DataFrame, ranks_path: str, *, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes decoded from ``ids``; invalid UTF-8 cannot arise from whole texts."""
    return docs.withColumn(out, Tokenizer(docs.sparkSession, ranks_path).decode(F.col(ids)))

"""Token files: the ids of many documents, compressed by a grammar.

Documents are written in id order to shards. Within a shard frequent pairs of ids are
repeatedly replaced by new symbols (Re-Pair), a round of the most frequent pairs at a
time, until no pair is frequent. A shard stores its rules, the expansion length of every rule, and the remaining
symbols; lengths lead to any id without expanding what comes before it. The end-of-document
id is never part of a pair, so symbols do not cross documents.

Defined results: null texts are empty texts and consist of the end id alone. Rows of equal
ids are written in the order of their text, rows without id first.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import PieceCache
from meteolake.llm.files import new_file, stored_file
from meteolake.llm.shared import written

END_ID = 2
SHARD_IDS = 1_000_000     # ids gathered before a shard is written
DOCUMENTS_AT_ONCE = 500   # read from a shard together
WORDS_AT_ONCE = 2_000     # new words that the tokenizer sees as one text
REMEMBERED = 1_000_000    # distinct pieces a worker keeps the ids of
RULES_PER_ROUND = 2_000
LEAST_COUNT = 8           # a pair must occur this often to earn a rule
NO_KEY = -(2**63)         # stands for a missing document id in a file

MAGIC = b"TOKG"
#: Magic, vocabulary size, documents, rules, symbols; then document ids (64 bits), their lengths, rules, rule lengths and symbols.
HEADER = "<4sIQII"

SHARDS = "shard string, part long, number long, n_documents long, n_ids long"


def _frequent(codes: np.ndarray) -> tuple[np.ndarray, bool]:
    """The most frequent pairs that earn a rule, a round's worth at most, and whether these are all."""
    codes = np.sort(codes)
    more = LEAST_COUNT - 1                      # the same pair so much further on: it is frequent
    again = np.zeros(max(0, len(codes) - more) + 2, bool)
    if len(codes) > more:
        np.equal(codes[more:], codes[:-more], out=again[1:-1])
    edges = np.flatnonzero(again[1:] != again[:-1])
    first, length = edges[::2], edges[1::2] - edges[::2]
    chosen = np.argsort(-length, kind="stable")[:RULES_PER_ROUND]
    return codes[first[chosen]], len(chosen) == len(first)


def _replace(symbols: np.ndarray, places: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """Replace non-overlapping occurrences of the rules' pairs at ``places``, leftmost first."""
    left, row = np.unique(rules[:, 0], return_inverse=True)
    right, column = np.unique(rules[:, 1], return_inverse=True)
    number = np.full((len(left) + 1, len(right) + 1), -1, np.int32)     # of the rule; symbols of no rule share a row or column
    number[row, column] = np.arange(len(rules))
    row_of, column_of = np.full(first, len(left), np.int32), np.full(first, len(right), np.int32)
    row_of[left], column_of[right] = np.arange(len(left)), np.arange(len(right))
    rows = row_of[symbols[places]]
    possible = np.flatnonzero(rows < len(left))
    places, rows = places[possible], rows[possible]
    at = number[rows, column_of[symbols[places + 1]]]
    match = np.flatnonzero(at >= 0)
    places, at = places[match], at[match]
    # In a run of overlapping pairs every other one is taken, from the first.
    run_start = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    position = np.arange(len(places)) - np.repeat(run_start, np.diff(np.append(run_start, len(places))))
    taken = position % 2 == 0
    places, at = places[taken], at[taken]
    out = symbols.copy()
    out[places] = at.astype(np.uint32) + np.uint32(first)
    keep = np.ones(len(symbols), bool)
    keep[places + 1] = False
    return out[keep]


def compress(ids: np.ndarray, vocabulary: int, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs of symbols), their expansion lengths, and the remaining symbols."""
    symbols = ids.astype(np.uint32)
    rules, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    newest = 0      # once all frequent pairs have rules, others can only arise with the symbols made since
    while True:
        inner = symbols != end_id
        inner = inner[:-1] & inner[1:]
        if newest:
            recent = symbols >= newest
            inner &= recent[:-1] | recent[1:]
        places = np.flatnonzero(inner)
        pairs, complete = _frequent(symbols[places].astype(np.int64) << 32 | symbols[places + 1])
        if not len(pairs):
            break
        new = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype(np.uint32)
        size = np.concatenate([np.ones(vocabulary, np.uint32), lengths])
        first = vocabulary + len(rules)
        symbols = _replace(symbols, places, new, first)
        newest = first if complete else 0
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, size[new].sum(1, dtype=np.uint32)])
    return rules, lengths, symbols


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(symbols) and symbols.max() >= vocabulary:
        compound = symbols >= vocabulary
        ends = np.cumsum(1 + compound)
        out = np.repeat(symbols, 1 + compound)
        pairs = rules[symbols[compound] - vocabulary]
        out[ends[compound] - 2], out[ends[compound] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def write_shard(out, keys: list[int | None], documents: list[np.ndarray], vocabulary: int, end_id: int = END_ID) -> None:
    rules, lengths, symbols = compress(np.concatenate(documents), vocabulary, end_id)
    out.write(struct.pack(HEADER, MAGIC, vocabulary, len(documents), len(rules), len(symbols)))
    out.write(np.array([NO_KEY if k is None else k for k in keys], "<i8").tobytes())
    for part in (np.array([len(d) for d in documents]), rules.ravel(), lengths):
        out.write(part.astype("<u4").tobytes())
    out.write(_pack(symbols, vocabulary + len(rules)))


def _pack(symbols: np.ndarray, known: int) -> bytes:
    """Two bytes a symbol, then a plane of single bits for each further bit that ``known`` symbols need."""
    planes = [np.packbits((symbols >> bit & 1).astype(bool)).tobytes() for bit in range(16, (known - 1).bit_length())]
    return b"".join([symbols.astype("<u2").tobytes(), *planes])


def _unpack(data: bytes, n: int, known: int) -> np.ndarray:
    if known > 1 << 16 and len(data) == 4 * n:      # files written before there were planes
        return np.frombuffer(data, "<u4").astype(np.uint32)
    symbols = np.frombuffer(data, "<u2", n).astype(np.uint32)
    for i, bit in enumerate(range(16, (known - 1).bit_length())):
        plane = np.frombuffer(data, np.uint8, -(-n // 8), 2 * n + i * -(-n // 8))
        symbols |= np.unpackbits(plane, count=n).astype(np.uint32) << bit
    return symbols


class Shard:
    """An opened shard: document lengths and random access to ids."""

    def __init__(self, file):
        magic, self.vocabulary, documents, rules, symbols = struct.unpack(HEADER, file.read(struct.calcsize(HEADER)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.keys = np.frombuffer(file.read(8 * documents), "<i8")
        read = lambda n: np.frombuffer(file.read(4 * n), "<u4")
        self.sizes, self.rules, lengths = read(documents), read(2 * rules).reshape(-1, 2), read(rules)
        self.symbols = _unpack(file.read(), symbols, self.vocabulary + rules)
        self.lengths = np.concatenate([np.ones(self.vocabulary, np.int64), lengths])
        self.ends = np.cumsum(self.lengths[self.symbols])

    @cached_property
    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """What every symbol stands for, end to end, and where each begins."""
        everything = expand(np.arange(len(self.lengths), dtype=np.uint32), self.rules, self.vocabulary)
        return everything, np.cumsum(self.lengths) - self.lengths

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only symbols that cover them are looked up."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        symbols, ends = self.symbols[first : last + 1], self.ends[first : last + 1] - before
        expanded, begins = self.expansions
        lengths = self.lengths[symbols]
        places = np.repeat(begins[symbols] - ends + lengths, lengths) + np.arange(ends[-1])
        return expanded[places[start - before : stop - before]]


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> tuple[Callable[[list[str]], list[np.ndarray]], int]:
    """Encode texts with a ``tokenizers`` definition, each distinct piece once; and the vocabulary's size.

    A Python worker keeps the encoder, so its next task starts with the pieces already known.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True      # their strings in a text are ordinary text
    size_of = np.zeros(tokenizer.get_vocab_size(), np.int64)    # in bytes: one character of a token's name each
    for token, i in tokenizer.get_vocab().items():
        size_of[i] = len(token)

    def encode_pieces(new: list[str]) -> list[list[int]]:
        encoded: list = [None] * len(new)
        words = [i for i, piece in enumerate(new) if piece[0] == " " and piece[1:].isalpha()]
        for at in range(0, len(words), WORDS_AT_ONCE):          # words with their space in front split again as they were
            part = words[at : at + WORDS_AT_ONCE]
            ids = np.array(tokenizer.encode_batch_fast(["".join(new[i] for i in part)], add_special_tokens=False)[0].ids)
            ends = np.searchsorted(np.cumsum(size_of[ids]), np.cumsum([len(new[i].encode()) for i in part])) + 1
            flat, start = ids.tolist(), 0
            for i, end in zip(part, ends.tolist(), strict=True):
                encoded[i], start = flat[start:end], end
        others = [i for i, ids in enumerate(encoded) if ids is None]
        for i, e in zip(others, tokenizer.encode_batch_fast([new[i] for i in others], add_special_tokens=False), strict=True):
            encoded[i] = e.ids
        return encoded

    return PieceCache(encode_pieces, remembered=REMEMBERED).encode, tokenizer.get_vocab_size()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, *, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into shards in ``folder``, in ascending id order; returns one row per shard (``SHARDS``)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, vocabulary = library_encoder(definition.value)
        held: list[np.ndarray] = []
        keys: list[int | None] = []
        ids, number, part = 0, 0, 0

        def flush() -> pd.DataFrame:
            with new_file(folder, ".tokens") as (path, out):
                write_shard(out, keys, held, vocabulary, end_id)
            return pd.DataFrame([(path, part, number, len(held), ids)], columns=[c.split()[0] for c in SHARDS.split(", ")])

        for batch in batches:
            for key, body, part in zip(batch["key"], encode([t if t is not None else "" for t in batch["text"]]), batch["part"], strict=True):
                keys.append(None if key is None else int(key))
                held.append(np.append(body, np.uint32(end_id)).astype(np.uint32))
                ids += len(held[-1])
                if ids >= SHARD_IDS:
                    yield flush()
                    keys, held, ids, number = [], [], 0, number + 1
        if held:
            yield flush()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    ordered = ordered.select(F.col("key").cast("string"), "text", F.spark_partition_id().cast("long").alias("part"))
    return written(ordered.mapInPandas(write, SHARDS), "token-shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary)."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    placed = written(shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")), "token-offsets")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["shard"], batch["base"], strict=True):
                with stored_file(path) as file:
                    shard = Shard(file)
                ends = np.cumsum(shard.sizes, dtype=np.int64)
                for at in range(0, len(ends), DOCUMENTS_AT_ONCE):
                    stop = ends[at : at + DOCUMENTS_AT_ONCE]
                    start = stop - shard.sizes[at : at + DOCUMENTS_AT_ONCE]
                    ids = shard.ids(int(start[0]), int(stop[-1]))
                    keys = shard.keys[at : at + DOCUMENTS_AT_ONCE]
                    yield pd.DataFrame({
                        "doc_id": pd.arrays.IntegerArray(keys.copy(), keys == NO_KEY),
                        "start": base + start, "ids": [ids[a:b].tobytes() for a, b in zip(start - start[0], stop - start[0], strict=True)]})

    readers = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(readers, "shard").mapInPandas(read, "doc_id long, start long, ids binary")

"""Benchmark decontamination: find test passages inside training texts.

Benchmark texts are cut into windows of consecutive words. The window hashes are
broadcast as a set; every training text slides the same windows over its words, looks the
hashes up and verifies each hit word by word. Words inside a verified window are hit.

The broadcast set is bounded: benchmarks with more windows than ``WINDOWS_AT_ONCE`` are
handled in several blocks of items, one scan of the texts per block, and the hits of all
blocks are united before anything is reported.

Defined results: null texts have no words; items without words match nothing; an item
without an id marks words but has no id to report.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.shared import written

WINDOW = 10
WINDOWS_AT_ONCE = 2_000_000
#: Runs of ASCII letters, digits and anything outside ASCII, in UTF-8 bytes.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Normalised words: A-Z in lower case, everything but letters and digits of ASCII a gap."""
    return WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _roll(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` word ids."""
    out = np.zeros(len(ids) - width + 1, np.uint64)
    for i in range(width):
        out = out * _FACTOR + ids[i : i + len(out)].astype(np.uint64)
    return out


class PassageIndex:
    """The windows of one block of benchmark items, by window length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str | None] = []
        windows: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            if ids:
                width = min(window, len(ids))
                for i in range(len(ids) - width + 1):
                    windows[width][tuple(ids[i : i + width])].add(len(self.names))
                self.names.append(name)
        self.by_width = {}
        for width, found in windows.items():
            owners = list(found.values())
            words = np.array(list(found), np.int64).reshape(-1, width)
            hashes = _roll(words.ravel(), width)[::width]       # of every row; windows across rows are passed over
            order = np.argsort(hashes, kind="stable")
            self.by_width[width] = (hashes[order], words[order], [sorted(owners[i]) for i in order.tolist()])

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurring window, and the items that those windows belong to."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        if not ids.any():
            return hit, items
        for width, (hashes, windows, owners) in self.by_width.items():
            if len(ids) < width:
                continue
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            possible = np.flatnonzero(unknown[width:] == unknown[:-width])
            if not len(possible):
                continue
            looked_up = _roll(ids, width)[possible]
            at = np.searchsorted(hashes, looked_up)
            found = np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == looked_up)
            for start, key, k in zip(possible[found].tolist(), looked_up[found], at[found].tolist(), strict=True):
                while k < len(hashes) and hashes[k] == key:      # different windows may share a hash
                    if np.array_equal(windows[k], ids[start : start + width]):
                        hit[start : start + width] = True
                        items.update(owners[k])
                    k += 1
        return hit, items


def passage_blocks(benchmark: DataFrame, *, item: str = "item_id", text: str = "text", window: int = WINDOW,
                   windows_at_once: int = WINDOWS_AT_ONCE, least_words: int = 1) -> Iterator[PassageIndex]:
    """The benchmark's items of at least ``least_words`` words as one or more indexes of bounded size.

    Items stream through the driver, which holds one block at a time.
    """
    block, size = [], 0
    for name, body in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        words = len(split_words(body))
        if words < least_words:
            continue
        n = max(1, words - window + 1)
        if block and size + n > windows_at_once:
            yield PassageIndex(block, window)
            block, size = [], 0
        block.append((name, body))
        size += n
    yield PassageIndex(block, window)


def passage_column(indexes: list[PassageIndex], text: Column) -> Column:
    """A struct for each text: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``items`` (sorted ids).

    Each index travels to the workers by broadcast of its own.
    """
    from pyspark.sql import SparkSession

    sc = SparkSession.active().sparkContext
    shared = [sc.broadcast(index) for index in indexes]

    @F.pandas_udf("n_words long, n_hit long, n_items long, items_sha256 string, items array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for body in texts:
                words = split_words(body)
                hit, names = np.zeros(len(words), bool), set()
                for index in shared:
                    own, items = index.value.find(words)
                    hit |= own
                    names |= {index.value.names[i] for i in items}
                items = sorted(names - {None})
                rows.append((len(words), int(hit.sum()), len(items), sha256(",".join(items).encode()).hexdigest(), items))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256", "items"])

    return find(text)


def with_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", out: str = "hits",
                  window: int = WINDOW, windows_at_once: int = WINDOWS_AT_ONCE, least_words: int = 1) -> DataFrame:
    """``docs`` with the struct of ``passage_column`` in ``out``, for a benchmark of any size.

    Of several blocks one at a time is broadcast; its hits are written by the digest of
    their text before the next block is built.
    """
    blocks = passage_blocks(benchmark, item=item, text=text, window=window, windows_at_once=windows_at_once,
                            least_words=least_words)
    first = next(blocks)
    second = next(blocks, None)
    if second is None:
        return docs.withColumn(out, passage_column([first], F.col(text)))
    sc = docs.sparkSession.sparkContext
    digest = F.sha2(F.col(text).cast("binary"), 256)

    def places_of(shared) -> Column:
        @F.pandas_udf("places array<int>, items array<string>")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for body in texts:
                    hit, items = shared.value.find(split_words(body))
                    rows.append((np.flatnonzero(hit).tolist(), sorted({shared.value.names[i] for i in items} - {None})))
                yield pd.DataFrame(rows, columns=["places", "items"])

        return find(F.col(text))

    found = []
    rest = chain([second], blocks)
    block = first
    del first, second
    while block is not None:
        shared = sc.broadcast(block)
        hits = docs.select(digest.alias("__digest"), places_of(shared).alias("found")).select("__digest", "found.*")
        found.append(written(hits.where(F.size("places") > 0), "benchmark-hits"))
        shared.destroy()
        block = next(rest, None)
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name))))
    united = written(reduce(DataFrame.unionByName, found).groupBy("__digest").agg(
        F.size(union("places")).alias("__n_hit"), union("items").alias("__items")), "united-hits")
    items = F.coalesce("__items", F.array().cast("array<string>"))
    return (docs.withColumn("__digest", digest).join(united, "__digest", "left").withColumn(out, F.struct(
        passage_column([], F.col(text))["n_words"].alias("n_words"), F.coalesce("__n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), items.alias("items")))
        .drop("__digest", "__n_hit", "__items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                        window: int = WINDOW, least_words: int = 1) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns stay as they are.

    Items of fewer than ``least_words`` words remove nothing: a word or two that a clean text
    may hold by chance are no sign of contamination.
    """
    found = with_passages(docs, benchmark, text=text, item=item, out="__hits", window=window, least_words=least_words)
    return found.where(F.col("__hits")["n_hit"] == 0).select(docs.columns)

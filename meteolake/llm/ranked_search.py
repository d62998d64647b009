"""Ranked lexical search: the best documents for every query text, exactly, by a sparse ball tree.

A document is a sparse vector with a whole-number weight for each of its terms, a query a
vector of term counts, and the score their inner product. Documents are held in ball
trees: each node knows the centroid of its documents and the radii that cover them, so no
document below it can score more than the centroid's score plus the query's length times
the radius. Two things keep that bound close for sparse vectors: terms that no document
of a node holds don't add to the query's length there, and common and rare terms have
radii of their own. A search opens the most promising node first and stops when no open
node can beat the documents found. Bounds are rounded upwards; leaves are scored in integers.

Queries are handled in blocks of bounded vocabulary and size. One scan of the texts per block keeps
only the terms that its queries name; the document counts cover all terms.

Defined results: null texts and texts without terms match nothing and do not count as
documents. Every row of the queries is ranked by itself, repeated ones too. Documents of
equal score are ordered by id, those without id last.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.decontamination import split_words
from meteolake.llm.shared import written

TOP = 10
TERMS_AT_ONCE = 50_000     # distinct terms of the queries searched together
QUERIES_PER_TERM = 40      # how many queries of one block may name a term, on average
TREE_DOCUMENTS = 2_048     # documents of one ball tree
LEAF_DOCUMENTS = 32
BANDS = 16                 # of terms by weight; each has its own radius in a node
LENGTH_PERCENT = 75        # how much of a document's weight depends on its length
#: Relative error that sums of up to a million doubles stay below.
ROUNDING = 1e-9
NO_ID = 2**63 - 1          # stands for a missing document id; sorts last

VECTORS = "doc_id long, length long, terms array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_values(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much a term counts in a document of ``lengths`` terms, by its occurrences there: more with more, but ever less so."""
    relative = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // total
    return 1_000_000_000 * counts // (1000 * counts + 8 * relative)


class BallTree:
    """A binary tree over sparse vectors of positive integers; no vector is empty. ``bands`` has the band of every term."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, bands: np.ndarray, leaf: int = LEAF_DOCUMENTS):
        self.vocabulary, self.terms = np.unique(terms, return_inverse=True)
        self.bands = bands[self.vocabulary]
        self.values, self.sizes, self.order = values.astype(np.int64), sizes.astype(np.int64), np.arange(len(sizes))
        self.spans: list[tuple[int, int]] = []                  # documents of each node
        self.children: list[tuple[int, int] | None] = []
        centroids: list[np.ndarray] = []
        radii: list[np.ndarray] = []
        stack: list[tuple[int, int, int | None]] = [(0, len(sizes), None)]
        while stack:
            first, last, parent = stack.pop()
            node = len(self.spans)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            self.spans.append((first, last))
            self.children.append(None)
            starts, part, weights = self._entries(first, last)
            centroid = np.bincount(part, weights, len(self.vocabulary)) / (last - first)
            own = np.bincount(self.bands, centroid * centroid, BANDS)
            place = np.repeat(np.arange(last - first) * BANDS, self.sizes[first:last]) + self.bands[part]
            per_band = lambda amounts: np.bincount(place, amounts, (last - first) * BANDS).reshape(-1, BANDS)
            squares = per_band(weights * weights)
            distances = squares - 2 * per_band(weights * centroid[part]) + own
            radii.append(np.sqrt(np.maximum(distances.max(0), 0) + ROUNDING * (squares.max(0) + own)))
            centroids.append(centroid)
            if last - first > leaf:
                self._split(first, last, distances.sum(1), starts, part, weights)
                middle = (first + last) // 2
                stack += [(middle, last, node), (first, middle, node)]
        self.centroids, self.radii = np.stack(centroids, 1), np.stack(radii, 1)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _entries(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        before, sizes = int(self.sizes[:first].sum()), self.sizes[first:last]
        span = slice(before, before + int(sizes.sum()))
        return np.cumsum(sizes) - sizes, self.terms[span], self.values[span].astype(np.float64)

    def _split(self, first: int, last: int, distances: np.ndarray, starts: np.ndarray, part: np.ndarray, weights: np.ndarray) -> None:
        """Order the documents from one that is far out towards the one farthest from it, so that halves lie apart."""
        sizes = self.sizes[first:last]

        def dense(i: int) -> np.ndarray:
            out = np.zeros(len(self.vocabulary))
            out[part[starts[i] : starts[i] + sizes[i]]] = weights[starts[i] : starts[i] + sizes[i]]
            return out

        one = dense(int(distances.argmax()))
        away = np.add.reduceat(weights * (weights - 2 * one[part]), starts)
        other = dense(int(away.argmax()))
        order = np.argsort(np.add.reduceat(weights * (other - one)[part], starts), kind="stable")
        moved = sizes[order]
        entries = np.repeat(starts[order] - np.cumsum(moved) + moved, moved) + np.arange(len(part))
        span = slice(int(self.sizes[:first].sum()), int(self.sizes[:last].sum()))
        self.terms[span], self.values[span] = self.terms[span][entries], self.values[span][entries]
        self.sizes[first:last], self.order[first:last] = moved, self.order[first:last][order]

    def search(self, terms: np.ndarray, counts: np.ndarray, best: "Best", keys: np.ndarray) -> int:
        """Offer ``best`` every document that may belong to it; returns the leaves opened.

        ``terms`` ascend; ``keys`` are the documents' ids.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms
        at, counts = at[known], counts[known]
        if not len(at):
            return 0
        centroids = self.centroids[at]
        squares = (self.bands[at] == np.arange(BANDS)[:, None]) * (counts * counts).astype(np.float64)
        lengths = np.sqrt(squares @ (centroids > 0))
        bounds = ((counts @ centroids + (lengths * self.radii).sum(0)) * (1 + ROUNDING)).tolist()
        query = np.zeros(len(self.vocabulary), np.int64)
        query[at] = counts
        open_nodes, opened = [(-bounds[0], 0)], 0
        while open_nodes and -open_nodes[0][0] >= best.least:
            node = heapq.heappop(open_nodes)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            opened += 1
            first, last = self.spans[node]
            begin, end = self.starts[first], self.starts[last - 1] + self.sizes[last - 1]
            scores = np.add.reduceat(self.values[begin:end] * query[self.terms[begin:end]], self.starts[first:last] - begin)
            for i in np.flatnonzero(scores >= best.least).tolist():
                best.offer(int(scores[i]), int(keys[self.order[first + i]]))
        return opened


class Best:
    """The highest-scoring documents so far, of equal scores those with the smallest ids."""

    def __init__(self, top: int):
        self.top, self.found, self.least = top, [], 1

    def offer(self, score: int, key: int) -> None:
        if len(self.found) < self.top:
            heapq.heappush(self.found, (score, -key))
        else:
            heapq.heappushpop(self.found, (score, -key))
        if len(self.found) == self.top:
            self.least = self.found[0][0]


def _blocks(queries: DataFrame, item: str, text: str, terms_at_once: int) -> Iterator[tuple[dict[bytes, int], list]]:
    """Queries with their term counts, and the terms of a block numbered; queries stream through the driver."""
    vocabulary: dict[bytes, int] = {}
    block: list[tuple[object, np.ndarray, np.ndarray]] = []
    entries = 0
    for name, body in queries.select(item, text).toLocalIterator():
        own = Counter(split_words(body))
        if not own:
            continue
        full = len(vocabulary) + len(own.keys() - vocabulary.keys()) > terms_at_once or entries + len(own) > QUERIES_PER_TERM * terms_at_once
        if block and full:
            yield vocabulary, block
            vocabulary, block, entries = {}, [], 0
        entries += len(own)
        pairs = sorted((vocabulary.setdefault(word, len(vocabulary)), n) for word, n in own.items())
        block.append((name, *np.array(pairs, np.int64).T))
    if block:
        yield vocabulary, block


def _vectors(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its counts of the terms in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for name, body in zip(batch["key"], batch["text"], strict=True):
                words = split_words(body)
                ids = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                terms, counts = np.unique(ids[ids >= 0], return_counts=True)
                rows.append((None if name is None else int(name), len(words), terms, counts.astype(np.int32)))
            frame = pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])
            yield frame.astype({"doc_id": "Int64"})

    # As text, ids pass through pandas unharmed where some are missing.
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return written(rows.mapInPandas(count, VECTORS), "search-vectors")


def _search(vectors: DataFrame, queries: list, weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """The best documents of every query among the rows of each task."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        bands = (weights - weights.min()) * BANDS // (np.ptp(weights) + 1)
        best = [Best(top) for _ in queries]

        def look_through(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["terms"].combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            terms = lists.flatten().to_numpy()
            counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            lengths = np.repeat(table["length"].to_numpy(), sizes)
            tree = BallTree(sizes, terms, weights[terms] * term_values(counts, lengths, documents, total), bands)
            keys = table["doc_id"].fill_null(NO_ID).to_numpy()
            for (_, own, times), found in zip(queries, best, strict=True):
                tree.search(own, times, found, keys)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                held.append(batch.slice(at, TREE_DOCUMENTS))
                if sum(b.num_rows for b in held) >= TREE_DOCUMENTS:
                    look_through(held)
                    held = []
        if held:
            look_through(held)
        rows = [(i, -key, score) for i, found in enumerate(best) for score, key in found.found]
        query, key, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array([None if k == NO_ID else k for k in key], pa.int64()),
                                          pa.array(score, pa.int64())], names=["query", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).select("doc_id", "length", "terms", "counts").mapInArrow(search, FOUND)


def best_documents(docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", top: int = TOP, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``top`` documents of every query: ``item``, ``rank`` from 1, ``key`` and ``score`` (above 0)."""
    spark = docs.sparkSession
    names = f"query int, {item} {queries.schema[item].dataType.simpleString()}"
    results = []
    for vocabulary, block in _blocks(queries, item, item_text, terms_at_once):
        vectors = _vectors(docs, key, text, vocabulary)
        documents, total = vectors.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():   # at most terms_at_once
            holding[term] = n
        weights = np.array([term_weight(documents, n) for n in holding.tolist()], np.int64)
        found = _search(vectors, block, weights, documents, total or 1, top)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for group in (["query", F.pmod(F.hash("doc_id"), F.lit(64))], ["query"]):   # many tasks may have found documents for a query
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
        named = spark.createDataFrame([(i, name) for i, (name, _, _) in enumerate(block)], names)
        results.append(written(found.join(named, "query").select(item, "rank", F.col("doc_id").alias(key), "score"), "search-results"))
    if not results:
        return spark.createDataFrame([], f"{names.split(', ', 1)[1]}, rank int, {key} long, score long")
    return reduce(DataFrame.unionByName, results)

"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from meteolake.llm.queries import benchmark_neighbours
from meteolake.llm.ranked_search import BallTree, Best, _blocks, best_documents

from .rows import documents, prose


def cut(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())
    return [bytes(b + 32 if 65 <= b <= 90 else b for b in word) for word in words]


def score_all(docs, queries, top=10):
    """What scoring every document with Python integers finds."""
    counts = [(key, Counter(cut(text))) for key, text in docs]
    counts = [(key, own) for key, own in counts if own]
    n_docs, total = len(counts), sum(sum(own.values()) for _, own in counts)
    holding = Counter(word for _, own in counts for word in own)
    out = []
    for item, text in queries:
        scores = []
        for key, own in counts:
            m = 25 + 75 * sum(own.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                        for w in cut(text) if w in own)
            if score > 0:
                scores.append((-score, math.inf if key is None else key))
        out += [(item, rank, None if key == math.inf else key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return out


def order(rows):
    return sorted(rows, key=lambda r: (str(r[0]), r[1], r[3]))


@pytest.mark.parametrize("terms_at_once", [50_000, 12])
def test_same_documents_as_scoring_all(spark, terms_at_once):
    texts = [None, "", "...", "Élan élan ÉLAN", *[prose(i, 5 + i % 90) for i in range(150)], *[prose(3, 40)] * 30, "river " * 3000]
    docs = [*enumerate(texts), (None, prose(3, 40))]
    queries = [(1, prose(3, 12)), (2, "Élan, vital"), (3, None), (4, ""), (5, "nowhere"), (1, "river river stone"), (None, prose(7, 30))]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string")
    found = best_documents(*frames, terms_at_once=terms_at_once)
    assert order(map(tuple, found.collect())) == order(score_all(docs, queries))


def test_many_queries_of_few_words_come_in_bounded_blocks(spark):
    queries = spark.createDataFrame([(i, f"river stone {i % 3}") for i in range(1000)], "item_id long, text string")
    blocks = [(len(vocabulary), sum(len(terms) for _, terms, _ in block)) for vocabulary, block in _blocks(queries, "item_id", "text", 5)]
    assert sum(entries for _, entries in blocks) == 3000 and all(terms <= 5 and entries <= 200 for terms, entries in blocks)


def test_pruned_leaves_hold_no_better_document():
    pick = np.random.default_rng(5)
    topics = [pick.choice(4000, 60, replace=False) for _ in range(20)]
    rows = [np.unique(pick.choice(topics[i % 20], 40)) for i in range(1500)]
    sizes, terms = np.array([len(r) for r in rows]), np.concatenate(rows)
    values = pick.integers(1, 10**10, len(terms))
    tree = BallTree(sizes, terms, values, bands=np.arange(4000) % 16)
    exact = [dict(zip(r.tolist(), v.tolist())) for r, v in zip(rows, np.split(values, np.cumsum(sizes)[:-1]))]
    opened = 0
    for topic in topics:
        query, best = np.sort(topic[:30]), Best(10)
        leaves = tree.search(query, np.ones(30, np.int64), best, np.arange(1500))
        scores = sorted((-sum(own.get(t, 0) for t in query.tolist()), i) for i, own in enumerate(exact))
        assert sorted((-s, -k) for s, k in best.found) == scores[:10]
        opened += leaves
    assert opened < 20 * sum(c is None for c in tree.children) / 2


def test_empty_tables(spark):
    docs = documents(spark, ["river stone"], item_id="own", score=1)
    queries = spark.createDataFrame([("a", "river")], "item_id string, text string")
    assert [tuple(r)[:3] for r in best_documents(docs, queries).collect()] == [("a", 1, 0)]
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_items_of_the_tables(spark, sf0001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select("doc_id" if name == "documents" else "item_id", "text").collect()]
    assert order(map(tuple, benchmark_neighbours(spark, sf0001).collect())) == order(score_all(read("documents"), read("benchmark")))

"""Benchmark passages against a word-by-word search."""

import random
import re
import time
from hashlib import sha256

from pyspark.sql import functions as F

from meteolake.llm import decontamination
from meteolake.llm.decontamination import passage_blocks, passage_column, remove_contaminated, split_words

from .rows import documents, prose

ITEMS = [(7, prose(1, 40)), (8, prose(2, 12)), (9, "only four words here"), (10, ""), (11, None), (70, prose(1, 40)),
         (12, "word " * 15), (None, prose(5, 20))]


def plain_search(text, window=10):
    """What an unindexed search finds."""
    def cut(t):
        t = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    words, hit, items = cut(text), set(), set()
    for item, body in ITEMS:
        own = cut(body)
        width = min(window, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1) if own else ():
            if tuple(words[i : i + width]) in windows:
                hit |= set(range(i, i + width))
                items.add(item)
    names = sorted(str(i) for i in items if i is not None)
    return len(words), len(hit), len(names), sha256(",".join(names).encode()).hexdigest()


TEXTS = [None, "", "...", prose(9, 200), prose(9, 50) + " " + ITEMS[0][1][20:200] + ". " + prose(8, 30),
         ITEMS[1][1].upper(), "Only, FOUR words; here! " * 3, "word " * 9, "word " * 40, ITEMS[7][1], "é only four words herE",
         " ".join(ITEMS[0][1].split()[:9])]


def test_same_hits_as_a_plain_search(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for at_once in (2_000_000, 5):  # one block, and a block for every item
        indexes = list(passage_blocks(items, windows_at_once=at_once))
        assert (len(indexes) > 1) == (at_once == 5)
        rows = documents(spark, TEXTS).select("text", passage_column(indexes, F.col("text")).alias("h")).collect()
        for r in rows:
            assert tuple(r["h"])[:4] == plain_search(r["text"]), r["text"]


def test_removal_keeps_clean_rows_and_columns(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, TEXTS, items="own", n_hit=3)
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not plain_search(t)[1]}
    assert remove_contaminated(docs, items.limit(0)).count() == len(TEXTS)
    assert remove_contaminated(docs.limit(0), items).count() == 0


def test_one_block_at_a_time_finds_the_same(spark):
    items = spark.createDataFrame([(f"i{n}", prose(n, 25)) for n in range(6)] + [(None, prose(7, 25))], "item_id string, text string")
    docs = documents(spark, [f"{prose(50, 9)} {prose(0, 25)} {prose(3, 25)}", prose(7, 25), prose(60, 40), None, "", prose(5, 25), prose(5, 25)])
    whole, blocks = (sorted(decontamination.with_passages(docs, items, windows_at_once=n).collect(), key=lambda r: r["doc_id"]) for n in (1000, 20))
    assert whole == blocks and [r["hits"]["n_hit"] for r in blocks] == [50, 25, 0, 0, 0, 25, 25]


def test_an_index_of_many_windows_is_built_in_linear_time():
    vocabulary = [f"w{i}" for i in range(50_000)]
    pick = random.Random(1)
    items = [(str(i), " ".join(pick.choices(vocabulary, k=2009))) for i in range(100)]
    start = time.process_time()
    index = decontamination.PassageIndex(items)
    assert len(index.by_width[10][0]) == 200_000 and time.process_time() - start < 30
    words = split_words("before " + " ".join(items[42][1].split()[300:320]) + " after")
    hit, found = index.find(words)
    assert hit.tolist() == [False, *[True] * 20, False] and found == {42}


def test_short_items_remove_nothing_where_a_least_length_is_asked(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, prose(1, 12))], "item_id long, text string")
    docs = documents(spark, ["in Paris " + prose(3, 20), prose(2, 9) + " " + prose(1, 12), prose(4, 9)])
    left = lambda **least: {r["doc_id"] for r in remove_contaminated(docs, items, **least).collect()}
    assert left() == {2} and left(least_words=10) == {0, 2} and left(least_words=13) == {0, 1, 2}

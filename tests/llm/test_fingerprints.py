"""Fingerprints against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from meteolake.llm.fingerprints import BINS, fingerprint, likeness, with_next

from .rows import documents, prose


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


BASE = prose(1, 800)
PAIRS = [(BASE, BASE), (BASE, prose(2, 800)), (BASE, BASE[: len(BASE) // 2] + prose(3, 400)), (BASE, BASE + " " + prose(4, 100)),
         ("one two", "one two"), ("one two", "three"), ("one two three four five six", "one two three four five seven"), (None, ""), ("", "x")]


def test_likeness_is_close_to_the_share_of_common_shingles(spark):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(PAIRS)], "i int, a string, b string").select(
        "i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).select("*", likeness(F.col("a"), F.col("b")).alias("near"))
    for r in rows.collect():
        a, b = map(shingles, PAIRS[r["i"]])
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a or b else 1.0, abs=0.12), PAIRS[r["i"]][0]
        assert len(r["a"]) == (BINS if a else 0)


@pytest.mark.parametrize("buckets", [1, 2, 7, 40])
def test_next_row_everywhere(spark, buckets):
    keys = [5, 9, 10, 11, 40, 41, 42, 43, 1000, 7000, -3]
    docs = spark.createDataFrame([(k, str(k), 1) for k in keys] + [(9, "a", 1), (None, "none", 1)], "doc_id long, text string, bucket int")
    dealt, walk = with_next(docs, key="doc_id", buckets=buckets)
    rows = dealt.withColumn("next", F.lead("text").over(walk)).where("not __carried").select("text", "next").collect()
    order = [str(k) for k in sorted(keys, reverse=True) if k > 9] + ["9", "a", "5", "-3", "none"]
    assert {r["text"]: r["next"] for r in rows} == {a: b for a, b in zip(order, order[1:] + order[:1], strict=True)}
    assert len(rows) == len(order)


def test_empty_table(spark):
    dealt, walk = with_next(documents(spark, ["x"]).limit(0), key="doc_id", buckets=4)
    assert dealt.withColumn("next", F.lead("text").over(walk)).count() == 0

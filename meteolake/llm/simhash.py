"""SimHash near-duplicates through a covering code.

A document's fingerprint has a bit set where over half of its word-shingle hashes have it
set. Fingerprints that differ in few bits are linked, and linked documents form groups.

Pairs are found at anchors: the code words of the perfect Hamming code on 63 bits, which
has covering radius 1. Halfway between two fingerprints at distance d lies a point within
ceil(d / 2) of both, and some anchor lies within the covering radius of that point. Every
distinct fingerprint is therefore replicated to all anchors within the covering radius
plus half the threshold, and each pair within the threshold meets at one anchor at least.
An anchor can only ever hold the few thousand fingerprints around it, however many
documents there are. At an anchor, fingerprints are joined by a spanning forest of their
links instead of all pairs.

Defined results: texts of fewer words than a shingle are one shingle; null texts and texts
without words have fingerprint zero and are linked like any other. Rows with a null id
belong to their group but never name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meteolake.llm.components import connected_components
from meteolake.llm.shared import written

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CODE_BITS = 63


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII case and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle_words + 1)]).tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _flips(radius: int) -> list[np.ndarray]:
    """For each syndrome the bit patterns of at most ``radius`` bits that lead to a code word."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for size in range(radius + 1):
        for places in combinations(range(1, CODE_BITS + 1), size):
            syndrome = 0
            for p in places:
                syndrome ^= p
            found[syndrome].append(sum(1 << (p - 1) for p in places))
    return [np.array(f, np.uint64) for f in found]


def _syndromes(fingerprints: np.ndarray) -> np.ndarray:
    """Where each fingerprint's low 63 bits are off the code: the exclusive or of its set places."""
    out = np.zeros(len(fingerprints), np.int64)
    for p in range(1, CODE_BITS + 1):
        out ^= (fingerprints >> np.uint64(p - 1) & np.uint64(1)).astype(np.int64) * p
    return out


def anchors(fingerprints: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, fingerprint) pairs at which the fingerprints have to be compared."""
    flips = _flips(1 + (max_distance + 1) // 2)
    low = fingerprints & np.uint64((1 << CODE_BITS) - 1)
    where, what = [], []
    syndromes = _syndromes(fingerprints)
    for s in np.unique(syndromes):
        own = np.flatnonzero(syndromes == s)
        where.append((low[own][:, None] ^ flips[s]).ravel())
        what.append(np.repeat(fingerprints[own], len(flips[s])))
    return np.concatenate(where or [low]), np.concatenate(what or [low])


def _forest(near: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among the fingerprints of one anchor."""
    left = near
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            linked = np.bitwise_count(left ^ at) <= max_distance
            if linked.any():
                queue.extend(left[linked])
                yield from ((at, other) for other in left[linked])
                left = left[~linked]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a`` < ``b``) that connect all of the distinct ``fingerprint`` values within the distance."""

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            where, what = anchors(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), max_distance)
            yield pd.DataFrame({"anchor": where.view(np.int64), "fingerprint": what.view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor = fingerprint = np.empty(0, np.int64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch["anchor"].to_numpy()])
            fingerprint = np.concatenate([fingerprint, batch["fingerprint"].to_numpy()])
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
            yield links(anchor[:whole], fingerprint[:whole])
            anchor, fingerprint = anchor[whole:], fingerprint[whole:]
        yield links(anchor, fingerprint)

    def links(anchor: np.ndarray, fingerprint: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
        sizes = np.diff(np.append(starts, len(anchor)))
        near = fingerprint.view(np.uint64)
        found = [link for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True)
                 for link in _forest(near[start : start + size], max_distance)]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs.min(1), "b": pairs.max(1)}).drop_duplicates()

    return (fingerprints.mapInPandas(replicate, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``, the smallest id of its group."""
    prints = written(docs.select(F.col(key).alias("doc_id"), simhash_column(F.col(text), shingle_words).alias("fingerprint")),
                     "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = written(named, "simhash-groups")
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` reduced to the document with the smallest id of every near-duplicate group.

    Rows that repeat an id are reduced to one as well. In a group without any id one row
    stays.
    """
    groups = near_duplicate_groups(docs, key=key, text=text, shingle_words=shingle_words, max_distance=max_distance)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    kept = written(kept, "simhash-kept")
    # The ids that stay grow with the corpus, so this join is a merge join at every size.
    unique = docs.join(kept.where("copies = 1").select(F.col("doc_id").alias(key)).hint("merge"), key, "left_semi")
    repeated = docs.join(kept.where("copies > 1").select(F.col("doc_id").alias(key)), key, "left_semi")
    nameless = docs.where(F.col(key).isNull()).withColumn("__print", simhash_column(F.col(text), shingle_words))
    lone = groups.where("component_id is null").groupBy("fingerprint").count().select(F.col("fingerprint").alias("__print"))
    nameless = nameless.join(lone, "__print", "left_semi").dropDuplicates(["__print"]).drop("__print")
    return unique.unionByName(repeated.dropDuplicates([key])).unionByName(nameless).select(docs.columns)

"""The manifest against trees that are hashed anew for every row."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meteolake.llm.merkle import manifest, row_digest
from meteolake.llm.queries import dataset_manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def parents(nodes):
    return [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]


def root_of(nodes):
    while len(nodes) > 1:
        nodes = parents(nodes)
    return nodes[0]


def siblings(nodes, i):
    found = []
    while len(nodes) > 1:
        run = i // 16 * 16
        found += nodes[run:i] + nodes[i + 1 : run + 16]
        nodes, i = parents(nodes), i // 16
    return found


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def lowered(row):
    return (*row[:4], row[4] and "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))


def check_all(rows, changed):
    """What hashing whole trees finds, by document."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in groups[s]] for s in order}
    subroots = [root_of(leaves[s]) for s in order]
    root, out = root_of(subroots), {}
    for k, s in enumerate(order):
        for i, row in enumerate(groups[s]):
            folded = root
            if changed(row) and lowered(row) != row:
                new = root_of([*leaves[s][:i], leaf(lowered(row)), *leaves[s][i + 1 :]])
                folded = root_of([*subroots[:k], new, *subroots[k + 1 :]])
            proof = "".join(siblings(leaves[s], i) + siblings(subroots, k))
            out[row[0]] = (leaves[s][i], subroots[k], root, digest(proof), folded)
    return out


def found_by_manifest(docs, changed):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain, low = row_digest(*COLUMNS), row_digest(*COLUMNS[:4], F.translate("text", upper, upper.lower()))
    rows = manifest(docs, key="doc_id", group="source", leaf=plain, replacement=F.when(changed, low).otherwise(plain)).collect()
    return {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], digest(r["proof"]), r["folded_root"]) for r in rows}


def test_same_as_hashing_whole_trees(spark):
    # One source spans three tasks; others have 1, 16 and 17 rows or are missing, and there are more than 16 of them.
    pick = random.Random(6)
    sources = ["hot"] * 8200 + ["one"] + ["b"] * 16 + ["é"] * 17 + [None] * 3 + [""] * 2 + [f"s{i}" for i in range(20)]
    rows = [(i, s, pick.choice(["en", None]), pick.choice([None, 7]), pick.choice([None, "", "Abc É", "xyz"])) for i, s in enumerate(sources)]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("digest", F.lit(1))
    assert found_by_manifest(docs, F.col("doc_id") % 97 == 0) == check_all(rows, lambda r: r[0] % 97 == 0)


@pytest.mark.parametrize("rows", [[(5, "a", None, None, "X")], [(5, None, None, None, None), (None, None, None, None, "y"), (5, None, None, None, None)]])
def test_single_missing_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = manifest(docs, key="doc_id", group="source", leaf=row_digest(*COLUMNS)).collect()
    assert len(found) == len(rows) and all(r["folded_root"] == r["root"] for r in found)
    assert {r["root"] for r in found} == {root_of([leaf(r) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0]))])}
    assert manifest(docs.limit(0), key="doc_id", group="source", leaf=row_digest(*COLUMNS)).count() == 0


def test_lower_cased_documents_are_found(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select(*COLUMNS).collect()]
    expected = check_all(docs, lambda r: zlib.crc32(str(r[0]).encode()) % 5 == 0)
    rows = dataset_manifest(spark, sf0001).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == expected
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in rows) and not all(r["verified"] for r in rows)

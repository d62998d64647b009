"""SimHash fingerprints and groups against brute force."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from meteolake.llm.components import connected_components
from meteolake.llm.simhash import anchors, fingerprint_links, keep_one_of_each_group, near_duplicate_groups, simhash

from .rows import documents, prose


def plain_simhash(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest index reachable through links of at most two differing bits."""
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_fingerprints():
    for text in (None, "", "One", "one TWO", "a b c", "a\tb\n\nc  d\x0ce", "É é x y z", prose(1, 300), "x " * 50):
        assert simhash(text) == plain_simhash(text)


def test_every_close_pair_meets_at_an_anchor():
    pick = random.Random(3)
    for _ in range(300):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), pick.randint(0, 2)):
            b ^= 1 << bit
        of = [set(anchors(np.array([x], np.uint64))[0].tolist()) for x in (a, b)]
        assert of[0] & of[1] and len(of[0]) <= 32


def test_links_connect_what_brute_force_connects(spark):
    pick = random.Random(5)
    values = [pick.getrandbits(64) for _ in range(20)]
    for _ in range(150):  # chains and clusters around the first values
        values.append(pick.choice(values) ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64))
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    group = plain_groups(values)
    for i, v in enumerate(signed):
        for j, w in enumerate(signed):
            assert (roots.get(v, v) == roots.get(w, w)) == (group[i] == group[j])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_groups_and_removal(spark):
    base = prose(1, 400)
    texts = [base, prose(2, 400), base + " end", base, None, "", prose(3, 5), base.upper()]
    docs = documents(spark, texts, fingerprint="own", component_id="own")
    rows = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == plain_groups([plain_simhash(t) for t in texts])
    repeated = docs.union(docs.where("doc_id in (1, 3)"))
    kept = keep_one_of_each_group(repeated)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in rows if rows[i]["component_id"] == i)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_without_id_are_kept_once(spark):
    docs = spark.createDataFrame([(None, prose(4, 50)), (None, prose(4, 50)), (3, prose(5, 50)), (None, prose(5, 50))], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in keep_one_of_each_group(docs).collect()) == ["3", "None"]

"""A Merkle manifest of a dataset: one digest for all rows, and proofs that a row belongs to it.

Every row is a leaf. Within a group (a source, say) leaves ascend by key; every 16 nodes
in a row become their digest until one is left, the group's root. The groups' roots,
ordered by group, likewise give the dataset's root.

A parent keeps a copy of its hash state before each child's slot. To check a row, folding
resumes the state before the row's slot with the row's own digest and its right siblings
only, and so on up to the root; left siblings are never hashed again.

The tree grows in tiers of three levels: one task handles up to 4,096 neighbouring nodes,
and only their common root goes on to the next tier. No task sees a whole group.

Defined results: missing values count as ``-``; rows without a group form the first group;
rows without a key come first in their group, and rows of equal key follow by digest. An
empty table has no root and no rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.shared import written
from meteolake.session import new_run_dir
from meteolake.sources.sorted_files import read_positions, write_sorted

WIDTH = 16          # children of a node
TIER_LEVELS = 3     # levels that one task builds
TIER_NODES = WIDTH**TIER_LEVELS

#: The way from a node to a root: the digests left and right of it in each run, end to end.
PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the columns' values, each after its length in bytes; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Parent:
    """A run of children: its digest, and the hash states before each child's slot."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1 :])


class Subtree:
    """Neighbouring nodes and the levels above them, bottom first."""

    def __init__(self, nodes: Iterable[str], levels: int):
        self.levels: list[list[Parent]] = []
        nodes = list(nodes)
        for _ in range(levels):
            self.levels.append([Parent(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)])
            nodes = [parent.digest for parent in self.levels[-1]]
        (self.root,) = nodes

    def way(self, place: int) -> list[tuple[Parent, int]]:
        """The parents above a node and the slots that lead to it."""
        found = []
        for level in self.levels:
            found.append((level[place // WIDTH], place % WIDTH))
            place //= WIDTH
        return found


def levels_above(size: int) -> int:
    """Levels that a tree over ``size`` nodes has above them."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def _subtree(nodes: pd.DataFrame) -> Subtree:
    return Subtree(nodes["digest"], min(TIER_LEVELS, levels_above(int(nodes["size"].iloc[0]))))


def _parents(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    first = nodes.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // TIER_NODES], "digest": [_subtree(nodes).root],
                         "size": [-(-first["size"] // TIER_NODES)]})


def _steps(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    tree = _subtree(nodes)
    own = [[dict(zip(("left", "right"), parent.siblings(slot))) for parent, slot in tree.way(i)] for i in range(len(nodes))]
    return nodes[["tree", "place", "digest"]].assign(steps=own)


def roots_and_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place from 0, digest, size of the tree) with their tree's ``root`` and the ``path`` to it.

    Goes up tier by tier until every tree is a single node, then extends the paths on the way down.
    """
    names = "tree string, place long, digest string"
    block = F.floor(F.col("place") / TIER_NODES)
    tiers = [nodes]
    while not tiers[-1].where("size > 1").isEmpty():
        upper = tiers[-1].groupBy("tree", block).applyInPandas(_parents, f"{names}, size long")
        tiers.append(written(upper, "manifest-tier"))
    found = tiers.pop().select("tree", "place", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    while tiers:
        steps = tiers.pop().groupBy("tree", block).applyInPandas(_steps, f"{names}, steps {PATH}")
        above = found.withColumnRenamed("place", "block")
        found = written(steps.withColumn("block", block).join(above, ["tree", "block"])
                        .select("tree", "place", "root", F.concat("steps", "path").alias("path")), "manifest-paths")
    return found


def _fold(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proofs and folded roots of the rows of one subtree, given the path from its root upwards."""
    rows = rows.sort_values("place")
    tree = _subtree(rows)
    upper = [(sha256(step["left"].encode()), step) for step in above["path"].iloc[0]]
    ending = "".join(step["left"] + step["right"] for _, step in upper)
    proofs, folded = [], []
    for i, digest in enumerate(rows["replacement"]):
        own = []
        for parent, slot in tree.way(i):
            left, right = parent.siblings(slot)
            state = parent.states[slot].copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
            own.append(left + right)
        for before, step in upper:
            state = before.copy()
            state.update((digest + step["right"]).encode())
            digest = state.hexdigest()
        proofs.append("".join(own) + ending)
        folded.append(digest)
    return pd.DataFrame({"key": rows["key"], "leaf": rows["digest"], "subroot": above["subroot"].iloc[0],
                         "root": above["root"].iloc[0], "proof": proofs, "folded_root": folded})


def _placed(df: DataFrame, name: str, *keys: str) -> DataFrame:
    folder = f"{new_run_dir(df.sparkSession, name)}/sorted"
    write_sorted(df, folder, *keys)
    return read_positions(df.sparkSession, folder)


def manifest(rows: DataFrame, *, key: str, group: str, leaf: Column, replacement: Column | None = None) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    ``leaf`` is the row's digest when the manifest was made, ``replacement`` its digest now
    (by default the same). ``proof`` holds the sibling digests from the leaf up to the
    root, end to end. A row is as it was if ``folded_root``, computed from its replacement
    and the siblings, equals ``root``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("digest"),
                         (leaf if replacement is None else replacement).alias("replacement"))
    leaves = _placed(written(leaves, "manifest-leaves"), "manifest-leaves", "tree", "key", "digest")
    trees = written(leaves.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")), "manifest-trees")
    leaves = leaves.join(trees, "tree").withColumn("place", F.col("position") - F.col("first")).drop("first", "position")
    block = F.floor(F.col("place") / TIER_NODES)
    tops = written(leaves.drop("replacement", "key").groupBy("tree", block).applyInPandas(
        _parents, "tree string, place long, digest string, size long"), "manifest-blocks")
    blocks = roots_and_paths(tops)

    # The groups' roots are the leaves of one more tree.
    roots = _placed(blocks.where("place = 0").select(F.col("tree").alias("group"), F.col("root").alias("digest")), "manifest-roots", "group")
    roots = written(roots.withColumn("place", F.col("position") - 1), "manifest-groups").withColumn("size", F.lit(trees.count()))
    top = roots_and_paths(roots.select(F.lit("").alias("tree"), "place", "digest", "size"))
    top = roots.join(top, "place").select(F.col("group").alias("tree"), top["root"], top["path"].alias("rest"))
    above = blocks.withColumnRenamed("root", "subroot").join(top, "tree").select(
        "tree", "place", "subroot", "root", F.concat("path", "rest").alias("path"))
    schema = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof string, folded_root string"
    return (leaves.withColumn("block", block).groupBy("tree", "block")
            .cogroup(written(above, "manifest-above").groupBy("tree", "place")).applyInPandas(_fold, schema)
            .withColumnRenamed("key", key))

"""Connected groups of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import shared_dir


def group_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of ``links`` (``a``, ``b``) that isn't the root itself.

    In every step the neighbours of a node are tied to the smallest node around it: first
    those above the node, then those below. A chain of links thus shrinks to a star in a
    number of steps that grows with the logarithm of its length. Each step is checkpointed,
    so a lost executor costs one step at most.
    """
    shared_dir(links.sparkSession)
    ties = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    seen = None
    while (state := _fingerprint(ties)) != seen:
        seen = state
        around = ties.unionByName(ties.select(F.col("root").alias("node"), F.col("node").alias("root")))
        ties = _tied_to_smallest(around, F.col("root") > F.col("node"))
        ties = _tied_to_smallest(ties, F.col("root") < F.col("node")).checkpoint()
    return ties


def _tied_to_smallest(around: DataFrame, moved) -> DataFrame:
    """Tie each node, and those of its neighbours (``root``) that ``moved`` picks, to the smallest of them all."""
    smallest = around.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    neighbours = around.where(moved).join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return neighbours.unionByName(smallest.select("node", F.col("low").alias("root"))).where("node <> root").distinct()


def _fingerprint(ties: DataFrame) -> tuple:
    return tuple(ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

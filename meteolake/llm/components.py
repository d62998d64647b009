"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``).

    Alternating star steps: each node passes the smallest neighbour it knows to its larger
    neighbours, then to its smaller ones, until every component is a star around its root.
    The number of steps grows with the logarithm of the graph's size. Each step is written
    to the shared folder, so it is not repeated when an executor is lost.
    """
    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                    "links")
    state = _state(links)
    while state[0]:
        links = written(_to_smaller(_to_larger(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    own = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(own)


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("low").alias("a"), "b").distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and itself, to the smallest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(lowest, "b").where("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(lowest.select(F.col("low").alias("a"), "b")).where("a <> b").distinct()

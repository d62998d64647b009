"""Keyed deduplication of cleaned readings and arrival positions inside a poll.

Each "one row per key" rule is an aggregation with ``max_by`` over an explicit
ordering, so the winner never depends on row order, partitioning or trigger timing,
and partial aggregation collapses repeated keys before the shuffle (a station that
re-sends hours of readings in every poll does not reach the reducer as one hot group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FACT_KEY = ("site_id", "observed_at", "parameter")
ELEMENT_KEY = ("poll_id", "requested", "seq")


def _pick(df: DataFrame, keys, ordering: Column, columns) -> DataFrame:
    """One row per key: the row with the greatest ``ordering`` (ties are exact copies).

    Rows whose ``ok`` column is false (rejected elements) never win; a key with no
    valid row produces no output.
    """
    if "ok" in df.columns:
        ordering = F.when(F.col("ok"), ordering)
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("w")
    return (df.groupBy(*keys).agg(winner).where(F.col("w").isNotNull())
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in columns]))


def first_poll_last_element(facts: DataFrame, keys=FACT_KEY, columns=("value", "unit")) -> DataFrame:
    """One fact per key: from the earliest poll holding it, the element arriving last
    in that poll, even when its value is NULL."""
    ordering = F.struct((-F.col("poll_id")).alias("p"), F.col("arrival").alias("a"))
    return _pick(facts, keys, ordering, [*columns, "poll_id"])


def last_in_poll(facts: DataFrame, keys=FACT_KEY, columns=("value", "unit")) -> DataFrame:
    """One fact per poll and key: the element arriving last in that poll."""
    return _pick(facts, ("poll_id", *keys), F.col("arrival"), columns)


def newest_station_rows(facts: DataFrame) -> DataFrame:
    """One station row per id from the latest poll reporting it, last element within it."""
    ordering = F.struct(F.col("poll_id").alias("p"), F.col("arrival").alias("a"))
    return _pick(facts, ("site_id",), ordering, ("site_name", "latitude", "longitude"))


def distinct_elements(df: DataFrame, key=ELEMENT_KEY) -> DataFrame:
    """One row per landed element; landed copies are identical, so any copy serves."""
    return df.dropDuplicates(list(key))


def positions_in_group(df: DataFrame, group: str, block_order, fine: str, keep: str | None = None,
                       block_bits: int = 16) -> DataFrame:
    """Add ``arrival``: the 1-based position of each row inside its ``group``, ordered by
    ``block_order`` columns (few distinct values per group) and then by ``fine``.

    A single window over a whole group would put a huge group into one task. Instead,
    rows are cut into blocks of 2^block_bits consecutive ``fine`` values: block sizes
    are counted and turned into offsets on a small table, and rows are numbered only
    within their block. With ``keep`` (a boolean column) only rows where it is true are
    numbered and returned; the others are masked, not filtered, until the end.
    """
    counted = F.col(keep).cast("int") if keep else F.lit(1)
    blocked = df.withColumn("_block", (F.col(fine) / F.lit(1 << block_bits)).cast("bigint")) \
        .withColumn("_one", counted)
    order = [*block_order, "_block"]
    sizes = blocked.groupBy(group, *order).agg(F.sum("_one").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(group, *order, F.coalesce("_offset", F.lit(0)).alias("_offset"))
    running = F.sum("_one").over(Window.partitionBy(group, *order).orderBy(fine)
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (
        blocked.withColumn("_within", running)
        .join(offsets, [group, *order])
        .withColumn("arrival", (F.col("_offset") + F.col("_within")).cast("bigint"))
    )
    if keep:
        out = out.where(F.col(keep))
    return out.drop("_block", "_within", "_offset", "_one")

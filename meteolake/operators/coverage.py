"""Reporting stations over any span of days, estimated from small daily summaries.

Counts of single days cannot be added up, as most stations report on many days. A daily
summary is a HyperLogLog sketch of the stations, and sketches of several days unite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPANS = (7, 30, 365)
#: Binary logarithm of a sketch's slots: a standard error of 0.8% at 16 KB at most.
PRECISION = 14


def daily_sketches(daily: DataFrame) -> DataFrame:
    """One sketch of the reporting stations per measure and day that has a report."""
    return (daily.where(F.col("sample_count") > 0).groupBy("parameter", "day_local")
            .agg(F.hll_sketch_agg("site_id", F.lit(PRECISION)).alias("sketch")))


def stations_over_spans(sketches: DataFrame, spans=SPANS) -> DataFrame:
    """Per measure, calendar day and span: the estimated stations of the ``span_days`` days that end with the day.

    Days are cut into blocks as long as the span. A span is the end of one block and the
    beginning of the next, and unions from both ends of every block are kept up day by
    day: each day costs three unions however long the span is.
    """
    days = sketches.groupBy("parameter").agg(F.min("day_local").alias("first"), F.max("day_local").alias("last"))
    days = days.select("parameter", "first", F.explode(F.sequence("first", "last")).alias("day_local"))
    series = days.join(sketches, ["parameter", "day_local"], "left")
    results = []
    for span in spans:
        block = F.floor(F.datediff("day_local", "first") / span)
        # Days without any report so far have no sketch: an empty one would be coarser than the others.
        union = lambda days: F.when(F.count("sketch").over(days) > 0, F.hll_union_agg("sketch").over(days))
        in_block = Window.partitionBy("parameter", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        united = series.withColumn("block", block).select(
            "parameter", "day_local", union(in_block.orderBy("day_local")).alias("head"), union(in_block.orderBy(F.desc("day_local"))).alias("tail"))
        tail = F.lag("tail", span - 1).over(Window.partitionBy("parameter").orderBy("day_local"))
        united = united.withColumn("tail", tail)
        stations = F.hll_sketch_estimate(F.coalesce(F.hll_union("head", "tail"), "head", "tail"))
        results.append(united.select("parameter", "day_local", F.lit(span).alias("span_days"), F.coalesce(stations, F.lit(0)).cast("double").alias("stations")))
    return reduce(DataFrame.unionByName, results)

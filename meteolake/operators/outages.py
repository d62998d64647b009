"""Spans in which a station reported nothing usable for a measure."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake import settings
from meteolake.functions.times import instant


def outages(facts: DataFrame, as_of: datetime, limit: timedelta = settings.STALE_AFTER) -> DataFrame:
    """One row per station, measure and span of more than ``limit`` between two successive reports.

    A NULL value is no report. The last report opens an outage without end if it is more
    than ``limit`` before ``as_of``.

    Reports are first reduced to the earliest and latest of each slot of ``limit``: two
    reports of one slot are never further apart, so an outage can only lie between the
    latest report of a slot and the earliest of the next one in use. A station that reports
    every second thus sends no more rows to its window than one that reports hourly.
    """
    slot = F.floor(F.unix_micros("observed_at") / F.lit(limit // timedelta(microseconds=1)))
    slots = (facts.where(F.col("value").isNotNull()).groupBy("site_id", "parameter", slot.alias("slot"))
             .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last")))
    following = F.lead("first").over(Window.partitionBy("site_id", "parameter").orderBy("slot"))
    spans = slots.withColumn("outage_end", following)
    micros = F.unix_micros(F.coalesce("outage_end", instant(as_of))) - F.unix_micros("last")
    return (spans.withColumn("minutes", micros / F.lit(60_000_000.0)).where(F.col("minutes") > limit / timedelta(minutes=1))
            .select("site_id", "parameter", F.col("last").alias("outage_start"), "outage_end", "minutes"))

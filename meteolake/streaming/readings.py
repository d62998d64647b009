"""Streaming deduplication, rollups and snapshot over the landed reading stream.

Readings are cleaned as in the batch transform. Deduplication is a streaming
aggregation keyed by station, instant and measure with a 48-hour event-time
watermark: the winner of each key is the element of the earliest poll that arrives
last in it, whatever the trigger boundaries, and keys older than the watermark leave
the state store. Updates land in a keyed table; the hourly and daily rollups of the
buckets an update touches are recomputed from that table in the same micro-batch
(Spark cannot chain a second streaming aggregation after one in update mode).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.times import hour_start, station_day, utc_date
from meteolake.operators.cleaning import as_facts
from meteolake.operators.rollups import bucket_stats
from meteolake.plans.transform import clean_raw_readings
from meteolake.session import shared_dir
from meteolake.streaming.common import KeyedTable, run_to_end

FACT_KEY = ["site_id", "observed_at", "parameter"]
DEDUPE_WATERMARK = "48 hours"


def valid_readings(raw_stream: DataFrame) -> DataFrame:
    """Cleaned readings with ``poll_id``, ``arrival`` and ``ok`` from a landed stream.

    Rejected rows stay in the stream but with a NULL observation time, so they neither
    advance the event-time watermark nor win a key; filtering them here would push the
    whole cleaning into the scan a second time.
    """
    facts = as_facts(clean_raw_readings(raw_stream), "poll_id", "arrival")
    return facts.withColumn("observed_at", F.when(F.col("ok"), F.col("observed_at")))


def _winner(columns, order):
    return F.max_by(F.struct(*columns), F.when(F.col("ok"), order)).alias("w")


def first_poll_per_key(readings: DataFrame, watermark: str = DEDUPE_WATERMARK) -> DataFrame:
    """Streaming: one row per key from the earliest poll, last element within it.
    Keys whose rows were all rejected come out with a NULL ``poll_id`` and are skipped
    by the sink."""
    order = F.struct((-F.col("poll_id")).alias("p"), F.col("arrival").alias("a"))
    return (readings.withWatermark("observed_at", watermark)
            .groupBy(*FACT_KEY)
            .agg(_winner(("value", "unit", "poll_id"), order))
            .select(*FACT_KEY, "w.value", "w.unit", "w.poll_id"))


def newest_per_station(readings: DataFrame) -> DataFrame:
    """Streaming snapshot: per station and measure the newest observation; for one
    instant the earliest poll's last element, so resends never replace it and late
    rows never move it back."""
    order = F.struct(F.col("observed_at").alias("o"), (-F.col("poll_id")).alias("p"), F.col("arrival").alias("a"))
    return (readings.groupBy("site_id", "parameter")
            .agg(_winner(("observed_at", "value", "unit"), order))
            .select("site_id", "parameter", "w.observed_at", "w.value", "w.unit"))


class ReadingTables:
    """The keyed tables maintained by the dedupe stream under one folder: the kept
    readings and, when ``rollups`` names them, the ``hourly`` and ``daily`` rollups."""

    def __init__(self, spark: SparkSession, root: str, rollups=("hourly", "daily")):
        self.rollups = tuple(rollups)
        self.kept = KeyedTable(spark, f"{root}/kept", FACT_KEY, "observed_date", utc_date(F.col("observed_at")))
        self.hourly = KeyedTable(spark, f"{root}/hourly", ["site_id", "parameter", "hour_start"], "hour_date",
                                 utc_date(F.col("hour_start")))
        self.daily = KeyedTable(spark, f"{root}/daily", ["site_id", "parameter", "day_local"], "day_partition",
                                F.col("day_local"))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of key updates, then recompute the buckets it touches."""
        updates = updates.where(F.col("poll_id").isNotNull()).checkpoint(eager=True)
        if updates.isEmpty():
            return
        self.kept.upsert(updates)
        if not self.rollups:
            return
        # Station days straddle two UTC dates, so read the touched dates and their neighbours.
        days = [r[0] for r in updates.select(utc_date(F.col("observed_at"))).distinct().collect()]
        nearby = sorted({d + timedelta(days=k) for d in days for k in (-1, 0, 1)})
        kept = self.kept.read().where(F.col("observed_date").isin(nearby))
        wanted = {"hourly": (self.hourly, "hour_start", hour_start(F.col("observed_at"))),
                  "daily": (self.daily, "day_local", station_day(F.col("observed_at")))}
        for table, bucket, bucket_of in (wanted[name] for name in self.rollups):
            touched = updates.select("site_id", "parameter", bucket_of.alias(bucket)).distinct()
            rows = kept.withColumn(bucket, bucket_of).join(touched, ["site_id", "parameter", bucket], "left_semi")
            table.upsert(bucket_stats(rows, bucket))


def run_reading_stream(spark: SparkSession, source: DataFrame, root: str,
                       rollups=("hourly", "daily")) -> ReadingTables:
    """Drain a landed reading stream into the deduplicated table and the named rollups."""
    shared_dir(spark)
    tables = ReadingTables(spark, root, rollups)
    query = (first_poll_per_key(valid_readings(source)).writeStream
             .outputMode("update")
             .foreachBatch(tables.apply)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    run_to_end(query)
    return tables


def run_snapshot_stream(spark: SparkSession, source: DataFrame, root: str) -> str:
    """Drain a landed reading stream into a keyed snapshot table; returns its path."""
    shared_dir(spark)
    snapshot = KeyedTable(spark, f"{root}/latest", ["site_id", "parameter"], "_all", F.lit(0))

    def apply(updates: DataFrame, batch_id: int) -> None:
        snapshot.upsert(updates.where(F.col("observed_at").isNotNull()).checkpoint(eager=True))

    query = (newest_per_station(valid_readings(source)).writeStream
             .outputMode("update")
             .foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    run_to_end(query)
    return snapshot.path

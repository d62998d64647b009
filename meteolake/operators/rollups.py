"""Rollups of readings: hourly and daily statistics, batch counters, coverage estimates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.times import hour_start, instant, station_day
from meteolake.schemas import VALUE

ROLLUP_STATS = ("avg_value", "min_value", "max_value", "sample_count")


def bucket_stats(readings: DataFrame, bucket: str) -> DataFrame:
    """Mean, min, max and non-NULL count of ``value`` per station, measure and bucket.

    The mean is the exact decimal sum over the count, rounded half away from zero to
    three places; a bucket of only NULLs keeps its row with NULL statistics and count 0.
    Every measure is treated alike (rainfall is averaged, bearings arithmetically).
    """
    v = F.col("value")
    return readings.groupBy("site_id", "parameter", bucket).agg(
        F.round(F.try_divide(F.sum(v), F.count(v)), 3).cast(VALUE).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count(v).alias("sample_count"),
    )


def recent(facts: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Readings observed at or after ``as_of - lookback`` (no upper bound)."""
    return facts.where(F.col("observed_at") >= instant(as_of - lookback))


def hourly_rollup(facts: DataFrame, as_of: datetime, lookback: timedelta = settings.HOURLY_LOOKBACK) -> DataFrame:
    """Statistics per station, measure and UTC hour over the recent readings."""
    return bucket_stats(recent(facts, as_of, lookback).withColumn("hour_start", hour_start(F.col("observed_at"))),
                        "hour_start")


def daily_rollup(facts: DataFrame, as_of: datetime, lookback: timedelta = settings.DAILY_LOOKBACK) -> DataFrame:
    """Statistics per station, measure and station calendar day over the recent readings."""
    return bucket_stats(recent(facts, as_of, lookback).withColumn("day_local", station_day(F.col("observed_at"))),
                        "day_local")


def batch_stats(facts: DataFrame) -> DataFrame:
    """Distinct stations, facts and NULL values of a cleaned batch (one row)."""
    return facts.agg(
        F.count_distinct("site_id").alias("stations"),
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def approx_station_coverage(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct reporting stations per station day and measure (HyperLogLog++),
    over readings with a value. A standard error of 1% keeps estimates well within 5%."""
    return (facts.where(F.col("value").isNotNull())
            .groupBy(station_day(F.col("observed_at")).alias("day_local"), "parameter")
            .agg(F.approx_count_distinct("site_id", relative_error).cast("double").alias("stations")))

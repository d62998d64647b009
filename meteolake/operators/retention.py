"""Retention of the three time tables and the deletion counts the run audit records."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.times import instant


def raw_cutoff(as_of: datetime) -> Column:
    return instant(as_of - settings.RAW_RETENTION)


def hourly_cutoff(as_of: datetime) -> Column:
    return instant(as_of - settings.HOURLY_RETENTION)


def daily_cutoff(as_of: datetime) -> Column:
    """``as_of``'s UTC date minus the daily retention in days."""
    day = as_of.astimezone(timezone.utc).date() if as_of.tzinfo else as_of.date()
    return F.lit(day - timedelta(days=settings.DAILY_RETENTION_DAYS))


def retain_raw(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Readings observed at or after ``as_of - 48 hours`` (the cutoff itself is kept)."""
    return facts.where(F.col("observed_at") >= raw_cutoff(as_of))


def retain_hourly(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Hourly buckets starting at or after ``as_of - 30 days``."""
    return hourly.where(F.col("hour_start") >= hourly_cutoff(as_of))


def retain_daily(daily: DataFrame, as_of: datetime) -> DataFrame:
    """Daily buckets on or after ``as_of``'s UTC date minus 365 days."""
    return daily.where(F.col("day_local") >= daily_cutoff(as_of))


def notes_text(raw: Column, hourly: Column, daily: Column) -> Column:
    return F.format_string("deleted_raw=%d deleted_hourly=%d deleted_daily=%d", raw, hourly, daily)


def retention_counts(facts: DataFrame, hourly: DataFrame, daily: DataFrame, as_of: datetime) -> DataFrame:
    """One row with the rows each rule expires, and the audit note, in a single scan.

    The three tables are projected to expiry flags and unioned, so one aggregation
    counts all of them without joining single-row results.
    """
    no = F.lit(False)
    flags = (
        facts.select((F.col("observed_at") < raw_cutoff(as_of)).alias("r"), no.alias("h"), no.alias("d"))
        .unionByName(hourly.select(no.alias("r"), (F.col("hour_start") < hourly_cutoff(as_of)).alias("h"), no.alias("d")))
        .unionByName(daily.select(no.alias("r"), no.alias("h"), (F.col("day_local") < daily_cutoff(as_of)).alias("d")))
    )
    counts = flags.agg(F.count_if("r").alias("deleted_raw"), F.count_if("h").alias("deleted_hourly"),
                       F.count_if("d").alias("deleted_daily"))
    return counts.withColumn("notes", notes_text(F.col("deleted_raw"), F.col("deleted_hourly"), F.col("deleted_daily")))

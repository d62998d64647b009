"""Warehouse maintenance steps: each merges a batch into stored tables and persists it.

A step computes the next state with the pure operators, cuts its lineage with a
reliable checkpoint in the shared folder (a table is never overwritten while a plan
still reads it), and writes only what changed: whole small tables, changed date
partitions of the time tables, or appended readings.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.times import utc_date
from meteolake.operators import merges, retention, rollups
from meteolake.schemas import ETL_RUN, WAREHOUSE
from meteolake.session import path_exists, shared_dir
from meteolake.sources.warehouse import Warehouse

FACT_KEY = WAREHOUSE["fact_telemetry"][1]
log = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def seed_measures(wh: Warehouse) -> DataFrame:
    """Seed the measure dimension with the seven measures; re-seeding changes nothing."""
    nxt = materialize(merges.seed_parameters(wh.spark, wh.read("dim_parameter")))
    wh.write("dim_parameter", nxt)
    return wh.read("dim_parameter")


def create_missing_tables(wh: Warehouse) -> None:
    """Create the tables that the warehouse does not have yet; a new measure dimension is seeded."""
    missing = [name for name in WAREHOUSE if not wh.exists(name)]
    for name in missing:
        wh.write(name, wh.spark.createDataFrame([], WAREHOUSE[name][0]))
    if "dim_parameter" in missing:
        seed_measures(wh)


def merge_stations(wh: Warehouse, stations: DataFrame, as_of: datetime) -> int:
    """Upsert the batch's stations into the station dimension; returns stations upserted."""
    stations = materialize(stations)
    nxt = materialize(merges.upsert_stations(wh.read("dim_station"), stations, as_of))
    wh.write("dim_station", nxt)
    return stations.count()


def stored_on_dates_of(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """The stored readings of the observation dates in a batch, whose distinct dates are a short list."""
    dates = [r[0].isoformat() for r in facts.select(utc_date(F.col("observed_at"))).distinct().collect()]
    return wh.read_partitions("fact_telemetry", dates)


def append_facts(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Append the facts whose key is not stored yet, with new surrogate reading ids.

    Only the stored partitions of the observation dates in the batch are read for the
    anti-join. Ids continue above the largest stored id and grow with ingestion. Further
    columns of ``facts`` are returned, but not stored.
    """
    facts = materialize(facts)
    new = merges.new_facts(stored_on_dates_of(wh, facts), facts)
    top = wh.read("fact_telemetry").agg(F.max("reading_id")).first()[0] or 0
    new = materialize(new.withColumn("reading_id", F.lit(top + 1) + F.monotonically_increasing_id()))
    wh.append("fact_telemetry", new)
    return new.select("reading_id", *facts.columns)


def _expired_on_load(wh: Warehouse, as_of: datetime) -> str:
    return f"{wh.root}/expired_on_load/as_of={as_of:%Y%m%dT%H%M%S%f}"


def without_expired_on_load(wh: Warehouse, facts: DataFrame, as_of: datetime) -> DataFrame:
    """``facts`` without those that a load at the same instant appended and retention then deleted."""
    path = _expired_on_load(wh, as_of)
    if not path_exists(wh.spark, f"{path}/_SUCCESS"):
        return facts
    return merges.new_facts(wh.spark.read.schema(facts.select(*FACT_KEY).schema).parquet(path), facts)


def remember_expired_on_load(wh: Warehouse, facts: DataFrame, as_of: datetime) -> None:
    """Keep the keys of facts that are past retention already, so that a replay does not insert them again."""
    late = without_expired_on_load(wh, facts.where(F.col("observed_at") < retention.raw_cutoff(as_of)), as_of)
    if not late.isEmpty():
        materialize(late.select(*FACT_KEY)).write.mode("append").parquet(_expired_on_load(wh, as_of))


def refresh_snapshot(wh: Warehouse, as_of: datetime, monotonic: bool = False) -> DataFrame:
    """Merge the newest recently ingested readings into the latest-reading snapshot."""
    since = as_of - settings.SNAPSHOT_LOOKBACK
    recent = wh.read("fact_telemetry").where(F.col("ingested_at") >= F.lit(since))
    candidates = merges.latest_candidates(recent, as_of)
    nxt = materialize(merges.upsert_latest(wh.read("fact_latest"), candidates, monotonic))
    wh.write("fact_latest", nxt)
    return wh.read("fact_latest")


def _refresh_buckets(wh: Warehouse, table: str, candidates: DataFrame, upsert, date_of, as_of, seal) -> DataFrame:
    """Merge recomputed buckets, reading and rewriting only the date partitions they fall in."""
    candidates = materialize(candidates.withColumn("_d", date_of))
    # The recompute window spans at most a few dozen dates.
    dates = [r[0] for r in candidates.select("_d").distinct().collect()]
    touched = wh.read_partitions(table, [d.isoformat() for d in dates])
    nxt = materialize(upsert(touched, candidates.drop("_d"), as_of, seal=seal))
    wh.replace_partitions(table, nxt)
    return nxt


def refresh_hourly(wh: Warehouse, as_of: datetime, seal: bool = True) -> DataFrame:
    """Recompute the recent hours from stored readings and merge them (sealed by default)."""
    since = as_of - settings.HOURLY_LOOKBACK
    facts = wh.read_since("fact_telemetry", "observed_at", since)
    cands = rollups.hourly_rollup(facts, as_of)
    return _refresh_buckets(wh, "agg_hourly", cands, merges.upsert_hourly, utc_date(F.col("hour_start")), as_of, seal)


def refresh_daily(wh: Warehouse, as_of: datetime, seal: bool = True) -> DataFrame:
    """Recompute the last 40 station days from stored readings and merge them."""
    since = as_of - settings.DAILY_LOOKBACK
    facts = wh.read_since("fact_telemetry", "observed_at", since)
    cands = rollups.daily_rollup(facts, as_of)
    return _refresh_buckets(wh, "agg_daily", cands, merges.upsert_daily, F.col("day_local"), as_of, seal)


@dataclass
class Expired:
    deleted_raw: int
    deleted_hourly: int
    deleted_daily: int

    @property
    def notes(self) -> str:
        return (f"deleted_raw={self.deleted_raw} deleted_hourly={self.deleted_hourly} "
                f"deleted_daily={self.deleted_daily}")


def _expire(wh: Warehouse, table: str, survives, cutoff_date) -> int:
    """Drop whole partitions dated before the cutoff date and rewrite the boundary one.

    Only the partition of the cutoff date can hold both expired and surviving rows, so
    only expired partitions are counted and only the boundary partition is rewritten.
    """
    cutoff = cutoff_date.isoformat()
    present = wh.partitions(table)
    old = wh.filled(table, [v for v in present if v < cutoff])
    expired = wh.read_partitions(table, old).count() if old else 0
    if cutoff in present:
        boundary = wh.read_partitions(table, [cutoff])
        counts = boundary.agg(F.count(F.lit(1)).alias("n"), F.count_if(survives).alias("k")).first()
        if counts.k < counts.n:
            expired += counts.n - counts.k
            if counts.k:
                wh.replace_partitions(table, materialize(boundary.where(survives)))
            else:
                old.append(cutoff)
    wh.drop_partitions(table, old)
    log.info("%s: %d expired rows deleted", table, expired)
    return expired


def expire_raw(wh: Warehouse, as_of: datetime) -> int:
    """Delete readings observed before ``as_of - 48 hours``; returns how many."""
    return _expire(wh, "fact_telemetry", F.col("observed_at") >= retention.raw_cutoff(as_of),
                   (as_of - settings.RAW_RETENTION).astimezone(timezone.utc).date())


def expire_hourly(wh: Warehouse, as_of: datetime) -> int:
    """Delete hourly buckets starting before ``as_of - 30 days``; returns how many."""
    return _expire(wh, "agg_hourly", F.col("hour_start") >= retention.hourly_cutoff(as_of),
                   (as_of - settings.HOURLY_RETENTION).astimezone(timezone.utc).date())


def expire_daily(wh: Warehouse, as_of: datetime) -> int:
    """Delete daily buckets before ``as_of``'s date minus 365 days; returns how many."""
    return _expire(wh, "agg_daily", F.col("day_local") >= retention.daily_cutoff(as_of),
                   as_of.astimezone(timezone.utc).date() - timedelta(days=settings.DAILY_RETENTION_DAYS))


def expire(wh: Warehouse, as_of: datetime) -> Expired:
    """Apply the three retention rules; returns how many rows each deleted."""
    return Expired(expire_raw(wh, as_of), expire_hourly(wh, as_of), expire_daily(wh, as_of))


def cascade_remove(wh: Warehouse, removed_ids: DataFrame) -> DataFrame:
    """Remove stations with all their readings, snapshot entries and rollups.

    Returns rows removed and kept per table.
    """
    removed_ids = materialize(removed_ids.select("site_id").distinct())
    counts = []
    for table in ("dim_station", "fact_telemetry", "fact_latest", "agg_hourly", "agg_daily"):
        current = wh.read(table)
        before = current.count()
        kept = materialize(merges.remove_stations(current, removed_ids))
        after = kept.count()
        wh.write(table, kept)
        counts.append((table, before - after, after))
    return wh.spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")


def record_run(wh: Warehouse, run: dict) -> DataFrame:
    """Append one audit row to the run table, last."""
    row = wh.spark.createDataFrame([tuple(run.get(f.name) for f in ETL_RUN.fields)], ETL_RUN)
    wh.append("etl_run", row)
    return row

"""One incremental warehouse load of a batch of landed readings.

Order: clean and validate (before any write), quarantine rejects, upsert stations,
append new facts, refresh the snapshot, merge hourly and daily rollups, apply
retention, and append the audit row last. Every step is idempotent, so replaying the
same batch at the same instant inserts nothing and leaves the data tables unchanged.
Tables that the warehouse lacks are created first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.validation import poll_gate
from meteolake.plans import maintenance
from meteolake.plans.maintenance import materialize
from meteolake.plans.transform import CleanBatch, batch_from_cleaned, clean_raw_readings
from meteolake.sources.warehouse import Warehouse


LOAD_COLUMNS = ("poll_id", "requested", "seq", "measure", "rank", "arrival", "c_site_id", "c_site_name",
                "c_latitude", "c_longitude", "c_observed_at", "c_value_clean", "c_unit", "reject_reason")


#: Reject reasons that a strict load does not skip: unreadable ids and times, and broken table constraints.
ABORTING_REASONS = ("bad_id", "bad_time", "name_too_long", "out_of_range", "value_overflow")


class LoadAborted(RuntimeError):
    """A strict load found a poll with an empty measure, or rows that must not be skipped."""


def quarantine(wh: Warehouse, run_id: int, rejects: DataFrame) -> None:
    """Keep rejected elements with their reason under the run's quarantine folder."""
    rejects.write.mode("overwrite").parquet(f"{wh.root}/quarantine/run_id={run_id}")


def next_run_id(wh: Warehouse) -> int:
    return (wh.read("etl_run").agg(F.max("run_id")).first()[0] or 0) + 1


def load_batch(wh: Warehouse, batch: CleanBatch, as_of: datetime, run_id: int | None = None,
               strict: bool = False, seal: bool = True, monotonic: bool = False, new_facts: int | None = None) -> DataFrame:
    """Load a cleaned batch into the warehouse and return its audit row.

    A caller that repeats an interrupted load tells how many ``new_facts`` the batch had
    when it began; part of them may be stored by now.

    A ``strict`` load stops before any write when a requested measure of a poll has no
    valid reading, or when a row was rejected for one of ``ABORTING_REASONS``; it skips
    other rejected rows like any load does.
    """
    maintenance.create_missing_tables(wh)
    run_id = run_id or next_run_id(wh)
    cleaned = batch.cleaned
    if strict:
        gate = poll_gate(cleaned)
        blocked = gate.where(~F.col("proceed")).count()
        unusable = cleaned.where(F.col("reject_reason").isin(*ABORTING_REASONS)).count()
        if blocked or unusable:
            raise LoadAborted(f"run {run_id}: {blocked} blocked poll(s), {unusable} row(s) that must not be skipped")
    quarantine(wh, run_id, batch.rejects.select(
        *[c for c in ("envelope_id", "poll_id", "requested", "seq", "pos") if c in cleaned.columns],
        "reject_reason"))
    facts = materialize(batch.facts)
    extracted = facts.count()
    stations = maintenance.merge_stations(wh, batch.stations, as_of)
    inserted = maintenance.append_facts(wh, maintenance.without_expired_on_load(wh, facts, as_of)).count()
    maintenance.remember_expired_on_load(wh, facts, as_of)
    maintenance.refresh_snapshot(wh, as_of, monotonic=monotonic)
    maintenance.refresh_hourly(wh, as_of, seal=seal)
    maintenance.refresh_daily(wh, as_of, seal=seal)
    expired = maintenance.expire(wh, as_of)
    return maintenance.record_run(wh, {
        "run_id": run_id, "started_at": as_of, "finished_at": as_of, "status": "success",
        "rows_extracted": extracted, "rows_inserted": inserted if new_facts is None else new_facts, "stations_upserted": stations,
        "notes": expired.notes,
    })


def load_cycle(wh: Warehouse, raw: DataFrame, as_of: datetime, run_id: int | None = None,
               strict: bool = False, seal: bool = True, monotonic: bool = False) -> DataFrame:
    """Clean landed ``raw_reading`` rows and load them as one run; returns the audit row.

    The cleaned batch is computed once and checkpointed with only the columns the load
    uses (element key, arrival, cleaned fields and reject reason), not the landed text.
    """
    cleaned = materialize(clean_raw_readings(raw).select(*LOAD_COLUMNS))
    return load_batch(wh, batch_from_cleaned(cleaned, as_of), as_of, run_id, strict, seal, monotonic)

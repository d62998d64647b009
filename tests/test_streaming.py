"""Streaming jobs: results equal the batch jobs whatever the trigger boundaries, and a
restart from the checkpoint adds nothing."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.plans import jobs
from meteolake.plans.envelope_load import load_envelopes
from meteolake.session import parse_instant
from meteolake.sources.tables import read_snapshot
from meteolake.sources.warehouse import Warehouse
from meteolake.streaming.common import landed_stream
from meteolake.streaming.envelopes import quarantine_rows, run_ingest_stream, run_quarantine_stream
from meteolake.streaming.readings import run_reading_stream, run_snapshot_stream

AS_OF = parse_instant("2026-04-15T00:00:00Z")


def land_in_order(df, folder: str, slices: int, order_col: str = "landed_at") -> list[str]:
    """Land a table as ``slices`` files in landing order; returns the file folders."""
    bounds = df.selectExpr(f"percentile_approx(unix_micros({order_col}), array({','.join(str(i / slices) for i in range(1, slices))})) q").first().q
    parts, edges = [], [None, *bounds, None]
    for i in range(slices):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(order_col) > lo)
        if hi is not None:
            cond = cond & (F.unix_micros(order_col) <= hi)
        path = f"{folder}/slice-{i:03d}"
        df.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_dedupe_equals_batch_and_restarts_cleanly(spark, sf0001):
    from functools import reduce

    from meteolake.plans.transform import clean_raw_readings
    raw = read_snapshot(spark, sf0001, "raw_reading")
    landing = tempfile.mkdtemp(prefix="landing-")
    slices = land_in_order(raw, landing + "/files", 4)
    root = tempfile.mkdtemp(prefix="stream-")
    tables = run_reading_stream(spark, landed_stream(spark, landing + "/files/*", "raw_reading", max_files=1), root)
    cols = ("site_id", "observed_at", "parameter", "value", "unit")
    streamed = rows(tables.kept.read(), *cols)

    # A row may be dropped when it is more than 48 hours older than the newest valid
    # observation landed in an earlier slice; keys with no such row must be exact.
    landed = reduce(lambda a, b: a.unionByName(b), [
        clean_raw_readings(spark.read.parquet(p)).where("reject_reason IS NULL")
        .select(F.col("c_site_id").alias("site_id"), F.col("c_observed_at").alias("observed_at"),
                F.col("measure").alias("parameter"), F.lit(i).alias("slice"))
        for i, p in enumerate(slices)])
    newest = {r.slice: r.m for r in landed.groupBy("slice").agg(F.max("observed_at").alias("m")).collect()}
    bound = {i: max([newest[j] for j in range(i) if newest.get(j)], default=None) for i in range(len(slices))}
    droppable = set()
    for r in landed.collect():
        b = bound[r.slice]
        if b is not None and (b - r.observed_at).total_seconds() > 48 * 3600:
            droppable.add((r.site_id, r.observed_at, r.parameter))
    batch = rows(jobs.clean_facts(spark, sf0001), *cols)
    must = {r for r in batch if r[:3] not in droppable}
    assert must <= set(streamed)
    assert all(r in set(batch) or r[:3] in droppable for r in streamed)

    again = run_reading_stream(spark, landed_stream(spark, landing + "/files/*", "raw_reading", max_files=1), root)
    assert rows(again.kept.read(), *cols) == streamed


def test_single_trigger_stream_equals_batch(spark, sf0001):
    tables = run_reading_stream(spark, landed_stream(spark, sf0001, "raw_reading", pattern="raw_reading.parquet"),
                                tempfile.mkdtemp(prefix="stream-"))
    cols = ("site_id", "observed_at", "parameter", "value", "unit")
    assert rows(tables.kept.read(), *cols) == rows(jobs.clean_facts(spark, sf0001), *cols)
    hourly = rows(tables.hourly.read(), "site_id", "parameter", "hour_start", "avg_value", "sample_count")
    from meteolake.operators.rollups import bucket_stats
    from meteolake.functions.times import hour_start
    expected = bucket_stats(jobs.clean_facts(spark, sf0001).withColumn("hour_start", hour_start(F.col("observed_at"))),
                            "hour_start")
    assert hourly == rows(expected, "site_id", "parameter", "hour_start", "avg_value", "sample_count")


def test_stream_snapshot_never_moves_back(spark, sf0001):
    raw = read_snapshot(spark, sf0001, "raw_reading")
    landing = tempfile.mkdtemp(prefix="landing-")
    land_in_order(raw, landing + "/files", 3)
    path = run_snapshot_stream(spark, landed_stream(spark, landing + "/files/*", "raw_reading", max_files=1),
                               tempfile.mkdtemp(prefix="stream-"))
    got = {(r.site_id, r.parameter): r.observed_at for r in spark.read.parquet(path).collect()}
    facts = jobs.clean_facts(spark, sf0001).groupBy("site_id", "parameter").agg(F.max("observed_at").alias("m"))
    assert got == {(r.site_id, r.parameter): r.m for r in facts.collect()}


def test_quarantine_stream_equals_batch(spark, sf001):
    envelopes = read_snapshot(spark, sf001, "raw_envelope")
    landing = tempfile.mkdtemp(prefix="landing-")
    land_in_order(envelopes, landing + "/files", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    source = landed_stream(spark, landing + "/files/*", "raw_envelope", max_files=1)
    path = run_quarantine_stream(spark, source, root)
    streamed = rows(spark.read.parquet(path), "envelope_id", "pos", "reason")
    assert streamed == rows(quarantine_rows(envelopes), "envelope_id", "pos", "reason")
    run_quarantine_stream(spark, landed_stream(spark, landing + "/files/*", "raw_envelope", max_files=1), root)
    assert rows(spark.read.parquet(path), "envelope_id", "pos", "reason") == streamed


def test_ingest_stream_equals_envelope_load(spark, sf001):
    envelopes = read_snapshot(spark, sf001, "raw_envelope")
    landing = tempfile.mkdtemp(prefix="landing-")
    land_in_order(envelopes, landing + "/files", 3)
    tables = list(schemas.WAREHOUSE)
    streamed_wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")).import_snapshot(sf001, tables)
    root = tempfile.mkdtemp(prefix="stream-")
    appended = run_ingest_stream(spark, landed_stream(spark, landing + "/files/*", "raw_envelope", max_files=1),
                                 streamed_wh, root, lambda: AS_OF)
    cols = ("site_id", "observed_at", "parameter", "value", "unit")
    streamed = rows(spark.read.parquet(appended), *cols)
    batch_wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")).import_snapshot(sf001, tables)
    batch = rows(load_envelopes(batch_wh, envelopes, AS_OF), *cols)
    assert streamed == batch
    assert streamed_wh.read("etl_run").count() == read_snapshot(spark, sf001, "etl_run").count() + 3
    run_ingest_stream(spark, landed_stream(spark, landing + "/files/*", "raw_envelope", max_files=1),
                      streamed_wh, root, AS_OF)
    assert rows(spark.read.parquet(appended), *cols) == streamed


def test_stream_snapshot_ignores_resends_and_late_rows(spark):
    from datetime import datetime, timezone

    from tests.builders import raw, reading
    landing = tempfile.mkdtemp(prefix="landing-")
    first = raw(spark, reading(poll_id=1, seq=0, observed_at="2026-08-10 18:00:00", value="26.1",
                               landed_at=datetime(2026, 8, 10, 10, 5, tzinfo=timezone.utc)))
    later = raw(spark,
                reading(poll_id=2, seq=0, observed_at="2026-08-10 18:00:00", value="27.5",
                        landed_at=datetime(2026, 8, 10, 10, 20, tzinfo=timezone.utc)),
                reading(poll_id=2, seq=1, observed_at="2026-08-10 17:00:00", value="25.0",
                        landed_at=datetime(2026, 8, 10, 10, 20, tzinfo=timezone.utc)))
    first.coalesce(1).write.parquet(f"{landing}/files/a")
    later.coalesce(1).write.parquet(f"{landing}/files/b")
    path = run_snapshot_stream(spark, landed_stream(spark, landing + "/files/*", "raw_reading", max_files=1),
                               tempfile.mkdtemp(prefix="stream-"))
    row = spark.read.parquet(path).first()
    assert (row.observed_at, float(row.value)) == (datetime(2026, 8, 10, 10, 0), 26.1)


def test_live_loads_follow_the_clock_and_survive_a_stop(spark, monkeypatch):
    """Three made-up polls two days apart; the second load is stopped after its facts were appended."""
    import json
    from datetime import datetime, timedelta, timezone

    from meteolake.plans import maintenance
    from meteolake.streaming.live import run_live_loads
    start = datetime(2026, 8, 10, 4, tzinfo=timezone.utc)

    def response(poll, minutes, *values):
        landed = start + timedelta(days=2 * poll, minutes=minutes)
        data = [{"site_id": str(i), "site_name": f"s{i}", "lat": "14", "lon": "121", "parameter": "temperature", "readable_unit": "°C", "value": v,
                 "observed_at": (landed.replace(minute=0) + timedelta(hours=8 - i)).strftime("%Y-%m-%d %H:%M:%S")} for i, v in enumerate(values)]
        return (10 * poll + minutes, poll, "temperature", landed, json.dumps({"success": True, "data": data}))

    def loads(stopped):
        landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
        envelopes = [response(0, 1, "20", "21"), response(0, 3, "20"), response(1, 1, "22", "x1"), response(2, 1, "23"), (99, 3, "temperature", start + timedelta(days=6, hours=1), "")]
        spark.createDataFrame(envelopes, schemas.RAW_ENVELOPE).coalesce(1).write.parquet(f"{landing}/files")
        source = lambda: landed_stream(spark, f"{landing}/files", "raw_envelope")
        wh = Warehouse(spark, f"{root}/warehouse")
        if stopped:
            calls = []

            def stop(*args, step=getattr(maintenance, stopped), **kwargs):
                calls.append(1)
                done = step(*args, **kwargs)
                if len(calls) == 2:
                    raise RuntimeError("stopped")
                return done
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                patch.setattr(maintenance, stopped, stop)
                run_live_loads(spark, source(), wh, f"{root}/stream")
        found = [sorted(map(tuple, run_live_loads(spark, source(), Warehouse(spark, wh.root), f"{root}/stream").collect())) for _ in range(2)]
        assert found[0] == found[1]
        return found[0], sorted((r.site_id, r.observed_at, r.ingested_at) for r in wh.read("fact_telemetry").collect())

    audit, facts = loads(None)
    assert [(r[0], r[4], r[5], r[6], r[7][:14]) for r in audit] == [
        (1, 2, 2, 2, "deleted_raw=0 "), (2, 2, 2, 2, "deleted_raw=2 "), (3, 1, 1, 1, "deleted_raw=2 "), (4, 0, 0, 0, "deleted_raw=1 ")]
    assert facts == []
    assert loads("append_facts") == loads("expire") == (audit, facts)


def test_a_repeated_batch_reports_the_facts_it_first_appended(spark, monkeypatch):
    """A made-up response file; the load is stopped after its fact was appended."""
    from datetime import datetime, timezone

    from meteolake.plans import maintenance
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    body = ('{"success": true, "data": [{"site_id": "7", "site_name": "Fen", "lat": "14", "lon": "121", "parameter": "temperature", '
            '"readable_unit": "°C", "value": "20", "observed_at": "2026-08-10 12:00:00"}]}')
    at = datetime(2026, 8, 10, 5, tzinfo=timezone.utc)
    spark.createDataFrame([(1, 1, "temperature", at, body)], schemas.RAW_ENVELOPE).write.parquet(f"{landing}/files")
    wh = Warehouse(spark, f"{root}/warehouse")
    run = lambda: run_ingest_stream(spark, landed_stream(spark, f"{landing}/files", "raw_envelope"), wh, f"{root}/stream", at)

    def stop(*_, **__):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(maintenance, "refresh_snapshot", stop)
        run()
    assert wh.read("fact_telemetry").count() == 1 and wh.read("etl_run").count() == 0
    run()
    assert [(r.rows_extracted, r.rows_inserted) for r in wh.read("etl_run").collect()] == [(1, 1)]
    assert wh.read("fact_telemetry").count() == 1


@pytest.fixture(scope="module")
def part_files(spark, sf0001):
    """The snapshot with every table as a folder of part files, as Spark writes it."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("raw_reading", "raw_envelope", *jobs.WAREHOUSE_TABLES):
        read_snapshot(spark, sf0001, name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.stream_daily_job, jobs.stream_dedupe_job, jobs.stream_hourly_job, jobs.stream_ingest_job,
                                 jobs.stream_latest_job, jobs.stream_quarantine_job])
def test_streams_read_tables_of_part_files(spark, sf0001, part_files, job):
    expected = job(spark, sf0001)
    got = job(spark, part_files)
    assert expected.count() > 0 and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()

"""Views, extracts, storage reports and coverage of a made-up snapshot folder, with results worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from meteolake import schemas
from meteolake.plans import jobs
from tests.builders import reading

HOUR = datetime(2026, 4, 14, 15)     # 23:00 in Manila
NEW, OLD = datetime(2026, 4, 14, 23, 30), datetime(2026, 4, 14, 22, 29)     # an hour and a half before midnight is 22:30
STATIONS = [(1, "Fen", 10.5, 120.0, "North", HOUR), (2, "Ash", 11.0, 121.0, "South", HOUR)]
MEASURES = [("temperature", "Temperature", "°C", True), ("rainfall", "Rainfall", "mm", False)]
LATEST = [(1, "temperature", NEW, Decimal("21.500"), "K", NEW), (2, "temperature", OLD, Decimal("20.125"), "", OLD), (1, "rainfall", NEW, None, "mm", NEW)]
STATS = (Decimal("1.250"), Decimal("1.000"), Decimal("1.500"), 2)
NONE = (None, None, None, 0)
HOURLY = [(1, "rainfall", HOUR, *STATS), (2, "temperature", HOUR, *NONE), (3, "rainfall", HOUR, *STATS), (1, "humidity", HOUR, *STATS)]
DAILY = [(site, code, date(2026, 4, 14), *rest) for site, code, _, *rest in HOURLY]
FACTS = [(i, 1, datetime(2026, 4, 14, 12, i), "rainfall", None, "", HOUR) for i in range(3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("snapshot"))
    tables = {"dim_station": STATIONS, "dim_parameter": MEASURES, "fact_latest": LATEST, "agg_hourly": HOURLY, "agg_daily": DAILY,
              "fact_telemetry": FACTS, "etl_run": [(1, HOUR, None, "running", None, None, None, None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.WAREHOUSE[name][0]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rollup_views_name_known_stations_and_measures(spark, folder):
    local = datetime(2026, 4, 14, 23)
    fen, ash = (1, "Fen", 10.5, 120.0, "rainfall", "Rainfall"), (2, "Ash", 11.0, 121.0, "temperature", "Temperature")
    assert rows(jobs.hourly_view(spark, folder)) == [(*fen, HOUR, local, *STATS, "mm"), (*ash, HOUR, local, *NONE, "°C")]
    assert rows(jobs.daily_view(spark, folder)) == [(*fen, date(2026, 4, 14), *STATS, "mm"), (*ash, date(2026, 4, 14), *NONE, "°C")]
    extract = jobs.hourly_extract_job(spark, folder)
    assert rows(extract) == [(*fen, HOUR, local, 1.25, 1.0, 1.5, 2, "mm"), (*ash, HOUR, local, *NONE, "°C")]
    assert dict(extract.dtypes)["avg_value"] == "double" and dict(extract.dtypes)["sample_count"] == "bigint"


def test_latest_extract_and_status_board(spark, folder):
    extract = jobs.latest_extract_job(spark, folder)
    assert dict(extract.dtypes)["value"] == "double" and dict(extract.dtypes)["observed_at_manila"] == "timestamp_ntz"
    found = {(r.site_id, r.parameter): (r.value, r.unit, r.station_status, r.observed_at_manila) for r in extract.collect()}
    assert found == {(1, "temperature"): (21.5, "K", "Active", datetime(2026, 4, 15, 7, 30)),
                     (2, "temperature"): (20.125, "°C", "Stale", datetime(2026, 4, 15, 6, 29)),
                     (1, "rainfall"): (None, "mm", "Offline / Fault", datetime(2026, 4, 15, 7, 30)),
                     (2, "rainfall"): (None, "mm", "Offline / Fault", None)}
    assert rows(jobs.status_board(spark, folder)) == [
        ("North", "rainfall", "Offline / Fault", 1), ("North", "temperature", "Active", 1),
        ("South", "rainfall", "Offline / Fault", 1), ("South", "temperature", "Stale", 1)]


def test_written_tables_come_back_and_are_counted(spark, folder):
    counts = {"dim_station": 2, "dim_parameter": 2, "fact_telemetry": 3, "fact_latest": 3, "agg_hourly": 4, "agg_daily": 4, "etl_run": 1}
    assert {r.table_name: (r.row_count, r.rows_equal) for r in jobs.warehouse_roundtrip(spark, folder).collect()} == {
        name: (n, True) for name, n in counts.items()}
    stored = lambda name: sum(os.path.getsize(f"{folder}/{name}.parquet/{f}") for f in os.listdir(f"{folder}/{name}.parquet") if f.startswith("part"))
    assert {r.table_name: (r.row_count, r.bytes, r.over_budget) for r in jobs.footprint_job(spark, folder).collect()} == {
        name: (n, stored(name), False) for name, n in counts.items()}


def test_stations_reporting_each_measure_a_day(spark, tmp_path):
    landed = [reading(1, seq=i, site_id=str(i % 40), observed_at=f"2026-04-{13 + i % 2} 10:{i % 60:02d}:00", value="20" if i % 40 else "0") for i in range(80)]
    spark.createDataFrame(landed, schemas.RAW_READING).write.parquet(f"{tmp_path}/raw_reading.parquet")
    # Station 0 sends faults only; even stations report on one day, odd ones on the other.
    assert rows(jobs.station_coverage(spark, str(tmp_path))) == [(date(2026, 4, 13), "temperature", 19.0), (date(2026, 4, 14), "temperature", 20.0)]

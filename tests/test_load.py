"""Multi-run warehouse loads: replay, resends, regions, snapshot, sealing, late data, retention."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.plans import maintenance
from meteolake.plans.load import LoadAborted, load_cycle
from meteolake.sources.warehouse import Warehouse
from tests.builders import empty, raw, reading

UTC = timezone.utc
DAY = datetime(2026, 8, 10, tzinfo=UTC)


def manila(instant: datetime) -> str:
    return (instant.astimezone(UTC) + timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture
def wh(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=tempfile.gettempdir()))
    for name in schemas.WAREHOUSE:
        w.write(name, empty(spark, name))
    maintenance.seed_measures(w)
    return w


def temp_reading(at: datetime, value: str, poll_id=1, seq=0, site_id="412", name="Heron Flat"):
    return reading(poll_id=poll_id, seq=seq, site_id=site_id, site_name=name, observed_at=manila(at), value=value)


def table(wh, name):
    return sorted(tuple(r) for r in wh.read(name).collect())


def test_replay_inserts_nothing_and_adds_one_audit_row(spark, wh):
    batch = raw(spark, temp_reading(DAY + timedelta(hours=10), "26.1"),
                temp_reading(DAY + timedelta(hours=10, minutes=10), "26.4", seq=1))
    as_of = DAY + timedelta(hours=10, minutes=30)
    first = load_cycle(wh, batch, as_of).first()
    before = {n: table(wh, n) for n in schemas.WAREHOUSE if n != "etl_run"}
    second = load_cycle(wh, batch, as_of).first()
    after = {n: table(wh, n) for n in schemas.WAREHOUSE if n != "etl_run"}
    assert (first.rows_extracted, first.rows_inserted, first.stations_upserted) == (2, 2, 1)
    assert (second.rows_extracted, second.rows_inserted) == (2, 0)
    assert second.run_id == first.run_id + 1
    assert before == after
    assert wh.read("etl_run").count() == 2
    assert first.notes == "deleted_raw=0 deleted_hourly=0 deleted_daily=0"


def test_resent_key_keeps_the_first_value(spark, wh):
    at = DAY + timedelta(hours=10)
    load_cycle(wh, raw(spark, temp_reading(at, "26.1", poll_id=1)), at + timedelta(minutes=15))
    load_cycle(wh, raw(spark, temp_reading(at, "27.5", poll_id=2)), at + timedelta(minutes=30))
    assert [float(r.value) for r in wh.read("fact_telemetry").collect()] == [26.1]


def test_hand_set_region_survives_a_rename(spark, wh):
    at = DAY + timedelta(hours=10)
    load_cycle(wh, raw(spark, temp_reading(at, "26.1", name="Old Name")), at + timedelta(minutes=15))
    stations = maintenance.materialize(wh.read("dim_station").withColumn("region", F.lit("North")))
    wh.write("dim_station", stations)
    load_cycle(wh, raw(spark, temp_reading(at + timedelta(minutes=20), "26.3", poll_id=2, name="New Name")),
               at + timedelta(minutes=30))
    row = wh.read("dim_station").first()
    assert (row.site_name, row.region) == ("New Name", "North")


@pytest.mark.parametrize("monotonic,expected_hour", [(False, 9), (True, 10)])
def test_snapshot_moves_back_unless_monotonic(spark, wh, monotonic, expected_hour):
    load_cycle(wh, raw(spark, temp_reading(DAY + timedelta(hours=10), "26.1")), DAY + timedelta(hours=10, minutes=5),
               monotonic=monotonic)
    load_cycle(wh, raw(spark, temp_reading(DAY + timedelta(hours=9), "25.0", poll_id=2)),
               DAY + timedelta(hours=13, minutes=5), monotonic=monotonic)
    assert wh.read("fact_latest").first().observed_at.hour == expected_hour


@pytest.mark.parametrize("seal,expected", [(True, (20.0, 2)), (False, (30.0, 1))])
def test_old_hours_are_sealed(spark, wh, seal, expected):
    batch = raw(spark, temp_reading(DAY + timedelta(hours=10), "10"),
                temp_reading(DAY + timedelta(hours=10, minutes=40), "30", seq=1))
    load_cycle(wh, batch, DAY + timedelta(hours=10, minutes=45), seal=seal)
    load_cycle(wh, raw(spark, temp_reading(DAY - timedelta(days=30), "5", poll_id=9)),
               DAY + timedelta(days=2, hours=10, minutes=20), seal=seal)
    row = wh.read("agg_hourly").where(F.col("hour_start") == F.lit(DAY + timedelta(hours=10))).first()
    assert (float(row.avg_value), row.sample_count) == expected


def test_three_day_old_reading_into_an_empty_warehouse(spark, wh):
    as_of = DAY + timedelta(hours=12)
    audit = load_cycle(wh, raw(spark, temp_reading(DAY - timedelta(days=3), "26.1")), as_of).first()
    assert audit.rows_inserted == 1
    assert wh.read("fact_telemetry").count() == 0
    assert wh.read("fact_latest").count() == 1
    assert wh.read("agg_hourly").count() == 0
    assert wh.read("agg_daily").count() == 1
    assert audit.notes.startswith("deleted_raw=1 ")


def test_replay_does_not_insert_expired_readings_again(spark, wh):
    as_of = DAY + timedelta(hours=12)
    batch = raw(spark, temp_reading(DAY - timedelta(days=3), "26.1"), temp_reading(DAY + timedelta(hours=11), "25.0", seq=1))
    assert load_cycle(wh, batch, as_of).first().rows_inserted == 2
    before = {n: table(wh, n) for n in schemas.WAREHOUSE if n != "etl_run"}
    assert load_cycle(wh, batch, as_of).first().rows_inserted == 0
    assert before == {n: table(wh, n) for n in schemas.WAREHOUSE if n != "etl_run"}


def test_load_creates_the_tables_of_an_empty_root_and_a_new_process_continues(spark):
    root = tempfile.mkdtemp(prefix="wh-") + "/new"
    at = DAY + timedelta(hours=10)
    first = load_cycle(Warehouse(spark, root), raw(spark, temp_reading(at, "26.1")), at + timedelta(minutes=15)).first()
    assert (first.run_id, first.rows_inserted) == (1, 1)
    later = at + timedelta(days=4)
    again = Warehouse(spark, root)
    second = load_cycle(again, raw(spark, temp_reading(later, "24.0", poll_id=2)), later + timedelta(minutes=15)).first()
    assert (second.run_id, second.notes) == (2, "deleted_raw=1 deleted_hourly=0 deleted_daily=0")
    assert [r.observed_at.day for r in again.read("fact_telemetry").collect()] == [later.day]
    assert again.read("dim_parameter").count() == 7


def test_strict_load_skips_incomplete_rows(spark, wh):
    batch = raw(spark, temp_reading(DAY, "26.1"), temp_reading(DAY, "26.1", seq=1, name=None))
    assert load_cycle(wh, batch, DAY + timedelta(hours=1), strict=True).first().rows_inserted == 1


def test_rows_on_each_retention_cutoff_are_kept(spark, wh):
    as_of = DAY + timedelta(hours=12)
    facts = spark.createDataFrame([(1, 412, as_of - timedelta(hours=48), "temperature", None, "°C", as_of),
                                   (2, 412, as_of - timedelta(hours=48, seconds=1), "temperature", None, "°C", as_of)],
                                  schemas.FACT_TELEMETRY)
    wh.write("fact_telemetry", facts)
    hourly = spark.createDataFrame([(412, "temperature", as_of - timedelta(days=30), None, None, None, 0),
                                    (412, "temperature", as_of - timedelta(days=31), None, None, None, 0)],
                                   schemas.AGG_HOURLY)
    wh.write("agg_hourly", hourly)
    cut = as_of.date() - timedelta(days=365)
    daily = spark.createDataFrame([(412, "temperature", cut, None, None, None, 0),
                                   (412, "temperature", cut - timedelta(days=1), None, None, None, 0)],
                                  schemas.AGG_DAILY)
    wh.write("agg_daily", daily)
    expired = maintenance.expire(wh, as_of)
    assert (expired.deleted_raw, expired.deleted_hourly, expired.deleted_daily) == (1, 1, 1)
    assert [r.reading_id for r in wh.read("fact_telemetry").collect()] == [1]
    assert wh.read("agg_hourly").count() == 1 and wh.read("agg_daily").count() == 1


def test_all_null_bucket_and_bearing_mean(spark, wh):
    at = DAY + timedelta(hours=10)
    batch = raw(spark,
                temp_reading(at, "0"),
                reading(requested="wind-direction", seq=0, unit="°", observed_at=manila(at), value="N (350°)"),
                reading(requested="wind-direction", seq=1, unit="°", observed_at=manila(at + timedelta(minutes=5)),
                        value="N (10°)"))
    load_cycle(wh, batch, at + timedelta(minutes=15))
    rows = {r.parameter: r for r in wh.read("agg_hourly").collect()}
    assert rows["temperature"].avg_value is None and rows["temperature"].sample_count == 0
    assert float(rows["wind-direction"].avg_value) == 180.0


def test_strict_load_aborts_before_any_write(spark, wh):
    batch = raw(spark, temp_reading(DAY, "26.1"), reading(seq=1, site_id="x1"))
    with pytest.raises(LoadAborted):
        load_cycle(wh, batch, DAY + timedelta(hours=1), strict=True)
    assert wh.read("fact_telemetry").count() == 0 and wh.read("etl_run").count() == 0


def test_station_cascade_removes_everything_of_a_station(spark, wh):
    at = DAY + timedelta(hours=10)
    load_cycle(wh, raw(spark, temp_reading(at, "26.1", site_id="412"), temp_reading(at, "25.1", seq=1, site_id="97")),
               at + timedelta(minutes=15))
    counts = {r.table_name: (r.rows_removed, r.rows_kept)
              for r in maintenance.cascade_remove(wh, spark.createDataFrame([(97,)], "site_id bigint")).collect()}
    assert counts["dim_station"] == (1, 1) and counts["fact_telemetry"] == (1, 1)
    assert counts["fact_latest"] == (1, 1) and counts["agg_hourly"] == (1, 1) and counts["agg_daily"] == (1, 1)


def test_multiset_check_sees_copies_and_nulls(spark):
    from meteolake.plans.persistence import multiset_check
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    assert multiset_check(a, a) == (3, True)
    assert multiset_check(a, a.limit(2))[1] is False
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert multiset_check(a, b) == (3, False)


def test_expired_days_leave_no_files_in_a_reopened_warehouse(spark):
    root = tempfile.mkdtemp(prefix="wh-") + "/warehouse"
    load_cycle(Warehouse(spark, root), raw(spark, temp_reading(DAY, "26.1")), DAY + timedelta(hours=1))
    for days in (4, 5):
        at = DAY + timedelta(days=days)
        audit = load_cycle(Warehouse(spark, root), raw(spark, temp_reading(at, "24.0", poll_id=days)), at + timedelta(hours=1)).first()
        assert audit.notes.startswith(f"deleted_raw={1 if days == 4 else 0} ")
        again = Warehouse(spark, root)
        assert again.filled("fact_telemetry", again.partitions("fact_telemetry")) == [
            f"2026-08-{10 + d}" for d in range(4, days + 1)]


def test_rejects_are_written_with_their_reason_and_landed_fields(spark, tmp_path):
    from meteolake.operators.validation import quarantine_rejects
    from meteolake.plans.transform import clean_raw_readings
    rows = raw(spark, reading(seq=0), reading(seq=1, site_id="x1"), reading(seq=1, site_id="x1"), reading(seq=2, lat="north"))
    verdicts = quarantine_rejects(clean_raw_readings(rows), f"{tmp_path}/quarantine")
    assert {(r.seq, r.reject_reason) for r in verdicts.collect()} == {(0, None), (1, "bad_id"), (2, "bad_coordinate")}
    kept = sorted((r.seq, r.reject_reason, r.site_id, r.lat, r.value) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert kept == [(1, "bad_id", "x1", "14.5", "24.75"), (2, "bad_coordinate", "412", "north", "24.75")]


def test_polls_load_whole_or_not_at_all(spark, wh):
    from meteolake.plans.strict_load import load_polls
    at = [manila(DAY + timedelta(minutes=m)) for m in range(10)]
    batch = raw(spark,
                reading(1, seq=0, observed_at=at[0], value="10"), reading(1, seq=1, observed_at=at[1], site_name=None),
                reading(2, seq=0, observed_at=at[2]), reading(2, seq=1, observed_at=at[3], site_id="x"),
                reading(3, seq=0, observed_at=at[0], value="11"), reading(3, seq=1, observed_at=at[2], value="12"),
                reading(4, seq=0, observed_at=at[4]), reading(4, "humidity", 0, observed_at=at[4], lat="north"),
                reading(5, seq=0, observed_at="2026-02-30 00:00:00"), reading(6, "dewpoint", 0, observed_at=at[5]))
    found = {tuple(r) for r in load_polls(wh, batch, DAY + timedelta(hours=1)).collect()}
    assert found == {(1, True, None, 1, 0, 1), (2, False, "bad_id", 0, 1, 0), (3, True, None, 0, 0, 1), (4, False, "no_valid_rows", 1, 0, 0),
                     (5, False, "bad_time", 0, 1, 0), (6, False, "constraint", 0, 1, 0)}
    assert sorted(float(r.value) for r in wh.read("fact_telemetry").collect()) == [10, 12]
    assert {r.rows_inserted for r in load_polls(wh, batch, DAY + timedelta(hours=2)).collect()} == {0}

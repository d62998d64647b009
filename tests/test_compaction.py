"""Compacting the files of time tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.plans import compaction
from meteolake.plans.compaction import compact, date_files, is_compact
from meteolake.sources.warehouse import Warehouse

DAY = datetime(2026, 8, 10, tzinfo=timezone.utc)


def readings(spark, first, n, days=3):
    rows = [(i, i, DAY + timedelta(days=i % days), "rainfall", None, f"{i * 7919 % 10007:x}", DAY) for i in range(first, first + n)]
    return spark.createDataFrame(rows, schemas.FACT_TELEMETRY)


@pytest.fixture
def wh(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for load in range(4):
        warehouse.append("fact_telemetry", readings(spark, 10 * load, 10))
    return warehouse


def ids(wh):
    return sorted(r.reading_id for r in Warehouse(wh.spark, wh.root).read("fact_telemetry").collect())


def test_each_date_ends_in_one_file_and_stays_so(wh):
    assert sum(map(len, date_files(wh, "fact_telemetry").values())) >= 12
    assert compact(wh, "fact_telemetry")
    sizes = date_files(wh, "fact_telemetry")
    assert [len(files) for files in sizes.values()] == [1, 1, 1] and ids(wh) == list(range(40))
    assert not compact(wh, "fact_telemetry") and date_files(wh, "fact_telemetry") == sizes


def test_a_run_stopped_midway_leaves_the_table_as_it_was(wh, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(Warehouse, "switch_version", stop)
    with pytest.raises(KeyboardInterrupt):
        compact(wh, "fact_telemetry")
    assert ids(wh) == list(range(40))
    monkeypatch.undo()
    assert compact(wh, "fact_telemetry") and ids(wh) == list(range(40))


def test_large_dates_keep_several_full_files(spark, wh):
    wh.append("fact_telemetry", readings(spark, 40, 30_000, days=1))
    full = sum(date_files(wh, "fact_telemetry")["observed_date=2026-08-10"]) // 9
    assert compact(wh, "fact_telemetry", full)
    sizes = date_files(wh, "fact_telemetry")
    assert is_compact(sizes, full) and len(sizes["observed_date=2026-08-10"]) > 1 and ids(wh) == list(range(30_040))


def test_loads_go_on_after_compaction(spark, wh):
    compact(wh, "fact_telemetry")
    again = Warehouse(spark, wh.root)
    again.append("fact_telemetry", readings(spark, 40, 3))
    again.replace_partitions("fact_telemetry", readings(spark, 100, 1, days=1))
    again.drop_partitions("fact_telemetry", ["2026-08-11"])
    expected = [i for i in range(43) if i % 3 == 2] + [100]
    assert ids(wh) == expected
    assert again.read("fact_telemetry").where(F.col("observed_at") < F.lit(DAY + timedelta(days=1))).count() == 1
    assert compaction.compact(again, "fact_telemetry") and ids(wh) == expected


def test_a_date_is_written_without_being_sorted_in_memory(wh, monkeypatch):
    def sort(*_):
        raise AssertionError("a whole date would be held in memory")
    monkeypatch.setattr(type(wh.read("fact_telemetry")), "sortWithinPartitions", sort)
    before = wh.spark.conf.get(compaction.OPEN_FILES_CONF)
    assert compact(wh, "fact_telemetry") and ids(wh) == list(range(40))
    assert wh.spark.conf.get(compaction.OPEN_FILES_CONF) == before

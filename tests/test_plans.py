"""Physical plan properties: pushed-down filters, pruned columns, no Python UDFs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.plans import jobs
from meteolake.session import PIECES_CONF, SPLIT_CONF
from meteolake.sources.sorted_files import read_positions, write_sorted


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scans_push_the_lookback_filter(spark, sf001):
    plan = plan_of(jobs.hourly_rollup(spark, sf001))
    assert "PushedFilters: [IsNotNull(observed_at), GreaterThanOrEqual(observed_at," in plan
    assert "reading_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_retention_reads_push_their_cutoffs(spark, sf001):
    assert "GreaterThanOrEqual(hour_start," in plan_of(jobs.hourly_retained(spark, sf001))
    assert "GreaterThanOrEqual(day_local," in plan_of(jobs.daily_retained(spark, sf001))


def test_latest_view_builds_its_grid_without_a_join_on_measures(spark, sf001):
    plan = plan_of(jobs.latest_view(spark, sf001))
    assert "Generate explode" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_udfs_in_the_main_jobs(spark, sf001):
    for job in (jobs.clean_facts, jobs.latest_view, jobs.hourly_rollup, jobs.dashboard_measures,
                jobs.element_verdicts, jobs.envelope_elements, jobs.arrival_positions):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_landed_times_are_read_without_a_slow_date_pattern(spark, sf0001):
    plan = plan_of(jobs.observed_instants(spark, sf0001))
    assert "to_utc_timestamp" in plan and "gettimestamp" not in plan


def test_dry_run_preview_writes_nothing(spark, sf001):
    import os

    from meteolake.session import shared_dir
    root = shared_dir(spark).replace("file:", "")

    def listing():
        return sorted(os.path.join(d, f) for d, _, files in os.walk(root) for f in files)

    before = listing()
    rows = jobs.preview_facts(spark, sf001).collect()
    assert len(rows) == 5
    assert [tuple(r)[:3] for r in rows] == sorted(tuple(r)[:3] for r in rows)
    assert listing() == before


@pytest.mark.parametrize("job", [jobs.batch_counts, jobs.preview_facts, jobs.append_facts_job, jobs.facts_per_poll, jobs.load_cycle_job, jobs.sorted_output_job, jobs.clean_facts])
def test_jobs_on_landed_readings_read_small_pieces(spark, sf0001, job):
    spark.conf.unset(SPLIT_CONF)
    job(spark, sf0001)
    assert spark.conf.get(SPLIT_CONF) == settings.SPLIT_BYTES


@pytest.fixture
def few_partitions(spark):
    conf = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    spark.conf.unset(PIECES_CONF)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("job", [jobs.preview_facts, jobs.facts_to_append, jobs.facts_per_poll, jobs.load_cycle_job, jobs.sorted_output_job, jobs.clean_facts])
def test_shuffled_readings_are_dealt_by_size(spark, sf0001, few_partitions, job):
    job(spark, sf0001)
    rows = jobs.last_in_poll(jobs.as_facts(jobs._cleaned(spark, sf0001), "poll_id", "arrival"))
    assert rows.select(F.spark_partition_id()).distinct().count() > 2


def test_sorted_files_are_dealt_by_size(spark, sf0001, few_partitions, tmp_path):
    facts = jobs.clean_facts(spark, sf0001)
    write_sorted(facts, f"{tmp_path}/facts", *jobs.FACT_KEY)
    files = sorted(tmp_path.glob("facts/*.parquet"))
    assert len(files) > 2
    placed = read_positions(spark, f"{tmp_path}/facts").orderBy("position").select("position", *jobs.FACT_KEY).collect()
    assert [row.position for row in placed] == list(range(1, facts.count() + 1))
    assert [row[1:] for row in placed] == sorted(row[1:] for row in placed)


def test_a_size_of_pieces_set_in_the_session_stays(spark, sf0001):
    spark.conf.set(SPLIT_CONF, "2m")
    jobs.clean_facts(spark, sf0001)
    assert spark.conf.get(SPLIT_CONF) == "2m"
    spark.conf.unset(SPLIT_CONF)

"""Each job equals its reference SQL on a bundled snapshot."""

from __future__ import annotations

import pytest

from meteolake.plans import expected_sql as sql
from meteolake.plans import jobs
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.canonical_parameters, sql.CANONICAL_PARAMETERS_SQL),
    (jobs.sanitized_units, sql.SANITIZED_UNITS_SQL),
    (jobs.parsed_values, sql.PARSED_VALUES_SQL),
    (jobs.wind_bearings, sql.WIND_BEARINGS_SQL),
    (jobs.fault_free_values, sql.FAULT_FREE_VALUES_SQL),
    (jobs.normalized_stations, sql.NORMALIZED_STATIONS_SQL),
    (jobs.observed_instants, sql.OBSERVED_INSTANTS_SQL),
    (jobs.quantized_values, sql.QUANTIZED_VALUES_SQL),
    (jobs.local_observation_times, sql.LOCAL_OBSERVATION_TIMES_SQL),
    (jobs.observation_buckets, sql.OBSERVATION_BUCKETS_SQL),
    (jobs.snapshot_units, sql.SNAPSHOT_UNITS_SQL),
    (jobs.element_verdicts, sql.ELEMENT_VERDICTS_SQL),
    (jobs.poll_gate, sql.POLL_GATE_SQL),
    (jobs.arrival_positions, sql.ARRIVAL_POSITIONS_SQL),
    (jobs.clean_facts, sql.CLEAN_FACTS_SQL),
    (jobs.clean_stations, sql.CLEAN_STATIONS_SQL),
    (jobs.facts_per_poll, sql.FACTS_PER_POLL_SQL),
    (jobs.batch_counts, sql.BATCH_COUNTS_SQL),
    (jobs.preview_facts, sql.PREVIEW_FACTS_SQL),
    (jobs.facts_to_append, sql.FACTS_TO_APPEND_SQL),
    (jobs.append_facts_job, sql.FACTS_TO_APPEND_SQL),
    (jobs.station_refresh, sql.STATION_REFRESH_SQL),
    (jobs.upsert_stations_job, sql.STATION_REFRESH_SQL),
    (jobs.latest_candidates, sql.LATEST_CANDIDATES_SQL),
    (jobs.latest_refresh, sql.LATEST_REFRESH_SQL),
    (jobs.refresh_snapshot_job, sql.LATEST_REFRESH_SQL),
    (jobs.hourly_rollup, sql.HOURLY_ROLLUP_SQL),
    (jobs.daily_rollup, sql.DAILY_ROLLUP_SQL),
    (jobs.refresh_hourly_job, sql.HOURLY_REFRESH_SQL),
    (jobs.refresh_daily_job, sql.DAILY_REFRESH_SQL),
    (jobs.seed_parameters_job, sql.SEEDED_PARAMETERS_SQL),
    (jobs.raw_retained, sql.RAW_RETAINED_SQL),
    (jobs.expire_raw_job, sql.RAW_RETAINED_SQL),
    (jobs.hourly_retained, sql.HOURLY_RETAINED_SQL),
    (jobs.expire_hourly_job, sql.HOURLY_RETAINED_SQL),
    (jobs.daily_retained, sql.DAILY_RETAINED_SQL),
    (jobs.expire_daily_job, sql.DAILY_RETAINED_SQL),
    (jobs.retention_counts, sql.RETENTION_COUNTS_SQL),
    (jobs.retention_sweep_job, sql.RETENTION_COUNTS_SQL),
    (jobs.health_summary, sql.HEALTH_SUMMARY_SQL),
    (jobs.snapshot_status, sql.SNAPSHOT_STATUS_SQL),
    (jobs.orphan_report, sql.ORPHAN_REPORT_SQL),
    (jobs.constraint_report, sql.CONSTRAINT_REPORT_SQL),
    (jobs.envelope_verdicts, sql.ENVELOPE_VERDICTS_SQL),
    (jobs.envelope_elements, sql.ENVELOPE_ELEMENTS_SQL),
    (jobs.envelope_load_job, sql.ENVELOPE_LOAD_SQL),
    (jobs.load_cycle_job, sql.LOAD_AUDIT_SQL),
    (jobs.stream_dedupe_job, sql.STREAM_KEPT_SQL),
    (jobs.stream_latest_job, sql.STREAM_LATEST_SQL),
    (jobs.stream_hourly_job, sql.STREAM_HOURLY_SQL),
    (jobs.stream_daily_job, sql.STREAM_DAILY_SQL),
    (jobs.stream_quarantine_job, sql.QUARANTINE_SQL),
    (jobs.stream_ingest_job, sql.ENVELOPE_LOAD_SQL),
    (jobs.reject_summary_job, sql.REJECT_SUMMARY_SQL),
    (jobs.sorted_output_job, sql.SORTED_OUTPUT_SQL),
    (jobs.station_outages_job, sql.STATION_OUTAGES_SQL),
    (jobs.station_history_job, sql.STATION_HISTORY_SQL),
    (jobs.strict_load_job, sql.STRICT_LOAD_SQL),
    (jobs.first_load_job, sql.FIRST_LOAD_SQL),
    (jobs.neighbour_check_job, sql.NEIGHBOUR_CHECK_SQL),
    (jobs.reading_fate_job, sql.READING_FATE_SQL),
    (jobs.hourly_infill_job, sql.HOURLY_INFILL_SQL),
    (jobs.storm_events_job, sql.STORM_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, query):
    data_dir = f"{data_root}/{folder}"
    problem = diff(rows_of_spark(job(spark, data_dir)), rows_of_sql(duck(data_dir), query))
    assert not problem, problem

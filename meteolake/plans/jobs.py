"""Runnable jobs over a folder of table snapshots: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``),
evaluates at ``as_of`` (explicit, else the session setting ``spark.meteolake.asOf``,
else the feed's evaluation instant) and returns its result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.times import hour_start, station_day, to_station_wall
from meteolake.functions.values import overflows, quantize
from meteolake.operators import kpis, merges, retention, rollups, validation, views
from meteolake.operators.dedupe import ELEMENT_KEY, distinct_elements, last_in_poll, positions_in_group
from meteolake.operators.cleaning import as_facts
from meteolake.plans.transform import clean_raw_readings, transform_readings
from meteolake.session import read_small_splits, resolve_as_of, shuffle_small_pieces, use_utc
from meteolake.sources.tables import read_snapshot

FACT_KEY = ("site_id", "observed_at", "parameter")


def _setup(spark: SparkSession, as_of=None, snapshot: bool = False):
    shuffle_small_pieces(read_small_splits(use_utc(spark)))
    if snapshot:
        return resolve_as_of(spark, as_of, conf_key=settings.SNAPSHOT_AS_OF_CONF, default=settings.SNAPSHOT_AS_OF)
    return resolve_as_of(spark, as_of)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_raw_readings(read_snapshot(spark, data_dir, "raw_reading"))


def _per_element(cleaned: DataFrame, *columns) -> DataFrame:
    """One row per distinct landed element with the given output columns."""
    return distinct_elements(cleaned.select(*ELEMENT_KEY, *columns))


# -- cleaning of landed readings ---------------------------------------------------

def canonical_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical measure code of every landed reading."""
    _setup(spark)
    return _per_element(_cleaned(spark, data_dir), F.col("measure").alias("parameter"))


def sanitized_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired unit text of every landed reading."""
    _setup(spark)
    return _per_element(_cleaned(spark, data_dir), F.col("c_unit").alias("unit"))


def parsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed number of every landed reading that is not a wind direction."""
    _setup(spark)
    c = _cleaned(spark, data_dir).where(~F.col("measure").eqNullSafe("wind-direction"))
    return _per_element(c, F.col("c_value_num").alias("value_num"))


def wind_bearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bearing degrees of every landed wind-direction reading."""
    _setup(spark)
    c = _cleaned(spark, data_dir).where(F.col("measure") == "wind-direction")
    return _per_element(c, F.col("c_value_num").alias("value_num"))


def fault_free_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed values with sensor faults set to NULL."""
    _setup(spark)
    return _per_element(_cleaned(spark, data_dir), F.col("c_value_clean").alias("value_num"))


def normalized_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer id, trimmed name and numeric coordinates of every landed reading."""
    _setup(spark)
    return _per_element(_cleaned(spark, data_dir), F.col("c_site_id").alias("site_id"),
                        F.col("c_site_name").alias("site_name"), F.col("c_latitude").alias("latitude"),
                        F.col("c_longitude").alias("longitude"))


def observed_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant of every landed observation time (station wall time)."""
    _setup(spark)
    return _per_element(_cleaned(spark, data_dir), F.col("c_observed_at").alias("observed_at"))


def quantized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values in stored precision, flagging those too large to store."""
    _setup(spark)
    v = F.col("c_value_clean")
    return _per_element(_cleaned(spark, data_dir), quantize(v).alias("value"), overflows(v).alias("overflow"))


def local_observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station wall time of every stored observation."""
    _setup(spark)
    facts = read_snapshot(spark, data_dir, "fact_telemetry")
    return facts.select("reading_id", to_station_wall(F.col("observed_at")).alias("observed_at_manila"))


def observation_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour and station day of every stored observation."""
    _setup(spark)
    facts = read_snapshot(spark, data_dir, "fact_telemetry")
    return facts.select("reading_id", hour_start(F.col("observed_at")).alias("hour_start"),
                        station_day(F.col("observed_at")).alias("day_local"))


def snapshot_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit of each snapshot reading, falling back to the measure's default."""
    _setup(spark)
    return views.snapshot_units(read_snapshot(spark, data_dir, "fact_latest"),
                                read_snapshot(spark, data_dir, "dim_parameter"))


# -- validation and batch shaping --------------------------------------------------

def element_verdicts(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid or rejected, with the first failing reason, for every landed reading.

    Rejected readings are written with their reason and all landed fields to the folder
    ``quarantine``, by default a new one of this run.
    """
    from meteolake.session import new_run_dir
    _setup(spark)
    return validation.quarantine_rejects(_cleaned(spark, data_dir), quarantine or new_run_dir(spark, "row_validate") + "/quarantine")


def poll_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each poll may load: every requested measure has a valid reading."""
    _setup(spark)
    cleaned = _cleaned(spark, data_dir).select(*ELEMENT_KEY, "reject_reason")
    return validation.poll_gate(distinct_elements(cleaned))


def selected_measures(spark: SparkSession, data_dir: str, measures: str = " temperature, ,rainfall,wind-direction "
                      ) -> DataFrame:
    """Landed readings of a configured comma-separated list of measures."""
    from meteolake.operators.selection import parse_measure_list, select_measures
    _setup(spark)
    return select_measures(read_snapshot(spark, data_dir, "raw_reading"), parse_measure_list(measures))


def clean_facts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One cleaned, deduplicated fact per station, instant and measure."""
    as_of = _setup(spark, as_of)
    return transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station row per id from its most recent report."""
    as_of = _setup(spark)
    return transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).stations


def facts_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each poll, the last cleaned reading per station, instant and measure."""
    _setup(spark)
    valid = as_facts(_cleaned(spark, data_dir), "poll_id", "arrival")
    return last_in_poll(valid).select("poll_id", *FACT_KEY, "value", "unit")


def arrival_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based arrival position of each valid reading inside its poll."""
    _setup(spark)
    elements = distinct_elements(_cleaned(spark, data_dir).select(
        *ELEMENT_KEY, "rank", F.col("reject_reason").isNull().alias("ok")))
    return positions_in_group(elements, "poll_id", ["rank", "requested"], "seq", keep="ok").select(
        *ELEMENT_KEY, "arrival")


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, facts and NULL values of the cleaned batch."""
    as_of = _setup(spark)
    return rollups.batch_stats(transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per station day and measure."""
    as_of = _setup(spark)
    facts = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts
    return rollups.approx_station_coverage(facts)


def preview_facts(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first cleaned facts in key order, without writing anything."""
    as_of = _setup(spark)
    facts = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts
    return facts.orderBy(*FACT_KEY).limit(rows)


def sorted_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned stations and facts as sorted files; one row per written row with its place in its frame."""
    from meteolake.plans.load import LOAD_COLUMNS
    from meteolake.plans.maintenance import materialize
    from meteolake.plans.transform import batch_from_cleaned
    from meteolake.session import new_run_dir
    from meteolake.sources.sorted_files import read_positions, write_sorted
    as_of = _setup(spark)
    folder = new_run_dir(spark, "sorted_output")
    batch = batch_from_cleaned(materialize(_cleaned(spark, data_dir).select(*LOAD_COLUMNS)), as_of)
    frames = []
    for frame, rows, keys in (("stations", batch.stations, ["site_id"]), ("facts", batch.facts, list(FACT_KEY))):
        write_sorted(rows, f"{folder}/{frame}", *keys)
        placed = read_positions(spark, f"{folder}/{frame}")
        frames.append(placed.select(F.lit(frame).alias("frame"), "position", *keys))
    return frames[0].unionByName(frames[1], allowMissingColumns=True)


def station_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a station's name and position, with the polls it lasted."""
    from meteolake.operators.history import station_versions
    _setup(spark)
    return station_versions(as_facts(_cleaned(spark, data_dir), "poll_id", "arrival"))


def station_outages_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spans in which a station was silent or faulty for a measure for more than 90 minutes."""
    from meteolake.operators.outages import outages
    as_of = _setup(spark, as_of, snapshot=True)
    return outages(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)


def region_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A region for every station without one: that of the nearest station that has one."""
    from meteolake.operators.regions import propose_regions
    _setup(spark)
    return propose_regions(read_snapshot(spark, data_dir, "dim_station"))


# -- stored warehouse checks ------------------------------------------------------

def _stored(spark, data_dir, *names):
    return {name: read_snapshot(spark, data_dir, name) for name in names}


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per stored table and declared rule."""
    _setup(spark)
    return validation.constraint_violations(_stored(
        spark, data_dir, "dim_station", "dim_parameter", "fact_telemetry", "fact_latest", "agg_hourly", "agg_daily"))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the batch and stored tables that name an unknown station or measure."""
    as_of = _setup(spark)
    t = _stored(spark, data_dir, "dim_station", "dim_parameter", "fact_telemetry", "fact_latest",
                "agg_hourly", "agg_daily")
    batch = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts
    children = {"batch": batch, "fact_telemetry": t["fact_telemetry"], "fact_latest": t["fact_latest"],
                "agg_hourly": t["agg_hourly"], "agg_daily": t["agg_daily"]}
    return validation.orphan_counts(children, t["dim_station"], t["dim_parameter"])


# -- views and dashboard measures ---------------------------------------------------

def latest_view(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current reading and status of every station for every measure."""
    as_of = _setup(spark, as_of)
    s, p, l = (read_snapshot(spark, data_dir, n) for n in ("dim_station", "dim_parameter", "fact_latest"))
    return views.latest_view(s, p, l, as_of)


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every snapshot entry at the evaluation instant."""
    as_of = _setup(spark)
    return views.snapshot_status(read_snapshot(spark, data_dir, "fact_latest"), as_of)


def hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup with station and measure names."""
    _setup(spark)
    h, s, p = (read_snapshot(spark, data_dir, n) for n in ("agg_hourly", "dim_station", "dim_parameter"))
    return views.hourly_view(h, s, p)


def daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup with station and measure names."""
    _setup(spark)
    d, s, p = (read_snapshot(spark, data_dir, n) for n in ("agg_daily", "dim_station", "dim_parameter"))
    return views.daily_view(d, s, p)


def latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dashboard extract of the latest view."""
    return views.latest_extract(latest_view(spark, data_dir))


def hourly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dashboard extract of the hourly view."""
    return views.hourly_extract(hourly_view(spark, data_dir))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline dashboard measures (one row)."""
    return kpis.dashboard_measures(latest_view(spark, data_dir))


def latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature at the newest temperature instant."""
    return dashboard_measures(spark, data_dir).select("latest_temperature")


def active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose temperature reading is Active."""
    return dashboard_measures(spark, data_dir).select("active_stations")


def offline_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose temperature is stale, faulty or never reported."""
    return dashboard_measures(spark, data_dir).select("offline_stations")


def hottest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station with the highest temperature at the newest temperature instant."""
    return dashboard_measures(spark, data_dir).select("hottest_location")


def max_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest temperature observation in station wall time."""
    return dashboard_measures(spark, data_dir).select("max_observation_time")


def latest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rainfall at the newest rainfall instant, zeros included."""
    return dashboard_measures(spark, data_dir).select("latest_rainfall")


def measures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six dashboard measures per station region."""
    return kpis.dashboard_measures(latest_view(spark, data_dir), ["region"])


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per region, measure and status."""
    return kpis.status_board(latest_view(spark, data_dir))


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row warehouse health summary."""
    from meteolake.plans.health import health_summary as summary
    _setup(spark)
    t = _stored(spark, data_dir, "dim_station", "fact_telemetry", "fact_latest", "etl_run")
    return summary(t["dim_station"], t["fact_telemetry"], t["fact_latest"], t["etl_run"])


# -- rollups, merges and retention ----------------------------------------------------

def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed hourly statistics over the recent stored readings."""
    as_of = _setup(spark)
    return rollups.hourly_rollup(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed station-day statistics over the last 40 days of stored readings."""
    as_of = _setup(spark)
    return rollups.daily_rollup(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)


def latest_candidates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Newest recently ingested reading per station and measure."""
    as_of = _setup(spark, as_of, snapshot=True)
    return merges.latest_candidates(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)


def latest_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The next snapshot after merging the candidates."""
    as_of = _setup(spark, as_of, snapshot=True)
    cands = merges.latest_candidates(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)
    return merges.upsert_latest(read_snapshot(spark, data_dir, "fact_latest"), cands)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next hourly rollup after merging recomputed hours."""
    as_of = _setup(spark)
    cands = rollups.hourly_rollup(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)
    return merges.upsert_hourly(read_snapshot(spark, data_dir, "agg_hourly"), cands, as_of)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next daily rollup after merging recomputed days."""
    as_of = _setup(spark)
    cands = rollups.daily_rollup(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)
    return merges.upsert_daily(read_snapshot(spark, data_dir, "agg_daily"), cands, as_of)


def station_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next station dimension after merging the batch's stations."""
    as_of = _setup(spark)
    stations = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).stations
    return merges.upsert_stations(read_snapshot(spark, data_dir, "dim_station"), stations, as_of)


def facts_to_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned batch facts whose key is not stored yet."""
    as_of = _setup(spark)
    batch = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts
    return merges.new_facts(read_snapshot(spark, data_dir, "fact_telemetry"), batch)


def seeded_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measure dimension after seeding the seven measures."""
    _setup(spark)
    return merges.seed_parameters(spark, read_snapshot(spark, data_dir, "dim_parameter"))


def raw_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings that survive raw retention."""
    as_of = _setup(spark)
    return retention.retain_raw(read_snapshot(spark, data_dir, "fact_telemetry"), as_of)


def hourly_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buckets that survive hourly retention."""
    as_of = _setup(spark)
    return retention.retain_hourly(read_snapshot(spark, data_dir, "agg_hourly"), as_of)


def daily_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buckets that survive daily retention."""
    as_of = _setup(spark)
    return retention.retain_daily(read_snapshot(spark, data_dir, "agg_daily"), as_of)


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each retention rule expires, with the audit note."""
    as_of = _setup(spark)
    t = _stored(spark, data_dir, "fact_telemetry", "agg_hourly", "agg_daily")
    return retention.retention_counts(t["fact_telemetry"], t["agg_hourly"], t["agg_daily"], as_of)


# -- jobs that write: each works on a fresh warehouse seeded from the snapshot ---------

def _run_warehouse(spark: SparkSession, data_dir: str, name: str, *tables: str):
    from meteolake.session import new_run_dir
    from meteolake.sources.warehouse import Warehouse
    return Warehouse(spark, new_run_dir(spark, name)).import_snapshot(data_dir, tables)


def seed_parameters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the measure dimension and return it as rewritten."""
    from meteolake.plans import maintenance
    _setup(spark)
    wh = _run_warehouse(spark, data_dir, "parameter_seed", "dim_parameter")
    return maintenance.seed_measures(wh)


def upsert_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch's stations into the station dimension and return it."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "station_upsert", "dim_station")
    stations = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).stations
    maintenance.merge_stations(wh, stations, as_of)
    return wh.read("dim_station")


def append_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's new facts to the stored readings; returns the appended rows."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "fact_append_new", "fact_telemetry")
    facts = transform_readings(read_snapshot(spark, data_dir, "raw_reading"), as_of).facts
    return maintenance.append_facts(wh, facts).select("site_id", "observed_at", "parameter", "value", "unit",
                                                      "ingested_at")


def refresh_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored latest-reading snapshot and return it."""
    from meteolake.plans import maintenance
    as_of = _setup(spark, snapshot=True)
    wh = _run_warehouse(spark, data_dir, "latest_upsert", "fact_telemetry", "fact_latest")
    return maintenance.refresh_snapshot(wh, as_of)


def refresh_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed hours into the stored hourly rollup and return it."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "hourly_upsert", "fact_telemetry", "agg_hourly")
    maintenance.refresh_hourly(wh, as_of)
    return wh.read("agg_hourly").withColumn("sample_count", F.col("sample_count").cast("bigint"))


def refresh_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recomputed station days into the stored daily rollup and return it."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "daily_upsert", "fact_telemetry", "agg_daily")
    maintenance.refresh_daily(wh, as_of)
    return wh.read("agg_daily").withColumn("sample_count", F.col("sample_count").cast("bigint"))


def expire_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old raw readings in place and return the survivors."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "retain_raw", "fact_telemetry")
    maintenance.expire_raw(wh, as_of)
    return wh.read("fact_telemetry")


def expire_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old hourly buckets in place and return the survivors."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "retain_hourly", "agg_hourly")
    maintenance.expire_hourly(wh, as_of)
    return wh.read("agg_hourly")


def expire_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old daily buckets in place and return the survivors."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "retain_daily", "agg_daily")
    maintenance.expire_daily(wh, as_of)
    return wh.read("agg_daily")


def retention_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three retention rules in place; one row of deletion counts."""
    from meteolake.plans import maintenance
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "retention_sweep", "fact_telemetry", "agg_hourly", "agg_daily")
    e = maintenance.expire(wh, as_of)
    return spark.createDataFrame([(e.deleted_raw, e.deleted_hourly, e.deleted_daily, e.notes)],
                                 "deleted_raw bigint, deleted_hourly bigint, deleted_daily bigint, notes string")


def load_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental load of all landed readings; returns the audit row."""
    from meteolake.plans.load import load_cycle
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "load_cycle", *WAREHOUSE_TABLES)
    audit = load_cycle(wh, read_snapshot(spark, data_dir, "raw_reading"), as_of)
    return audit.select("run_id", "started_at", "finished_at", "status",
                        *[F.col(c).cast("bigint").alias(c) for c in ("rows_extracted", "rows_inserted",
                                                                     "stations_upserted")], "notes")


def envelope_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable or rejected, with the first failing reason, for every landed response file."""
    from meteolake.sources.envelopes import check_envelopes
    _setup(spark)
    return check_envelopes(read_snapshot(spark, data_dir, "raw_envelope")).select("envelope_id", "ok", "reason")


def envelope_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the data array of every accepted response file."""
    from meteolake.operators.cleaning import spread
    from meteolake.sources.envelopes import READING_FIELDS, check_envelopes, explode_envelopes
    _setup(spark)
    elements = explode_envelopes(check_envelopes(spread(read_snapshot(spark, data_dir, "raw_envelope"))))
    return elements.select("envelope_id", "poll_id", "requested", "pos", "is_object", *READING_FIELDS,
                           "has_value", "has_unit")


def envelope_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed response files; returns the facts appended."""
    from meteolake.plans.envelope_load import load_envelopes
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "envelope_load", "fact_telemetry", "dim_station")
    appended = load_envelopes(wh, read_snapshot(spark, data_dir, "raw_envelope"), as_of)
    return appended.select("site_id", "observed_at", "parameter", "value", "unit", "ingested_at")


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the seven tables in the warehouse layout and compare the read-back."""
    from meteolake.plans.persistence import roundtrip
    from meteolake.session import new_run_dir
    from meteolake.sources.warehouse import Warehouse
    _setup(spark)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse_write"))
    return roundtrip(wh, {n: read_snapshot(spark, data_dir, n) for n in WAREHOUSE_TABLES})


def footprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored bytes per table, flagged when the store passes its budget."""
    from meteolake.plans.health import table_footprint
    _setup(spark)
    return table_footprint({n: read_snapshot(spark, data_dir, n) for n in WAREHOUSE_TABLES})


def _write_extract(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    from meteolake.session import new_run_dir
    path = new_run_dir(spark, name) + "/extract"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed latest-view extract for the dashboard and return it."""
    return _write_extract(spark, latest_extract(spark, data_dir), "latest_extract")


def hourly_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed hourly-view extract for the dashboard and return it."""
    return _write_extract(spark, hourly_extract(spark, data_dir), "hourly_extract")


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest extract, then compute the six headline measures from it."""
    extract = latest_extract_job(spark, data_dir)
    return kpis.dashboard_measures(extract)


WAREHOUSE_TABLES = ("dim_station", "dim_parameter", "fact_telemetry", "fact_latest", "agg_hourly", "agg_daily",
                    "etl_run")


# -- streaming: each drains the landed table as a stream into a fresh run folder ------

ROLLUP_COLUMNS = ("avg_value", "min_value", "max_value")


def _reading_stream_tables(spark: SparkSession, data_dir: str, name: str, rollups=()):
    from meteolake.session import new_run_dir
    from meteolake.streaming.common import snapshot_stream
    from meteolake.streaming.readings import run_reading_stream
    _setup(spark)
    return run_reading_stream(spark, snapshot_stream(spark, data_dir, "raw_reading"), new_run_dir(spark, name),
                              rollups)


def stream_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings deduplicated as they stream in: the earliest poll of each key wins."""
    tables = _reading_stream_tables(spark, data_dir, "stream_dedupe")
    return tables.kept.read().select(*FACT_KEY, "value", "unit", "poll_id")


def stream_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup maintained over the deduplicated reading stream."""
    tables = _reading_stream_tables(spark, data_dir, "stream_hourly", ("hourly",))
    return tables.hourly.read().select("site_id", "parameter", "hour_start", *ROLLUP_COLUMNS, "sample_count")


def stream_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day rollup maintained over the deduplicated reading stream."""
    tables = _reading_stream_tables(spark, data_dir, "stream_daily", ("daily",))
    return tables.daily.read().select("site_id", "parameter", "day_local", *ROLLUP_COLUMNS, "sample_count")


def stream_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming snapshot of the newest reading per station and measure."""
    from meteolake.session import new_run_dir
    from meteolake.streaming.common import snapshot_stream
    from meteolake.streaming.readings import run_snapshot_stream
    _setup(spark)
    path = run_snapshot_stream(spark, snapshot_stream(spark, data_dir, "raw_reading"),
                               new_run_dir(spark, "stream_latest"))
    return spark.read.parquet(path).select("site_id", "parameter", "observed_at", "value", "unit")


def stream_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected response files and elements, quarantined as the files stream in."""
    from meteolake.session import new_run_dir
    from meteolake.streaming.common import snapshot_stream
    from meteolake.streaming.envelopes import run_quarantine_stream
    _setup(spark)
    path = run_quarantine_stream(spark, snapshot_stream(spark, data_dir, "raw_envelope"),
                                 new_run_dir(spark, "stream_quarantine"))
    return spark.read.parquet(path).select("envelope_id", "pos", "reason")


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous warehouse loads of landed response files; returns every fact appended."""
    from meteolake.session import new_run_dir
    from meteolake.streaming.common import snapshot_stream
    from meteolake.streaming.envelopes import run_ingest_stream
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "stream_ingest", *WAREHOUSE_TABLES)
    root = new_run_dir(spark, "stream_ingest")
    appended = run_ingest_stream(spark, snapshot_stream(spark, data_dir, "raw_envelope"), wh, root, as_of)
    return spark.read.parquet(appended).select(*FACT_KEY, "value", "unit", "ingested_at")


def reject_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed readings per poll, requested measure and reason."""
    _setup(spark)
    return validation.reject_summary(_cleaned(spark, data_dir))


# -- other ways to load ------------------------------------------------------------------

def strict_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll whole or not at all; one row per poll with what was skipped, aborted and inserted."""
    from meteolake.plans.strict_load import load_polls
    as_of = _setup(spark)
    wh = _run_warehouse(spark, data_dir, "strict_load", "fact_telemetry")
    return load_polls(wh, read_snapshot(spark, data_dir, "raw_reading"), as_of)


def first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse in a new folder, load everything landed so far and return the rows of its time tables."""
    from meteolake.plans.load import load_cycle
    from meteolake.session import new_run_dir
    from meteolake.sources.warehouse import Warehouse
    as_of = _setup(spark)
    wh = Warehouse(spark, new_run_dir(spark, "first_load") + "/warehouse")
    load_cycle(wh, read_snapshot(spark, data_dir, "raw_reading"), as_of)
    return stored_rows(wh)


def stored_rows(wh) -> DataFrame:
    """Readings, snapshot and rollups of a warehouse in one frame; a rollup's instant is the begin of its bucket."""
    from functools import reduce

    from meteolake.functions.times import station_day_start
    instants = {"fact_telemetry": F.col("observed_at"), "fact_latest": F.col("observed_at"), "agg_hourly": F.col("hour_start"),
                "agg_daily": station_day_start(F.col("day_local"))}
    statistics = ["min_value", "max_value", F.col("sample_count").cast("bigint").alias("sample_count")]
    frames = []
    for name, instant in instants.items():
        value, others = ("avg_value", statistics) if name.startswith("agg") else ("value", ["unit", "ingested_at"])
        frames.append(wh.read(name).select(F.lit(name).alias("table_name"), "site_id", "parameter", instant.alias("instant"),
                                           F.col(value).alias("value"), *others))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.select("table_name", "site_id", "parameter", "instant", "value", "min_value", "max_value", "sample_count", "unit", "ingested_at")


# -- watching the network ------------------------------------------------------------------

def neighbour_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading compared with those of stations within 100 km and 15 minutes."""
    from meteolake.operators.neighbours import neighbour_gaps
    _setup(spark)
    return neighbour_gaps(read_snapshot(spark, data_dir, "fact_telemetry"), read_snapshot(spark, data_dir, "dim_station"))


def coverage_sketches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of the reporting stations per measure and day; estimate weeks, months and years from these alone."""
    from meteolake.operators.coverage import daily_sketches, stations_over_spans
    from meteolake.session import new_run_dir
    _setup(spark)
    path = new_run_dir(spark, "coverage_sketches") + "/daily"
    daily_sketches(read_snapshot(spark, data_dir, "agg_daily")).write.parquet(path)
    return stations_over_spans(spark.read.schema("parameter string, day_local date, sketch binary").parquet(path))


def live_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed poll at its own landing time, from the response files as a stream; one audit row per poll.

    Loads follow one another, so this takes several seconds for every poll that landed.
    """
    from meteolake.session import new_run_dir
    from meteolake.streaming.common import snapshot_stream
    from meteolake.streaming.live import run_live_loads
    _setup(spark)
    wh = _run_warehouse(spark, data_dir, "live_load", *WAREHOUSE_TABLES)
    audit = run_live_loads(spark, snapshot_stream(spark, data_dir, "raw_envelope"), wh, new_run_dir(spark, "live_load"))
    return audit.withColumns({c: F.col(c).cast("bigint") for c in ("rows_extracted", "rows_inserted", "stations_upserted")})


def reading_fate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed reading: loaded, expired, rejected, superseded, repeated or an ignored correction."""
    from meteolake.operators.fates import reading_fates
    as_of = _setup(spark)
    return reading_fates(_cleaned(spark, data_dir), read_snapshot(spark, data_dir, "fact_telemetry"), as_of)


def hourly_infill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's hourly averages without gaps, each hour with the average to expect there."""
    from meteolake.operators.infill import infilled_hours
    _setup(spark)
    return infilled_hours(read_snapshot(spark, data_dir, "agg_hourly"))


def storm_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms: rain reports connected over at most 50 km and 60 minutes from one to the next."""
    from meteolake.operators.storms import storms
    _setup(spark)
    return storms(read_snapshot(spark, data_dir, "fact_telemetry"), read_snapshot(spark, data_dir, "dim_station"))

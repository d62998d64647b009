"""Declared schemas of the landed inputs and the seven warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VALUE = DecimalType(10, 3)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


RAW_READING = _schema(
    ("poll_id", LongType(), False),
    ("requested", StringType(), False),
    ("seq", IntegerType(), False),
    ("landed_at", TimestampType(), False),
    ("site_id", StringType(), True),
    ("site_name", StringType(), True),
    ("lat", StringType(), True),
    ("lon", StringType(), True),
    ("parameter", StringType(), True),
    ("readable_parameter", StringType(), True),
    ("readable_unit", StringType(), True),
    ("observed_at", StringType(), True),
    ("value", StringType(), True),
    ("value_24h", StringType(), True),
)

RAW_ENVELOPE = _schema(
    ("envelope_id", LongType(), False),
    ("poll_id", LongType(), False),
    ("requested", StringType(), False),
    ("landed_at", TimestampType(), False),
    ("body", StringType(), False),
)

DIM_STATION = _schema(
    ("site_id", LongType(), False),
    ("site_name", StringType(), False),
    ("latitude", DoubleType(), False),
    ("longitude", DoubleType(), False),
    ("region", StringType(), False),
    ("updated_at", TimestampType(), False),
)

DIM_PARAMETER = _schema(
    ("parameter_code", StringType(), False),
    ("display_name", StringType(), False),
    ("default_unit", StringType(), False),
    ("zero_is_fault", BooleanType(), False),
)

FACT_TELEMETRY = _schema(
    ("reading_id", LongType(), False),
    ("site_id", LongType(), False),
    ("observed_at", TimestampType(), False),
    ("parameter", StringType(), False),
    ("value", VALUE, True),
    ("unit", StringType(), False),
    ("ingested_at", TimestampType(), False),
)

FACT_LATEST = _schema(
    ("site_id", LongType(), False),
    ("parameter", StringType(), False),
    ("observed_at", TimestampType(), False),
    ("value", VALUE, True),
    ("unit", StringType(), False),
    ("ingested_at", TimestampType(), False),
)

_STATS = (
    ("avg_value", VALUE, True),
    ("min_value", VALUE, True),
    ("max_value", VALUE, True),
    ("sample_count", IntegerType(), False),
)

AGG_HOURLY = _schema(
    ("site_id", LongType(), False),
    ("parameter", StringType(), False),
    ("hour_start", TimestampType(), False),
    *_STATS,
)

AGG_DAILY = _schema(
    ("site_id", LongType(), False),
    ("parameter", StringType(), False),
    ("day_local", DateType(), False),
    *_STATS,
)

ETL_RUN = _schema(
    ("run_id", LongType(), False),
    ("started_at", TimestampType(), False),
    ("finished_at", TimestampType(), True),
    ("status", StringType(), False),
    ("rows_extracted", IntegerType(), True),
    ("rows_inserted", IntegerType(), True),
    ("stations_upserted", IntegerType(), True),
    ("notes", StringType(), True),
)

# Warehouse tables: schema, key columns, and the date column that partitions the files
# of the time tables (None for the small dimension-like tables).
WAREHOUSE = {
    "dim_station": (DIM_STATION, ("site_id",), None),
    "dim_parameter": (DIM_PARAMETER, ("parameter_code",), None),
    "fact_telemetry": (FACT_TELEMETRY, ("site_id", "observed_at", "parameter"), "observed_date"),
    "fact_latest": (FACT_LATEST, ("site_id", "parameter"), None),
    "agg_hourly": (AGG_HOURLY, ("site_id", "parameter", "hour_start"), "hour_date"),
    "agg_daily": (AGG_DAILY, ("site_id", "parameter", "day_local"), "day_local"),
    "etl_run": (ETL_RUN, ("run_id",), None),
}

INPUTS = {"raw_reading": RAW_READING, "raw_envelope": RAW_ENVELOPE}

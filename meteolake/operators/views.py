"""Serving views over the warehouse: latest readings with status, hourly and daily trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.status import station_status
from meteolake.functions.times import to_station_wall

LATEST_VIEW_COLUMNS = (
    "site_id", "site_name", "latitude", "longitude", "region", "parameter", "parameter_name",
    "observed_at", "observed_at_manila", "value", "unit", "station_status", "ingested_at",
)


def unit_or_default(unit, default_unit):
    """The recorded unit unless it is NULL or empty, then the measure's default unit."""
    return F.when(unit.isNull() | (unit == ""), default_unit).otherwise(unit)


def station_measure_grid(stations: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every station paired with every measure code.

    The measure catalog becomes one array (a scalar subquery) that every station row
    explodes, so the grid is built where the stations are, whatever the catalog's length.
    """
    catalog = parameters.agg(F.collect_list(F.struct(
        F.col("parameter_code").alias("parameter"), F.col("display_name").alias("parameter_name"), "default_unit"))).scalar()
    return stations.select("*", F.explode(catalog).alias("m")).select(
        *stations.columns, "m.parameter", "m.parameter_name", "m.default_unit"
    )


def latest_view(stations: DataFrame, parameters: DataFrame, latest: DataFrame, as_of: datetime) -> DataFrame:
    """Current reading and status of every station for every measure, pairs that never
    reported included (NULL reading, status 'Offline / Fault', the measure's default unit)."""
    grid = station_measure_grid(stations.select("site_id", "site_name", "latitude", "longitude", "region"),
                                parameters)
    snap = latest.select("site_id", "parameter", "observed_at", "value",
                         F.col("unit").alias("_unit"), "ingested_at")
    joined = grid.join(snap, ["site_id", "parameter"], "left")
    return joined.select(
        "site_id", "site_name", "latitude", "longitude", "region", "parameter", "parameter_name",
        "observed_at",
        to_station_wall(F.col("observed_at")).alias("observed_at_manila"),
        "value",
        unit_or_default(F.col("_unit"), F.col("default_unit")).alias("unit"),
        station_status(F.col("value"), F.col("observed_at"), as_of).alias("station_status"),
        "ingested_at",
    )


def snapshot_status(latest: DataFrame, as_of: datetime) -> DataFrame:
    """Status of every snapshot entry at ``as_of``."""
    return latest.select("site_id", "parameter",
                         station_status(F.col("value"), F.col("observed_at"), as_of).alias("station_status"))


def snapshot_units(latest: DataFrame, parameters: DataFrame) -> DataFrame:
    """Each snapshot entry's unit, or its measure's default unit when none was recorded."""
    defaults = (parameters.select(
        F.col("parameter_code").alias("parameter"), "default_unit"))
    return latest.join(defaults, "parameter", "left").select(
        "site_id", "parameter", unit_or_default(F.col("unit"), F.col("default_unit")).alias("unit"))


def _rollup_view(rollup: DataFrame, stations: DataFrame, parameters: DataFrame) -> DataFrame:
    names = (parameters.select(
        F.col("parameter_code").alias("parameter"), F.col("display_name").alias("parameter_name"),
        F.col("default_unit").alias("unit")))
    return (rollup.join(stations.select("site_id", "site_name", "latitude", "longitude"), "site_id")
            .join(names, "parameter"))


def hourly_view(hourly: DataFrame, stations: DataFrame, parameters: DataFrame) -> DataFrame:
    """Hourly rollup rows of known stations and measures, with names and local hour."""
    return _rollup_view(hourly, stations, parameters).select(
        "site_id", "site_name", "latitude", "longitude", "parameter", "parameter_name", "hour_start",
        to_station_wall(F.col("hour_start")).alias("hour_start_manila"),
        "avg_value", "min_value", "max_value", "sample_count", "unit")


def daily_view(daily: DataFrame, stations: DataFrame, parameters: DataFrame) -> DataFrame:
    """Daily rollup rows of known stations and measures, with names."""
    return _rollup_view(daily, stations, parameters).select(
        "site_id", "site_name", "latitude", "longitude", "parameter", "parameter_name", "day_local",
        "avg_value", "min_value", "max_value", "sample_count", "unit")


def latest_extract(view: DataFrame) -> DataFrame:
    """Typed dashboard extract of the latest view: 64-bit ids, floating values."""
    return view.withColumns({
        "site_id": F.col("site_id").cast("bigint"),
        "latitude": F.col("latitude").cast("double"),
        "longitude": F.col("longitude").cast("double"),
        "value": F.col("value").cast("double"),
    })


def hourly_extract(view: DataFrame) -> DataFrame:
    """Typed dashboard extract of the hourly view for trend charts."""
    return view.withColumns({
        "site_id": F.col("site_id").cast("bigint"),
        "sample_count": F.col("sample_count").cast("bigint"),
        "avg_value": F.col("avg_value").cast("double"),
        "min_value": F.col("min_value").cast("double"),
        "max_value": F.col("max_value").cast("double"),
    })

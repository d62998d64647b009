"""Dashboard measures over the latest view, optionally sliced by grouping columns.

"Latest" measures use one exact instant: the newest observation of the measure in the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KPI_COLUMNS = (
    "latest_temperature", "active_stations", "offline_stations",
    "hottest_location", "max_observation_time", "latest_rainfall",
)


def dashboard_measures(view: DataFrame, group_cols=()) -> DataFrame:
    """The six headline measures per group of ``group_cols``; without groups always one row.

    Readings are first summed up per measure and instant, then the newest instant of each
    measure is picked, so the view is read once and nothing is joined.
    """
    keys = list(group_cols)
    name, value = F.col("site_name"), F.col("value")
    per_station = view.where(F.col("parameter").isin("temperature", "rainfall")).groupBy(
        *keys, "parameter", "observed_at", "site_id", (F.col("station_status") == "Active").alias("active")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n"), F.max("observed_at_manila").alias("wall"),
        F.min(F.struct(value.isNull().alias("missing"), (-value).alias("order"), F.lower(name).alias("lower"), name.alias("name"))).alias("hottest"))
    per_instant = per_station.groupBy(*keys, "parameter", "observed_at").agg(
        F.try_divide(F.sum("total"), F.sum("n")).cast("double").alias("mean"), F.min("hottest")["name"].alias("hottest"), F.max("wall").alias("wall"),
        F.count_if("active").alias("active"), F.count_if(~F.col("active")).alias("offline"))

    def of(parameter: str, column: str) -> Column:
        return F.when(F.col("parameter") == parameter, F.col(column))

    def newest(parameter: str, column: str) -> Column:
        return F.max_by(F.col(column), of(parameter, "observed_at"))

    return per_instant.groupBy(*keys).agg(
        newest("temperature", "mean").alias("latest_temperature"),
        F.coalesce(F.sum(of("temperature", "active")), F.lit(0)).alias("active_stations"),
        F.coalesce(F.sum(of("temperature", "offline")), F.lit(0)).alias("offline_stations"),
        newest("temperature", "hottest").alias("hottest_location"),
        F.max(of("temperature", "wall")).alias("max_observation_time"),
        newest("rainfall", "mean").alias("latest_rainfall"))


def status_board(view: DataFrame) -> DataFrame:
    """Stations per region, measure and status (combinations that occur)."""
    return view.groupBy("region", "parameter", "station_status").agg(F.count(F.lit(1)).alias("stations"))

"""Hourly series without gaps, each hour with the average to expect there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Buckets that the wider average counts as, next to a station's own buckets of the same hour of day.
WIDER_WEIGHT = 12


def infilled_hours(hourly: DataFrame) -> DataFrame:
    """One row per station, measure and hour between its first and last measured hour, with an ``estimate``.

    The estimate rests on how the measure runs over the day: the average of all stations at
    that hour of day, drawn towards what the station itself measures then, the more so the
    more buckets it has. An hour of day without buckets takes the measure's overall average.

    A measured hour is estimated from all buckets but its own, so that its estimate shows
    how good the others are. Sums are exact decimals: what is taken out leaves no trace.
    The estimate is NULL only where the measure has no other bucket with an average.
    """
    measured = hourly.where(F.col("avg_value").isNotNull()).select("site_id", "parameter", "hour_start", "avg_value")
    hour = F.hour("hour_start").alias("hour")
    # One row per measure and hour of day, whatever the table's size.
    day = measured.groupBy("parameter", hour).agg(F.sum("avg_value").alias("hour_sum"), F.count(F.lit(1)).alias("hour_count"))
    overall = measured.groupBy("parameter").agg(F.sum("avg_value").alias("all_sum"), F.count(F.lit(1)).alias("all_count"))

    series = Window.partitionBy("site_id", "parameter").orderBy("hour_start")
    following = F.coalesce(F.lead("hour_start").over(series) - F.expr("INTERVAL 1 HOUR"), "hour_start")
    hours = measured.withColumn("until", following).select(
        "site_id", "parameter", F.col("hour_start").alias("measured_at"), "avg_value",
        F.explode(F.sequence("hour_start", "until", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    hours = hours.select("site_id", "parameter", "hour_start", hour, F.when(F.col("hour_start") == F.col("measured_at"), F.col("avg_value")).alias("avg_value"))
    own_hours = Window.partitionBy("site_id", "parameter", "hour")
    hours = hours.withColumns({"own_sum": F.sum("avg_value").over(own_hours), "own_count": F.count("avg_value").over(own_hours)})
    hours = hours.join(F.broadcast(overall), "parameter").join(F.broadcast(day), ["parameter", "hour"], "left")

    wider = F.coalesce(F.try_divide(*_others("hour")), F.try_divide(*_others("all")))
    own_sum, own_count = _others("own")
    return hours.select("site_id", "parameter", "hour_start", "avg_value",
                        ((own_sum + WIDER_WEIGHT * wider) / (own_count + WIDER_WEIGHT)).alias("estimate"))


def _others(kind: str) -> tuple[Column, Column]:
    """Sum and number of the averages in a group of buckets without the row's own one."""
    own = F.coalesce("avg_value", F.lit(0))
    total = F.coalesce(f"{kind}_sum", F.lit(0)) - own
    return total.cast("double"), F.coalesce(f"{kind}_count", F.lit(0)) - F.col("avg_value").isNotNull().cast("int")

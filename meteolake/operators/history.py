"""Versions of a station's name and position over the polls that reported it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.operators.dedupe import last_in_poll

STATE = ("site_name", "latitude", "longitude")


def station_versions(readings: DataFrame) -> DataFrame:
    """One row per station and longest run of polls that report it with the same name and position.

    ``readings`` are cleaned readings with ``poll_id``, ``arrival`` and ``ok``; the last valid
    one of a poll decides the station's state there. Polls without the station don't end a
    run. Each station's last run is current. Partial aggregation leaves one row per station
    and poll before anything is shuffled.
    """
    states = last_in_poll(readings, ("site_id",), STATE)
    polls = Window.partitionBy("site_id").orderBy("poll_id")
    state = F.struct(*STATE)
    runs = states.select("*", F.lag("poll_id").over(polls).alias("before"), F.lag(state).over(polls).alias("previous"),
                         F.max("poll_id").over(Window.partitionBy("site_id")).alias("newest"))
    runs = runs.where(F.col("before").isNull() | (F.col("previous") != state))
    ended = F.lead("before").over(polls)
    return runs.select("site_id", F.col("poll_id").alias("first_poll"), F.coalesce(ended, "newest").alias("last_poll"), *STATE,
                       ended.isNull().alias("is_current"))

"""Storms: rain reports that hang together in space and time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.operators.components import group_roots
from meteolake.operators.sphere import pairs_within
from meteolake.session import shared_dir


def storms(facts: DataFrame, stations: DataFrame, kilometres: float = 50.0, apart: timedelta = timedelta(minutes=60)) -> DataFrame:
    """One row per storm: all reports of rain that are connected by links, a lone report included.

    Two reports are linked if they are at most ``apart`` from each other and their stations
    at most ``kilometres``, limits included. Stations that ``stations`` doesn't hold take no
    part. Of equal peaks the earliest counts, then the one of the smallest station.

    Reports are first reduced to one row per station and slot of ``apart``. Reports of one
    slot are always close enough in time, those of successive slots are if the last of the
    one and the first of the other are, and all others never. The links are thus exact,
    while a station that reports every second costs no more than one that reports hourly.
    """
    shared_dir(facts.sparkSession)
    micros = apart // timedelta(microseconds=1)
    rain = facts.where((F.col("parameter") == "rainfall") & (F.col("value") > 0)).join(stations.select("site_id"), "site_id", "left_semi")
    peak = F.min(F.struct((-F.col("value")).alias("negative"), "observed_at", "site_id"))
    slots = rain.groupBy("site_id", F.floor(F.unix_micros("observed_at") / F.lit(micros)).alias("slot")).agg(
        F.min("observed_at").alias("first"), F.max("observed_at").alias("last"), F.count(F.lit(1)).alias("reports"),
        F.min("reading_id").alias("reading_id"), peak.alias("peak"))

    # A spell is a run of slots of one station whose reports follow each other closely enough.
    in_order = Window.partitionBy("site_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("pause", pause).withColumn("spell", F.count_if(F.col("pause") > micros).over(in_order))
    slots = slots.withColumn("spell_id", F.min("reading_id").over(Window.partitionBy("site_id", "spell"))).drop("pause", "spell").checkpoint()

    asking = slots.join(pairs_within(stations, kilometres), "site_id").select(
        F.col("other_id").alias("site_id"), F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"),
        F.col("slot").alias("own_slot"), F.col("last").alias("own_last"), F.col("spell_id").alias("a"))
    near = (F.col("slot") == F.col("own_slot")) | (F.unix_micros("first") - F.unix_micros("own_last") <= micros)
    links = asking.join(slots.select("site_id", "slot", "first", F.col("spell_id").alias("b")), ["site_id", "slot"]).where(near).select("a", "b")

    roots = group_roots(links).withColumnRenamed("node", "spell_id")
    return (slots.join(roots, "spell_id", "left").groupBy(F.coalesce("root", "spell_id").alias("storm_id"))
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.count_distinct("site_id").alias("stations"),
                 F.sum("reports").alias("reports"), F.min("peak").alias("peak"))
            .select("storm_id", "started_at", "ended_at", "stations", "reports",
                    (-F.col("peak.negative")).alias("peak_value"), F.col("peak.site_id").alias("peak_site_id")))

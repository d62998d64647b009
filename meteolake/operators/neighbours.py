"""Readings beside what nearby stations measured at about the same time."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import product
from math import sin

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.sphere import AXES, EARTH_RADIUS_KM, with_point

#: Readings are compared in regions and spans of time this many times as wide as the limits.
WIDE = 8
#: Readings that look at their surroundings together.
TOGETHER = 64
COMPARED = "reading_id long, site_id long, at long, parameter string, thousandths long, neighbours long, median_gap double"


def _compare(rows: pd.DataFrame, chord: float, micros: int) -> pd.DataFrame:
    """Neighbours and median difference of the ``own`` readings of one measure, region and span."""
    rows = rows.sort_values("at", ignore_index=True)
    at, site, value, own, *place = (rows[c].to_numpy() for c in ("at", "site_id", "thousandths", "own", *AXES))
    circular = rows["parameter"].iat[0] == "wind-direction"
    cells = rows.groupby([np.floor(p / (chord * (1 + 1e-9))).astype(int) for p in place]).indices
    neighbours, median = np.zeros(len(rows), int), np.full(len(rows), np.nan)
    for cell, inside in cells.items():
        asking = inside[own[inside]]
        around = np.sort(np.concatenate([cells[c] for c in product(*[(k - 1, k, k + 1) for k in cell]) if c in cells]))
        for first in range(0, len(asking), TOGETHER):
            a = asking[first : first + TOGETHER]
            begin, end = np.searchsorted(at[around], at[a[0]] - micros), np.searchsorted(at[around], at[a[-1]] + micros, "right")
            o, a = around[begin:end], a[:, None]
            near = sum((p[a] - p[o]) ** 2 for p in place) <= chord**2 * (1 + 1e-12)
            near &= (np.abs(at[a] - at[o]) <= micros) & (site[a] != site[o])
            gap = np.abs(value[a] - value[o]) / 1000
            if circular:
                gap = np.minimum(gap % 360, 360 - gap % 360)
            gap = np.sort(np.where(near, gap, np.inf), axis=1)
            n = near.sum(axis=1, keepdims=True)
            middle = [np.take_along_axis(gap, np.maximum(k, 0), axis=1) for k in ((n - 1) // 2, np.minimum(n // 2, len(o) - 1))]
            neighbours[a], median[a] = n, np.where(n > 0, (middle[0] + middle[1]) / 2, np.nan)
    found = rows.assign(neighbours=neighbours, median_gap=median)[own]
    return found[["reading_id", "site_id", "at", "parameter", "thousandths", "neighbours", "median_gap"]]


def neighbour_gaps(facts: DataFrame, stations: DataFrame, kilometres: float = 100.0, apart: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Every reading with a value, its number of neighbours and the median difference from them.

    Neighbours are other stations' readings of the same measure within both limits, limits
    included. Directions differ by the smaller angle between them.

    Readings meet by measure, region and span of time. Each goes to its own region and span,
    and to those next to it that are within the limits. The pairs, whose number grows with the
    square of the network's density, exist only a block at a time and are never shuffled.
    """
    micros = apart // timedelta(microseconds=1)
    chord = 2 * sin(kilometres / EARTH_RADIUS_KM / 2)
    region = lambda position: F.floor(position / F.lit(WIDE * chord))
    span = lambda instant: F.floor(instant / F.lit(WIDE * micros))
    columns = ["reading_id", "site_id", "observed_at", "parameter", "value"]
    readings = facts.where(F.col("value").isNotNull()).select(*columns)
    located = readings.join(with_point(stations).select("site_id", *AXES), "site_id", "left")
    comparable = F.col("x").isNotNull() & F.col("observed_at").isNotNull() & F.col("parameter").isNotNull()

    reach = chord * (1 + 1e-9)
    rows = located.where(comparable).select("reading_id", "site_id", F.unix_micros("observed_at").alias("at"), "parameter",
                                            (F.col("value") * 1000).cast("long").alias("thousandths"), *AXES)
    rows = rows.withColumn("span", F.explode(F.sequence(span(F.col("at") - micros), span(F.col("at") + micros))))
    own = F.col("span") == span(F.col("at"))
    for axis in AXES:
        rows = rows.withColumn(f"r{axis}", F.explode(F.sequence(region(F.col(axis) - reach), region(F.col(axis) + reach))))
        own = own & (F.col(f"r{axis}") == region(F.col(axis)))
    keys = ["parameter", "span", *[f"r{axis}" for axis in AXES]]
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (rows.withColumn("own", own).repartition(tasks, *keys).groupBy(*keys)
             .applyInPandas(lambda group: _compare(group, chord, micros), COMPARED))

    value = (F.col("thousandths") * F.lit(Decimal("0.001"))).cast(facts.schema["value"].dataType)
    compared = found.select("reading_id", "site_id", F.timestamp_micros("at").alias("observed_at"), "parameter", value.alias("value"),
                            "neighbours", F.when(F.col("neighbours") > 0, F.col("median_gap")).alias("median_gap"))
    alone = located.where(~comparable).select(*columns, F.lit(0).cast("long").alias("neighbours"), F.lit(None).cast("double").alias("median_gap"))
    return compared.unionByName(alone)

"""Nearest stations on the globe, found through ever finer cells instead of all pairs.

Positions are points on a unit sphere in space, where the straight line between two
points grows with their great-circle distance. Cubic cells there have no seam at the
180th meridian and no crowding at the poles.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
SPLIT = 8       # parts of a cell's edge in the next finer level
LEVELS = 5      # cells of the finest level have edges of about 400 m
#: Slack for rounding in comparisons of squared chords: far below a millimetre.
SLACK = 1e-20


def with_point(df: DataFrame) -> DataFrame:
    """Add the point ``x, y, z`` of ``latitude`` and ``longitude``, given in degrees."""
    latitude, longitude = F.col("latitude") * (pi / 180), F.col("longitude") * (pi / 180)
    return df.withColumns({"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)})


def great_circle_km(chord_squared: Column) -> Column:
    """Distance over the ground between points whose straight line has this squared length."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord_squared) / 2, F.lit(1.0)))


def cell(level: int) -> Column:
    """The cell of a point: its place on each axis among ``SPLIT ** level`` parts."""
    return F.concat_ws(":", *[F.floor((F.col(axis) + 1) * (SPLIT**level / 2)).cast("string") for axis in AXES])


def _sum(terms) -> Column:
    first, *rest = terms
    for term in rest:
        first = first + term
    return first


def nearest(places: DataFrame, sources: DataFrame) -> DataFrame:
    """For every place (``latitude, longitude``) the nearest source (``latitude, longitude, site_id`` and more).

    Adds ``source`` (a struct of the source's columns) and ``distance_km``. Both sides hold
    each position once. Level by level, every place keeps only the cells that may hold its
    nearest source: those whose nearest corner is no farther than the farthest corner of
    the best cell. However far the nearest source is, a place carries a handful of cells.
    """
    points = with_point(sources.select("latitude", "longitude", F.struct(*sources.columns).alias("source")))
    points = points.select(*AXES, "source", *[cell(level).alias(f"cell{level}") for level in range(LEVELS + 1)])
    open_cells = with_point(places.select("latitude", "longitude")).withColumn("cell0", F.lit(None).cast("string"))
    for level in range(LEVELS):
        inner = points.groupBy(f"cell{level}", f"cell{level + 1}").agg(
            *[f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))])
        near = _sum(F.pow(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in AXES)
        far = _sum(F.pow(F.greatest(F.abs(F.col(f"low_{a}") - F.col(a)), F.abs(F.col(f"high_{a}") - F.col(a))), 2) for a in AXES)
        if level == 0:      # every place starts with all cells of the first level, a few hundred at most
            cells = inner.agg(F.collect_list(F.struct(*inner.columns)).alias("cells"))
            opened = open_cells.drop("cell0").withColumn("inner", F.explode(cells.scalar())).select("latitude", "longitude", *AXES, "inner.*")
        else:
            opened = open_cells.join(inner, f"cell{level}")
        best = F.min("far").over(Window.partitionBy("latitude", "longitude"))
        open_cells = (opened.select("latitude", "longitude", *AXES, f"cell{level + 1}", near.alias("near"), far.alias("far"))
                      .withColumn("best", best).where(F.col("near") <= F.col("best") + SLACK)
                      .drop("near", "far", "best"))
    found = open_cells.join(points.select(f"cell{LEVELS}", "source", *[F.col(a).alias(f"to_{a}") for a in AXES]), f"cell{LEVELS}")
    chord = _sum(F.pow(F.col(a) - F.col(f"to_{a}"), 2) for a in AXES)
    order = F.struct(F.col("chord"), F.col("source.site_id"))
    closest = found.withColumn("chord", chord).groupBy("latitude", "longitude").agg(F.min_by(F.struct("source", "chord"), order).alias("b"))
    return closest.select("latitude", "longitude", F.col("b.source").alias("source"), great_circle_km(F.col("b.chord")).alias("distance_km"))


def pairs_within(stations: DataFrame, kilometres: float) -> DataFrame:
    """Ordered pairs of different stations (``site_id``, ``other_id``) at most so far apart, the limit included.

    Cells as wide as the limit are compared with their neighbours only.
    """
    chord = 2 * sin(kilometres / EARTH_RADIUS_KM / 2)
    points = with_point(stations).select("site_id", *AXES, *[F.floor(F.col(axis) / chord).alias(f"c{axis}") for axis in AXES])
    around = points
    for axis in AXES:
        around = around.withColumn(f"c{axis}", F.explode(F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1)))
    others = points.select(F.col("site_id").alias("other_id"), *[F.col(a).alias(f"to_{a}") for a in AXES], *[f"c{a}" for a in AXES])
    squared = _sum(F.pow(F.col(a) - F.col(f"to_{a}"), 2) for a in AXES)
    return (around.join(others, [f"c{a}" for a in AXES]).where((F.col("site_id") != F.col("other_id")) & (squared <= chord**2 * (1 + 1e-12)))
            .select("site_id", "other_id"))

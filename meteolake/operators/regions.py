"""Regions for stations that nobody has assigned to one yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.operators.sphere import nearest


def propose_regions(stations: DataFrame) -> DataFrame:
    """One row per station of unknown region: the region of the nearest station that has one, and how far that is.

    Of several stations at the nearest position the one with the smallest id decides.
    Proposals never serve as a source themselves; without any source the region stays unknown.
    """
    unknown = F.col("region") == settings.UNKNOWN_REGION
    position = ["latitude", "longitude"]
    open_stations = stations.where(unknown).select("site_id", *position)
    sources = (stations.where(~unknown).groupBy(*position)
               .agg(F.min("site_id").alias("site_id"), F.min_by("region", "site_id").alias("region")))
    found = nearest(open_stations.select(*position).distinct(), sources)
    return open_stations.join(found, position, "left").select(
        "site_id", F.coalesce("source.region", F.lit(settings.UNKNOWN_REGION)).alias("region"),
        F.col("source.site_id").alias("nearest_site_id"), "distance_km")

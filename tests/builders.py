"""Small hand-built landed readings and warehouse states for tests.

Station names, ids and coordinates are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas

UTC = timezone.utc


def reading(poll_id=1, requested="temperature", seq=0, site_id="412", site_name="Heron Flat", lat="14.5",
            lon="121.0", parameter=None, unit="°C", observed_at="2026-08-10 20:35:00", value="24.75",
            landed_at=None):
    """One landed reading; ``parameter`` defaults to the requested name."""
    return (poll_id, requested, seq, landed_at or datetime(2026, 8, 10, 13, 30, tzinfo=UTC), site_id, site_name,
            lat, lon, requested if parameter is None else parameter, None, unit, observed_at, value, None)


def raw(spark: SparkSession, *rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.RAW_READING)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.WAREHOUSE[name][0])


def mixed_readings(spark: SparkSession) -> DataFrame:
    """One made-up poll: three stations, four measures, sensor faults and an untidy name."""
    at = "2026-03-02 06:05:00"
    return raw(
        spark,
        reading(4, "humidity", 0, "210", "Quarry Road", unit="%", observed_at=at, value="71"),
        reading(4, "humidity", 1, "305", " Larch Hut ", unit="%", observed_at=at, value="0"),
        reading(4, "pressure", 0, "305", " Larch Hut ", unit="MSLP", observed_at=at, value="-1"),
        reading(4, "temperature", 0, "77", "Dune Gate", observed_at="2026-03-02 06:10:00", value="18.25"),
        reading(4, "wind-direction", 0, "77", "Dune Gate", unit="°", observed_at=at, value="SE (131.5°)"),
    )

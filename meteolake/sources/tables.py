"""Read table snapshots stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas

_ALL = {**schemas.INPUTS, **{name: spec[0] for name, spec in schemas.WAREHOUSE.items()}}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a snapshot folder (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(_ALL[name]).parquet(table_path(folder, name))


def read_snapshots(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_snapshot(spark, folder, name) for name in names]

"""Relational databases over JDBC: write warehouse tables and read tables or views back.

Writes use Spark's batched JDBC inserts with one connection per partition; reads can be
split into parallel range queries on a numeric column. The URL, driver and
credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
                partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; ``partitions`` bounds the number of parallel connections."""
    if partitions:
        df = df.coalesce(partitions)
    (df.write.mode(mode).option("batchsize", batch_size)
       .jdbc(url, table, properties=properties or {}))


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               split_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a table or view; with ``split_column`` the read runs as parallel range scans."""
    props = properties or {}
    if split_column:
        return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_warehouse_table(spark: SparkSession, url: str, name: str, properties: dict | None = None) -> DataFrame:
    """A warehouse table read back with its declared column types."""
    schema = schemas.WAREHOUSE[name][0]
    df = read_table(spark, url, name, properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

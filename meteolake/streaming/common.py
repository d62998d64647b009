"""Stream sources, run helpers and keyed sink tables for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake import schemas
from meteolake.session import path_exists
from meteolake.sources.tables import table_path


def landed_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Landed Parquet files of ``raw_reading`` or ``raw_envelope`` rows as a stream.

    ``pattern`` restricts the files picked up in ``folder`` (for example one table's
    file in a folder of snapshots); ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(schemas.INPUTS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def snapshot_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """One table of a snapshot folder (``<table>.parquet``, a file or a folder of part files) read as a stream.

    The braces make the path a pattern of one name: a stream takes a plain path for a folder and can't read a file there.
    """
    return landed_stream(spark, table_path(data_dir, f"{{{table}}}"), table, max_files=max_files)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class KeyedTable:
    """A Parquet table upserted by key, partitioned by a date column.

    ``upsert`` replaces the rows of the incoming keys and keeps every other row; only
    the date partitions the batch touches are rewritten, so a micro-batch costs in
    proportion to the dates it touches, and replaying a batch gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str, keys, date_col: str, date_of):
        self.spark, self.path, self.keys, self.date_col, self.date_of = spark, path, list(keys), date_col, date_of

    def exists(self) -> bool:
        # Dynamic partition overwrites leave no _SUCCESS marker at the table root.
        return path_exists(self.spark, self.path)

    def read(self, schema=None) -> DataFrame:
        """The table; with a declared ``schema`` a folder left by an interrupted first write is an empty table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def upsert(self, rows: DataFrame) -> None:
        rows = rows.withColumn(self.date_col, self.date_of)
        if self.exists():
            dates = rows.select(self.date_col).distinct()
            current = self.read(rows.schema).join(dates, self.date_col, "left_semi")
            kept = current.join(rows.select(*self.keys), self.keys, "left_anti")
            rows = kept.unionByName(rows.select(*kept.columns))
            rows = rows.checkpoint(eager=True)
        (rows.sortWithinPartitions(self.date_col, *self.keys).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(self.date_col).parquet(self.path))

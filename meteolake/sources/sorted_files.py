"""Tables whose files, read in name order, give their rows sorted; and each row's place in that order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.session import new_run_dir


def write_sorted(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` to ``path`` in ascending order of ``keys``, missing values first.

    The rows are dealt to tasks by ranges of the keys and sorted within each, so no task
    sees more than its share and the numbered files follow each other. Spark chooses the
    number of tasks by the size of the rows.
    """
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)


def read_positions(spark: SparkSession, path: str, *, position: str = "position") -> DataFrame:
    """The rows that ``write_sorted`` stored, each with its place in the order, from 1 without gaps.

    A row's place is its index in its file plus the rows of all files before. Only the
    files' row counts pass through one task, one row a file.
    """
    rows = spark.read.parquet(path)
    columns = rows.columns
    rows = rows.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__index"))
    before = Window.orderBy(F.length("__file"), "__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("__file").count().select("__file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    # Stored, the offsets have a known size, so that Spark broadcasts them only if they are small.
    stored = new_run_dir(spark, "file-offsets") + "/offsets"
    offsets.write.parquet(stored)
    offsets = spark.read.schema("__file string, __before long").parquet(stored)
    return rows.join(offsets, "__file").select(*columns, (F.col("__before") + F.col("__index") + 1).alias(position))

"""Helpers the text operators share: table access, intermediate tables and batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import new_run_dir

#: Rows handed to Python at a time; texts may be long, so batches stay small.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers by handing them few rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    It cuts lineage, so a lost executor does not cause the work to run again, and it
    tells the optimiser the real size: a join broadcasts the table only when it is
    smaller than the session's broadcast threshold, and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Warehouse health: table sizes, newest observation, last successful run, footprint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake import settings


def health_summary(stations: DataFrame, facts: DataFrame, latest: DataFrame, runs: DataFrame) -> DataFrame:
    """One row: station, telemetry and snapshot row counts, the newest observation and the
    newest finish of a successful run.

    The four tables are projected onto a common narrow shape and unioned, so a single
    aggregation produces the row.
    """
    def shape(df, table, observed=None, finished=None):
        return df.select(
            F.lit(table).alias("t"),
            (observed if observed is not None else F.lit(None).cast("timestamp")).alias("o"),
            (finished if finished is not None else F.lit(None).cast("timestamp")).alias("f"),
        )

    success = F.when(F.col("status") == "success", F.col("finished_at"))
    rows = reduce(DataFrame.unionByName, [
        shape(stations, "s"),
        shape(facts, "t", observed=F.col("observed_at")),
        shape(latest, "l"),
        shape(runs, "r", finished=success),
    ])
    return rows.agg(
        F.count_if(F.col("t") == "s").alias("station_count"),
        F.count_if(F.col("t") == "t").alias("telemetry_rows"),
        F.count_if(F.col("t") == "l").alias("latest_rows"),
        F.max("o").alias("max_observed_at"),
        F.max("f").alias("last_success_at"),
    )


def table_footprint(tables: dict[str, DataFrame], budget_bytes: int = settings.STORAGE_BUDGET_BYTES) -> DataFrame:
    """Rows and stored bytes per table, and whether the whole store exceeds the budget.

    Bytes are the sizes of the distinct files that hold each table, read from the scan's
    file metadata, so the report works on any storage layout.
    """
    parts = []
    for name, df in tables.items():
        per_file = df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
        files = per_file.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
        parts.append(files.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
                               F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
                     .select(F.lit(name).alias("table_name"), "row_count", "bytes"))
    return _with_total(reduce(DataFrame.unionByName, parts), budget_bytes)


def _with_total(sizes: DataFrame, budget_bytes: int) -> DataFrame:
    """Attach the store-wide flag; the per-table frame has one row per table."""
    total = F.sum("bytes").over(Window.partitionBy(F.lit(0)))
    return sizes.select("table_name", "row_count", "bytes", (total > budget_bytes).alias("over_budget"))

"""Persisting tables in the warehouse layout and checking what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteolake.sources.warehouse import Warehouse


def multiset_check(expected: DataFrame, actual: DataFrame) -> tuple[int, bool]:
    """Rows of ``actual`` and whether both hold exactly the same rows, copies and NULLs
    included: with equal row counts, one multiset difference being empty proves it."""
    n_expected, n_actual = expected.count(), actual.count()
    same = n_expected == n_actual and expected.exceptAll(actual).limit(1).count() == 0
    return n_actual, same


def roundtrip(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table (overwrite), read it back with the declared schema, and report
    its row count and whether the read-back multiset of rows equals the input exactly."""
    rows = []
    for name, df in tables.items():
        wh.write(name, df)
        count, same = multiset_check(df, wh.read(name))
        rows.append((name, count, same))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, rows_equal boolean")

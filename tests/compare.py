"""Compare a Spark result with a DuckDB query over the same snapshot tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("raw_reading", "raw_envelope", "dim_station", "dim_parameter", "fact_telemetry", "fact_latest",
          "agg_hourly", "agg_daily", "etl_run")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark, only_sql = a - b, b - a
    if not only_spark and not only_sql:
        return ""
    return (f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:limit]}; "
            f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:limit]}")

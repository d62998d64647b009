"""Quality checks: element verdicts, the per-poll load gate, constraints and orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.operators.dedupe import distinct_elements
from meteolake.schemas import INPUTS, WAREHOUSE
from meteolake.session import shared_dir

VALUE_COLUMNS = ("value", "avg_value", "min_value", "max_value")


def element_verdicts(cleaned: DataFrame, key=("poll_id", "requested", "seq")) -> DataFrame:
    """One row per landed element with its reject reason (NULL when valid)."""
    return distinct_elements(cleaned.select(*key, "reject_reason"), key)


def quarantine_rejects(cleaned: DataFrame, folder: str, key=("poll_id", "requested", "seq")) -> DataFrame:
    """Write rejected landed readings with their reason to ``folder``; returns the verdicts of all readings.

    The readings are cleaned once: verdicts, and the landed fields of rejects only, are kept in
    the shared checkpoint folder.
    """
    shared_dir(cleaned.sparkSession)
    landed = F.struct(*[c for c in INPUTS["raw_reading"].fieldNames() if c not in key])
    judged = cleaned.select(*key, "reject_reason", F.when(F.col("reject_reason").isNotNull(), landed).alias("landed"))
    judged = distinct_elements(judged, key).checkpoint(eager=True)
    judged.where(F.col("reject_reason").isNotNull()).select(*key, "landed.*", "reject_reason").write.parquet(folder)
    return judged.select(*key, "reject_reason")


def poll_gate(cleaned: DataFrame) -> DataFrame:
    """Per poll: the distinct requested measures, how many of them have no valid row,
    and whether the poll may load (none empty).

    Counted per (poll, requested) first, so a huge poll is reduced by partial
    aggregation before anything is grouped per poll.
    """
    per_measure = cleaned.groupBy("poll_id", "requested").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("valid_rows"))
    return per_measure.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("requested_measures"),
        F.count_if(F.col("valid_rows") == 0).alias("empty_measures"),
    ).withColumn("proceed", F.col("empty_measures") == 0)


def _rule_rows(table_name: str, counts: DataFrame, rules) -> DataFrame:
    """Turn a one-row frame of per-rule counts into (table_name, rule, violations) rows."""
    pairs = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
    return counts.select(F.lit(table_name).alias("table_name"),
                         F.expr(f"stack({len(rules)}, {pairs}) as (rule, violations)"))


def _duplicates(df: DataFrame, keys) -> DataFrame:
    """Rows beyond the first per key, as a one-row frame."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("key_unique")))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and declared rule, zero counts included.

    Rules: key uniqueness, NOT NULL (value columns excepted), coordinate ranges and
    name length of stations, the storable value range of readings and rollups, and
    non-negative rollup counts.
    """
    parts = []
    for name, df in tables.items():
        schema, keys, _ = WAREHOUSE[name]
        required = [c for c in schema.fieldNames() if c not in VALUE_COLUMNS]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        rules: dict[str, Column] = {"not_null": F.count_if(any_null)}
        if name == "dim_station":
            rules["lat_range"] = F.count_if(~F.col("latitude").between(-90, 90))
            rules["lon_range"] = F.count_if(~F.col("longitude").between(-180, 180))
            rules["name_length"] = F.count_if(F.length("site_name") > settings.MAX_NAME_LENGTH)
        value_cols = [c for c in VALUE_COLUMNS if c in schema.fieldNames()]
        if value_cols:
            big = reduce(lambda a, b: a | b, [F.abs(F.col(c)) >= settings.VALUE_LIMIT for c in value_cols])
            rules["value_range"] = F.count_if(big)
        if "sample_count" in schema.fieldNames():
            rules["count_range"] = F.count_if(F.col("sample_count") < 0)
        counts = df.agg(*[expr.alias(rule) for rule, expr in rules.items()])
        parts.append(_rule_rows(name, counts, list(rules)))
        parts.append(_rule_rows(name, _duplicates(df, keys), ["key_unique"]))
    return reduce(DataFrame.unionByName, parts)


def orphan_counts(children: dict[str, DataFrame], stations: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per child table, rows naming an unknown station and rows naming an unknown measure.

    All tables are first counted per station and measure, each in one scan; only the counts
    are joined, once for both kinds.
    """
    pairs = reduce(DataFrame.unionByName, [
        df.groupBy("site_id", "parameter").agg(F.count(F.lit(1)).alias("rows")).withColumn("child", F.lit(child))
        for child, df in children.items()])
    station_ids = stations.select("site_id", F.lit(True).alias("has_station")).distinct()
    codes = parameters.select(F.col("parameter_code").alias("parameter"), F.lit(True).alias("has_measure")).distinct()
    marked = pairs.join(station_ids, "site_id", "left").join(codes, "parameter", "left")
    orphans = lambda known: F.sum(F.when(F.col(known).isNull(), F.col("rows")).otherwise(0))
    found = marked.groupBy("child").agg(orphans("has_station").alias("stations"), orphans("has_measure").alias("measures"))
    counts = found.select("child", F.expr("stack(2, 'station', stations, 'parameter', measures) as (kind, orphan_rows)"))
    kinds = stations.sparkSession.createDataFrame([(c, k) for c in children for k in ("station", "parameter")], "child string, kind string")
    return kinds.join(counts, ["child", "kind"], "left").select("child", "kind", F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"))


def reject_summary(cleaned: DataFrame, key=("poll_id", "requested", "seq")) -> DataFrame:
    """Rejected landed elements per poll, requested measure and reason, for monitoring
    feed quality. Elements are counted once (landed copies collapse first); the
    aggregation is partial per (poll, measure, reason), so no poll meets in one task."""
    verdicts = element_verdicts(cleaned, key)
    return (verdicts.where(F.col("reject_reason").isNotNull())
            .groupBy("poll_id", "requested", "reject_reason")
            .agg(F.count(F.lit(1)).alias("rejected")))

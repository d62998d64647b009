"""Clean landed readings: measure, station fields, time, value, unit and reject reason.

The input is one row per landed element with the feed's text fields (``site_id``,
``site_name``, ``lat``, ``lon``, ``parameter``, ``readable_unit``, ``observed_at``,
``value``), plus ``poll_id``, ``requested`` and an ``arrival`` struct that orders the
elements of one poll. Everything is a projection, so cleaning runs in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import settings
from meteolake.functions.measures import (
    is_known_measure,
    measure_rank,
    nullify_faults,
    requested_measure,
    sanitize_unit,
)
from meteolake.functions.text import parse_integer, parse_number, strip
from meteolake.functions.times import wall_text_to_utc
from meteolake.functions.values import overflows, parse_measure_value, quantize

REJECT_REASONS = (
    "missing_field",
    "bad_coordinate",
    "bad_id",
    "bad_time",
    "unknown_measure",
    "name_too_long",
    "out_of_range",
    "value_overflow",
)

_REQUIRED = ("site_id", "site_name", "lat", "lon", "parameter", "observed_at", "readable_unit")

CLEAN_COLUMNS = ("site_id", "site_name", "latitude", "longitude", "observed_at", "parameter", "value", "unit")


def with_measure(landed: DataFrame) -> DataFrame:
    """Add ``measure`` (canonical code of the requested name) and its arrival ``rank``."""
    measure = requested_measure(F.col("requested"), F.col("parameter"))
    return landed.withColumn("measure", measure).withColumn("rank", measure_rank(F.col("measure")))


def raw_arrival() -> Column:
    """Arrival order of landed rows inside a poll: measure rank, requested name, position."""
    return F.struct(F.col("rank"), F.col("requested"), F.col("seq"))


def cleaned_fields(landed: DataFrame) -> DataFrame:
    """Add the cleaned ``c_*`` columns next to the landed text fields (needs ``measure``).

    Trimmed texts and the parsed value are columns of their own first: as parts of the
    expressions that use them, they would be computed anew at every mention.
    """
    texts = ("site_id", "lat", "lon", "value")
    trimmed = landed.withColumns({f"_{name}": strip(F.col(name)) for name in texts})
    parsed = trimmed.withColumns({
        "c_site_id": parse_integer(F.col("_site_id")),
        "c_site_name": strip(F.col("site_name")),
        "c_latitude": parse_number(F.col("_lat")),
        "c_longitude": parse_number(F.col("_lon")),
        "c_observed_at": wall_text_to_utc(F.col("observed_at")),
        "c_value_num": parse_measure_value(F.col("_value"), F.col("measure")),
    })
    return parsed.withColumns({
        "c_value_clean": nullify_faults(F.col("measure"), F.col("c_value_num")),
        "c_unit": sanitize_unit(F.col("readable_unit"), F.col("measure")),
    }).drop(*[f"_{name}" for name in texts])


def reject_reason() -> Column:
    """First failing validation rule of a cleaned row, NULL for a valid row."""
    missing = F.lit(False)
    for name in _REQUIRED:
        missing = missing | F.col(name).isNull()
    lat, lon = F.col("c_latitude"), F.col("c_longitude")
    return (
        F.when(missing, F.lit("missing_field"))
        .when(lat.isNull() | lon.isNull(), F.lit("bad_coordinate"))
        .when(F.col("c_site_id").isNull(), F.lit("bad_id"))
        .when(F.col("c_observed_at").isNull(), F.lit("bad_time"))
        .when(~is_known_measure(F.col("measure")), F.lit("unknown_measure"))
        .when(F.length(F.col("c_site_name")) > settings.MAX_NAME_LENGTH, F.lit("name_too_long"))
        .when(~lat.between(-90, 90) | ~lon.between(-180, 180), F.lit("out_of_range"))
        .when(overflows(F.col("c_value_clean")), F.lit("value_overflow"))
    )


def clean_landed(landed: DataFrame) -> DataFrame:
    """Landed rows with measure, rank, cleaned fields and ``reject_reason``."""
    return cleaned_fields(with_measure(spread(landed))).withColumn("reject_reason", reject_reason())


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy cleaning at least one task per core.

    A landed input stored as a few large row groups yields fewer scan tasks than the
    cluster has cores; only then are its rows dealt round-robin across the cores. A
    large input already scans in many splits and passes through unchanged, and so do the
    micro-batches of a stream.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def as_facts(cleaned: DataFrame, *extra: str) -> DataFrame:
    """Project cleaned rows onto the fact and station columns, with ``ok`` marking valid rows.

    Rejected rows are kept but masked (``ok`` false) rather than filtered here: the
    keyed aggregations that follow ignore them, and a filter at this point would be
    pushed into the scan with every cleaning expression inlined a second time.
    """
    return cleaned.select(
        *extra,
        F.col("reject_reason").isNull().alias("ok"),
        F.col("c_site_id").alias("site_id"),
        F.col("c_site_name").alias("site_name"),
        F.col("c_latitude").alias("latitude"),
        F.col("c_longitude").alias("longitude"),
        F.col("c_observed_at").alias("observed_at"),
        F.col("measure").alias("parameter"),
        quantize(F.col("c_value_clean")).alias("value"),
        F.col("c_unit").alias("unit"),
    )

"""Landed readings to a clean batch: validated, cleaned and deduplicated facts and stations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import instant
from meteolake.operators.cleaning import as_facts, clean_landed, raw_arrival
from meteolake.operators.dedupe import distinct_elements, first_poll_last_element, newest_station_rows

FACT_COLUMNS = ("site_id", "observed_at", "parameter", "value", "unit", "ingested_at")
STATION_COLUMNS = ("site_id", "site_name", "latitude", "longitude")


@dataclass
class CleanBatch:
    """One batch of landed readings after validation and cleaning.

    ``cleaned`` keeps every landed element with its ``reject_reason``; ``valid`` holds
    all elements projected onto fact and station columns with ``poll_id``, ``arrival``
    and ``ok`` (false for rejects); ``facts`` and ``stations`` are deduplicated from
    the valid elements and ready to load.
    """

    cleaned: DataFrame
    valid: DataFrame
    facts: DataFrame
    stations: DataFrame

    @property
    def rejects(self) -> DataFrame:
        """Rejected elements with their reason, one row per element."""
        key = ("envelope_id", "pos") if "envelope_id" in self.cleaned.columns else ("poll_id", "requested", "seq")
        return distinct_elements(self.cleaned.where(F.col("reject_reason").isNotNull()), key)


def clean_raw_readings(raw: DataFrame) -> DataFrame:
    """Landed ``raw_reading`` rows with cleaned columns, ``reject_reason`` and ``arrival``."""
    return clean_landed(raw).withColumn("arrival", raw_arrival())


def batch_from_cleaned(cleaned: DataFrame, as_of: datetime, *fact_extras: str) -> CleanBatch:
    """Deduplicate the valid rows of a cleaned batch into facts and stations.

    Facts: one per (site_id, observed_at, parameter) from the earliest poll holding the
    key, the element arriving last within it. Stations: one per site_id from the latest
    poll, last element within it. Every fact carries ``ingested_at = as_of``, and on request
    the ``poll_id`` it comes from (``fact_extras``).
    """
    valid = as_facts(cleaned, "poll_id", "arrival")
    facts = first_poll_last_element(valid).select(
        "site_id", "observed_at", "parameter", "value", "unit", instant(as_of).alias("ingested_at"), *fact_extras
    )
    stations = newest_station_rows(valid)
    return CleanBatch(cleaned=cleaned, valid=valid, facts=facts, stations=stations)


def transform_readings(raw: DataFrame, as_of: datetime) -> CleanBatch:
    """Clean all landed raw readings into one batch ready to load."""
    return batch_from_cleaned(clean_raw_readings(raw), as_of)

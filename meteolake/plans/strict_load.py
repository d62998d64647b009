"""Loads that take each poll whole or not at all.

A poll is loaded by itself, in order, and inserts only readings that no earlier load
stored. Whether a poll is aborted depends on its own rows alone, and of a reading sent by
several loaded polls the earliest one wins, so all polls are judged, cleaned and appended
together; no poll waits for the one before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.dedupe import ELEMENT_KEY, distinct_elements
from meteolake.plans import maintenance
from meteolake.plans.load import LOAD_COLUMNS
from meteolake.plans.maintenance import materialize
from meteolake.plans.transform import batch_from_cleaned, clean_raw_readings
from meteolake.sources.warehouse import Warehouse

#: Rows rejected for these reasons are skipped; any other rejection aborts the poll.
SKIPPED_REASONS = ("missing_field", "bad_coordinate")
NAMED_REASONS = ("bad_id", "bad_time")


def poll_verdicts(cleaned: DataFrame) -> DataFrame:
    """Per poll: whether it is ``loaded``, else the first ``reason`` against it, and its skipped and aborting rows.

    Counted per poll and requested measure first, so that no poll meets in one task.
    """
    reason = F.col("reject_reason")
    skipped = F.coalesce(reason.isin(*SKIPPED_REASONS), F.lit(False))
    aborts = reason.isNotNull() & ~skipped
    counts = {"rows": F.count(F.lit(1)), "skipped_rows": F.count_if(skipped), "aborting_rows": F.count_if(aborts),
              **{name: F.count_if(reason == name) for name in NAMED_REASONS}}
    measures = distinct_elements(cleaned.select(*ELEMENT_KEY, "reject_reason")).groupBy("poll_id", "requested").agg(
        *[count.alias(name) for name, count in counts.items()])
    polls = measures.groupBy("poll_id").agg(
        F.count_if(F.col("skipped_rows") == F.col("rows")).alias("no_valid_rows"),
        *[F.sum(name).alias(name) for name in counts if name != "rows"])
    verdict: Column = F.when(F.col("no_valid_rows") > 0, F.lit("no_valid_rows"))
    for name in NAMED_REASONS:
        verdict = verdict.when(F.col(name) > 0, F.lit(name))
    verdict = verdict.when(F.col("aborting_rows") > 0, F.lit("constraint"))
    return polls.select("poll_id", verdict.isNull().alias("loaded"), verdict.alias("reason"), "skipped_rows", "aborting_rows")


def load_polls(wh: Warehouse, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Append the new facts of every poll that may load; returns the verdicts with ``rows_inserted``."""
    cleaned = materialize(clean_raw_readings(raw).select(*LOAD_COLUMNS))
    verdicts = materialize(poll_verdicts(cleaned))
    accepted = cleaned.join(verdicts.where("loaded").select("poll_id"), "poll_id", "left_semi")
    facts = batch_from_cleaned(accepted, as_of, "poll_id").facts
    inserted = maintenance.append_facts(wh, facts).groupBy("poll_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return verdicts.join(inserted, "poll_id", "left").withColumn("rows_inserted", F.coalesce("rows_inserted", F.lit(0)))

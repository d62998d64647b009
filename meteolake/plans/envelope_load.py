"""Load landed response files: verdicts, elements, validation, cleaning and new facts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.cleaning import cleaned_fields, reject_reason, spread, with_measure
from meteolake.plans import maintenance
from meteolake.plans.maintenance import materialize
from meteolake.plans.transform import CleanBatch, batch_from_cleaned
from meteolake.sources.envelopes import check_envelopes, explode_envelopes
from meteolake.sources.warehouse import Warehouse

ELEMENT_KEY = ("envelope_id", "pos")


def element_reason() -> Column:
    """Why an element of an accepted envelope is rejected: not an object, no value key,
    or the first failing rule of row validation."""
    return (F.when(~F.col("is_object"), F.lit("not_object"))
            .when(~F.col("has_value"), F.lit("missing_value"))
            .otherwise(reject_reason()))


def clean_elements(elements: DataFrame) -> DataFrame:
    """Elements of accepted envelopes cleaned like landed readings.

    The measure comes from the envelope's requested name; a missing unit key means an
    empty unit while a JSON null unit is a missing field. Arrival inside a poll is
    measure rank, then envelope, then element position.
    """
    landed = elements.withColumns({
        "seq": F.col("pos"),
        "readable_unit": F.when(F.col("has_unit"), F.col("readable_unit")).otherwise(F.lit("")),
    })
    cleaned = cleaned_fields(with_measure(landed)).withColumn("reject_reason", element_reason())
    return cleaned.withColumn("arrival", F.struct(F.col("rank"), F.col("envelope_id"), F.col("pos")))


@dataclass
class EnvelopeBatch:
    """Verdicts of all envelopes and the cleaned batch of their elements."""

    verdicts: DataFrame
    batch: CleanBatch

    @property
    def quarantine(self) -> DataFrame:
        """Rejected envelopes (pos NULL) and rejected elements, with their reason."""
        bad_files = self.verdicts.where(~F.col("ok")).select(
            "envelope_id", F.lit(None).cast("int").alias("pos"), "reason")
        bad_elements = self.batch.cleaned.where(F.col("reject_reason").isNotNull()).select(
            "envelope_id", "pos", F.col("reject_reason").alias("reason"))
        return bad_files.unionByName(bad_elements)


def envelope_batch(envelopes: DataFrame, as_of: datetime) -> EnvelopeBatch:
    """Check, explode, validate, clean and deduplicate a set of landed envelopes."""
    checked = check_envelopes(spread(envelopes))
    cleaned = clean_elements(explode_envelopes(checked))
    verdicts = checked.select("envelope_id", "ok", "reason")
    return EnvelopeBatch(verdicts=verdicts, batch=batch_from_cleaned(cleaned, as_of))


def load_envelopes(wh: Warehouse, envelopes: DataFrame, as_of: datetime) -> DataFrame:
    """Quarantine rejects, upsert the stations seen and append the new facts.

    Returns the appended facts. Envelopes are read once and checkpointed, so the
    verdicts, the quarantine and the facts come from one parse of the bodies.
    """
    checked = materialize(check_envelopes(spread(envelopes)))
    cleaned = materialize(clean_elements(explode_envelopes(checked)))
    eb = EnvelopeBatch(verdicts=checked.select("envelope_id", "ok", "reason"),
                       batch=batch_from_cleaned(cleaned, as_of))
    eb.quarantine.write.mode("append").parquet(f"{wh.root}/quarantine_envelopes")
    maintenance.merge_stations(wh, eb.batch.stations, as_of)
    return maintenance.append_facts(wh, eb.batch.facts)

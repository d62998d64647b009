"""What became of every landed reading."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteolake.functions.values import quantize
from meteolake.operators.dedupe import ELEMENT_KEY, FACT_KEY
from meteolake.operators.retention import raw_cutoff
from meteolake.session import shared_dir


def reading_fates(cleaned: DataFrame, stored: DataFrame, as_of: datetime) -> DataFrame:
    """One row per landed reading with its number of copies, its fate, its value and the value that holds its key.

    A key (station, instant, measure) is held by the stored reading, else by the last element
    of the earliest poll that sends it. The holder is loaded, or expired if retention removes
    it at once; what others send for the key is superseded within its poll, repeated or an
    ignored correction. Rejected readings have no key and take no part in the comparison.
    """
    shared_dir(cleaned.sparkSession)
    own = F.struct("reject_reason", "arrival", F.col("c_site_id").alias("site_id"), F.col("c_observed_at").alias("observed_at"),
                   F.col("measure").alias("parameter"), quantize(F.col("c_value_clean")).alias("value"))
    elements = cleaned.groupBy(*ELEMENT_KEY).agg(F.count(F.lit(1)).alias("copies"), F.any_value(own).alias("own"))
    elements = elements.select(*ELEMENT_KEY, "copies", "own.*").checkpoint(eager=True)
    rejected = elements.where(F.col("reject_reason").isNotNull()).select(
        *ELEMENT_KEY, "copies", F.lit("rejected").alias("fate"), *[F.lit(None).cast("decimal(10,3)").alias(c) for c in ("value", "held_value")])

    holders = stored.groupBy(*FACT_KEY).agg(F.min_by(F.struct("value"), "reading_id").alias("stored"))
    by_key = Window.partitionBy(*FACT_KEY)
    arrivals = by_key.orderBy("poll_id", F.desc("arrival"))
    sent = elements.where(F.col("reject_reason").isNull()).select(
        "*", F.min("poll_id").over(by_key).alias("first_poll"), F.first("value").over(arrivals).alias("first_value"),
        (F.lag("poll_id").over(arrivals) == F.col("poll_id")).alias("superseded")).join(holders, list(FACT_KEY), "left")
    held = F.when(F.col("stored").isNotNull(), F.col("stored.value")).otherwise(F.col("first_value"))
    holds = F.col("stored").isNull() & (F.col("poll_id") == F.col("first_poll"))
    fate = (F.when(F.col("superseded"), "superseded")
            .when(holds & (F.col("observed_at") < raw_cutoff(as_of)), "expired").when(holds, "loaded")
            .when(F.col("value").eqNullSafe(held), "repeated").otherwise("correction"))
    return rejected.unionByName(sent.select(*ELEMENT_KEY, "copies", fate.alias("fate"), "value", held.alias("held_value")))

"""Streaming over landed response files: quarantine and continuous warehouse loads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.cleaning import spread
from meteolake.plans import maintenance
from meteolake.plans.envelope_load import EnvelopeBatch, clean_elements
from meteolake.plans.load import load_batch, next_run_id
from meteolake.plans.transform import batch_from_cleaned
from meteolake.session import path_exists, shared_dir
from meteolake.sources.envelopes import check_envelopes, explode_envelopes
from meteolake.sources.warehouse import Warehouse
from meteolake.streaming.common import run_to_end


def quarantine_rows(envelopes: DataFrame) -> DataFrame:
    """Rejected files (pos NULL, the envelope reason) and rejected elements of accepted
    files (their position and reason). Stateless, so it runs on a stream as is.

    Each element's verdict is emitted through a one-row generator before it is
    filtered: a filter on a generated column stays above the generator, so the
    validation expressions are evaluated once instead of being inlined into the filter.
    """
    checked = check_envelopes(spread(envelopes))
    bad_files = checked.where(~F.col("ok")).select("envelope_id", F.lit(None).cast("int").alias("pos"), "reason")
    elements = clean_elements(explode_envelopes(checked))
    verdicts = elements.select(F.inline(F.array(F.struct(
        "envelope_id", "pos", F.col("reject_reason").alias("reason")))))
    return bad_files.unionByName(verdicts.where(F.col("reason").isNotNull()))


def run_quarantine_stream(spark: SparkSession, source: DataFrame, root: str) -> str:
    """Append every rejected file and element to a quarantine table as files land."""
    shared_dir(spark)
    path = f"{root}/quarantine"
    query = (quarantine_rows(source).writeStream
             .format("parquet").outputMode("append")
             .option("path", path)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    run_to_end(query)
    return path


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

#: Keys of appended facts, as kept per micro-batch.
APPENDED = "site_id bigint, observed_at timestamp, parameter string, batch bigint"


class StreamLoader:
    """Loads each micro-batch of landed response files into a warehouse.

    A key already stored, or appended earlier by this stream, always wins, so a key
    resent in a later micro-batch is not loaded twice even after retention removed it
    from the readings table. Each batch's appended facts are kept under its batch id,
    written before the load and reused if the batch is replayed after a failure; every
    load step is idempotent, and a completed batch leaves a marker so that a replay of
    it does nothing. ``as_of`` is the instant of all loads, or a clock that is asked once
    per micro-batch.
    """

    def __init__(self, wh: Warehouse, root: str, as_of: datetime | Callable[[], datetime]):
        self.wh, self.root, self.as_of = wh, root, as_of
        self.appended = f"{root}/appended"

    def _other_batches(self, spark, batch_id: int) -> DataFrame | None:
        """Keys appended by earlier micro-batches of this stream."""
        if not path_exists(spark, self.appended):
            return None
        return (spark.read.schema(APPENDED).parquet(self.appended).where(F.col("batch") != batch_id)
                .select("site_id", "observed_at", "parameter"))

    def _run(self, spark, batch_id: int) -> tuple[int, datetime]:
        """The batch's run id and instant, chosen once: a replay of the batch is the same run."""
        path = f"{self.root}/_runs/{batch_id}"
        schema = "run_id bigint, as_of_micros bigint"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            as_of = self.as_of() if callable(self.as_of) else self.as_of
            micros = (as_of - EPOCH) // timedelta(microseconds=1)
            spark.createDataFrame([(next_run_id(self.wh), micros)], schema).write.mode("overwrite").parquet(path)
        run_id, micros = spark.read.schema(schema).parquet(path).first()
        return run_id, EPOCH + timedelta(microseconds=micros)

    def __call__(self, envelopes: DataFrame, batch_id: int) -> None:
        spark = envelopes.sparkSession
        if path_exists(spark, f"{self.root}/_batches/{batch_id}"):
            return
        maintenance.create_missing_tables(self.wh)
        run_id, as_of = self._run(spark, batch_id)
        checked = maintenance.materialize(check_envelopes(spread(envelopes)))
        cleaned = maintenance.materialize(clean_elements(explode_envelopes(checked)))
        batch = EnvelopeBatch(checked.select("envelope_id", "ok", "reason"), batch_from_cleaned(cleaned, as_of))
        folder = f"{self.appended}/batch={batch_id}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            facts = maintenance.materialize(batch.batch.facts)
            stored = maintenance.stored_on_dates_of(self.wh, facts).select("site_id", "observed_at", "parameter")
            seen = self._other_batches(spark, batch_id)
            if seen is not None:
                facts = facts.join(seen, ["site_id", "observed_at", "parameter"], "left_anti")
            facts.join(stored, ["site_id", "observed_at", "parameter"], "left_anti").write.mode("overwrite").parquet(folder)
        batch.quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        batch.batch.facts = spark.read.parquet(folder)
        if self.wh.read("etl_run").where(F.col("run_id") == run_id).isEmpty():
            load_batch(self.wh, batch.batch, as_of, run_id, new_facts=batch.batch.facts.count())
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(
            f"{self.root}/_batches/{batch_id}")


def run_ingest_stream(spark: SparkSession, source: DataFrame, wh: Warehouse, root: str,
                      as_of: datetime | Callable[[], datetime]) -> str:
    """Load landed response files continuously; returns the folder of appended facts.

    A scheduled stream passes a clock as ``as_of``, so that retention advances.
    """
    shared_dir(spark)
    loader = StreamLoader(wh, root, as_of)
    query = (source.writeStream.foreachBatch(loader)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    run_to_end(query)
    return loader.appended

"""Keep a warehouse current: one load for every poll whose response files land.

Each load runs at the instant its poll's last file landed, so ingestion times, snapshot,
rollups and retention follow the clock of the feed. What a load decides once (its run id,
its new facts, what retention will remove) is stored before the warehouse is changed; a
load that was interrupted takes these up again and ends with the same audit row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import merges, retention
from meteolake.operators.cleaning import spread
from meteolake.plans import maintenance
from meteolake.plans.envelope_load import EnvelopeBatch, clean_elements
from meteolake.plans.load import next_run_id
from meteolake.plans.maintenance import materialize
from meteolake.plans.transform import batch_from_cleaned
from meteolake.session import path_exists, shared_dir
from meteolake.sources.envelopes import check_envelopes, explode_envelopes
from meteolake.sources.warehouse import Warehouse
from meteolake.streaming.common import run_to_end


class PollLoader:
    """Loads the polls of every micro-batch one after another, by landing time and poll id."""

    def __init__(self, wh: Warehouse, root: str):
        self.wh, self.root = wh, root

    def _once(self, path: str, make) -> DataFrame:
        """What ``make`` returned when it was first asked for ``path``."""
        spark = self.wh.spark
        if not path_exists(spark, f"{path}/_SUCCESS"):
            made = make()
            made.write.mode("overwrite").parquet(path)
            return spark.read.schema(made.schema).parquet(path)
        return spark.read.parquet(path)

    def __call__(self, envelopes: DataFrame, batch_id: int) -> None:
        checked = materialize(check_envelopes(spread(envelopes)))
        cleaned = materialize(clean_elements(explode_envelopes(checked)))
        everything = EnvelopeBatch(checked.select("envelope_id", "ok", "reason"), batch_from_cleaned(cleaned, datetime.now(timezone.utc)))
        everything.quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        landed = F.unix_micros(F.max("landed_at")).alias("as_of")
        for poll in checked.groupBy("poll_id").agg(landed).orderBy("as_of", "poll_id").collect():   # the polls since the last trigger
            as_of = datetime.fromtimestamp(poll.as_of // 1_000_000, timezone.utc).replace(microsecond=poll.as_of % 1_000_000)
            self.load(poll.poll_id, cleaned.where(F.col("poll_id") == poll.poll_id), as_of)

    def load(self, poll_id: int, cleaned: DataFrame, as_of: datetime) -> None:
        wh, spark, folder = self.wh, self.wh.spark, f"{self.root}/polls/poll_id={poll_id}"
        run_id = self._once(f"{folder}/run", lambda: spark.createDataFrame([(next_run_id(wh),)], "run_id bigint")).first().run_id
        if not wh.read("etl_run").where(F.col("run_id") == run_id).isEmpty():
            return
        batch = batch_from_cleaned(cleaned, as_of)
        facts = materialize(batch.facts)
        new = self._once(f"{folder}/new", lambda: merges.new_facts(maintenance.stored_on_dates_of(wh, facts), facts))
        stations = maintenance.merge_stations(wh, batch.stations, as_of)
        maintenance.append_facts(wh, new)
        maintenance.refresh_snapshot(wh, as_of)
        maintenance.refresh_hourly(wh, as_of)
        maintenance.refresh_daily(wh, as_of)
        expired = self._once(f"{folder}/expired", lambda: retention.retention_counts(
            *map(wh.read, ("fact_telemetry", "agg_hourly", "agg_daily")), as_of))
        maintenance.expire(wh, as_of)
        maintenance.record_run(wh, {
            "run_id": run_id, "started_at": as_of, "finished_at": as_of, "status": "success", "rows_extracted": facts.count(),
            "rows_inserted": new.count(), "stations_upserted": stations, "notes": expired.first().notes})


def run_live_loads(spark: SparkSession, source: DataFrame, wh: Warehouse, root: str) -> DataFrame:
    """Load every poll that has landed and not been loaded yet; returns the audit rows of all loads of this stream."""
    shared_dir(spark)
    maintenance.create_missing_tables(wh)
    run_to_end(source.writeStream.foreachBatch(PollLoader(wh, root)).option("checkpointLocation", f"{root}/_checkpoint")
               .trigger(availableNow=True).start())
    if not path_exists(spark, f"{root}/polls"):
        return wh.read("etl_run").limit(0)
    runs = spark.read.schema("run_id bigint").parquet(f"{root}/polls/*/run")
    return wh.read("etl_run").join(runs, "run_id", "left_semi")

"""A live watch over the access points: an alert when one falls silent, closed when it is heard again.

The clock is the latest arrival of any record. Between two micro-batches the watch keeps one row for each
access point, its last sighting. Nearly all are heard again in every micro-batch, so the table is
written anew each time; it grows with the number of access points, not with their sightings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.functions.batches import floor_div
from linger.functions.payload import decode_payload

SILENCE_SECONDS = 1800

_STATE = "ap_mac string, last timestamp, asset_group_id string, clock timestamp"
_ALERTS = "ap_mac string, silent_since timestamp, heard_again timestamp, asset_group_id string, raised boolean"


class OutageWatch:
    """A ``foreachBatch`` step that writes alerts under ``folder``.

    A repeated micro-batch replaces what an earlier try of it wrote and reads what the one
    before it left, so after a restart no alert is missing and none is raised twice.
    """

    def __init__(self, spark: SparkSession, folder: str, silence: int = SILENCE_SECONDS):
        self.spark, self.folder, self.limit = spark, folder.rstrip("/"), silence * 1_000_000

    def _state(self, epoch: int) -> str:
        """Last sightings after a micro-batch; they take turns in two places."""
        return f"{self.folder}/state/place={epoch % 2}"

    def step(self, records: DataFrame, epoch: int) -> None:
        """Process one micro-batch of raw log records.

        A record delivered after a later one of its access point neither opens nor closes a silence.
        """
        state = self.spark.read.schema(_STATE).parquet(self._state(epoch - 1)) if epoch else self.spark.createDataFrame([], _STATE)
        micros = lambda column: F.unix_micros(column)
        before = state.agg(F.max("clock")).scalar()
        clock = F.greatest(before, records.agg(F.max("arrival")).scalar())

        sightings = decode_payload(records).where("(reason is null or reason = 'no_timestamp') and ap_mac is not null")
        heard = sightings.select("ap_mac", "arrival", "asset_group_id", F.lit(False).alias("stored"))
        stored = state.select("ap_mac", F.col("last").alias("arrival"), "asset_group_id", F.lit(True).alias("stored"))
        moments = heard.unionByName(stored).groupBy("ap_mac", "arrival").agg(F.min("asset_group_id").alias("site"), F.max("stored").alias("stored"))
        # No silence fits between two sightings of one span, so only spans are put in order.
        spans = moments.groupBy("ap_mac", floor_div(micros(F.col("arrival")), self.limit).alias("span")).agg(
            F.min("arrival").alias("first"), F.max("arrival").alias("last"), F.max_by("site", "arrival").alias("asset_group_id"),
            F.max(F.when(F.col("stored"), F.col("arrival"))).alias("known"),
        )
        own = Window.partitionBy("ap_mac")
        spans = spans.select(
            "ap_mac", "last", "asset_group_id", F.lead("first").over(own.orderBy("span")).alias("heard_again"), F.max("known").over(own).alias("known"),
            clock.alias("clock"), before.alias("before"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            passed = lambda at: F.coalesce(micros(at) - micros(F.col("last")) > self.limit, F.lit(False))
            silent = passed(F.coalesce("heard_again", "clock")) & (F.col("last") >= F.coalesce("known", "last"))
            raised = ~passed(F.col("before"))
            alerts = spans.where(silent & (raised | F.col("heard_again").isNotNull()))
            alerts = alerts.select("ap_mac", F.col("last").alias("silent_since"), "heard_again", "asset_group_id", raised.alias("raised"))
            alerts.write.mode("overwrite").parquet(f"{self.folder}/alerts/epoch={epoch}")
            spans.where("heard_again is null").select("ap_mac", "last", "asset_group_id", "clock").write.mode("overwrite").parquet(self._state(epoch))
        finally:
            spans.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None):
        """Start the query; its checkpoint decides where a restart resumes."""
        writer = stream.writeStream.foreachBatch(self.step).option("checkpointLocation", f"{self.folder}/_checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def alerts(self) -> DataFrame:
        """What each micro-batch reported: alerts it ``raised``, and with ``heard_again`` those it closed."""
        return self.spark.read.schema(f"{_ALERTS}, epoch int").parquet(f"{self.folder}/alerts")

    def outages(self) -> DataFrame:
        """One row for each silence so far; ``heard_again`` is null while it lasts."""
        return self.alerts().groupBy("ap_mac", "silent_since").agg(F.max("heard_again").alias("heard_again"), F.max("asset_group_id").alias("asset_group_id"))

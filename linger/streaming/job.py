"""The continuous dwell job on Structured Streaming.

Each micro-batch goes through the same plan as a stored run
(:func:`linger.plans.runs.dwell_run`) inside ``foreachBatch``: its sightings
read the state the previous micro-batch left, and it writes, in order,

1. its result rows, and the same rows as JSON messages on the result topic,
2. the records it set aside, with reasons,
3. the last-seen entries of its own keys (:mod:`linger.streaming.state_log`),
4. the consumer ledger, as version ``epoch``, and its second copy,
5. a per-site rollup of its results.

Every write of micro-batch *n* replaces what an earlier try of it wrote, and it reads
only what the ones before it left, so a micro-batch that is retried after a failure
(the query restarts from its checkpoint) produces the same rows again. Streaming
aggregates and windows cannot express the rule (a streaming ``lag`` is not
allowed, and a streaming aggregate would merge batches), which is why the rule
runs on each micro-batch as a batch DataFrame.

Batches come from one of two clocks. ``batch_by="arrival"`` (stored data,
replays) cuts 120 s batches from each record's arrival time; a micro-batch may
then hold several of them (a delivery of files, a backlog), which the rule
orders itself, and a 120 s batch must not be split across micro-batches.
``batch_by="trigger"`` (a live topic) makes each micro-batch one batch: its
number is the batch id and the trigger's timestamp its ``batch_time``. That
timestamp is a ``current_timestamp()`` column of the streaming DataFrame, which
Spark keeps in its offset log, so a retried micro-batch sees the same clock.

With a ``cap`` each batch takes in at most that many records of a partition. The others
wait in a table of their own and join the next micro-batch, before newer ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.functions.batches import arrival_batch, floor_div
from linger.functions.payload import fail_on_unreadable
from linger.operators.intake import with_intake
from linger.operators.offsets import PART
from linger.operators.state import state_changes, written_entries
from linger.plans.runs import decoded_records, dwell_run, publish
from linger.schemas import LEDGER_SCHEMA
from linger.settings import DEFAULT_GROUP, DwellSettings
from linger.streaming.state_log import StateLog

_TICK = "__trigger_time"


class DwellStream:
    """The dwell job as a ``foreachBatch`` step writing under ``folder``.

    ``initial_state`` (``asset_group_id, client_mac, last_ts, written_at``) and
    ``initial_ledger`` seed the first micro-batch. ``on_phase`` is called with
    ``(phase, epoch)`` after each write, for progress reporting. ``keep_changes``
    also writes every change of the state, expired entries included. Set ``drain`` when
    nothing more will arrive, and waiting records are taken in without waiting for their batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        settings: DwellSettings = DwellSettings(),
        group: str = DEFAULT_GROUP,
        topic: str = "dwell-results",
        sink_format: str = "parquet",
        sink_options: dict | None = None,
        initial_state: DataFrame | None = None,
        initial_ledger: DataFrame | None = None,
        on_phase: Callable[[str, int], None] | None = None,
        batch_by: str = "arrival",
        cap: int | None = None,
        keep_changes: bool = False,
    ):
        if batch_by not in ("arrival", "trigger"):
            raise ValueError(f"batch_by must be 'arrival' or 'trigger', not {batch_by!r}")
        self.batch_by = batch_by
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings
        self.group = group
        self.topic = topic
        self.sink_format = sink_format
        self.sink_options = sink_options
        self.initial_ledger = initial_ledger
        self.on_phase = on_phase
        self.cap = cap
        self.keep_changes = keep_changes
        self.drain = False
        self.state = StateLog(spark, f"{self.folder}/state", initial_state, settings.ttl_seconds)

    def path(self, table: str, epoch: int | None = None) -> str:
        if epoch is None:
            return f"{self.folder}/{table}"
        kind = "version" if table in ("ledger", "ledger_copy") else "epoch"
        return f"{self.folder}/{table}/{kind}={epoch}"

    def previous_ledger(self, epoch: int) -> DataFrame | None:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger", epoch - 1)) if epoch else self.initial_ledger

    def reached(self, epoch: int) -> tuple[int | None, int | None]:
        """Number and time of the last batch before micro-batch ``epoch``. Its ledger holds them; if that is missing, reading fails."""
        if not epoch:
            return None, None
        ledger = self.spark.read.parquet(self.path("ledger", epoch - 1))
        return tuple(ledger.agg(F.max("last_batch"), F.max("last_time")).first())

    def _phase(self, phase: str, epoch: int):
        if self.on_phase is not None:
            self.on_phase(phase, epoch)

    def step(self, records: DataFrame, epoch: int) -> None:
        """Process one micro-batch of raw log records."""
        last_batch, last_time = self.reached(epoch)
        batch, waiting = None, None
        if self.cap:
            records, waiting = self.take_in(records, epoch, last_batch, last_time)
            batch = F.col("taken_in"), (F.col("taken_in") + 1) * F.lit(self.settings.batch_seconds)
        if self.batch_by == "trigger":
            batch = (F.lit(epoch).cast("long"), F.unix_seconds(F.col(_TICK)))
        decoded = decoded_records(records, self.settings, batch=batch)
        if self.settings.on_error == "fail":
            # the first action on the micro-batch fails it before anything is written
            decoded = fail_on_unreadable(decoded)
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first, *reached = decoded.agg(F.min("batch_id"), F.max("batch_id"), F.max("batch_time")).first()
            new_batch, new_time = reached if first is not None else (last_batch, last_time)
            out = dwell_run(
                decoded,
                settings=self.settings,
                previous_state=self.state.before(epoch, last_time),
                old_ledger=self.previous_ledger(epoch),
                group=self.group,
            )
            window = out.window.persist(StorageLevel.MEMORY_AND_DISK)
            results = out.results.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                results.write.mode("overwrite").parquet(self.path("results", epoch))
                if self.sink_format == "kafka":
                    publish(results, self.topic, "kafka", options=self.sink_options)
                else:
                    _overwrite_messages(results, self.topic, f"{self.path('topic')}/{self.topic}/epoch={epoch}")
                self._phase("published", epoch)
                out.quarantine.write.mode("overwrite").parquet(self.path("quarantine", epoch))
                self._phase("quarantined", epoch)
                if self.keep_changes:
                    begin = first if last_batch is None else last_batch + 1
                    expires_in = F.lit(epoch)
                    if self.batch_by == "arrival":
                        expires_in = floor_div(F.col("written_us") + self.settings.ttl_seconds * 1_000_000, self.settings.batch_seconds * 1_000_000)
                    changes = state_changes(window, F.lit(begin).cast("long"), F.lit(new_time).cast("long"), expires_in, self.settings.ttl_seconds)
                    changes.write.mode("overwrite").parquet(self.path("changes", epoch))
                self.state.write(epoch, written_entries(window), new_time)
                self._phase("state_written", epoch)
                ledger = out.ledger if waiting is None else _before_waiting(out.ledger, waiting)
                ledger = ledger.withColumns({"last_batch": F.lit(new_batch).cast("long"), "last_time": F.lit(new_time).cast("long")})
                ledger.write.mode("overwrite").parquet(self.path("ledger", epoch))
                self.spark.read.parquet(self.path("ledger", epoch)).write.mode("overwrite").parquet(
                    self.path("ledger_copy", epoch)
                )
                self._phase("ledger_written", epoch)
                rollup = results.groupBy("asset_group_id", "batch_id").agg(
                    F.count(F.lit(1)).alias("devices"), F.sum("orig_row").cast("long").alias("dwell_seconds")
                )
                rollup.write.mode("overwrite").parquet(self.path("rollup", epoch))
                self._phase("rolled_up", epoch)
            finally:
                results.unpersist()
                window.unpersist()
        finally:
            decoded.unpersist()

    def take_in(self, records: DataFrame, epoch: int, last_batch: int | None, last_time: int | None) -> tuple[DataFrame, DataFrame]:
        """The records for this micro-batch's batches, and those that wait for a later one, which are stored."""
        by_trigger = self.batch_by == "trigger"
        if by_trigger:
            time = records.agg(F.max(F.unix_seconds(_TICK))).first()[0] or (last_time or 0) + self.settings.batch_seconds
            arrived, end = F.lit(epoch).cast("long"), epoch
        else:
            arrived = arrival_batch(F.col("arrival"), self.settings.batch_seconds)[0]
            end = records.agg(F.max(arrived)).first()[0]
        fresh = records.withColumn("arrived_in", arrived)
        if epoch:
            before = self.spark.read.schema(fresh.schema).parquet(self.path("waiting", epoch - 1))
            before = before.withColumn("arrived_in", F.lit(epoch if by_trigger else (last_batch or 0) + 1).cast("long"))
            fresh = fresh.unionByName(before.withColumn(_TICK, F.timestamp_seconds(F.lit(time))) if by_trigger else before)
        placed = with_intake(fresh, self.cap, self.path("intake", epoch))
        now = F.lit(True) if self.drain else F.coalesce(F.col("taken_in") <= F.lit(end), F.lit(False))
        placed.where(~now).select(*fresh.columns).write.mode("overwrite").parquet(self.path("waiting", epoch))
        return placed.where(now), self.spark.read.schema(fresh.schema).parquet(self.path("waiting", epoch))

    def start(self, stream: DataFrame, checkpoint: str | None = None, trigger: dict | None = None):
        """Start the query; its checkpoint decides where a restart resumes."""
        if self.batch_by == "trigger":
            stream = stream.withColumn(_TICK, F.current_timestamp())
        writer = stream.writeStream.foreachBatch(self.step).option(
            "checkpointLocation", checkpoint or f"{self.folder}/_checkpoint"
        )
        writer = writer.trigger(**(trigger or {"processingTime": f"{self.settings.batch_seconds} seconds"}))
        return writer.start()

    def results(self) -> DataFrame:
        """All rows published so far (one folder per micro-batch)."""
        return self.spark.read.parquet(self.path("results")).drop("epoch")

    def rollup(self) -> DataFrame:
        return self.spark.read.parquet(self.path("rollup")).drop("epoch")

    def changes(self) -> DataFrame:
        """Every change of the state so far, if they are kept."""
        return self.spark.read.parquet(self.path("changes")).drop("epoch")

    def latest(self, table: str) -> DataFrame:
        """The newest version of ``state`` or ``ledger``."""
        ledgers = self.spark.read.parquet(self.path("ledger"))
        newest = ledgers.select(F.max("version")).first()[0]
        if table == "state":
            return self.state.current(newest + 1, self.reached(newest + 1)[1])
        return ledgers.where(F.col("version") == newest).select(*LEDGER_SCHEMA.fieldNames())


def _before_waiting(ledger: DataFrame, waiting: DataFrame) -> DataFrame:
    """A ledger that does not pass by records still waiting, so that a job started from it reads them."""
    first = waiting.groupBy(*PART).agg(F.min("offset").alias("waits"))
    return ledger.join(first, PART, "left").withColumn("next_offset", F.least("next_offset", "waits")).select(*ledger.columns)


def _overwrite_messages(results: DataFrame, topic: str, path: str) -> None:
    from linger.functions.messages import result_json

    results.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), result_json(results).alias("value")
    ).write.mode("overwrite").parquet(path)


def run_until_idle(query) -> None:
    """Wait until an ``availableNow`` query has read everything; its failure is raised."""
    query.awaitTermination()

"""Streaming jobs over the stored log, each returning what its stream produced.

The log is read with a file stream source and the fixed log schema, then
processed to completion with an ``availableNow`` trigger. New files landing in
the same folder would be picked up by a running query the same way. However long
the log is, a micro-batch holds a bounded part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.functions.batches import arrival_batch
from linger.operators.offsets import PART, log_partitions, records_from, start_offsets, stored_starts
from linger.plans.runs import snapshot_state
from linger.session import run_folder
from linger.settings import BATCH_SECONDS, DEFAULT_GROUP, QUARANTINE
from linger.sources.log import deliver_records, delivered_ranges, log_stream
from linger.sources.tables import read_committed, read_ledger, read_log, table_path
from linger.streaming.job import DwellStream, run_until_idle
from linger.streaming.outages import SILENCE_SECONDS, OutageWatch

# Log files that one micro-batch delivers at most.
FILES_PER_DELIVERY = 1000

# A day of 120 s batches.
BATCHES_PER_DELIVERY = 720


def stored_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log as a file stream (the folder's log files, oldest first)."""
    path = table_path(tables_dir, "sighting_log").replace("sighting_log.parquet", "sighting_log*.parquet")
    return log_stream(spark, path, max_files_per_trigger=FILES_PER_DELIVERY, options={"basePath": tables_dir.rstrip("/")})


def deliveries(log: DataFrame, folder: str, batches: int = BATCHES_PER_DELIVERY) -> Iterator[DataFrame]:
    """Land ``log`` in ``folder`` part by part, in order of arrival, and give the folder as a stream after each.

    A part spans ``batches`` whole 120 s batches, so none is split. A query that
    reads each stream to its end, always from one checkpoint, has a micro-batch for each part.
    """
    seconds = batches * BATCH_SECONDS
    number, _ = arrival_batch(F.col("arrival"), seconds)
    for (part,) in sorted(log.select(number).distinct().collect()):
        first, end = (F.timestamp_seconds(F.lit(n * seconds)) for n in (part, part + 1))
        log.where((F.col("arrival") >= first) & (F.col("arrival") < end)).write.mode("append").parquet(folder)
        yield log_stream(log.sparkSession, folder)


def deliver_log(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Pass every record of the log on once, as a stream delivers it; returns the folder that holds them."""
    folder = run_folder(spark, name)
    query = (
        stored_log_stream(spark, tables_dir)
        .writeStream.foreachBatch(lambda records, epoch: deliver_records(records, epoch, f"{folder}/records"))
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_idle(query)
    return f"{folder}/records"


def stream_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the log as a stream delivers it: once per position, text unchanged."""
    return spark.read.parquet(deliver_log(spark, tables_dir, "sighting_source")).drop("epoch")


def delivered_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offsets that intake remembers as delivered, as unbroken ranges, and how many copies it dropped in each."""
    ranges = delivered_ranges(spark, deliver_log(spark, tables_dir, "delivered_offsets"))
    copies = F.col("received") - (F.col("until_offset") - F.col("from_offset"))
    return ranges.select("topic", "partition", "from_offset", "until_offset", copies.alias("copies"))


def run_dwell_stream(
    spark: SparkSession, tables_dir: str, name: str = "dwell_stream", batches: int = BATCHES_PER_DELIVERY
) -> DwellStream:
    """Run the continuous job over the stored log, delivered in parts of ``batches`` 120 s batches."""
    folder = run_folder(spark, name)
    job = DwellStream(spark, f"{folder}/job", settings=QUARANTINE, initial_ledger=read_ledger(spark, tables_dir))
    for stream in deliveries(read_log(spark, tables_dir), f"{folder}/log", batches):
        run_until_idle(job.start(stream, trigger={"availableNow": True}))
    return job


def dwell_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous job over the log; returns every row it published."""
    return run_dwell_stream(spark, tables_dir).results()


def site_dwell_per_batch_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-site rollup the continuous job appends after every micro-batch."""
    return run_dwell_stream(spark, tables_dir, "site_dwell_per_batch").rollup()


def last_seen_changelog(spark: SparkSession, tables_dir: str, batches: int = BATCHES_PER_DELIVERY) -> DataFrame:
    """Every change of the last-seen state, batch by batch, from the snapshot on: entries set and entries expired."""
    folder = run_folder(spark, "last_seen_changelog")
    job = DwellStream(spark, f"{folder}/job", settings=QUARANTINE, initial_state=snapshot_state(spark, tables_dir), keep_changes=True)
    for stream in deliveries(read_log(spark, tables_dir), f"{folder}/log", batches):
        run_until_idle(job.start(stream, trigger={"availableNow": True}))
    return job.changes()


def run_resumed_stream(
    spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP, cap: int = QUARANTINE.cap_per_batch, batches: int = BATCHES_PER_DELIVERY
) -> DwellStream:
    """A new job without a checkpoint: from the group's stored offsets and the last-seen snapshot, under the intake cap."""
    folder = run_folder(spark, "dwell_stream_resume")
    log = read_log(spark, tables_dir)
    starts = start_offsets(log_partitions(log), read_ledger(spark, tables_dir), read_committed(spark, tables_dir))
    starts = stored_starts(starts.where(F.col("group_id") == group), f"{folder}/starts")
    job = DwellStream(
        spark, f"{folder}/job", settings=QUARANTINE, group=group, cap=cap, initial_state=snapshot_state(spark, tables_dir),
        initial_ledger=starts.select("group_id", *PART, F.col("start_offset").alias("next_offset")),
    )
    unread = lambda stream: records_from(stream, starts, group).select(*stream.columns)
    for stream in deliveries(log, f"{folder}/log", batches):
        run_until_idle(job.start(unread(stream), trigger={"availableNow": True}))
    # a last delivery without records lets in those that still wait
    job.drain = True
    log.limit(0).write.mode("append").parquet(f"{folder}/log")
    run_until_idle(job.start(unread(log_stream(spark, f"{folder}/log")), trigger={"availableNow": True}))
    return job


def dwell_stream_resume(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP, cap: int = QUARANTINE.cap_per_batch) -> DataFrame:
    """What a job started anew publishes for a consumer group's unread records."""
    return run_resumed_stream(spark, tables_dir, group, cap).results()


def run_outage_watch(spark: SparkSession, tables_dir: str, silence: int = SILENCE_SECONDS, batches: int = BATCHES_PER_DELIVERY) -> OutageWatch:
    """Watch the access points over the stored log, delivered in parts of ``batches`` 120 s batches."""
    folder = run_folder(spark, "access_point_outages")
    watch = OutageWatch(spark, f"{folder}/watch", silence)
    for stream in deliveries(read_log(spark, tables_dir), f"{folder}/log", batches):
        run_until_idle(watch.start(stream, trigger={"availableNow": True}))
    return watch


def access_point_outage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of an access point of more than half an hour, and when it was heard again."""
    return run_outage_watch(spark, tables_dir).outages()

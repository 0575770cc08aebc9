"""The dwell job over the stored sighting log.

One run: decode every record (quarantine mode sets unreadable records and
sightings without event time aside; fail mode stops at the first batch holding
an unreadable record), cut arrival into 120 s batches, take each key's batch
extremes, apply the dwell rule against last-seen state, and write, in this
order, the results, the quarantined records, the new last-seen state and the
consumer ledger. The variants differ only in where state and records start:

* ``dwell_log_batch``        whole log, empty state
* ``dwell_seeded_run``       whole log, state seeded from the last-seen snapshot
* ``dwell_resume_run``       a group's unread records, seeded state
* ``dwell_backlog_catchup``  a group's unread records cut by offset count
* ``dwell_strict_run``       whole log in fail mode
* ``dwell_legacy_key``       whole log keyed by the old text key
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.functions.batches import arrival_batch, floor_div
from linger.functions.keys import full_device, legacy_key_text, legacy_parts
from linger.functions.messages import result_json
from linger.functions.payload import UNREADABLE, decode_payload
from linger.operators.dwell import dwell_trace, dwell_window, result_rows
from linger.operators.extent import key_batch_extent
from linger.operators.offsets import (
    PART,
    consumed_ends,
    log_partitions,
    merge_ledger,
    records_from,
    start_offsets,
    stored_starts,
)
from linger.operators.state import alive_at, as_seed, snapshot_entries, state_from_window, upsert_state
from linger.session import run_folder
from linger.settings import DEFAULT_GROUP, KEY, QUARANTINE, DwellSettings
from linger.sources.log import POSITION
from linger.sources.tables import read_committed, read_ledger, read_log, read_snapshot

# An hour of 120 s batches.
BATCHES_PER_FOLDER = 30


def decoded_records(
    log: DataFrame,
    settings: DwellSettings = QUARANTINE,
    keep: tuple[str, ...] = (),
    batch: tuple | None = None,
) -> DataFrame:
    """Decoded records with what a run needs: position, batch, key, event time, reason.

    The raw value is kept only for records that are set aside; ``keep`` names
    further input columns to carry along. ``batch`` overrides the batch of a
    record, ``(batch_id, batch_time)`` columns, which otherwise is its arrival tick.
    """
    d = decode_payload(log)
    batch_id, batch_time = batch or arrival_batch(F.col("arrival"), settings.batch_seconds)
    return d.select(
        *POSITION,
        "arrival",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        batch_id.alias("batch_id"),
        batch_time.alias("batch_time"),
        *KEY,
        "timestamp",
        "organization_id",
        *keep,
    )


def usable(decoded: DataFrame, settings: DwellSettings = QUARANTINE) -> DataFrame:
    """The sightings a run uses under its error mode."""
    if settings.on_error == "quarantine":
        return decoded.where(F.col("reason").isNull())
    return decoded.where(F.col("reason").isNull() | (F.col("reason") == "no_timestamp"))


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*POSITION, "arrival", "value", "reason").dropDuplicates(POSITION)


@dataclass
class RunOutput:
    """The tables of one run, as lazy DataFrames.

    ``window`` is the rule's window output; results and state both read it, so
    a writer that keeps it in memory computes the rule once.
    """

    window: DataFrame
    trace: DataFrame
    results: DataFrame
    quarantine: DataFrame
    state: DataFrame
    ledger: DataFrame


def dwell_run(
    decoded: DataFrame,
    *,
    settings: DwellSettings = QUARANTINE,
    previous_state: DataFrame | None = None,
    old_ledger: DataFrame | None = None,
    group: str = DEFAULT_GROUP,
) -> RunOutput:
    """Plan one run over decoded records.

    ``previous_state`` (``key…, last_ts, written_at``) seeds the keys' first
    batches; entries alive at a batch's ``batch_time`` count. Copies of a record
    need no deduplication here: batch extremes ignore repeats.
    """
    extents = key_batch_extent(usable(decoded, settings))
    seed = as_seed(previous_state) if previous_state is not None else None
    window = dwell_window(extents, seed, gap=settings.gap_seconds, ttl=settings.ttl_seconds)
    trace = window.where(~F.col("is_seed")).drop("is_seed", "written_us", "is_last", "next_batch")
    horizon = decoded.select(F.max("batch_time")).scalar()
    state = state_from_window(window, horizon, settings.ttl_seconds)
    consumed = consumed_ends(decoded.select(*POSITION))
    if old_ledger is None:
        ledger = consumed.select(F.lit(group).alias("group_id"), *PART, F.col("consumed_end").alias("next_offset"))
    else:
        ledger = merge_ledger(consumed, old_ledger, group)
    return RunOutput(window, trace, result_rows(trace), quarantined(decoded), state, ledger)


def write_run(out: RunOutput, folder: str, decoded: DataFrame | None = None) -> dict[str, str]:
    """Write a run's tables in the job's order: results, quarantine, state, ledger.

    The ledger goes last, and to two copies, so a run that stops early is
    replayed from where its results are incomplete, never skipped. When the
    decoded records are given they are kept in memory (spilling to disk) for
    the duration, since every table reads them.
    """
    paths = {name: f"{folder}/{name}" for name in ("results", "quarantine", "state", "ledger", "ledger_copy")}
    if decoded is not None:
        decoded.persist(StorageLevel.MEMORY_AND_DISK)
    out.window.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Neighbouring batches share a folder and each is a run of rows in it, so one can be
        # read alone without a folder of tiny files for every batch.
        grouped = out.results.withColumn("batch_group", floor_div(F.col("batch_id"), BATCHES_PER_FOLDER))
        grouped = grouped.repartitionByRange("batch_id", *KEY).sortWithinPartitions("batch_id")
        grouped.write.mode("overwrite").partitionBy("batch_group").parquet(paths["results"])
        out.quarantine.write.mode("overwrite").parquet(paths["quarantine"])
        out.state.write.mode("overwrite").parquet(paths["state"])
        ledger = out.ledger
        ledger.write.mode("overwrite").parquet(paths["ledger"])
        ledger.sparkSession.read.parquet(paths["ledger"]).write.mode("overwrite").parquet(paths["ledger_copy"])
    finally:
        out.window.unpersist()
        if decoded is not None:
            decoded.unpersist()
    return paths


def _written_results(spark: SparkSession, out: RunOutput, decoded: DataFrame | None, name: str) -> DataFrame:
    paths = write_run(out, run_folder(spark, name), decoded)
    return spark.read.schema(out.results.schema).parquet(paths["results"]).select(*out.results.columns)


def log_batch_plan(spark: SparkSession, tables_dir: str, settings: DwellSettings = QUARANTINE) -> RunOutput:
    decoded = decoded_records(read_log(spark, tables_dir), settings)
    return dwell_run(decoded, settings=settings, old_ledger=read_ledger(spark, tables_dir))


def dwell_log_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job over the whole stored log with empty state; writes all four tables."""
    decoded = decoded_records(read_log(spark, tables_dir))
    out = dwell_run(decoded, old_ledger=read_ledger(spark, tables_dir))
    return _written_results(spark, out, decoded, "dwell_log_batch")


def snapshot_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-seen snapshot split into two-column keys (``null`` text becomes null)."""
    return snapshot_entries(read_snapshot(spark, tables_dir))


def dwell_seeded_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job over the whole log, starting from the stored last-seen snapshot."""
    decoded = decoded_records(read_log(spark, tables_dir))
    out = dwell_run(decoded, previous_state=snapshot_state(spark, tables_dir), old_ledger=read_ledger(spark, tables_dir))
    return _written_results(spark, out, decoded, "dwell_seeded_run")


def resumed_records(
    spark: SparkSession, tables_dir: str, group: str, keep_start: bool = False
) -> tuple[DataFrame, DataFrame]:
    """A group's unread records, and its start offset per log partition."""
    log = read_log(spark, tables_dir)
    parts = log_partitions(log.select(*POSITION))
    starts = start_offsets(parts, read_ledger(spark, tables_dir), read_committed(spark, tables_dir))
    starts = stored_starts(starts.where(F.col("group_id") == group), run_folder(spark, "start_offsets"))
    records = records_from(log, starts, group)
    return (records if keep_start else records.drop("start_offset")), starts


def dwell_resume_run(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Restart after a stop: the group's unread records, state from the snapshot.

    Afterwards the group's ledger holds, for every log partition, one past the
    largest offset read, or its start offset where nothing was read.
    """
    records, starts = resumed_records(spark, tables_dir, group)
    decoded = decoded_records(records)
    out = dwell_run(decoded, previous_state=snapshot_state(spark, tables_dir), group=group)
    out.ledger = merge_ledger(
        consumed_ends(decoded.select(*POSITION)),
        starts.select("group_id", *PART, F.col("start_offset").alias("next_offset")),
        group,
    )
    return _written_results(spark, out, decoded, "dwell_resume_run")


def dwell_backlog_catchup(
    spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP, settings: DwellSettings = QUARANTINE
) -> DataFrame:
    """Catch up on a group's backlog in batches of at most a cap of offsets per partition.

    The batch of a record is ``floor((offset - start offset) / cap)`` with the
    group's start offset on its partition; batches run back to back, so
    ``batch_time`` follows the batch number. State starts empty.
    """
    records, _ = resumed_records(spark, tables_dir, group, keep_start=True)
    cap = settings.cap_per_batch
    decoded = decoded_records(records, settings, keep=("start_offset",))
    batch_id = floor_div(F.col("offset") - F.col("start_offset"), cap)
    decoded = (
        decoded.withColumn("batch_id", batch_id)
        .withColumn("batch_time", ((F.col("batch_id") + 1) * F.lit(settings.batch_seconds)).cast("long"))
        .drop("start_offset")
    )
    out = dwell_run(decoded, settings=settings, group=group)
    return out.results


def dwell_strict_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job in fail mode: results of every batch before the first unreadable record.

    Sightings without event time are used as sent (their increment becomes
    a whole epoch value). The run stops at the first batch, by arrival, that
    holds a record it cannot read; that batch and later ones publish nothing.
    """
    settings = DwellSettings(on_error="fail")
    decoded = decoded_records(read_log(spark, tables_dir), settings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stop = decoded.where(F.col("reason").isin(*UNREADABLE)).agg(F.min("batch_id")).first()[0]
        read = decoded if stop is None else decoded.where(F.col("batch_id") < stop)
        return _written_results(spark, dwell_run(read, settings=settings), None, "dwell_strict_run")
    finally:
        decoded.unpersist()


def dwell_legacy_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increments keyed by the old text key, reproducing its truncation and collisions."""
    decoded = usable(decoded_records(read_log(spark, tables_dir)))
    keyed = decoded.withColumn("key_text", legacy_key_text(F.col("asset_group_id"), F.col("client_mac")))
    extents = key_batch_extent(keyed, key=("key_text",))
    trace = dwell_trace(extents, key=("key_text",))
    site, device = legacy_parts(F.col("key_text"))
    return trace.select(
        "key_text",
        F.col("max_ts").alias("timestamp"),
        device.alias("client_mac"),
        site.alias("asset_group_id"),
        F.col("increment").alias("orig_row"),
        site.alias("ap_mac"),
        "batch_id",
    )


def legacy_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-device pairs the old text key corrupts: truncated, merged, or null made text."""
    decoded = usable(decoded_records(read_log(spark, tables_dir)))
    pairs = decoded.select(*KEY).distinct()
    site, device = legacy_parts(legacy_key_text(F.col("asset_group_id"), F.col("client_mac")))
    pairs = pairs.select(*KEY, site.alias("legacy_asset_group_id"), device.alias("legacy_client_mac"))
    out_key = ["legacy_asset_group_id", "legacy_client_mac"]
    sizes = pairs.groupBy(*out_key).agg(F.count(F.lit(1)).alias("__n"))
    cond = F.col("p.legacy_asset_group_id").eqNullSafe(F.col("s.legacy_asset_group_id")) & F.col(
        "p.legacy_client_mac"
    ).eqNullSafe(F.col("s.legacy_client_mac"))
    j = pairs.alias("p").join(sizes.alias("s"), cond)
    differs = ~(
        F.col("p.asset_group_id").eqNullSafe(F.col("p.legacy_asset_group_id"))
        & F.col("p.client_mac").eqNullSafe(F.col("p.legacy_client_mac"))
    )
    return j.where(differs | (F.col("__n") > 1)).select(
        "p.asset_group_id",
        "p.client_mac",
        "p.legacy_asset_group_id",
        "p.legacy_client_mac",
        (F.col("__n") - 1).cast("long").alias("shared_with"),
    )


def split_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site and device of each stored state key, the old way and in full."""
    snap = read_snapshot(spark, tables_dir)
    site, device = legacy_parts(F.col("state_key"))
    return snap.select(
        "state_key",
        site.alias("asset_group_id"),
        F.when(F.col("state_key").contains(":"), device).alias("client_mac"),
        full_device(F.col("state_key")).alias("client_mac_full"),
    )


def seed_state_from_snapshot(spark: SparkSession, tables_dir: str, ttl: int | None = None) -> DataFrame:
    """Snapshot entries still alive when the log starts, as two-column state.

    The start is the log's first ``batch_time``; an entry is alive when it was
    written at most ``ttl`` seconds before it.
    """
    ttl = QUARANTINE.ttl_seconds if ttl is None else ttl
    log = read_log(spark, tables_dir)
    _, batch_time = arrival_batch(F.col("arrival"), QUARANTINE.batch_seconds)
    start = log.select(F.min(batch_time)).scalar()
    return snapshot_state(spark, tables_dir).where(alive_at(F.col("written_at"), start, ttl))


def last_seen_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new state version after a run over the log from the snapshot.

    Writes it as version 1 beside the snapshot's split entries as version 0,
    so the previous version stays readable.
    """
    log = read_log(spark, tables_dir)
    previous = snapshot_state(spark, tables_dir)
    extents = key_batch_extent(usable(decoded_records(log)))
    # entries are kept while alive at the log's last batch, records of any kind counted
    _, batch_time = arrival_batch(F.max("arrival"), QUARANTINE.batch_seconds)
    horizon = log.select(batch_time).scalar()
    state = upsert_state(extents, previous, horizon=horizon)
    folder = run_folder(spark, "last_seen_upsert")
    previous.withColumn("batch_id", F.lit(None).cast("long")).write.parquet(f"{folder}/version=0")
    state.write.parquet(f"{folder}/version=1")
    return spark.read.parquet(f"{folder}/version=1")


def encode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result of the log run as the JSON message the job publishes."""
    results = log_batch_plan(spark, tables_dir).results
    return results.select(*KEY, "batch_id", result_json(results).alias("value"))


def publish(results: DataFrame, topic: str, fmt: str = "parquet", path: str | None = None, options: dict | None = None):
    """Publish result rows as keyless JSON messages to a topic.

    With ``fmt="kafka"`` the messages go to the broker with ``acks=all``; a
    failed send fails the write, and with it the batch. Otherwise the topic is
    a folder of ``topic, key, value`` rows, appended per publish.
    """
    messages = results.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), result_json(results).alias("value")
    )
    if fmt == "kafka":
        writer = messages.write.format("kafka").option("topic", topic).option("kafka.acks", "all")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    messages.write.mode("append").format(fmt).save(path)


def result_sink(spark: SparkSession, tables_dir: str, topic: str = "dwell-results") -> DataFrame:
    """The log run's results published as keyless JSON messages; returns the topic's content."""
    folder = run_folder(spark, "result_sink")
    publish(log_batch_plan(spark, tables_dir).results, topic, path=f"{folder}/{topic}")
    return spark.read.parquet(f"{folder}/{topic}")

"""The sighting log as records and as a stream.

A landing job may have stored one record twice under the same topic, partition
and offset; such rows are identical copies. Access points may also re-send a
record, which gets a new offset and is a separate record.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.operators.offset_ranges import by_block, joined_ranges, offset_runs, with_range
from linger.schemas import LOG_SCHEMA
from linger.settings import DwellSettings

POSITION = ["topic", "partition", "offset"]

DELIVERED_SCHEMA = "topic string, partition int, from_offset long, until_offset long, received long, epoch int"


def distinct_records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per stored position, with the given columns beside it.

    Copies stored twice are identical, so a distinct over the position and the
    wanted columns keeps each record once. It shuffles only those columns,
    with a map-side partial distinct before the exchange.
    """
    wanted = POSITION + [c for c in columns if c not in POSITION]
    return log.select(*wanted).distinct()


def repeated_positions(log: DataFrame, folder: str) -> DataFrame:
    """Positions stored more than once, written to ``folder`` and read back.

    Only the three position columns cross the exchange. Written out, the
    table has a known size, so a join against it is planned as a broadcast
    when it is small (the usual case: copies are rare) and as a shuffle join
    when it is not; the log's payloads are never shuffled to find copies.
    """
    repeated = log.groupBy(*POSITION).count().where(F.col("count") > 1).select(*POSITION)
    repeated.write.mode("overwrite").parquet(folder)
    return log.sparkSession.read.parquet(folder)


def once_per_position(log: DataFrame, folder: str) -> DataFrame:
    """Each stored record once: rows at repeated positions are deduplicated, the rest pass as read."""
    repeated = repeated_positions(log, folder)
    single = log.join(repeated, POSITION, "left_anti")
    copies = log.join(repeated, POSITION, "left_semi").dropDuplicates(POSITION)
    return single.unionByName(copies)


def log_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read the sighting log as a stream with the fixed log schema.

    ``fmt="kafka"`` subscribes to a topic instead (``options`` carries the
    brokers and ``subscribe``); its ``timestamp`` column becomes ``arrival``.
    Neither source commits progress on its own: the query checkpoint and the
    job's own offset ledger are the only records of what was read.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.selectExpr(
            "topic",
            "CAST(partition AS INT) AS partition",
            "offset",
            "timestamp AS arrival",
            "CAST(value AS STRING) AS value",
        )
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def kafka_start(starts: DataFrame, settings: DwellSettings = DwellSettings()) -> dict[str, str]:
    """Options that start a live stream where a group stopped, at no more than the job's intake cap.

    ``starts`` has one row for each partition of the log, as
    :func:`linger.operators.offsets.start_offsets` gives for one group. A
    partition without stored progress starts at its end. The options only count
    for a query without a checkpoint; a restarted one goes on from its own.
    """
    rows = starts.select("topic", "partition", "start_offset", "source").collect()
    offsets: dict[str, dict[str, int]] = {}
    for r in sorted(rows):
        offsets.setdefault(r.topic, {})[str(r.partition)] = -1 if r.source == "latest" else r.start_offset
    return {"startingOffsets": json.dumps(offsets), "maxOffsetsPerTrigger": str(settings.cap_per_batch * max(1, len(rows)))}


def deliver_records(records: DataFrame, epoch: int, folder: str) -> None:
    """Store what a micro-batch brings for the first time, by partition and offset, as ``epoch=N`` below ``folder``.

    What was delivered before is known as ranges of offsets, a few rows for each partition, so a record may come
    any time after another, copies are dropped however far apart they are, and no earlier record is
    read again. A repeated micro-batch replaces what it wrote before.
    """
    spark = records.sparkSession
    counted = records.groupBy(*POSITION).agg(F.count("*").alias("n"))
    ranges = offset_runs(counted, received=F.sum("n"))
    if epoch:
        earlier = _ranges_after(spark, epoch - 1, folder)
        records = with_range(records, by_block(earlier), "left_anti")
        ranges = ranges.unionByName(earlier, allowMissingColumns=True)
    ordered = records.repartitionByRange(*POSITION).dropDuplicates(POSITION).sortWithinPartitions(*POSITION)
    ordered.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")
    joined_ranges(ranges).withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(_ranges_path(epoch, folder))


def _ranges_path(epoch: int, folder: str) -> str:
    """Ranges after a micro-batch; they take turns in two places, as a repeated micro-batch reads those before it."""
    return f"{folder}-ranges/place={epoch % 2}"


def _ranges_after(spark: SparkSession, epoch: int, folder: str) -> DataFrame:
    return spark.read.schema(DELIVERED_SCHEMA).parquet(_ranges_path(epoch, folder)).drop("epoch")


def delivered_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, partition, from_offset, until_offset, received``: what :func:`deliver_records` has passed on so far, and rows received for it."""
    stored = spark.read.schema(DELIVERED_SCHEMA).parquet(f"{folder}-ranges").drop("place")
    return stored.where(F.col("epoch") == stored.select(F.max("epoch")).scalar()).drop("epoch")

"""Consumer progress: the offset ledger and where a group restarts.

The ledger stores, per consumer group and partition, the next offset to read
(the exclusive end of what was consumed). A second copy is committed to the
broker. On restart a group uses its ledger only if it covers every partition of
the log; otherwise the whole ledger is ignored and each partition starts from
the second copy, or else from the log's end (only new records).

Partition-level tables are one row per partition and group. Joins against them
are left to adaptive execution, which broadcasts them when their measured size
is small and shuffles when a topic has very many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = ["topic", "partition"]


def log_partitions(records: DataFrame) -> DataFrame:
    """``topic, partition, log_start, log_end`` (smallest offset, largest + 1)."""
    return records.groupBy(*PART).agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def consumed_ends(records: DataFrame) -> DataFrame:
    """Per partition of the consumed records, the next offset to read."""
    return records.groupBy(*PART).agg((F.max("offset") + 1).alias("consumed_end"))


def merge_ledger(consumed: DataFrame, old_ledger: DataFrame, group: str) -> DataFrame:
    """A group's new ledger: consumed partitions advance, idle ones keep their row."""
    old = old_ledger.where(F.col("group_id") == group).select(*PART, "next_offset")
    merged = consumed.join(old, PART, "full_outer")
    return merged.select(
        F.lit(group).alias("group_id"),
        *PART,
        F.coalesce(F.col("consumed_end"), F.col("next_offset")).alias("next_offset"),
    )


def completeness(parts: DataFrame, ledger: DataFrame, committed: DataFrame) -> DataFrame:
    """Per group: log partitions covered by its ledger and by its second copy.

    ``complete`` holds when the ledger covers every partition of the log.
    """
    total = parts.select(F.count(F.lit(1))).scalar()
    keys = parts.select(*PART)
    in_ledger = ledger.select("group_id", *PART).distinct().join(keys, PART, "left_semi")
    in_copy = committed.select("group_id", *PART).distinct().join(keys, PART, "left_semi")
    counts = (
        in_ledger.withColumn("__l", F.lit(1))
        .withColumn("__c", F.lit(0))
        .unionByName(in_copy.withColumn("__l", F.lit(0)).withColumn("__c", F.lit(1)))
        .groupBy("group_id")
        .agg(F.sum("__l").alias("ledger_partitions"), F.sum("__c").alias("committed_partitions"))
    )
    groups = ledger.select("group_id").union(committed.select("group_id")).distinct()
    out = groups.join(counts, "group_id", "left").select(
        "group_id",
        F.coalesce("ledger_partitions", F.lit(0)).cast("long").alias("ledger_partitions"),
        (total - F.coalesce("ledger_partitions", F.lit(0))).cast("long").alias("missing_partitions"),
        F.coalesce("committed_partitions", F.lit(0)).cast("long").alias("committed_partitions"),
    )
    return out.withColumn("complete", F.col("missing_partitions") == 0)


def start_offsets(parts: DataFrame, ledger: DataFrame, committed: DataFrame) -> DataFrame:
    """Where each group restarts on each log partition, and from which copy.

    ``source`` is ``ledger`` when the group's ledger is complete (a stored 0 is
    valid), else ``committed`` where the second copy has the partition, else
    ``latest`` (the log's end). Offsets are not clamped to the log's start.
    """
    done = completeness(parts, ledger, committed).select("group_id", "complete")
    every_partition = parts.select(F.collect_list(F.struct(*PART, "log_end"))).scalar()
    cells = done.select("*", F.inline(every_partition))
    led = ledger.select("group_id", *PART, "next_offset")
    copy = committed.select("group_id", *PART, "committed_offset")
    j = cells.join(led, ["group_id", *PART], "left").join(copy, ["group_id", *PART], "left")
    start = (
        F.when(F.col("complete"), F.col("next_offset"))
        .when(F.col("committed_offset").isNotNull(), F.col("committed_offset"))
        .otherwise(F.col("log_end"))
    )
    source = (
        F.when(F.col("complete"), F.lit("ledger"))
        .when(F.col("committed_offset").isNotNull(), F.lit("committed"))
        .otherwise(F.lit("latest"))
    )
    return j.select("group_id", *PART, start.alias("start_offset"), source.alias("source"), "complete")


def stored_starts(starts: DataFrame, folder: str) -> DataFrame:
    """``starts`` written to ``folder`` and read back.

    With its size known, one row for each partition, the planner can join it to
    the log without moving payloads.
    """
    starts.write.parquet(folder)
    return starts.sparkSession.read.schema(starts.schema).parquet(folder)


def records_from(records: DataFrame, starts: DataFrame, group: str) -> DataFrame:
    """The records a group reads on restart: offsets at or after its start offsets."""
    g = starts.where(F.col("group_id") == group).select(*PART, "start_offset")
    return records.join(g, PART).where(F.col("offset") >= F.col("start_offset"))

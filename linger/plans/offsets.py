"""Consumer progress jobs: the ledger after a run, restart offsets, lag and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.operators.offsets import (
    PART,
    completeness,
    log_partitions,
    records_from,
    start_offsets,
    stored_starts,
)
from linger.plans.runs import decoded_records, dwell_run, write_run
from linger.session import run_folder
from linger.settings import DEFAULT_GROUP
from linger.sources.log import POSITION, once_per_position
from linger.sources.tables import read_committed, read_ledger, read_log

REPLAY_GROUP = "dwell-replay"


def offset_ledger(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """A group's ledger after consuming the whole log, merged into its old ledger.

    The run writes results and state first, then the ledger and its second copy.
    """
    decoded = decoded_records(read_log(spark, tables_dir))
    out = dwell_run(decoded, old_ledger=read_ledger(spark, tables_dir), group=group)
    return spark.read.parquet(write_run(out, run_folder(spark, "offset_ledger"), decoded)["ledger"])


def restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = log_partitions(read_log(spark, tables_dir).select(*POSITION))
    return start_offsets(parts, read_ledger(spark, tables_dir), read_committed(spark, tables_dir))


def resume_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each group restarts on each partition: full ledger, else second copy, else the end."""
    return restart_plan(spark, tables_dir).drop("complete")


def _restart_records(spark: SparkSession, tables_dir: str, group: str, complete: bool) -> DataFrame:
    plan = restart_plan(spark, tables_dir).where(F.col("complete") == F.lit(complete))
    starts = stored_starts(plan.where(F.col("group_id") == group), run_folder(spark, "start_offsets"))
    records = records_from(read_log(spark, tables_dir), starts, group).select(*POSITION, "arrival", "value")
    return once_per_position(records, run_folder(spark, "repeated_positions"))


def resume_from_offsets(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records a group reads when its ledger covers every partition; none otherwise."""
    return _restart_records(spark, tables_dir, group, True)


def resume_fallback(spark: SparkSession, tables_dir: str, group: str = REPLAY_GROUP) -> DataFrame:
    """Records a group reads when its ledger misses a partition: from the second copy, else new only."""
    return _restart_records(spark, tables_dir, group, False)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored ledger entry lags behind the log, and whether retention cut under it."""
    parts = log_partitions(read_log(spark, tables_dir).select(*POSITION))
    led = read_ledger(spark, tables_dir)
    j = led.join(parts, PART, "left")
    return j.select(
        "group_id",
        *PART,
        "next_offset",
        "log_start",
        "log_end",
        (F.col("log_end") - F.col("next_offset")).alias("lag"),
        (F.col("next_offset") < F.col("log_start")).alias("below_start"),
    )


def ledger_commit_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger beside the copy committed to the broker, per group and partition."""
    led = read_ledger(spark, tables_dir)
    copy = read_committed(spark, tables_dir)
    j = led.join(copy, ["group_id", *PART], "full_outer")
    return j.select(
        "group_id",
        *PART,
        "next_offset",
        "committed_offset",
        (F.col("next_offset") - F.col("committed_offset")).alias("drift"),
        "committed_at",
    )


def ledger_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each group's ledger covers every log partition, which decides its restart."""
    parts = log_partitions(read_log(spark, tables_dir).select(*POSITION))
    return completeness(parts, read_ledger(spark, tables_dir), read_committed(spark, tables_dir))


_PARTS_SQL = """
WITH parts AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
               FROM sighting_log GROUP BY ALL),
groups AS (SELECT group_id FROM offset_ledger UNION SELECT group_id FROM committed_offsets),
done AS (
  SELECT g.group_id,
         (SELECT count(*) FROM offset_ledger l JOIN parts p USING (topic, "partition")
          WHERE l.group_id = g.group_id) AS ledger_partitions,
         (SELECT count(*) FROM committed_offsets c JOIN parts p USING (topic, "partition")
          WHERE c.group_id = g.group_id) AS committed_partitions,
         (SELECT count(*) FROM parts) AS total
  FROM groups g),
starts AS (
  SELECT d.group_id, p.topic, p."partition",
         CASE WHEN d.ledger_partitions = d.total THEN l.next_offset
              WHEN c.committed_offset IS NOT NULL THEN c.committed_offset ELSE p.log_end END AS start_offset,
         CASE WHEN d.ledger_partitions = d.total THEN 'ledger'
              WHEN c.committed_offset IS NOT NULL THEN 'committed' ELSE 'latest' END AS source,
         d.ledger_partitions = d.total AS complete
  FROM done d CROSS JOIN parts p
  LEFT JOIN offset_ledger l ON l.group_id = d.group_id AND l.topic = p.topic AND l."partition" = p."partition"
  LEFT JOIN committed_offsets c ON c.group_id = d.group_id AND c.topic = p.topic AND c."partition" = p."partition")
"""

OFFSET_LEDGER_SQL = """
WITH c AS (SELECT topic, "partition", max("offset") + 1 AS e FROM sighting_log GROUP BY ALL),
o AS (SELECT topic, "partition", next_offset FROM offset_ledger WHERE group_id = 'dwell-main')
SELECT 'dwell-main' AS group_id, coalesce(c.topic, o.topic) AS topic, coalesce(c."partition", o."partition") AS "partition",
       coalesce(c.e, o.next_offset) AS next_offset
FROM c FULL OUTER JOIN o ON c.topic = o.topic AND c."partition" = o."partition"
"""
RESUME_START_OFFSETS_SQL = _PARTS_SQL + 'SELECT group_id, topic, "partition", start_offset, source FROM starts'
RESUME_FROM_OFFSETS_SQL = _PARTS_SQL + """
SELECT DISTINCT s.topic, s."partition", s."offset", s.arrival, s.value
FROM sighting_log s JOIN starts t ON s.topic = t.topic AND s."partition" = t."partition"
WHERE t.group_id = 'dwell-main' AND t.complete AND s."offset" >= t.start_offset
"""
RESUME_FALLBACK_SQL = _PARTS_SQL + """
SELECT DISTINCT s.topic, s."partition", s."offset", s.arrival, s.value
FROM sighting_log s JOIN starts t ON s.topic = t.topic AND s."partition" = t."partition"
WHERE t.group_id = 'dwell-replay' AND NOT t.complete AND s."offset" >= t.start_offset
"""
CONSUMER_LAG_SQL = """
WITH parts AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
               FROM sighting_log GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.next_offset, p.log_start, p.log_end,
       p.log_end - l.next_offset AS lag, l.next_offset < p.log_start AS below_start
FROM offset_ledger l LEFT JOIN parts p ON l.topic = p.topic AND l."partition" = p."partition"
"""
LEDGER_COMMIT_DRIFT_SQL = """
SELECT coalesce(l.group_id, c.group_id) AS group_id, coalesce(l.topic, c.topic) AS topic,
       coalesce(l."partition", c."partition") AS "partition", l.next_offset, c.committed_offset,
       l.next_offset - c.committed_offset AS drift, c.committed_at
FROM offset_ledger l FULL OUTER JOIN committed_offsets c
  ON l.group_id = c.group_id AND l.topic = c.topic AND l."partition" = c."partition"
"""
LEDGER_COMPLETENESS_SQL = _PARTS_SQL + """
SELECT group_id, ledger_partitions, total - ledger_partitions AS missing_partitions, committed_partitions,
       ledger_partitions = total AS complete
FROM done
"""

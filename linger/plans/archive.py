"""Dwell over the sighting archive, and diagnostics of the rule on real traffic.

The archive is the typed table ``sightings``. Archive terms: the batch of a
row is its 120 s arrival tick, the key is ``(asset_group_id, client_mac)``
lower-cased (not trimmed, null a value of its own), and event times are used as
stored, 0 included. Runs over the archive start with no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.functions.batches import arrival_batch
from linger.functions.keys import lower_key
from linger.operators.dwell import dwell_trace, result_rows
from linger.operators.extent import key_batch_extent
from linger.operators.state import expiry_events
from linger.settings import BATCH_SECONDS, GAP_SECONDS, KEY, TTL_SECONDS
from linger.sources.tables import read_archive


def archive_keyed(spark: SparkSession, tables_dir: str, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Archive rows with their key and batch: key…, batch_id, batch_time, timestamp, organization_id."""
    s = read_archive(spark, tables_dir)
    batch_id, batch_time = arrival_batch(F.col("arrival"), batch_seconds)
    return s.select(
        lower_key(F.col("asset_group_id")).alias("asset_group_id"),
        lower_key(F.col("client_mac")).alias("client_mac"),
        batch_id.alias("batch_id"),
        batch_time.alias("batch_time"),
        F.col("timestamp"),
        F.col("organization_id"),
    )


def archive_extents(spark: SparkSession, tables_dir: str, **extra) -> DataFrame:
    return key_batch_extent(archive_keyed(spark, tables_dir), extra=extra or None)


def archive_trace(spark: SparkSession, tables_dir: str, **extra) -> DataFrame:
    """Every key batch of the archive through the dwell rule."""
    return dwell_trace(archive_extents(spark, tables_dir, **extra), gap=GAP_SECONDS, ttl=TTL_SECONDS)


def presence_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sighting reduced to its presence key and event time; the access point drops out."""
    s = read_archive(spark, tables_dir)
    return s.select(
        lower_key(F.col("asset_group_id")).alias("asset_group_id"),
        lower_key(F.col("client_mac")).alias("client_mac"),
        "timestamp",
        "arrival",
    )


def batch_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event time of each key within each batch."""
    return archive_extents(spark, tables_dir).select(*KEY, "batch_id", "max_ts")


def batch_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest event time of each key within each batch."""
    return archive_extents(spark, tables_dir).select(*KEY, "batch_id", "min_ts")


def batch_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest event time of each key batch, from one aggregate."""
    return archive_extents(spark, tables_dir).select(*KEY, "batch_id", "min_ts", "max_ts")


def last_seen_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored last-seen time each key batch reads: 0 when none or expired."""
    return archive_trace(spark, tables_dir).select(*KEY, "batch_id", "prev", "prev_status")


def dwell_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule's inputs, branch and increment for every key batch."""
    return archive_trace(spark, tables_dir).select(
        *KEY, "batch_id", "min_ts", "max_ts", "prev", "branch", "increment"
    )


def dwell_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each device added at each site in each batch: the job's result rows."""
    return result_rows(archive_trace(spark, tables_dir))


def result_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-field record exactly as published, without the batch id."""
    return result_rows(archive_trace(spark, tables_dir), with_batch=False)


def visit_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key batches that start a new visit: no state, expired state or a gap over 30 minutes."""
    t = archive_trace(spark, tables_dir)
    new_visit = (F.col("prev") < F.col("min_ts")) & (F.col("min_ts") - F.col("prev") > F.lit(GAP_SECONDS))
    return t.select(*KEY, "batch_id", new_visit.alias("new_visit"))


def late_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key batches reaching back to or before the stored time; they are credited their own span."""
    t = archive_trace(spark, tables_dir)
    return t.where(F.col("prev") >= F.col("min_ts")).select(
        *KEY, "batch_id", "min_ts", "max_ts", "prev", (F.col("max_ts") - F.col("min_ts")).alias("increment")
    )


def state_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose write moves a key's last-seen time backwards."""
    t = archive_trace(spark, tables_dir)
    return t.where((F.col("prev") > 0) & (F.col("max_ts") < F.col("prev"))).select(*KEY, "batch_id", "prev", "max_ts")


def missing_timestamp_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key batches where a sighting without event time inflates the increment."""
    t = archive_trace(spark, tables_dir, zero_rows=F.count_if(F.col("timestamp") == 0))
    return t.where(F.col("zero_rows") > 0).select(
        *KEY, "batch_id", F.col("zero_rows").cast("long").alias("zero_rows"), "max_ts", F.col("increment").alias("orig_row")
    )


def dwell_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key batches and seconds per branch of the rule."""
    t = archive_trace(spark, tables_dir)
    return t.groupBy("branch").agg(
        F.count(F.lit(1)).alias("key_batches"), F.sum("increment").cast("long").alias("seconds")
    )


def last_seen_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a key's state runs out unrenewed, silently closing its visit."""
    return expiry_events(archive_extents(spark, tables_dir), ttl=TTL_SECONDS)


def mac_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose MAC reaches a site in several spellings, each counted as its own device."""
    s = read_archive(spark, tables_dir).where(F.col("asset_group_id").isNotNull() & F.col("client_mac").isNotNull())
    spelled = s.select(
        F.lower("asset_group_id").alias("site"),
        F.regexp_replace(F.lower("client_mac"), "[:-]", "").alias("device"),
        F.lower("client_mac").alias("spelling"),
    )
    per_spelling = spelled.groupBy("site", "device", "spelling").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("site", "device")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("sightings"))
        .where(F.col("spellings") > 1)
    )


# Reference SQL (DuckDB) of the archive trace: one row per key batch with the
# rule's inputs, branch and increment. Queries below select from it.
ARCHIVE_TRACE_SQL = """
WITH s AS (
  SELECT lower(asset_group_id) AS asset_group_id, lower(client_mac) AS client_mac,
         "timestamp", organization_id, epoch_us(arrival) // 120000000 AS batch_id
  FROM sightings),
e AS (
  SELECT asset_group_id, client_mac, batch_id, 120 * (batch_id + 1) AS batch_time,
         min("timestamp") AS min_ts, max("timestamp") AS max_ts,
         count(*) FILTER (WHERE "timestamp" = 0) AS zero_rows,
         max(lower(organization_id)) AS organization_id
  FROM s GROUP BY asset_group_id, client_mac, batch_id),
l AS (
  SELECT *, lag(max_ts) OVER w AS pmax, lag(batch_time) OVER w AS pbt
  FROM e WINDOW w AS (PARTITION BY asset_group_id, client_mac ORDER BY batch_id)),
p AS (
  SELECT *,
    CASE WHEN pbt IS NOT NULL AND batch_time - pbt <= 1800 THEN pmax ELSE 0 END AS prev,
    CASE WHEN pbt IS NULL THEN 'none' WHEN batch_time - pbt <= 1800 THEN 'alive' ELSE 'expired' END AS prev_status
  FROM l),
t AS (
  SELECT *,
    CASE WHEN prev >= min_ts THEN 'overlap'
         WHEN min_ts - prev > 1800 THEN CASE prev_status WHEN 'none' THEN 'first' WHEN 'expired' THEN 'expired' ELSE 'gap' END
         WHEN max_ts - prev <= 1800 THEN 'continue' ELSE 'straddle' END AS branch,
    CASE WHEN prev >= min_ts THEN max_ts - min_ts
         WHEN min_ts - prev > 1800 THEN 0
         WHEN max_ts - prev <= 1800 THEN max_ts - prev ELSE min_ts - prev END AS increment
  FROM p)
"""

BATCH_LAST_SEEN_SQL = ARCHIVE_TRACE_SQL + "SELECT asset_group_id, client_mac, batch_id, max_ts FROM e"
BATCH_FIRST_SEEN_SQL = ARCHIVE_TRACE_SQL + "SELECT asset_group_id, client_mac, batch_id, min_ts FROM e"
BATCH_EXTENT_SQL = ARCHIVE_TRACE_SQL + "SELECT asset_group_id, client_mac, batch_id, min_ts, max_ts FROM e"
LAST_SEEN_LOOKUP_SQL = ARCHIVE_TRACE_SQL + "SELECT asset_group_id, client_mac, batch_id, prev, prev_status FROM t"
DWELL_DELTA_SQL = (
    ARCHIVE_TRACE_SQL
    + "SELECT asset_group_id, client_mac, batch_id, min_ts, max_ts, prev, branch, increment FROM t"
)
DWELL_INCREMENTS_SQL = (
    ARCHIVE_TRACE_SQL
    + """SELECT max_ts AS "timestamp", client_mac, asset_group_id, increment AS orig_row,
       asset_group_id AS ap_mac, batch_id FROM t"""
)
RESULT_RECORD_SQL = (
    ARCHIVE_TRACE_SQL
    + """SELECT max_ts AS "timestamp", client_mac, asset_group_id, increment AS orig_row,
       asset_group_id AS ap_mac FROM t"""
)
VISIT_RESET_SQL = (
    ARCHIVE_TRACE_SQL
    + "SELECT asset_group_id, client_mac, batch_id, (prev < min_ts AND min_ts - prev > 1800) AS new_visit FROM t"
)
LATE_ARRIVAL_SQL = (
    ARCHIVE_TRACE_SQL
    + """SELECT asset_group_id, client_mac, batch_id, min_ts, max_ts, prev, max_ts - min_ts AS increment
       FROM t WHERE prev >= min_ts"""
)
STATE_REGRESSIONS_SQL = (
    ARCHIVE_TRACE_SQL
    + "SELECT asset_group_id, client_mac, batch_id, prev, max_ts FROM t WHERE prev > 0 AND max_ts < prev"
)
MISSING_TIMESTAMP_IMPACT_SQL = (
    ARCHIVE_TRACE_SQL
    + """SELECT asset_group_id, client_mac, batch_id, zero_rows, max_ts, increment AS orig_row
       FROM t WHERE zero_rows > 0"""
)
DWELL_BRANCH_COUNTS_SQL = (
    ARCHIVE_TRACE_SQL
    + "SELECT branch, count(*) AS key_batches, CAST(sum(increment) AS BIGINT) AS seconds FROM t GROUP BY branch"
)
LAST_SEEN_EXPIRY_SQL = (
    ARCHIVE_TRACE_SQL
    + """SELECT asset_group_id, client_mac, batch_id, max_ts AS last_ts, batch_time + 1800 AS expires_at
       FROM (SELECT *, lead(batch_time) OVER (PARTITION BY asset_group_id, client_mac ORDER BY batch_id) AS nbt FROM e)
       WHERE nbt IS NULL OR nbt - batch_time > 1800"""
)
PRESENCE_KEY_SQL = """
SELECT lower(asset_group_id) AS asset_group_id, lower(client_mac) AS client_mac, "timestamp", arrival
FROM sightings
"""
MAC_SPELLING_VARIANTS_SQL = """
SELECT lower(asset_group_id) AS site, regexp_replace(lower(client_mac), '[:-]', '', 'g') AS device,
       count(DISTINCT lower(client_mac)) AS spellings, count(*) AS sightings
FROM sightings
WHERE asset_group_id IS NOT NULL AND client_mac IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT lower(client_mac)) > 1
"""

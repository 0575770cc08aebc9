"""Rollups of the dwell results: visits, hours, days, top sites, occupancy.

All read the archive's result rows (one per key and batch; ``timestamp`` is
the batch's largest event time, ``orig_row`` its increment). Every rollup is a
grouped aggregate with a map-side partial step, so a site holding a third of
all traffic still reaches the shuffle pre-reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.functions.batches import floor_div
from linger.operators.dwell import NEW_VISIT_BRANCHES, with_visits
from linger.plans.archive import ARCHIVE_TRACE_SQL, archive_trace
from linger.settings import BATCH_SECONDS, KEY, TTL_SECONDS

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
# Percentile sketches: 10,000 gives a rank error of at most n / 10,000.
PERCENTILE_ACCURACY = 10000
# Size of the distinct-count sketch: 2**14 buckets, a relative standard error of 0.8%.
SKETCH_BITS = 14


def utc_day(seconds):
    """UTC calendar date of unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def hour_start(seconds):
    return seconds - seconds % F.lit(SECONDS_PER_HOUR)


def device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's batches at a site stitched into visits, with the visit's dwell."""
    v = with_visits(archive_trace(spark, tables_dir))
    return v.groupBy(*KEY, "visit_no").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("batches"),
        F.min_by("min_ts", "batch_id").alias("start_ts"),
        F.max("max_ts").alias("end_ts"),
        F.sum("increment").cast("long").alias("dwell_seconds"),
    )


def site_dwell_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell seconds and result rows per site per hour of event time."""
    t = archive_trace(spark, tables_dir)
    return t.groupBy("asset_group_id", hour_start(F.col("max_ts")).alias("hour_start")).agg(
        F.sum("increment").cast("long").alias("dwell_seconds"), F.count(F.lit(1)).alias("key_batches")
    )


def site_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices per site per hour; two spellings of a MAC count twice."""
    t = archive_trace(spark, tables_dir)
    return t.groupBy("asset_group_id", hour_start(F.col("max_ts")).alias("hour_start")).agg(
        F.countDistinct("client_mac").alias("devices")
    )


def site_devices_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per site per hour from a mergeable sketch.

    A sketch is a short list while a site has few devices and stops growing at
    a fixed size; the rows are exact, only the count is estimated.
    """
    t = archive_trace(spark, tables_dir)
    return t.groupBy("asset_group_id", hour_start(F.col("max_ts")).alias("hour_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "client_mac"), SKETCH_BITS)).cast("double").alias("devices_estimate")
    )


def device_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell seconds and batches of each device at each site per UTC day."""
    t = archive_trace(spark, tables_dir)
    return t.groupBy(*KEY, utc_day(F.col("max_ts")).alias("day")).agg(
        F.sum("increment").cast("long").alias("dwell_seconds"), F.count(F.lit(1)).alias("batches")
    )


def top_sites_by_dwell(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most dwell per day.

    The rank filter lets Spark cut each day to ``k`` rows per task before the
    exchange (a window group limit), so a day's shuffle is bounded by k × tasks.
    """
    t = archive_trace(spark, tables_dir)
    per_site = t.groupBy(utc_day(F.col("max_ts")).alias("day"), "asset_group_id").agg(
        F.sum("increment").cast("long").alias("dwell_seconds")
    )
    w = Window.partitionBy("day").orderBy(F.col("dwell_seconds").desc(), F.col("asset_group_id").asc_nulls_last())
    return (
        per_site.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "asset_group_id", "dwell_seconds")
    )


def visit_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of visit dwell per site, from a quantile sketch."""
    v = device_visits(spark, tables_dir)
    q = F.percentile_approx("dwell_seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return v.groupBy("asset_group_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")).select(
        "asset_group_id",
        "visits",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def repeat_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: devices with a visit, those that came back on another day, and visits."""
    v = device_visits(spark, tables_dir).withColumn("day", utc_day(F.col("start_ts")))
    per_device = v.groupBy(*KEY).agg(
        F.countDistinct("day").alias("days"), F.count(F.lit(1)).alias("visits")
    )
    return per_device.groupBy("asset_group_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("days") >= 2).alias("repeat_devices"),
        F.sum("visits").cast("long").alias("visits"),
    )


def dwell_by_organization_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dwell and devices per organization named by each key batch's sightings."""
    t = archive_trace(spark, tables_dir, organization_id=F.max(F.lower("organization_id")))
    return t.groupBy("organization_id", utc_day(F.col("max_ts")).alias("day")).agg(
        F.sum("increment").cast("long").alias("dwell_seconds"),
        F.countDistinct("client_mac").alias("devices"),
    )


def _alive_per_batch(trace: DataFrame, by: list[str], batch_seconds: int, ttl: int) -> DataFrame:
    """``by…, batch_id, alive, written, new_keys`` for every batch that writes a key.

    A key counts from the batch that brings its state to life until it lapses;
    batches that renew it change nothing. These changes are summed per batch,
    which leaves one row per group and batch for the running total.
    """
    lifetime = int(ttl) // int(batch_seconds) + 1
    order = Window.partitionBy(*KEY).orderBy("batch_id")
    batch, before, after = F.col("batch_id"), F.lag("batch_id").over(order), F.lead("batch_id").over(order)
    marked = trace.select(
        *by,
        "batch_id",
        "branch",
        F.coalesce(batch - before >= lifetime, F.lit(True)).alias("begins"),
        F.when(F.coalesce(after - batch >= lifetime, F.lit(True)), batch + lifetime).alias("lapses"),
    )
    counted = marked.groupBy(*by, "batch_id", "lapses").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if("begins").alias("begun"),
        F.count_if(F.col("branch").isin(*NEW_VISIT_BRANCHES)).alias("new"),
    )
    none = F.lit(0).cast("long")
    change = lambda at, by_, written, new: F.struct(
        F.col(at).alias("batch_id"), by_.alias("change"), written.alias("written"), new.alias("new_keys")
    )
    both = F.array(change("batch_id", F.col("begun"), F.col("keys"), F.col("new")), change("lapses", -F.col("keys"), none, none))
    totals = (
        counted.select(*by, F.inline(both))
        .where("batch_id is not null")
        .groupBy(*by, "batch_id")
        .agg(*(F.sum(c).alias(c) for c in ("change", "written", "new_keys")))
    )
    so_far = Window.partitionBy(*by).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn("alive", F.sum("change").over(so_far)).where("written > 0")


def site_occupancy_per_batch(
    spark: SparkSession, tables_dir: str, batch_seconds: int = BATCH_SECONDS, ttl: int = TTL_SECONDS
) -> DataFrame:
    """Live headcount per site and batch: devices whose last-seen state is alive, and those that start a visit."""
    alive = _alive_per_batch(archive_trace(spark, tables_dir), ["asset_group_id"], batch_seconds, ttl)
    return alive.select("asset_group_id", "batch_id", F.col("alive").alias("present"), F.col("new_keys").alias("new_devices"))


def visit_length_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and their median dwell per site by UTC hour of day of the visit's start.

    Compares sites' traffic shapes: when visits begin and how long they last.
    ``visits`` is exact; ``median_dwell`` comes from a mergeable quantile sketch
    (rank error at most visits / 10,000), so a busy site's visits are never
    gathered in one task.
    """
    v = device_visits(spark, tables_dir)
    hour = (F.pmod(F.col("start_ts"), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")
    return v.groupBy("asset_group_id", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("dwell_seconds", 0.5, PERCENTILE_ACCURACY).cast("long").alias("median_dwell"),
    )


def state_size_per_batch(
    spark: SparkSession, tables_dir: str, batch_seconds: int = BATCH_SECONDS, ttl: int = TTL_SECONDS
) -> DataFrame:
    """Size of the last-seen state at each batch of the archive.

    ``live_entries`` counts keys whose state is alive when the batch runs (a
    batch of theirs within ``ttl`` seconds before it, this one included) and
    ``written`` the keys this batch writes. The state table a run rewrites
    holds about ``live_entries`` rows, so this sizes it.
    """
    alive = _alive_per_batch(archive_trace(spark, tables_dir), [], batch_seconds, ttl)
    batch_time = ((F.col("batch_id") + 1) * F.lit(int(batch_seconds))).cast("long").alias("batch_time")
    return alive.select("batch_id", batch_time, F.col("alive").alias("live_entries"), "written")


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: devices, visits started, late batches and dwell seconds.

    ``visits_started`` counts key batches that reset (first, expired or gap) and
    ``late_batches`` those that reached back to the stored time (overlap).
    """
    t = archive_trace(spark, tables_dir)
    return t.groupBy("asset_group_id", utc_day(F.col("max_ts")).alias("day")).agg(
        F.countDistinct("client_mac").alias("devices"),
        F.count(F.lit(1)).alias("key_batches"),
        F.count_if(F.col("branch").isin(*NEW_VISIT_BRANCHES)).alias("visits_started"),
        F.count_if(F.col("branch") == "overlap").alias("late_batches"),
        F.sum("increment").cast("long").alias("dwell_seconds"),
    )


_DAY = "DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER)"

_VISITS_CTE = """,
v AS (
  SELECT *, sum(CASE WHEN branch IN ('first', 'expired', 'gap') OR pbt IS NULL THEN 1 ELSE 0 END)
            OVER (PARTITION BY asset_group_id, client_mac ORDER BY batch_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM t),
vis AS (
  SELECT asset_group_id, client_mac, CAST(visit_no AS BIGINT) AS visit_no, min(batch_id) AS first_batch_id,
         max(batch_id) AS last_batch_id, count(*) AS batches, arg_min(min_ts, batch_id) AS start_ts,
         max(max_ts) AS end_ts, CAST(sum(increment) AS BIGINT) AS dwell_seconds
  FROM v GROUP BY asset_group_id, client_mac, visit_no)
"""
DEVICE_VISITS_SQL = ARCHIVE_TRACE_SQL + _VISITS_CTE + "SELECT * FROM vis"
SITE_DWELL_HOURLY_SQL = ARCHIVE_TRACE_SQL + """
SELECT asset_group_id, max_ts - max_ts % 3600 AS hour_start, CAST(sum(increment) AS BIGINT) AS dwell_seconds,
       count(*) AS key_batches
FROM t GROUP BY 1, 2
"""
SITE_DEVICES_HOURLY_SQL = ARCHIVE_TRACE_SQL + """
SELECT asset_group_id, max_ts - max_ts % 3600 AS hour_start, count(DISTINCT client_mac) AS devices
FROM t GROUP BY 1, 2
"""
DEVICE_DAILY_DWELL_SQL = ARCHIVE_TRACE_SQL + f"""
SELECT asset_group_id, client_mac, {_DAY.format(c="max_ts")} AS day,
       CAST(sum(increment) AS BIGINT) AS dwell_seconds, count(*) AS batches
FROM t GROUP BY 1, 2, 3
"""
TOP_SITES_BY_DWELL_SQL = ARCHIVE_TRACE_SQL + f""",
d AS (SELECT {_DAY.format(c="max_ts")} AS day, asset_group_id, CAST(sum(increment) AS BIGINT) AS dwell_seconds
      FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY dwell_seconds DESC, asset_group_id ASC NULLS LAST) AS rank
      FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, asset_group_id, dwell_seconds FROM r WHERE rank <= 10
"""
REPEAT_VISITORS_SQL = ARCHIVE_TRACE_SQL + _VISITS_CTE + f""",
dev AS (
  SELECT asset_group_id, client_mac, count(DISTINCT {_DAY.format(c="start_ts")}) AS days, count(*) AS visits
  FROM vis GROUP BY asset_group_id, client_mac)
SELECT asset_group_id, count(*) AS devices, count(*) FILTER (WHERE days >= 2) AS repeat_devices,
       CAST(sum(visits) AS BIGINT) AS visits
FROM dev GROUP BY asset_group_id
"""
DWELL_BY_ORGANIZATION_DAILY_SQL = ARCHIVE_TRACE_SQL + f"""
SELECT organization_id, {_DAY.format(c="max_ts")} AS day, CAST(sum(increment) AS BIGINT) AS dwell_seconds,
       count(DISTINCT client_mac) AS devices
FROM t GROUP BY 1, 2
"""
SITE_OCCUPANCY_PER_BATCH_SQL = ARCHIVE_TRACE_SQL + """
SELECT h.asset_group_id, h.batch_id,
       (SELECT count(DISTINCT coalesce(x.client_mac, '<null>')) FROM t x
        WHERE x.asset_group_id IS NOT DISTINCT FROM h.asset_group_id
          AND x.batch_time BETWEEN h.batch_time - 1800 AND h.batch_time) AS present,
       h.new_devices
FROM (SELECT asset_group_id, batch_id, any_value(batch_time) AS batch_time,
             count(*) FILTER (WHERE branch IN ('first', 'expired', 'gap')) AS new_devices
      FROM t GROUP BY 1, 2) h
"""
STATE_SIZE_PER_BATCH_SQL = ARCHIVE_TRACE_SQL + """
SELECT b.batch_id, b.batch_time,
       (SELECT count(*) FROM (SELECT DISTINCT x.asset_group_id, x.client_mac FROM t x
                              WHERE x.batch_time BETWEEN b.batch_time - 1800 AND b.batch_time)) AS live_entries,
       b.written
FROM (SELECT batch_id, any_value(batch_time) AS batch_time, count(*) AS written FROM t GROUP BY batch_id) b
"""
SITE_DAILY_SUMMARY_SQL = ARCHIVE_TRACE_SQL + f"""
SELECT asset_group_id, {_DAY.format(c="max_ts")} AS day, count(DISTINCT client_mac) AS devices, count(*) AS key_batches,
       count(*) FILTER (WHERE branch IN ('first', 'expired', 'gap')) AS visits_started,
       count(*) FILTER (WHERE branch = 'overlap') AS late_batches, CAST(sum(increment) AS BIGINT) AS dwell_seconds
FROM t GROUP BY 1, 2
"""

"""The access points themselves: silence and wrong clocks, both of which distort dwell, and where inside a site devices stay.

Medians are exact. They are aggregates that count equal values, first on the side of the scan, so a
busy access point brings as many values to its task as its lags differ, not as it has sightings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.functions.batches import floor_div
from linger.functions.keys import lower_key
from linger.plans.visits import DAY_SECONDS, site_devices, timed_sightings, utc_day
from linger.session import run_folder
from linger.settings import BATCH_SECONDS, GAP_SECONDS
from linger.sources.tables import read_archive

# Sightings with a time that an access point needs before its clock is corrected.
LEAST_LAGS = 10


def arrival_seconds() -> Column:
    return floor_div(F.unix_micros("arrival"), 1_000_000)


def clock_lag() -> Column:
    """Seconds from a sighting's own time to its arrival; null without a time."""
    return F.when(F.col("timestamp") != 0, arrival_seconds() - F.col("timestamp"))


def middle(value: str) -> Column:
    """The value of rank ceil(n / 2) among n non-null whole numbers."""
    return F.expr(f"cast(percentile_disc(0.5) within group (order by {value}) as bigint)")


def access_point_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily report on each access point: sightings, devices, lag of its clock and longest silence.

    Days on which it was silent are listed too, from its first day to the last one of the archive.
    """
    day, second = utc_day(arrival_seconds()), arrival_seconds()
    rows = read_archive(spark, tables_dir).select(
        lower_key(F.col("ap_mac")).alias("access_point"), day.alias("day"), second.alias("second"),
        lower_key(F.col("client_mac")).alias("device"), "timestamp", clock_lag().alias("clock_lag"),
    )
    key = ["access_point", "day"]
    counts = rows.groupBy(*key).agg(
        F.count("*").alias("sightings"), F.count_distinct("device").alias("devices"), F.count_if(F.col("timestamp") == 0).alias("no_time")
    )
    # one row for each second with an arrival, so a busy access point has no more than a day has seconds
    heard = rows.select(*key, "second").distinct()
    start = F.unix_date("day").cast("long") * DAY_SECONDS
    before = F.coalesce(F.lag("second").over(Window.partitionBy(*key).orderBy("second")), start)
    silence = heard.select(*key, "second", (F.col("second") - before).alias("quiet")).groupBy(*key)
    silence = silence.agg(F.greatest(F.max("quiet"), start + DAY_SECONDS - F.max("second")).alias("longest_silence"))
    last = rows.select(F.max("day")).scalar()
    days = rows.groupBy("access_point").agg(F.min("day").alias("first"))
    days = days.select("access_point", F.explode(F.sequence("first", last)).alias("day"))
    together = days
    for part in (counts, rows.groupBy(*key).agg(middle("clock_lag").alias("clock_lag")), silence):
        together = together.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name)
    return together.groupBy(*key).agg(
        count("sightings"), count("devices"), count("no_time"), F.max("clock_lag").alias("clock_lag"),
        F.coalesce(F.max("longest_silence"), F.lit(DAY_SECONDS)).cast("long").alias("longest_silence"),
    )


def clock_errors(sightings: DataFrame, least_error: int = BATCH_SECONDS) -> DataFrame:
    """``access_point, clock_error`` where the median lag is more than ``least_error`` seconds off that of all sightings."""
    lags = sightings.select(lower_key(F.col("ap_mac")).alias("access_point"), clock_lag().alias("lag"))
    usual = lags.select(middle("lag")).scalar()
    own = lags.where("access_point is not null").groupBy("access_point").agg(middle("lag").alias("own"), F.count("lag").alias("lags"))
    errors = own.where(F.col("lags") >= LEAST_LAGS).select("access_point", (F.col("own") - usual).alias("clock_error"))
    return errors.where(F.abs("clock_error") > least_error)


def archive_clock_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with the times of access points whose clocks are wrong put right; ``sent_timestamp`` keeps what was sent.

    Also written: the list of those access points and their errors, in ``clock_errors``.
    """
    folder = run_folder(spark, "archive_clock_repair")
    archive = read_archive(spark, tables_dir)
    clock_errors(archive).write.parquet(f"{folder}/clock_errors")
    errors = spark.read.parquet(f"{folder}/clock_errors")
    known = archive.join(errors, lower_key(F.col("ap_mac")) == F.col("access_point"), "left")
    right = F.when(F.col("timestamp") != 0, F.col("timestamp") + F.col("clock_error"))
    repaired = known.withColumns({"sent_timestamp": F.col("timestamp"), "timestamp": F.coalesce(right, "timestamp")})
    repaired.select(*archive.columns, "sent_timestamp").write.parquet(f"{folder}/sightings")
    return spark.read.parquet(f"{folder}/sightings")


def access_point_dwell_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per access point and day: devices placed there, the minutes they stayed and how often they left for another one of the site.

    A device is placed at the access point that hears it strongest, minute by minute, and stays there until it is
    placed anew, unless that takes over half an hour. Sightings without a signal strength (0) place nothing.
    """
    rows = timed_sightings(read_archive(spark, tables_dir)).where("signal <> 0 and ap_mac is not null")
    rows = site_devices(rows, lower_key(F.col("ap_mac")).alias("access_point"), "signal", floor_div(F.col("timestamp"), 60).alias("minute"))
    # one row for each minute in which a device was heard, however many access points heard it
    strongest = F.min_by("access_point", F.struct(-F.col("signal").cast("long"), "access_point")).alias("access_point")
    placed = rows.groupBy("site", "device", "minute").agg(strongest)
    order = Window.partitionBy("site", "device").orderBy("minute")
    stay = F.lead("minute").over(order) - F.col("minute")
    moved = F.lead("access_point").over(order) != F.col("access_point")
    stays = placed.select("*", stay.alias("stay"), moved.alias("moved")).withColumn("lasts", F.coalesce(F.col("stay") <= GAP_SECONDS // 60, F.lit(False)))
    key = ["site", "access_point", "day"]
    per_device = stays.groupBy("site", "access_point", utc_day(F.col("minute") * 60).alias("day"), "device").agg(
        F.sum(F.when(F.col("lasts"), F.col("stay")).otherwise(0)).alias("minutes"), F.count_if(F.col("lasts") & F.col("moved")).alias("departures")
    )
    return per_device.groupBy(*key).agg(F.count("*").alias("devices"), F.sum("minutes").alias("minutes"), F.sum("departures").alias("departures"))


# Lags and the middle rank of each group, in DuckDB.
_LAGS_SQL = """
WITH s AS (
  SELECT *, lower(ap_mac) AS access_point, epoch_us(arrival) // 1000000 AS second,
         CASE WHEN "timestamp" <> 0 THEN epoch_us(arrival) // 1000000 - "timestamp" END AS lag FROM sightings)
"""

ACCESS_POINT_DAILY_HEALTH_SQL = (
    _LAGS_SQL
    + """,
d AS (
  SELECT access_point, CAST(unnest(generate_series(min(CAST(arrival AS DATE)), (SELECT max(CAST(arrival AS DATE)) FROM s), INTERVAL 1 DAY)) AS DATE) AS day
  FROM s GROUP BY access_point),
q AS (
  SELECT access_point, CAST(arrival AS DATE) AS day, second, second - coalesce(lag(second) OVER (PARTITION BY access_point, CAST(arrival AS DATE)
         ORDER BY second), second // 86400 * 86400) AS quiet FROM s),
z AS (SELECT access_point, day, greatest(max(quiet), 86400 - max(second) % 86400) AS longest FROM q GROUP BY ALL),
c AS (
  SELECT access_point, CAST(arrival AS DATE) AS day, count(*) AS n, count(DISTINCT lower(client_mac)) AS devices,
         count(*) FILTER (WHERE "timestamp" = 0) AS no_time, quantile_disc(lag, 0.5) AS clock_lag FROM s GROUP BY ALL)
SELECT d.access_point, d.day, coalesce(n, 0) AS sightings, coalesce(devices, 0) AS devices, coalesce(no_time, 0) AS no_time,
       clock_lag, coalesce(longest, 86400) AS longest_silence
FROM d LEFT JOIN c ON d.access_point IS NOT DISTINCT FROM c.access_point AND d.day = c.day
LEFT JOIN z ON d.access_point IS NOT DISTINCT FROM z.access_point AND d.day = z.day
"""
)

ARCHIVE_CLOCK_REPAIR_SQL = (
    _LAGS_SQL
    + """,
e AS (
  SELECT access_point, quantile_disc(lag, 0.5) - (SELECT quantile_disc(lag, 0.5) FROM s) AS error
  FROM s WHERE access_point IS NOT NULL GROUP BY access_point HAVING count(lag) >= 10)
SELECT ap_mac, "timestamp" + CASE WHEN "timestamp" <> 0 AND abs(error) > 120 THEN error ELSE 0 END AS "timestamp", freq, signal,
       associated, client_mac, bssid, organization_id, group_id, asset_group_id, province, city, district, arrival, "timestamp" AS sent_timestamp
FROM s LEFT JOIN e USING (access_point)
"""
)

ACCESS_POINT_DWELL_DAILY_SQL = """
WITH s AS (
  SELECT trim(lower(asset_group_id), ' ') AS site, regexp_replace(lower(client_mac), '[:-]', '', 'g') AS device,
         CAST(floor("timestamp" / 60) AS BIGINT) AS minute, lower(ap_mac) AS access_point, signal
  FROM sightings
  WHERE "timestamp" <> 0 AND signal <> 0 AND ap_mac IS NOT NULL AND asset_group_id IS NOT NULL AND client_mac IS NOT NULL),
p AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY site, device, minute ORDER BY signal DESC, access_point) = 1),
n AS (
  SELECT *, lead(minute) OVER o - minute AS stay, lead(access_point) OVER o AS next_point
  FROM p WINDOW o AS (PARTITION BY site, device ORDER BY minute))
SELECT site, access_point, CAST(make_timestamp(minute * 60000000) AS DATE) AS day, count(DISTINCT device) AS devices,
       CAST(coalesce(sum(stay) FILTER (WHERE stay <= 30), 0) AS BIGINT) AS minutes,
       count(*) FILTER (WHERE stay <= 30 AND next_point <> access_point) AS departures
FROM n GROUP BY ALL
"""

"""Visitors of sites and regions: the daily footfall report and the forecast for the next day.

Both recognise a device however a site spells its MAC, so a visitor counts once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.functions.batches import floor_div
from linger.functions.payload import decode_payload
from linger.plans.visits import DAY_SECONDS, SITE_VISITS_SQL, site_devices, site_visits, timed_sightings, utc_day
from linger.sources.tables import read_archive, read_log

PLACES = ["province", "city", "district", "site"]

# Earlier days that a forecast looks at.
FORECAST_DAYS = 28

# Keeps a forecast near the site's mean while there is little to learn from.
RIDGE = 1.0


def site_places(sightings: DataFrame) -> DataFrame:
    """``site, province, city, district`` with the most frequent value of each; the smallest of several, null if there is none."""
    return sightings.groupBy("site").agg(*(F.mode(c, deterministic=True).alias(c) for c in PLACES[:-1]))


def region_footfall_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, visits and dwell per day for all sites together, each province, city, district and site.

    A visit counts on the day it begins. A device that visits several sites of a
    place is one visitor there. Places of an unknown province, city or district have null in its column.
    """
    per_site = site_visits(spark, tables_dir).groupBy(utc_day(F.col("start_ts")).alias("day"), "site", "device")
    per_site = per_site.agg(F.count("*").alias("visits"), F.sum(F.col("end_ts") - F.col("start_ts")).alias("dwell_seconds"))
    places = site_places(site_devices(timed_sightings(read_archive(spark, tables_dir)), *PLACES[:-1]))
    down_to = lambda depth: [(F.col(c) if i < depth else F.lit(None).cast("string")).alias(c) for i, c in enumerate(PLACES)]
    levels = [F.struct(F.lit(level).alias("level"), *down_to(depth)) for depth, level in enumerate(["all", *PLACES])]
    key = ["day", "level", *PLACES]
    counted = per_site.join(places, "site").select("day", "device", "visits", "dwell_seconds", F.inline(F.array(*levels)))
    # by device first, so that a place with many visitors crosses the exchange in parts
    per_device = counted.groupBy(*key, "device").agg(F.sum("visits").alias("visits"), F.sum("dwell_seconds").alias("dwell_seconds"))
    return per_device.groupBy(*key).agg(
        F.count("*").alias("visitors"), F.sum("visits").alias("visits"), F.sum("dwell_seconds").alias("dwell_seconds")
    )


def hourly_visitors(sightings: DataFrame) -> DataFrame:
    """``site, n, hour, visitors``: distinct devices in the sightings that arrived in each hour of day number ``n``."""
    hours = floor_div(F.unix_seconds("arrival"), 3600)
    heard = site_devices(sightings, "arrival").select("site", "device", hours.alias("hours")).distinct()
    counted = heard.groupBy("site", "hours").agg(F.count("*").alias("visitors"))
    return counted.select("site", floor_div(F.col("hours"), 24).alias("n"), F.pmod("hours", F.lit(24)).cast("int").alias("hour"), "visitors")


def with_history(visitors: DataFrame, first: int, target: int) -> DataFrame:
    """For every site, hour and day from ``first`` to ``target``: its ``visitors`` and what the days before it tell.

    ``usual`` is the site's mean over all hours. The others are differences: ``by_hour`` of
    the hour's own mean from that, ``by_last`` and ``by_weekday`` of the day before and of equal weekdays from the hour's mean.
    """
    days = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(target).cast("long"))).alias("n")
    grid = visitors.select("site").distinct().select("site", days).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = visitors.unionByName(grid.withColumn("visitors", F.lit(0).cast("long"))).groupBy("site", "n", "hour").agg(F.sum("visitors").alias("visitors"))
    before = f"order by n range between {FORECAST_DAYS} preceding and 1 preceding"
    means = filled.selectExpr(
        "*",
        f"avg(visitors) over (partition by site, hour {before}) as hour_mean",
        "lag(visitors) over (partition by site, hour order by n) as last",
        f"avg(visitors) over (partition by site, hour, n % 7 {before}) as weekday_mean",
    ).where("hour_mean is not null")
    usual = means.selectExpr("*", "avg(hour_mean) over (partition by site, n) as usual")
    return usual.selectExpr(
        "site", "n", "hour", "visitors", "last", "usual", "hour_mean - usual as by_hour", "last - hour_mean as by_last",
        "coalesce(weekday_mean - hour_mean, 0) as by_weekday",
    )


def learned_forecast(history: DataFrame, target: int) -> Column:
    """Visitors expected on day ``target``, by the weights that would have served best on the days before it.

    They come from least squares over all sites, of which only sums of products reach the
    driver. What never differed in the past, such as weekdays in the first week, gets no weight.
    """
    terms = ["by_hour", "by_last", "by_weekday"]
    pairs = [(a, b) for i, a in enumerate(terms) for b in terms[i:]]
    products = [F.sum(F.col(a) * F.col(b)) for a, b in pairs] + [F.sum(F.col(a) * (F.col("visitors") - F.col("usual"))) for a in terms]
    sums = [x or 0.0 for x in history.where(F.col("n") < target).agg(*products).first()]
    squares = np.eye(len(terms)) * RIDGE
    for (a, b), value in zip(pairs, sums):
        i, j = terms.index(a), terms.index(b)
        squares[i, j] += value
        if i != j:
            squares[j, i] += value
    # rounded, as sums of fractions depend on the order of their rows in the last digits
    weights = np.linalg.solve(squares, sums[len(pairs) :]).round(4)
    expected = F.col("usual")
    for term, weight in zip(terms, weights):
        expected = expected + F.col(term) * float(weight)
    return F.round(F.greatest(expected, F.lit(0.0)), 3)


def site_visitors_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors expected at each site in every hour of the day after the archive's last one, beside those of the day before and the log's.

    The log is only there to check the forecast, which is learned from the archive alone.
    """
    archive = read_archive(spark, tables_dir)
    day = F.unix_date(F.to_date("arrival"))
    first, last = archive.agg(F.min(day), F.max(day)).first()
    first, target = (0, 0) if last is None else (first, last + 1)
    history = with_history(hourly_visitors(archive), first, target)
    start, end = (F.timestamp_seconds(F.lit(n * DAY_SECONDS)) for n in (target, target + 1))
    log = decode_payload(read_log(spark, tables_dir).where((F.col("arrival") >= start) & (F.col("arrival") < end)))
    came = hourly_visitors(log.where("reason is null or reason = 'no_timestamp'")).select("site", "hour", F.col("visitors").alias("actual"))
    expected = history.where(F.col("n") == target).withColumn("forecast", learned_forecast(history, target))
    return expected.join(came, ["site", "hour"], "left").select(
        "site", F.date_from_unix_date(F.col("n").cast("int")).alias("day"), "hour", "forecast", F.col("last").alias("previous"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )


_PLACE_SQL = """
{0}s AS (
  SELECT site, {0} FROM u WHERE {0} IS NOT NULL GROUP BY site, {0}
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, {0}) = 1)"""

REGION_FOOTFALL_DAILY_SQL = (
    SITE_VISITS_SQL
    + """,
u AS (
  SELECT trim(lower(asset_group_id), ' ') AS site, province, city, district
  FROM sightings WHERE "timestamp" <> 0 AND asset_group_id IS NOT NULL AND client_mac IS NOT NULL),"""
    + ",".join(_PLACE_SQL.format(c) for c in PLACES[:-1])
    + """,
p AS (
  SELECT CAST(make_timestamp(a * 1000000) AS DATE) AS day, province, city, district, site, device, b - a AS dwell
  FROM w LEFT JOIN provinces USING (site) LEFT JOIN citys USING (site) LEFT JOIN districts USING (site))
SELECT day, CASE GROUPING(province, city, district, site) WHEN 15 THEN 'all' WHEN 7 THEN 'province' WHEN 3 THEN 'city' WHEN 1 THEN 'district' ELSE 'site' END AS level,
       province, city, district, site, count(DISTINCT device) AS visitors, count(*) AS visits, CAST(sum(dwell) AS BIGINT) AS dwell_seconds
FROM p GROUP BY GROUPING SETS (
  (day), (day, province), (day, province, city), (day, province, city, district), (day, province, city, district, site))
"""
)

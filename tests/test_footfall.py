"""The forecast of visitors, against plain counts and with patterns it has to learn."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from linger.plans import footfall

from .plain_decoder import decode


def plain_visitors(rows):
    """{(site, day, hour): devices} of (site, MAC, arrival)."""
    seen = defaultdict(set)
    for site, mac, at in rows:
        if site is not None and mac is not None:
            seen[site.lower().strip(" "), at.date(), at.hour].add(mac.lower().replace(":", "").replace("-", ""))
    return {k: len(v) for k, v in seen.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_day_before(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    before = plain_visitors((r.asset_group_id, r.client_mac, r.arrival) for r in spark.read.parquet(f"{tables}/sightings.parquet").collect())
    logged = []
    for r in spark.read.parquet(f"{tables}/sighting_log.parquet").collect():
        reason, f = decode(r.value)
        if reason in (None, "no_timestamp"):
            logged.append((f["asset_group_id"], f["client_mac"], r.arrival))
    after = plain_visitors(logged)
    day = max(d for _, d, _ in before) + timedelta(1)
    expected = {(s, day, h): (before.get((s, day - timedelta(1), h), 0), after.get((s, day, h), 0)) for s in {k[0] for k in before} for h in range(24)}
    rows = footfall.site_visitors_forecast(spark, tables).collect()
    assert len(rows) == len(expected) and {(r.site, r.day, r.hour): (r.previous, r.actual) for r in rows} == expected
    assert all(r.forecast >= 0 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= 0.9 * sum((r.previous - r.actual) ** 2 for r in rows)


def test_forecast_learns_hours_and_weekdays(spark):
    # made-up counts: open from 9 to 17, twice as busy on one weekday
    count = lambda n, hour: (10 if 9 <= hour < 17 else 0) * (2 if n % 7 == 3 else 1)
    rows = [("a", n, hour, count(n, hour)) for n in range(28) for hour in range(24) if count(n, hour)]
    visitors = spark.createDataFrame(rows, "site string, n long, hour int, visitors long")
    for target in (24, 27):
        history = footfall.with_history(visitors.where(f"n < {target}"), 0, target)
        got = history.where(f"n = {target}").select("hour", footfall.learned_forecast(history, target)).collect()
        assert len(got) == 24 and all(abs(f - count(target, hour)) < 2.5 for hour, f in got)

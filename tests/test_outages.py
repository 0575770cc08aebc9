"""The watch over silent access points, against a plain replay of the log."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from linger.session import run_folder
from linger.streaming import queries
from linger.streaming.outages import OutageWatch

from .plain_decoder import decode


def plain_outages(records, limit):
    """{(access point, silent since, heard again, site)} of (arrival, access point, site); no access point if there was no sighting."""
    heard, clock = defaultdict(lambda: defaultdict(set)), max(r[0] for r in records)
    for at, ap, site in records:
        if ap is not None:
            heard[ap][at].add(site)
    out = set()
    for ap, times in heard.items():
        ordered = sorted(times)
        for at, following in zip(ordered, [*ordered[1:], None]):
            if (following or clock) - at > limit:
                out.add((ap, at, following, min((s for s in times[at] if s is not None), default=None)))
    return out


@pytest.mark.parametrize("scale,silence,batches", [("sf0.001", 1800, 720), ("sf0.001", 1800, 100), ("sf0.001", 7200, 240), ("odd", 1800, 720)])
def test_outages_equal_a_replay_however_the_log_is_delivered(spark, data_root, scale, silence, batches):
    records = []
    for r in spark.read.parquet(f"{data_root}/{scale}/sighting_log.parquet").collect():
        reason, f = decode(r.value)
        seen = (f["ap_mac"], f["asset_group_id"]) if reason in (None, "no_timestamp") else (None, None)
        records.append((r.arrival, *seen))
    watch = queries.run_outage_watch(spark, f"{data_root}/{scale}", silence, batches)
    got = watch.outages().collect()
    expected = plain_outages(records, timedelta(seconds=silence))
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected
    alerts = watch.alerts().collect()
    assert set(Counter((a.ap_mac, a.silent_since) for a in alerts if a.raised).values()) == {1}
    assert sum(a.raised for a in alerts) == len(expected)


def test_alerts_come_as_soon_as_the_clock_passes(spark):
    watch = OutageWatch(spark, run_folder(spark, "watch"), silence=60)

    def deliver(epoch, *rows):
        # made-up records: (second, access point or unreadable)
        values = [(second, f'{{"ap_mac":"{ap}","asset_group_id":"s","timestamp":1}}' if ap else "unreadable") for second, ap in rows]
        df = spark.createDataFrame(values, "second long, value string")
        df = df.selectExpr("'t' topic", "0 partition", "second offset", "timestamp_seconds(second) arrival", "value")
        for _ in range(2):  # a repeated micro-batch reports the same
            watch.step(df, epoch)
        stamp = lambda t: None if t is None else int(t.timestamp())
        return sorted((a.ap_mac, stamp(a.silent_since), stamp(a.heard_again), a.raised) for a in watch.alerts().where(f"epoch = {epoch}").collect())

    assert deliver(0) == []
    assert deliver(1, (0, "a"), (0, "b"), (50, "b")) == []
    assert deliver(2, (60, None)) == []
    assert deliver(3, (61, None)) == [("a", 0, None, True)]
    assert deliver(4, (70, "b"), (75, None)) == []
    assert deliver(5) == []
    assert deliver(6, (90, "a"), (200, "b")) == [("a", 0, 90, False), ("a", 90, None, True), ("b", 70, 200, True)]
    # delivered late: tells nothing about the silence since
    assert deliver(7, (20, "a"), (201, None)) == []
    assert len(watch.outages().collect()) == 3

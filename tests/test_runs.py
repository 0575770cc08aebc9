"""Runs over the stored log against a sequential replay of the same records."""

import calendar
import os

import pytest

from linger.plans import runs
from linger.sources.tables import read_log, read_snapshot

from .plain_decoder import decode
from .sequential_model import replay


def usable_rows(spark, tables):
    rows = []
    for r in read_log(spark, tables).collect():
        reason, f = decode(r.value)
        if reason is not None:
            continue
        micros = calendar.timegm(r.arrival.utctimetuple()) * 1_000_000 + r.arrival.microsecond
        b = micros // 120_000_000
        rows.append(((f["asset_group_id"], f["client_mac"]), b, 120 * (b + 1), f["timestamp"]))
    return rows


def snapshot_seed(spark, tables):
    seed = {}
    for r in read_snapshot(spark, tables).collect():
        site, colon, dev = r.state_key.partition(":")
        key = (None if site == "null" else site, None if (not colon or dev == "null") else dev)
        written = calendar.timegm(r.written_at.utctimetuple()) + r.written_at.microsecond / 1e6
        if key not in seed or seed[key][1] < written:
            seed[key] = (r.last_ts, written)
    return seed


def as_results(expected):
    return {k: (v[1], v[3]) for k, v in expected.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_log_batch_equals_sequential_replay(spark, tables):
    expected, _ = replay(usable_rows(spark, tables))
    got = {((r.asset_group_id, r.client_mac), r.batch_id): (r.timestamp, r.orig_row)
           for r in runs.dwell_log_batch(spark, tables).collect()}
    assert got == as_results(expected)


def test_seeded_run_equals_sequential_replay(spark, tables):
    expected, _ = replay(usable_rows(spark, tables), seed=snapshot_seed(spark, tables))
    got = {((r.asset_group_id, r.client_mac), r.batch_id): (r.timestamp, r.orig_row)
           for r in runs.dwell_seeded_run(spark, tables).collect()}
    assert got == as_results(expected)


def test_legacy_key_equals_sequential_replay(spark, tables):
    def text(k):
        return ("null" if k[0] is None else k[0]) + ":" + ("null" if k[1] is None else k[1])

    rows = [(text(k), b, bt, ts) for k, b, bt, ts in usable_rows(spark, tables)]
    expected, _ = replay(rows)
    got = {(r.key_text, r.batch_id): (r.timestamp, r.orig_row) for r in runs.dwell_legacy_key(spark, tables).collect()}
    assert got == as_results(expected)


def test_results_never_negative_and_one_row_per_key_batch(spark, sf001):
    res = runs.dwell_log_batch(spark, sf001)
    assert res.where("orig_row < 0").count() == 0
    assert res.select("asset_group_id", "client_mac", "batch_id").distinct().count() == res.count()


def test_strict_run_stops_before_the_first_unreadable_batch(spark, sf001):
    res = runs.dwell_strict_run(spark, sf001)
    full = runs.dwell_log_batch(spark, sf001)
    assert res.count() < full.count()
    assert res.agg({"batch_id": "max"}).collect()[0][0] < full.agg({"batch_id": "max"}).collect()[0][0]


def test_split_key_old_and_full(spark, sf001):
    got = {r.state_key: (r.asset_group_id, r.client_mac, r.client_mac_full) for r in runs.split_key(spark, sf001).collect()}
    for key, (site, mac, full) in got.items():
        assert site == key.split(":")[0]
        assert full == key.split(":", 1)[1]
        assert mac == (key.split(":")[1] or None)

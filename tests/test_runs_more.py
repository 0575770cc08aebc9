"""More runs against the sequential replay: state upsert, resume, backlog, and the sketches."""

import calendar
import math
from collections import Counter, defaultdict

import pytest

from linger.plans import offsets, reports, runs

from .plain_decoder import decode
from .sequential_model import replay
from .test_runs import snapshot_seed, usable_rows


def seconds(ts):
    return calendar.timegm(ts.utctimetuple()) + ts.microsecond / 1e6


def test_last_seen_upsert_equals_replayed_state(spark, sf001):
    rows = usable_rows(spark, sf001)
    seed = snapshot_seed(spark, sf001)
    _, state = replay(rows, seed=seed)
    horizon = max(bt for _, _, bt, _ in rows)
    expected = {k: (last, written) for k, (last, written) in state.items() if horizon - written <= 1800}
    got = {(r.asset_group_id, r.client_mac): (r.last_ts, seconds(r.written_at)) for r in runs.last_seen_upsert(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, (last, written) in expected.items():
        assert got[k][0] == last and math.isclose(got[k][1], written, abs_tol=1e-6)


def within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_visit_quantiles_are_within_rank_tolerance(spark, sf001):
    per_site = defaultdict(list)
    for r in reports.device_visits(spark, sf001).collect():
        per_site[r.asset_group_id].append(r.dwell_seconds)
    for r in reports.visit_length_quantiles_approx(spark, sf001).collect():
        vals = per_site[r.asset_group_id]
        assert r.visits == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(vals, q, got)


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {(r.asset_group_id, r.hour_start): r.devices for r in reports.site_devices_hourly(spark, sf001).collect()}
    approx = {(r.asset_group_id, r.hour_start): r.devices_estimate for r in reports.site_devices_hourly_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_state_from_the_window_equals_the_grouped_upsert(spark, sf001):
    from pyspark.sql import functions as F

    from linger.operators.dwell import dwell_window
    from linger.operators.extent import key_batch_extent
    from linger.operators.state import as_seed, state_from_window, upsert_state

    decoded = runs.decoded_records(runs.read_log(spark, sf001))
    extents = key_batch_extent(runs.usable(decoded))
    previous = runs.snapshot_state(spark, sf001)
    horizon = decoded.select(F.max("batch_time")).scalar()
    a = state_from_window(dwell_window(extents, as_seed(previous)), horizon)
    b = upsert_state(extents, previous, horizon=horizon)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_visit_length_by_hour_of_day(spark, sf001):
    per_cell = defaultdict(list)
    for r in reports.device_visits(spark, sf001).collect():
        per_cell[(r.asset_group_id, (r.start_ts % 86400) // 3600)].append(r.dwell_seconds)
    got = reports.visit_length_by_hour_of_day(spark, sf001).collect()
    assert {(r.asset_group_id, r.hour_of_day) for r in got} == set(per_cell)
    for r in got:
        vals = per_cell[(r.asset_group_id, r.hour_of_day)]
        assert r.visits == len(vals)
        assert within_rank(vals, 0.5, r.median_dwell)


def test_key_collisions_are_those_of_the_text_key(spark, sf001):
    pairs = {key for key, _, _, _ in usable_rows(spark, sf001)}
    parts = lambda key: ":".join("null" if part is None else part for part in key).split(":")
    old = {key: (parts(key)[0], parts(key)[1] or None) for key in pairs}
    sharing = Counter(old.values())
    expected = {(*key, *text, sharing[text] - 1) for key, text in old.items() if key != text or sharing[text] > 1}
    assert {tuple(r) for r in runs.legacy_key_collisions(spark, sf001).collect()} == expected != set()

"""The dwell rule on small hand-built inputs: every branch and edge."""

import pytest
from pyspark.sql import functions as F

from linger.operators.dwell import dwell_trace, with_visits
from linger.operators.extent import key_batch_extent
from linger.operators.state import upsert_state

T0 = 1700000040

# case: ({batch_id: [seconds after T0]}, expected increments in batch order)
GOLDEN = {
    "first": ({0: [0, 50, 100]}, [0]),
    "continue": ({0: [100], 1: [130, 200]}, [0, 100]),
    "duplicate": ({0: [100], 1: [130, 130]}, [0, 30]),
    "touch": ({0: [100], 1: [100, 160]}, [0, 60]),
    "overlap": ({0: [100], 1: [80, 150]}, [0, 70]),
    "regress": ({0: [100], 1: [20, 40], 2: [250]}, [0, 20, 210]),
    "gap_1800": ({0: [100], 15: [1900]}, [0, 1800]),
    "gap_1801": ({0: [100], 15: [1901, 1910]}, [0, 0]),
    "continue_edge": ({0: [100], 15: [1850, 1900]}, [0, 1800]),
    "straddle": ({0: [100], 15: [1850, 1910]}, [0, 1750]),
    "wide_overlap": ({0: [100], 15: [100, 1910]}, [0, 1810]),
    "expired": ({0: [100], 16: [200, 260]}, [0, 0]),
    "no_timestamp": ({0: [-T0, 100]}, [T0 + 100]),
}


def sightings(spark, batches, site="ag1", mac="02aabbccdd01"):
    rows = [
        (site, mac, b, T0 + 120 * (b + 1), T0 + s)
        for b, secs in batches.items()
        for s in secs
    ]
    return spark.createDataFrame(
        rows, "asset_group_id string, client_mac string, batch_id long, batch_time long, timestamp long"
    )


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_golden_case(spark, case):
    batches, expected = GOLDEN[case]
    trace = dwell_trace(key_batch_extent(sightings(spark, batches)))
    got = [r.increment for r in trace.orderBy("batch_id").collect()]
    assert got == expected


def test_branch_names(spark):
    trace = dwell_trace(key_batch_extent(sightings(spark, {0: [100], 1: [130], 3: [3000], 30: [3100]})))
    branches = [r.branch for r in trace.orderBy("batch_id").collect()]
    assert branches == ["first", "continue", "gap", "expired"]


def test_sites_keep_separate_state_and_access_points_share_it(spark):
    a = sightings(spark, {0: [100], 1: [200]}, site="ag1")
    b = sightings(spark, {1: [150]}, site="ag2")
    trace = dwell_trace(key_batch_extent(a.unionByName(b)))
    got = {(r.asset_group_id, r.batch_id): r.increment for r in trace.collect()}
    assert got == {("ag1", 0): 0, ("ag1", 1): 100, ("ag2", 1): 0}


def test_null_key_parts_are_keys_of_their_own(spark):
    a = sightings(spark, {0: [100], 1: [200]}, site=None)
    b = sightings(spark, {1: [150]}, site="null")
    trace = dwell_trace(key_batch_extent(a.unionByName(b)))
    got = {(r.asset_group_id, r.batch_id): r.increment for r in trace.collect()}
    assert got == {(None, 0): 0, (None, 1): 100, ("null", 1): 0}


def test_seed_is_read_by_the_first_batch_only_while_alive(spark):
    rows = sightings(spark, {0: [100]})
    written = T0 + 120 - 1800  # exactly the lifetime before the first batch
    seed = spark.createDataFrame(
        [("ag1", "02aabbccdd01", T0 + 40, written * 1_000_000)],
        "asset_group_id string, client_mac string, last_ts long, written_us long",
    )
    got = dwell_trace(key_batch_extent(rows), seed).collect()[0]
    assert (got.prev, got.increment, got.branch) == (T0 + 40, 60, "continue")
    stale = seed.withColumn("written_us", F.col("written_us") - 1)
    got = dwell_trace(key_batch_extent(rows), stale).collect()[0]
    assert (got.prev, got.branch) == (0, "expired")


def test_visits_split_at_resets(spark):
    trace = dwell_trace(key_batch_extent(sightings(spark, {0: [100], 1: [130], 20: [9000], 21: [9050]})))
    visits = [r.visit_no for r in with_visits(trace).orderBy("batch_id").collect()]
    assert visits == [1, 1, 2, 2]


def test_state_moves_backwards_and_chained_runs_agree(spark):
    batches = {0: [100], 1: [20, 40], 2: [250], 3: [260]}
    whole = upsert_state(key_batch_extent(sightings(spark, batches)))
    first = upsert_state(key_batch_extent(sightings(spark, {0: [100], 1: [20, 40]})))
    assert first.collect()[0].last_ts == T0 + 40  # older than the stored T0 + 100
    second = upsert_state(key_batch_extent(sightings(spark, {2: [250], 3: [260]})), first)
    assert [tuple(r) for r in second.collect()] == [tuple(r) for r in whole.collect()]

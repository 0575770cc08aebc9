"""The stream's intake cap, its log of state changes and the ranges it remembers, against models that go batch by batch."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linger.operators.intake import with_intake
from linger.plans import runs
from linger.session import run_folder
from linger.sources.log import deliver_records, delivered_ranges
from linger.streaming import queries
from linger.streaming.job import _TICK, DwellStream
from linger.streaming.state_log import StateLog

from .plain_decoder import decode
from .sequential_model import replay
from .test_continuous import made_up


def taken_in_turn(records, cap):
    """{(partition, offset): batch} when every batch takes the smallest offsets that have arrived. ``records``: (partition, offset): batch of arrival."""
    out = {}
    for part in {p for p, _ in records}:
        unread = {o: b for (p, o), b in records.items() if p == part}
        batch = min(unread.values())
        while unread:
            for o in sorted(o for o, b in unread.items() if b <= batch)[:cap]:
                out[part, o] = batch
                del unread[o]
            batch += 1
    return out


def test_intake_takes_the_smallest_offsets_first(spark):
    rng = random.Random(6)
    for cap in (1, 3, 7, 1000):
        # mostly in order of arrival, some late, with offsets missing
        records = {(p, o): max(0, o // 5 + rng.choice([0, 0, 0, 4, -3])) for p in (0, 1) for o in range(65_500, 65_700) if rng.random() < 0.9}
        rows = [("t", p, o, b, "x") for (p, o), b in records.items()]
        df = spark.createDataFrame(rows + rows[:20], "topic string, partition int, offset long, arrived_in long, value string")
        got = with_intake(df, cap, run_folder(spark, "intake")).collect()
        assert len(got) == len(rows) + 20
        assert {(r.partition, r.offset): r.taken_in for r in got} == taken_in_turn(records, cap)


def snapshot(spark, tables):
    return {(r.asset_group_id, r.client_mac): (r.last_ts, r.written_at.timestamp()) for r in runs.snapshot_state(spark, tables).collect()}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_resumed_stream_equals_a_resumed_run(spark, sf0001):
    job = queries.run_resumed_stream(spark, sf0001, batches=250)
    assert rows_of(job.results()) == rows_of(runs.dwell_resume_run(spark, sf0001))
    ends = runs.log_partitions(runs.read_log(spark, sf0001)).collect()
    ledger = {(r.topic, r.partition): r.next_offset for r in job.latest("ledger").collect()}
    _, starts = runs.resumed_records(spark, sf0001, "dwell-main")
    begun = {(r.topic, r.partition): r.start_offset for r in starts.collect()}
    assert ledger == {(r.topic, r.partition): max(r.log_end, begun[r.topic, r.partition]) for r in ends}


@pytest.mark.parametrize("batches", [300, 720])
def test_a_capped_stream_equals_a_model(spark, sf0001, batches):
    cap = 1
    records, _ = runs.resumed_records(spark, sf0001, "dwell-main")
    stored = {(r.partition, r.offset): r for r in records.collect()}
    taken = taken_in_turn({k: int(r.arrival.timestamp() // 120) for k, r in stored.items()}, cap)
    sightings = []
    for place, r in stored.items():
        reason, f = decode(r.value)
        if reason is None:
            b = taken[place]
            sightings.append(((f["asset_group_id"], f["client_mac"]), b, 120 * (b + 1), f["timestamp"]))
    expected, _ = replay(sightings, seed=snapshot(spark, sf0001))
    job = queries.run_resumed_stream(spark, sf0001, cap=cap, batches=batches)
    got = {((r.asset_group_id, r.client_mac), r.batch_id): (r.timestamp, r.orig_row) for r in job.results().collect()}
    assert got == {k: (v[1], v[3]) for k, v in expected.items()}
    assert sum(batch != stored[place].arrival.timestamp() // 120 for place, batch in taken.items()) > 10


@pytest.mark.parametrize("batch_by", ["arrival", "trigger"])
def test_waiting_records_come_in_batch_by_batch(spark, batch_by):
    job = DwellStream(spark, run_folder(spark, "job"), cap=1, batch_by=batch_by)
    tick = lambda df, n: df.withColumn(_TICK, F.timestamp_seconds(F.lit(1_704_110_400 + 120 * n))) if batch_by == "trigger" else df
    job.step(tick(made_up(spark, (0, 7, 0), (0, 8, 1), (0, 9, 3), (0, 10, 6)), 0), 0)
    assert [r.orig_row for r in job.results().collect()] == [0]
    assert [r.next_offset for r in job.latest("ledger").collect()] == [8]
    job.step(tick(made_up(spark, (0, 11, 130)), 1), 1)
    assert sorted(r.orig_row for r in job.results().collect()) == [0, 1]
    job.drain = True
    job.step(tick(made_up(spark), 2), 2)
    assert sorted(r.orig_row for r in job.results().collect()) == ([0, 1, 2, 3, 124] if batch_by == "arrival" else [0, 1, 129])
    assert [r.next_offset for r in job.latest("ledger").collect()] == [12]


def test_changes_equal_a_model_and_lead_to_the_new_state(spark, sf0001):
    seen, every = defaultdict(dict), set()
    for r in runs.read_log(spark, sf0001).collect():
        batch = int(r.arrival.timestamp() // 120)
        every.add(batch)
        reason, f = decode(r.value)
        if reason is None:
            key = f["asset_group_id"], f["client_mac"]
            seen[batch][key] = max(seen[batch].get(key, 0), f["timestamp"])
    state, expected = snapshot(spark, sf0001), set()
    for batch in range(min(every), max(every) + 1):
        time = 120 * (batch + 1)
        for key, last in seen[batch].items():
            state[key] = last, time
            expected.add((*key, batch, "set", last))
        for key in [k for k, (_, written) in state.items() if time - written > 1800]:
            del state[key]
            expected.add((*key, batch, "expire", None))
    for batches in (200, 720):
        got = queries.last_seen_changelog(spark, sf0001, batches).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    merged = {(r.asset_group_id, r.client_mac): r.last_ts for r in runs.last_seen_upsert(spark, sf0001).collect()}
    assert merged == {k: last for k, (last, _) in state.items()}


def test_state_is_merged_now_and_then_and_old_places_are_written_over(spark):
    folder = run_folder(spark, "state")
    log, model = StateLog(spark, folder, merge_every=3), {}
    for epoch in range(8):
        at = 600 * (epoch + 1)
        rows = [("s", f"d{epoch % 4}", epoch, at), ("s", f"only{epoch}", 1, at)]
        changes = spark.createDataFrame(rows, "asset_group_id string, client_mac string, last_ts long, at long")
        for _ in range(2):  # a repeated micro-batch
            log.write(epoch, changes.selectExpr("*", "timestamp_seconds(at) written_at", f"{epoch}L batch_id"), at)
        model |= {d: (last, at) for _, d, last, _ in rows}
        alive = {d: last for d, (last, written) in model.items() if at - written <= 1800}
        assert {r.client_mac: r.last_ts for r in log.current(epoch + 1, at).collect()} == alive
    assert spark.read.parquet(f"{folder}/changes").select("place").distinct().count() == 3


def test_ranges_hold_what_was_delivered(spark):
    rng = random.Random(9)
    offsets = [o for o in range(65_530, 65_600) if o % 11] * 2
    rng.shuffle(offsets)
    folder, received = run_folder(spark, "delivered"), Counter()
    for epoch in range(3):
        part = offsets[epoch * 40 : epoch * 40 + 40]
        received.update(part)
        for _ in range(2):  # a repeated delivery adds no copies
            deliver_records(made_up(spark, *((0, o, 0) for o in part)), epoch, folder)
    got = delivered_ranges(spark, folder).orderBy("from_offset").collect()
    held = [o for r in got for o in range(r.from_offset, r.until_offset)]
    assert held == sorted(received) and len(got) == 1 + sum(b - a > 1 for a, b in zip(held, held[1:]))
    assert all(r.received == sum(received[o] for o in range(r.from_offset, r.until_offset)) for r in got)
    assert sorted(r.offset for r in spark.read.parquet(folder).collect()) == held


def test_ranges_of_the_stored_log(spark, sf0001):
    got = queries.delivered_offset_ranges(spark, sf0001).collect()
    stored = Counter((r.partition, r.offset) for r in runs.read_log(spark, sf0001).collect())
    assert sum(r.until_offset - r.from_offset for r in got) == len(stored)
    assert sum(r.copies for r in got) == sum(stored.values()) - len(stored)

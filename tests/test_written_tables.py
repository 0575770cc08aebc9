"""Jobs that write tables or messages of their own."""

import json

from linger.plans import offsets, runs
from linger.sources.tables import read_log


def test_messages_hold_the_results(spark, sf0001):
    results = {(r.asset_group_id, r.client_mac, r.timestamp, r.orig_row) for r in runs.dwell_log_batch(spark, sf0001).collect()}
    read = lambda value: tuple(json.loads(value).get(k) for k in ("asset_group_id", "client_mac", "timestamp", "orig_row"))
    assert {read(r.value) for r in runs.encode_results(spark, sf0001).collect()} == results
    sent = runs.result_sink(spark, sf0001, topic="made-up").collect()
    assert {read(r.value) for r in sent} == results
    assert {(r.topic, r.key) for r in sent} == {("made-up", None)}


def test_a_restart_moves_no_payload_by_partition(spark, sf001):
    plan = offsets.resume_from_offsets(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [topic" in plan
    assert "hashpartitioning(topic" not in plan.split("BroadcastHashJoin [topic")[-1]

"""Restart offsets on a small log: three partitions holding offsets 0 to 9."""

import pytest
from pyspark.sql import functions as F

from linger.operators.offsets import log_partitions, merge_ledger, records_from, start_offsets, consumed_ends


@pytest.fixture
def log(spark):
    rows = [("t", p, o) for p in range(3) for o in range(10)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long")


def ledger(spark, entries, group="g"):
    return spark.createDataFrame(
        [(group, "t", p, o) for p, o in entries.items()], "group_id string, topic string, partition int, next_offset long"
    )


def committed(spark, entries, group="g"):
    return spark.createDataFrame(
        [(group, "t", p, o, None) for p, o in entries.items()],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp",
    )


CASES = [
    ({0: 4, 1: 0, 2: 10}, {}, [4, 0, 10], 16),
    ({0: 4, 2: 10}, {0: 2, 1: 3, 2: 8}, [2, 3, 8], 17),
    ({}, {0: 2}, [2, 10, 10], 8),
]


@pytest.mark.parametrize("led,copy,starts,records", CASES)
def test_restart_offsets(spark, log, led, copy, starts, records):
    parts = log_partitions(log)
    plan = start_offsets(parts, ledger(spark, led), committed(spark, copy))
    got = [r.start_offset for r in plan.where("group_id = 'g'").orderBy("partition").collect()]
    assert got == starts
    assert records_from(log, plan, "g").count() == records


def test_consumed_partition_advances_and_idle_ones_keep_their_row(spark, log):
    consumed = consumed_ends(log.where((F.col("partition") == 0) & F.col("offset").between(4, 6)))
    new = merge_ledger(consumed, ledger(spark, {0: 4, 1: 0, 2: 10}), "g")
    assert {r.partition: r.next_offset for r in new.collect()} == {0: 7, 1: 0, 2: 10}

"""The continuous job over the stored log publishes what the batch run computes."""

from collections import Counter

from linger.plans import runs
from linger.streaming import queries


def test_stream_equals_batch_run(spark, sf0001):
    batch = runs.dwell_log_batch(spark, sf0001).collect()
    rows = lambda found: sorted(map(tuple, found), key=repr)
    assert rows(queries.dwell_stream(spark, sf0001).collect()) == rows(batch)

    job = queries.run_dwell_stream(spark, sf0001, batches=300)
    assert spark.read.parquet(job.path("results")).select("epoch").distinct().count() > 1
    assert rows(job.results().collect()) == rows(batch)

    devices, seconds = Counter(), Counter()
    for r in batch:
        devices[r.asset_group_id, r.batch_id] += 1
        seconds[r.asset_group_id, r.batch_id] += r.orig_row
    rollup = {(r.asset_group_id, r.batch_id): (r.devices, r.dwell_seconds) for r in job.rollup().collect()}
    assert rollup == {k: (n, seconds[k]) for k, n in devices.items()}


def test_stream_delivers_each_record_once(spark, sf0001):
    got = queries.stream_log_records(spark, sf0001)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert got.count() == runs.read_log(spark, sf0001).select("topic", "partition", "offset").distinct().count()

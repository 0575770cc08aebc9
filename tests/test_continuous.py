"""The continuous job and the live log source over made-up records, micro-batch by micro-batch."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from linger.schemas import LOG_SCHEMA
from linger.session import run_folder
from linger.settings import DwellSettings
from linger.sources.log import deliver_records, kafka_start
from linger.streaming.job import DwellStream

START = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def made_up(spark, *sightings):
    """Records of one device at one site: (partition, offset, seconds after START)."""
    rows = []
    for partition, offset, seconds in sightings:
        at = START + timedelta(seconds=seconds)
        value = {"timestamp": int(at.timestamp()), "client_mac": "02aa", "asset_group_id": "ag1"}
        rows.append(("t", partition, offset, at, json.dumps(value)))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_an_empty_micro_batch_leaves_the_state_as_it_was(spark):
    job = DwellStream(spark, run_folder(spark, "job"))
    job.step(made_up(spark, (0, 0, 0)), 0)
    before = job.latest("state").collect()
    job.step(made_up(spark), 1)
    assert job.latest("state").collect() == before and before[0].batch_id is not None
    job.step(made_up(spark, (0, 1, 240)), 2)
    assert {r.orig_row for r in job.results().collect()} == {0, 240}


def test_a_missing_state_version_is_an_error(spark):
    job = DwellStream(spark, run_folder(spark, "job"))
    with pytest.raises(AnalysisException):
        job.step(made_up(spark, (0, 0, 0)), 3)


def test_records_far_behind_are_delivered_and_copies_are_not(spark):
    folder = run_folder(spark, "delivered")
    hours = 3600
    deliver_records(made_up(spark, (0, 1, 8 * hours), (0, 0, 7 * hours), (0, 0, 7 * hours)), 0, folder)
    deliver_records(made_up(spark), 1, folder)
    deliver_records(made_up(spark, (1, 0, 0), (0, 1, 8 * hours), (0, 2, 9 * hours)), 2, folder)
    found = spark.read.parquet(folder)
    assert sorted((r.epoch, r.partition, r.offset) for r in found.collect()) == [(0, 0, 0), (0, 0, 1), (2, 0, 2), (2, 1, 0)]


def test_a_live_stream_starts_where_its_group_stopped(spark):
    starts = spark.createDataFrame(
        [("t", 1, 90, "latest"), ("t", 0, 0, "ledger")], "topic string, partition int, start_offset long, source string"
    )
    options = kafka_start(starts, DwellSettings(max_rate_per_partition=10, batch_seconds=60))
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 0, "1": -1}}
    assert options["maxOffsetsPerTrigger"] == "1200"

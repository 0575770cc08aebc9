"""Plan shapes the jobs rely on to scale: partial aggregation, few exchanges, no needless joins."""

import contextlib
import io
import re

from linger.plans import archive, reports, runs


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    # with adaptive execution on, the initial plan is what is planned before any stage runs
    return text.split("== Initial Plan ==")[-1]


def test_rule_is_one_partial_aggregate_and_one_window(spark, sf001):
    plan = physical(archive.dwell_increments(spark, sf001))
    assert "partial_min" in plan and "partial_max" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "Join" not in plan
    assert "Window" in plan


def test_archive_scan_reads_only_the_columns_it_needs(spark, sf001):
    plan = physical(archive.dwell_increments(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["arrival", "asset_group_id", "client_mac", "timestamp"]


def test_seeded_run_reads_the_snapshot_without_a_join(spark, sf001):
    decoded = runs.decoded_records(runs.read_log(spark, sf001))
    out = runs.dwell_run(decoded, previous_state=runs.snapshot_state(spark, sf001))
    plan = physical(out.results)
    assert "Join" not in plan
    assert "Union" in plan


def test_top_sites_are_cut_before_the_exchange(spark, sf001):
    plan = physical(reports.top_sites_by_dwell(spark, sf001))
    assert "WindowGroupLimit" in plan

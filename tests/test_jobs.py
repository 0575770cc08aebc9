"""The command line."""

import pytest

from linger.__main__ import main


def test_command_line_writes_a_job(spark, sf0001, tmp_path):
    out = tmp_path / "branches"
    assert main(["linger.plans.archive.dwell_branch_counts", sf0001, "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert {r.branch for r in rows} <= {"first", "expired", "gap", "overlap", "continue", "straddle"}


def test_command_line_names_what_it_takes(capsys):
    with pytest.raises(SystemExit):
        main([])
    assert "JOB" in capsys.readouterr().err

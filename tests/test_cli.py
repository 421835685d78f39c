"""The command-line runner finds every job and writes results."""

from __future__ import annotations

import os

from txnwatch.cli import main


def test_run_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "scores")
    assert main(["score_component_mix", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.alerts == row.standard + row.significant + row.high_value


def test_parameters_reach_the_job(spark, data_dir, tmp_path):
    import pytest

    out = str(tmp_path / "budget")
    assert main(["alert_budget_threshold", os.path.join(data_dir, "sf0.001"), "--param", "budget=5", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.budget == 5 and (row.alerts is None or row.alerts <= 5)
    with pytest.raises(SystemExit):
        main(["alert_budget_threshold", os.path.join(data_dir, "sf0.001"), "--param", "nonsense=1"])

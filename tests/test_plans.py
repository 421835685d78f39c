"""Shapes of the physical plans: Python runs only where a text backend is
called, no window gathers all rows in one partition, and scans read only
the columns a job needs."""

from __future__ import annotations

import os

import pytest

from txnwatch.plans import alerts, analytics, drafts, feeds, patterns, reviews


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


JOBS = [
    alerts.risk_scoring, alerts.flagged_ids, alerts.risk_distribution, alerts.top_risk_alerts,
    alerts.threshold_sweep, analytics.customer_risk_profile, analytics.repeat_alert_customers,
    analytics.monthly_alerts, analytics.pooled_feed_alerts, feeds.dedupe_transfers,
    feeds.repeated_deliveries, drafts.fact_check_drafts, reviews.latest_decisions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition_window(spark, base, job):
    plan = _plan(job(spark, base))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "SinglePartition" not in below, plan


def test_scoring_scan_is_pruned(spark, base):
    plan = _plan(alerts.risk_scoring(spark, base))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "transfers" in line:
            assert "sender_account" not in line and "country" not in line, line


def test_backend_sees_only_alert_prompts(spark, base):
    from txnwatch.operators.inference import TemplateWriter, generate

    df = generate(drafts.writer_prompts(spark, base), "prompt", TemplateWriter(), prefix="d_")
    lines = _plan(df).splitlines()
    at = [i for i, line in enumerate(lines) if "MapInPandas" in line]
    assert len(at) == 1
    below = "\n".join(lines[at[0] + 1:])
    # The flag filter runs before any row crosses into Python.
    assert "Filter" in below and "PythonUDF" not in below


def test_rows_that_come_once_are_not_moved_to_be_deduplicated(spark, base):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(feeds.dedupe_transfers(spark, base))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_fan_in_does_not_repeat_payments_for_each_window(spark, base):
    assert "sequence(" not in _plan(patterns.receiver_fan_in(spark, base))

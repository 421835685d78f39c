"""End-to-end jobs on the smallest sample tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from txnwatch.plans import alerts, jobs, reviews
from txnwatch.sources.feeds import read_table
from txnwatch.sources.sinks import read_audit_log


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


AS_OF = dt.datetime(2026, 6, 1, 9, 30)


def _ids(df):
    return sorted(r.transaction_id for r in df.select("transaction_id").collect())


def test_batch_report_run_writes_cases_and_appends_log(spark, small, tmp_path):
    audit = str(tmp_path / "audit")
    cases = jobs.batch_report_run(spark, small, out_dir=str(tmp_path / "run1"), audit_dir=audit, as_of=AS_OF)
    expected = [str(i) for i in _ids(alerts.risk_scoring(spark, small))]
    assert _ids(cases) == sorted(expected)
    assert set(r.status for r in cases.collect()) <= {"ok", "failed"}
    log = read_audit_log(spark, audit)
    assert log.count() == len(expected) and log.where(F.col("timestamp") != F.lit(AS_OF)).count() == 0
    jobs.batch_report_run(spark, small, out_dir=str(tmp_path / "run2"), audit_dir=audit, as_of=AS_OF)
    assert read_audit_log(spark, audit).count() == 2 * len(expected)


def test_restart_gives_each_case_once(spark, small, tmp_path):
    out, audit = str(tmp_path / "out"), str(tmp_path / "audit")
    first = jobs.batch_report_restart(spark, small, run_id="r1", out_dir=out, audit_dir=audit, seed_from_table=True, chunks=4, max_chunks=1, as_of=AS_OF)
    partial = first.count()
    done = jobs.batch_report_restart(spark, small, run_id="r1", out_dir=out, audit_dir=audit, seed_from_table=True, chunks=4, as_of=AS_OF)
    again = jobs.batch_report_restart(spark, small, run_id="r1", out_dir=out, audit_dir=audit, seed_from_table=True, chunks=4, as_of=AS_OF)
    expected = sorted(str(i) for i in _ids(alerts.risk_scoring(spark, small)))
    assert partial < len(expected)
    assert _ids(done) == expected and _ids(again) == expected
    seed = read_table(spark, small, "audit_log").count()
    log = read_audit_log(spark, audit)
    assert log.count() == seed + len(expected)
    assert log.where(F.col("timestamp") == F.lit(AS_OF)).count() == len(expected)


def test_investigate_cases_chosen_ids(spark, small):
    flagged = alerts.detect_suspicious(spark, small).select("transaction_id").first().transaction_id
    unflagged = alerts.zscore_flags(spark, small).where("not is_suspicious").first().transaction_id
    cases = jobs.investigate_cases(spark, small, ids=[flagged, flagged, unflagged]).collect()
    assert [c.transaction_id for c in cases] == [str(flagged)]
    assert cases[0].context.startswith("Historical Context: Amount is ")


def test_review_and_log_appends_approvals(spark, small, tmp_path):
    audit = str(tmp_path / "audit")
    rows = reviews.review_and_log(spark, small, audit_dir=audit, as_of=AS_OF)
    approved = reviews.apply_reviews(spark, small)
    assert _ids(rows) == _ids(approved)
    log = read_audit_log(spark, audit)
    assert log.count() == rows.count()
    for r in rows.collect():
        assert r.summary == r.final_text[:100] + "..."

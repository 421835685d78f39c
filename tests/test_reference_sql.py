"""Every deterministic job against its DuckDB restatement, on the sf0.01
sample and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import assert_same_rows
from txnwatch.plans import alerts, analytics, audit, drafts, feeds, reviews
from txnwatch.plans.reference_sql import REFERENCE_SQL

JOBS = {
    **{n: getattr(alerts, n) for n in [
        "events_monitoring", "zscore_flags", "detect_suspicious", "risk_scoring", "typology_assignment",
        "spike_context", "customer_baselines", "subject_history", "threshold_sweep", "flagged_ids",
        "case_lookup", "risk_distribution", "top_risk_alerts", "score_component_mix", "typology_mix",
        "wire_payment_alerts", "remittance_alerts"]},
    **{n: getattr(analytics, n) for n in [
        "alerts_by_country", "daily_alert_volume", "account_alert_counts", "customer_risk_profile",
        "repeat_alert_customers", "hot_customer_share", "monthly_alerts", "alert_delta_after_load",
        "alert_budget_threshold", "pooled_feed_alerts", "currency_segment_stats", "feed_alert_summary"]},
    **{n: getattr(feeds, n) for n in [
        "parse_amounts", "canonical_transactions", "population_stats", "amount_quarantine",
        "repeated_deliveries", "dedupe_transfers", "late_arrivals", "category_profile", "key_quality_report",
        "validate_transfers", "ingest_transfers", "ingest_wire_payments", "ingest_remittances"]},
    **{n: getattr(reviews, n) for n in [
        "latest_decisions", "apply_reviews", "unreviewed_cases", "reviewer_activity", "decision_conflicts",
        "approval_by_typology", "case_status_upsert", "alert_case_coverage", "threshold_backtest"]},
    **{n: getattr(drafts, n) for n in ["draft_failures", "narrative_audit", "draft_history", "fact_check_drafts"]},
    **{n: getattr(audit, n) for n in [
        "audit_log_history", "audit_log_compaction", "audit_log_reconcile", "audit_monthly_summary",
        "logged_case_recheck"]},
}

TABLES = ["transfers", "wire_payments", "remittances", "report_drafts", "review_decisions", "audit_log", "events"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(name, spark, sf_dir, duck):
    df = JOBS[name](spark, sf_dir)
    got = df.collect()
    columns = df.columns
    cur = duck.execute(REFERENCE_SQL[name])
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    assert set(columns) <= set(names), f"{name}: columns {columns} vs {names}"
    idx = [names.index(c) for c in columns]
    want = [[r[i] for i in idx] for r in rows]
    assert_same_rows(got, want, name)

"""Rule-based checks of drafts: ids as whole tokens, amounts in any common
form, and unsupported figures.  The narratives are made up for the test."""

from __future__ import annotations

import datetime as dt

from txnwatch.operators.factcheck import fact_check


def _check(spark, narrative, tid="6", amount=9500.0, z=2.04, risk=78.45, vd=dt.date(2025, 3, 6), has=True):
    df = spark.createDataFrame(
        [(1, tid, narrative, amount, z, risk, vd, has)],
        "draft_id long, transaction_id string, narrative string, amount double, deviation_score double, "
        "risk_score double, value_date date, _has_facts boolean",
    )
    return fact_check(df).first()


def test_verified_forms(spark):
    r = _check(spark, "Transfer 6 of $9,500.00 on 2025-03-06 scored 78.45 (z 2.04).")
    assert (r.id_ok, r.amount_ok, r.unsupported, r.verdict) == (True, True, [], "verified")
    assert _check(spark, "Case 6: USD 9,500 moved.").verdict == "verified"


def test_wrong_id_and_invented_number(spark):
    r = _check(spark, "Transfer 16 of $9,500.00.")
    assert r.id_ok is False and r.unsupported == [16.0] and r.verdict == "discrepancy"
    r = _check(spark, "Transfer 6 of $9,500.00 and a second of 12,000.")
    assert r.unsupported == [12000.0] and r.verdict == "discrepancy"
    r = _check(spark, "Transfer 6 of $95,000.00.")
    assert r.amount_ok is False


def test_no_transaction(spark):
    r = _check(spark, "Transfer 6.", amount=None, z=None, risk=None, vd=None, has=False)
    assert r.verdict == "no_transaction"


def test_id_needs_token_boundaries(spark):
    assert _check(spark, "ref A6 and 60 and 6b").id_ok is False
    assert _check(spark, "id:6.").id_ok is True

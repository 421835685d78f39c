"""Edge cases on small tables built by the tests (made-up ids, customers
and narratives)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from txnwatch.operators.monitor import score_rows
from txnwatch.operators.scoring import spike_pct
from txnwatch.plans import alerts, reviews
from txnwatch.sources.feeds import TABLE_SCHEMAS

T0 = dt.datetime(2025, 5, 1, 9, 0, 0)


def test_history_needs_enough_rows(spark):
    rows = [("A", 1.0), ("A", 1.0), ("A", 100.0), ("B", 1.0), ("B", 1.0), ("B", 1.0), ("B", 100.0)]
    kept = spark.createDataFrame(rows, "customer_id string, amount double")
    got = {(r.customer_id, r.amount): r.history_points for r in score_rows(kept, kept, key="customer_id").collect()}
    assert got[("A", 100.0)] == 15 and got[("B", 100.0)] == 30
    assert got[("A", 1.0)] == 0


def test_missing_keys_share_no_history(spark):
    rows = [(None, 1.0), (None, 1.0), (None, 100.0), ("NA", 1.0), ("NA", 500.0), ("C", 5.0)]
    kept = spark.createDataFrame(rows, "customer_id string, amount double")
    scored = score_rows(kept, kept, key="customer_id")
    out = scored.withColumn("pct", spike_pct(F.col("amount"), F.col("customer_mean"))).collect()
    for r in out:
        if r.customer_id in (None, "NA"):
            assert r.history_points == 0 and r.customer_mean is None and r.pct == 100.0


def _transfers(spark, folder, rows):
    path = os.path.join(folder, "transfers.parquet")
    spark.createDataFrame(rows, TABLE_SCHEMAS["transfers"]).coalesce(1).write.parquet(path)


def test_first_flagged_row_per_id(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(i, f"CU-{i % 7}", "100.00", "2025-05-01", "AC1", "AC2", "Freedonia", "inbound", T0 + dt.timedelta(hours=i))
            for i in range(1, 60)]
    # Id 999: an ordinary amount first, then two very large deliveries.
    rows += [
        (999, "CU-9", "100.00", "2025-05-01", "AC1", "AC2", "Freedonia", "inbound", T0 - dt.timedelta(days=3)),
        (999, "CU-9", "$90,000.00", "2025-05-01", "AC1", "AC2", "Freedonia", "inbound", T0 + dt.timedelta(days=2)),
        (999, "CU-9", "95000", "2025-05-01", "AC1", "AC2", "Freedonia", "inbound", T0 + dt.timedelta(days=1)),
    ]
    _transfers(spark, folder, rows)
    got = alerts.case_lookup(spark, folder, ids=[999, 999, 5]).collect()
    assert len(got) == 1
    assert got[0].transaction_id == 999 and got[0].amount == 95000.0 and got[0].received_at == T0 + dt.timedelta(days=1)


def test_review_outcomes(spark, tmp_path):
    folder = str(tmp_path)
    drafts = [(i, str(i), "template", f"Draft narrative for case {i}.", "VERIFIED: ok", T0) for i in (1, 2, 3, 4)]
    spark.createDataFrame(drafts, TABLE_SCHEMAS["report_drafts"]).write.parquet(os.path.join(folder, "report_drafts.parquet"))
    decisions = [
        (11, "1", "r1", True, None, T0),          # approved
        (12, "2", "r1", True, "Edited text.", T0),  # approved and edited
        (13, "3", "r1", False, None, T0),         # rejected
        (14, "4", "r1", None, None, T0),          # undecided
        (15, "5", "r1", True, None, T0),          # approved but never drafted
    ]
    spark.createDataFrame(decisions, TABLE_SCHEMAS["review_decisions"]).write.parquet(os.path.join(folder, "review_decisions.parquet"))
    got = {r.transaction_id: r for r in reviews.apply_reviews(spark, folder).collect()}
    assert set(got) == {"1", "2"}
    assert got["1"].final_text == "Draft narrative for case 1." and got["1"].edited is False
    assert got["2"].final_text == "Edited text." and got["2"].edited is True

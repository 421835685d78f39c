"""Runs on tables of any layout, their review, and alerts by network, day and
currency, against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from txnwatch.operators.ordering import with_position
from txnwatch.plans import alerts, analytics, jobs, patterns, reviews
from txnwatch.plans.common import kept_transfers
from txnwatch.plans.feeds import canonical_frame
from txnwatch.sources.csv import read_transactions_csv
from txnwatch.sources.feeds import read_table
from txnwatch.sources.sinks import read_audit_log, read_text_export

MISSING = {None, "", "NA", "N/A", "NULL"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return folder


def test_files_of_any_layout_reach_the_audit_log(spark, tables, tmp_path):
    audit, n = str(tmp_path / "audit"), 0
    for name, expected in (("wire_payments", alerts.wire_payment_alerts), ("remittances", alerts.remittance_alerts)):
        rows = spark.read.parquet(f"{tables}/{name}.parquet").repartition(3)
        files = str(tmp_path / name)
        rows.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(files)
        cases = jobs.table_report_run(read_transactions_csv(spark, files, as_text=True), str(tmp_path / "runs" / name), audit).collect()
        want = expected(spark, tables).collect()
        wire = name == "wire_payments"
        assert_same_rows(
            [(c.transaction_id, c.subject, c.amount, c.deviation_score, c.raw_score, c.risk_score, c.typology) for c in cases],
            [(r.transaction_id if wire else "N/A", (None if r.customer_name in MISSING else r.customer_name) if wire else None, r.amount, r.deviation_score, r.raw_score, r.risk_score, r.typology) for r in want],
        )
        assert all(c.status == "ok" and c.audit_note.startswith("VERIFIED:") for c in cases)
        n += len(want)
        assert (read_audit_log(spark, audit).count() if n else 0) == n


def test_text_survives_csv_files(spark, tmp_path):
    # Texts made up to be hard to quote.
    texts = [' two  spaces ', 'a "quoted" word', "line\none", "comma, then\r\nmore", "Łódź 東京", "NA", "back\\slash", "'", None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    rows.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "f"))
    assert [r.text for r in read_transactions_csv(spark, str(tmp_path / "f"), as_text=True).orderBy("id").collect()] == texts


def test_decisions_apply_to_the_cases_of_the_run(spark, tables, tmp_path):
    got = {r.transaction_id: r for r in jobs.reviewed_case_run(spark, tables, str(tmp_path / "run"), str(tmp_path / "audit")).collect()}
    cases = {r.transaction_id: r for r in jobs.investigate_cases(spark, tables).collect()}
    force = {r.transaction_id: r for r in reviews.latest_decisions(spark, tables).collect()}
    assert got.keys() == cases.keys()
    for key, r in got.items():
        d = force.get(key)
        decision = "pending" if d is None else {True: "approved", False: "rejected", None: "undecided"}[d.approved]
        edited = decision == "approved" and bool(d.edited_text)
        assert (r.decision, r.reviewer, r.edited) == (decision, d and d.reviewer, edited)
        assert r.final_text == (d.edited_text if edited else cases[key].narrative) and r.risk_score == cases[key].risk_score
    approved = {k: r for k, r in got.items() if r.decision == "approved"}
    if approved:
        log = read_audit_log(spark, str(tmp_path / "audit")).collect()
        assert sorted((x.transaction_id, x.risk_level, x.typology) for x in log) == sorted((k, r.risk_score, r.typology) for k, r in approved.items())
        assert {x.transaction_id: x.text for x in read_text_export(spark, str(tmp_path / "run" / "texts")).collect()} == {k: r.final_text for k, r in approved.items()}


def test_decisions_of_every_kind(spark, tmp_path):
    # Invented cases and decisions.
    cases = spark.createDataFrame([(str(i), 80.0, "t", f"draft {i}") for i in range(5)], "transaction_id string, risk_score double, typology string, narrative string")
    given = [(1, "0", "ann", True, "edit"), (2, "1", "ann", True, ""), (3, "2", "bob", False, "edit"), (4, "3", "bob", None, "edit"), (5, "9", "bob", True, None)]
    decisions = spark.createDataFrame(given, "decision_id long, transaction_id string, reviewer string, approved boolean, edited_text string").withColumn("decided_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    got = jobs.log_reviewed_cases(cases, decisions, str(tmp_path)).orderBy("transaction_id").collect()
    assert [(r.decision, r.edited, r.final_text) for r in got] == [
        ("approved", True, "edit"), ("approved", False, "draft 1"), ("rejected", False, "draft 2"), ("undecided", False, "draft 3"), ("pending", False, "draft 4")
    ]
    assert read_audit_log(spark, str(tmp_path / "audit")).count() == 2


def test_linked_alert_groups(spark, tables):
    rows = {(r.transaction_id, r.received_at): r for r in alerts.transfer_alerts(spark, tables).collect()}.values()
    strip = lambda x: None if x is None or x.strip() in MISSING else x.strip()
    parties, amounts = defaultdict(set), Counter()
    for r in rows:
        parties[r.transaction_id] |= {strip(r.customer_id), strip(r.sender_account), strip(r.receiver_account)} - {None}
        amounts[r.transaction_id] += r.amount
    groups = []
    for key in parties:
        ids, own = {key}, set(parties[key])
        for g in [g for g in groups if g[1] & own]:
            groups.remove(g)
            ids, own = ids | g[0], own | g[1]
        groups.append((ids, own))
    want = [(i, min(ids), len(ids), len(own), float(sum(amounts[k] for k in ids))) for ids, own in groups for i in ids]
    assert_same_rows([tuple(r) for r in patterns.linked_alert_groups(spark, tables).collect()], want)


def test_each_day_sees_only_its_past(spark, tables):
    rows = kept_transfers(spark, tables).collect()
    last = max(r.received_at.date() for r in rows)
    got = patterns.daily_run_replay(spark, tables).collect()
    want = []
    for day in sorted({r.received_at.date() for r in rows}):
        seen = [r for r in rows if r.received_at.date() <= day]
        mean = math.fsum(r.amount for r in seen) / len(seen)
        std = math.sqrt(math.fsum((r.amount - mean) ** 2 for r in seen) / (len(seen) - 1)) if len(seen) > 1 else 0
        want += [(day, r.transaction_id, r.received_at, (r.amount - mean) / std) for r in seen if std and r.received_at.date() == day and (r.amount - mean) / std > 2]
    assert_same_rows([(r.run_date, r.transaction_id, r.received_at, r.deviation_score) for r in got], want)
    today = alerts.transfer_alerts(spark, tables).where(F.to_date("received_at") == F.lit(last))
    assert_same_rows([(r.transaction_id, r.raw_score, r.risk_score, r.typology) for r in got if r.run_date == last], [(r.transaction_id, r.raw_score, r.risk_score, r.typology) for r in today.collect()])


def test_amounts_convert_at_the_rate_of_their_day(spark, tables, tmp_path):
    rates = defaultdict(list)
    for r in read_table(spark, tables, "fx_rates").collect():
        if r.usd_rate and 0 < r.usd_rate < math.inf:
            rates[r.currency].append((r.rate_date, r.published_at, r.rate_id, r.usd_rate))
    rows, lost = [], 0
    for r in canonical_frame(spark, tables).where("source != 'transfers'").collect():
        past = [x for x in rates[r.currency] if r.value_date and x[0] <= r.value_date]
        rate = 1.0 if r.currency == "USD" else max(past)[3] if past else None
        lost += rate is None
        if rate is not None:
            rows.append((r.source, r.row_id, rate, r.amount * rate))
    mean = math.fsum(x[3] for x in rows) / len(rows)
    std = math.sqrt(math.fsum((x[3] - mean) ** 2 for x in rows) / (len(rows) - 1))
    want = [(*x, (x[3] - mean) / std) for x in rows if (x[3] - mean) / std > 2]
    got = analytics.single_currency_alerts(spark, tables, str(tmp_path)).collect()
    assert_same_rows([(r.source, r.row_id, r.usd_rate, r.amount_usd, r.deviation_score) for r in got], want)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == lost


def test_positions_spread_one_leading_value(spark):
    rows = [(i, 5 if i % 10 < 6 else i % 97) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    placed = with_position(df, [("v", True), ("id", False)], buckets=10)
    want = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], -r[0])))}
    assert {r.id: r.position for r in placed.collect()} == want
    files = placed.inputFiles()
    assert max(spark.read.parquet(f).count() for f in files) < 3 * len(rows) / 10

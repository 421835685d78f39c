"""Cases of customers, and of the live feed, against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter

import pytest
from txnwatch.plans import alerts
from txnwatch.plans.customers import customer_report_run
from txnwatch.sources.feeds import TABLE_SCHEMAS
from txnwatch.sources.sinks import read_audit_log
from txnwatch.streaming.cases import live_case_run


class NoWriter:
    """Fails for customers and transactions whose number ends in 1."""

    name = "failing"

    def create(self):
        def call(prompt):
            line = next(x for x in prompt.splitlines() if x.startswith(("Customer: ", "Transaction ID: ")))
            if line.endswith("1"):
                raise ValueError("no answer")
            return "a draft"

        return call


def test_failed_customer_drafts_stay_cases(spark, data_dir, tmp_path):
    rows = customer_report_run(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path), writer=NoWriter()).collect()
    assert {r.status for r in rows} == {"ok", "failed"}
    assert all((r.status == "failed") == r.customer_id.endswith("1") == (r.audit_note is None) for r in rows)


def transfer(i, day, hour, amount, customer):
    return (i, customer, amount, "2025-01-01", "A", "B", "DE", "wire", dt.datetime(2025, 1, day, hour))


# Made up for the test: a quiet history, then outliers, an unusable amount, a
# repeated row, two versions of an id, and a customer without a history.
FEED = [
    *[transfer(i, 1 + i // 10, i % 10, str(100 + i % 7), f"C{i % 3}") for i in range(40)],
    transfer(41, 5, 1, "900", "C1"), transfer(42, 5, 2, "$1,900.00", "new"), transfer(42, 5, 3, "5000", None), transfer(43, 5, 4, "n/a", "C1"),
    transfer(44, 6, 1, "7000", "C2"), transfer(44, 6, 1, "7000", "C2"), transfer(45, 6, 2, "20000", "C2"), transfer(46, 7, 0, "104", "C0"), transfer(51, 8, 0, "60000", " C2"),
]


def judged(rows):
    """(id, received_at) to (z, raw score) of the flagged rows, one by one."""
    seen = {}
    for r in rows:
        if r[2] != "n/a":
            seen[r[0], r[8]] = (float(r[2].strip("$").replace(",", "")), r[1])
    out = {}
    for (i, at), (amount, customer) in seen.items():
        history = [(a, c) for (_, t), (a, c) in seen.items() if t.date() < at.date()]
        amounts = [a for a, _ in history]
        if len(amounts) < 2 or not statistics.stdev(amounts):
            continue
        mean = statistics.mean(amounts)
        z = (amount - mean) / statistics.stdev(amounts)
        own = [a for a, c in history if c == customer and c is not None]
        ratio = amount / statistics.mean(own) if own else 0
        if z > 2:
            out[i, at] = (z, min(z * 10, 40) + (30 if ratio > 3 else 15 if ratio > 1.5 else 0) + (20 if amount > 5 * mean else 0) + 10)
    return out


@pytest.mark.parametrize("cuts", [[], [7, 42, 46], [45]])
def test_live_cases_equal_a_plain_loop(spark, tmp_path, cuts):
    base, work = str(tmp_path / "feed"), str(tmp_path / "work")
    bounds = [0, *cuts, len(FEED)]
    before = {}
    for a, b in zip(bounds, bounds[1:]):  # The job stops after each part and goes on with the next.
        spark.createDataFrame(FEED[a:b], TABLE_SCHEMAS["transfers"]).coalesce(1).write.mode("append").parquet(os.path.join(base, "transfers.parquet"))
        got = live_case_run(spark, base, work, writer=NoWriter()).collect()
        now = {(r.transaction_id, r.received_at): r for r in got}
        assert len(now) == len(got) and all(now[k] == r for k, r in before.items())
        before = now
    want = judged(FEED)
    assert len(want) > 5 and set(now) == set(want)
    for k, r in now.items():
        assert (r.deviation_score, r.raw_score) == pytest.approx(want[k])
        assert (r.status == "failed") == (k[0] % 10 == 1) == (r.audit_note is None)
    logged = Counter(r.transaction_id for r in read_audit_log(spark, os.path.join(work, "audit")).collect())
    assert logged == Counter(str(i) for i, _ in want)

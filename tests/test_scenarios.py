"""Five small transaction files, read from CSV and monitored end to end.

The rows are made up for the test (invented names, accounts and places);
only the amounts and the shape of each file matter.
"""

from __future__ import annotations

import os

import pytest

from txnwatch.config import MonitorConfig
from txnwatch.operators.monitor import monitor_table
from txnwatch.sources.csv import read_transactions_csv
from txnwatch.sources.feeds import resolve_roles


def _write(tmp_path, name, header, rows):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join(str(x) for x in r) + "\n")
    return path


def layout_a(amounts):
    # One customer, made-up accounts and countries.
    return [
        (i + 1, "CU-7", a, f"2025-03-0{i + 1}", f"AC{i}", "CU-7", "Freedonia", "outbound" if i == 5 else "inbound")
        for i, a in enumerate(amounts)
    ]


A_HEADER = "transaction_id,customer_id,amount,date,sender_account,receiver_account,country,transaction_type"
B_HEADER = "transaction_id,customer_name,date,amount,currency,location"
C_HEADER = "id,client,txn_date,value,ccy,origin"

SCENARIOS = {
    "large_outflow": (A_HEADER, layout_a([50000, 75000, 60000, 80000, 90000, 1500000])),
    "lone_outlier": (
        B_HEADER,
        [(100 + i, f"Payer {i}", "2025-04-01", a, "USD", "Ostrava") for i, a in enumerate(
            [1200.5, 850, 1500, 950.25, 1100, 2500000, 1300, 1450.75, 1250, 900], start=1)],
    ),
    "split_deposits": (
        B_HEADER,
        [(f"S{i}", "Kato Ferren" if i <= 4 else f"Other {i}", "2025-05-02", a, "EUR", "Tallinn") for i, a in enumerate(
            [9500, 9850, 9200, 9990, 150, 200, 180, 210, 190], start=1)],
    ),
    "single_spike": (
        B_HEADER,
        [(f"W{i}", "Ola Brisk", "2025-06-03", a, "GBP", "Łódź") for i, a in enumerate([120, 45.5, 89, 3200000, 15], start=1)],
    ),
    "other_names": (
        C_HEADER,
        [(f"R{i}", "Mina Vell" if i <= 4 else "Juno Pask", "2025-07-04", a, "CHF", "Zürich") for i, a in enumerate(
            [50000, 55000, 48000, 950000, 200], start=1)],
    ),
}

# (rows flagged at t = 2, rows flagged at t = 1, raw score of the largest
# amount, its base + history + peer points), rows counted from 1.
EXPECTED = {
    "large_outflow": ([6], [6], 60.4063, (20.4063, 30, 0)),
    "lone_outlier": ([6], [6], 58.4605, (28.4605, 0, 20)),
    "split_deposits": ([], [1, 2, 4], 21.2430, (11.2430, 0, 0)),
    "single_spike": ([], [4], 57.8885, (17.8885, 30, 0)),
    "other_names": ([], [4], 27.8622, (17.8622, 0, 0)),
}


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_scenario(spark, tmp_path, name):
    header, rows = SCENARIOS[name]
    path = _write(str(tmp_path), f"{name}.csv", header, rows)
    df = read_transactions_csv(spark, path)
    flagged_2, flagged_1, raw, parts = EXPECTED[name]
    for t, want in ((2.0, flagged_2), (1.0, flagged_1)):
        alerts = monitor_table(df, MonitorConfig(threshold=t)).orderBy("row_ord").collect()
        positions = sorted(df.select("row_ord").orderBy("row_ord").toPandas()["row_ord"].tolist())
        got = [positions.index(r.row_ord) + 1 for r in alerts]
        assert got == want, (name, t)
        for r in alerts:
            assert r.risk_score == 78.45 if r.raw_score < 75 else r.risk_score == min(r.raw_score, 99.92)
    top = monitor_table(df, MonitorConfig(threshold=-100.0)).orderBy("deviation_score", ascending=False).first()
    assert top.raw_score == pytest.approx(raw, abs=1e-4)
    assert (top.base_points, top.history_points, top.peer_points) == (pytest.approx(parts[0], abs=1e-4), parts[1], parts[2])


def test_other_names_evidence_id(spark, tmp_path):
    header, rows = SCENARIOS["other_names"]
    df = read_transactions_csv(spark, _write(str(tmp_path), "c.csv", header, rows))
    alerts = monitor_table(df, MonitorConfig(threshold=1.0)).collect()
    assert len(alerts) == 1
    assert alerts[0].evidence_transaction_id == "N/A" and alerts[0].evidence_amount == 950000.0
    assert alerts[0].history_points == 0


def test_csv_missing_tokens_quotes_and_text(spark, tmp_path):
    path = os.path.join(str(tmp_path), "q.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("transaction_id,customer_id,amount,country\n")
        f.write('1,NA,"$1,000",Côte d’Ivoire\n')
        f.write("2,CU-9,250,São Tomé\n")
    rows = read_transactions_csv(spark, path).orderBy("row_ord").collect()
    assert rows[0].customer_id is None and rows[0].country == "Côte d’Ivoire"
    from txnwatch.operators.outliers import kept_rows

    kept = kept_rows(read_transactions_csv(spark, path), "amount").orderBy("row_ord").collect()
    assert [r.amount for r in kept] == [1000.0, 250.0]


def test_roles():
    r = resolve_roles(["id", "value_date", "amount"])
    assert r.amount == "value_date"
    assert resolve_roles(["id", "value_date", "amount"], amount_override="amount").amount == "amount"
    with pytest.raises(ValueError):
        resolve_roles(["Amount", "amount"])
    with pytest.raises(ValueError):
        resolve_roles(["id", "total"])
    a = resolve_roles(["transaction_id", "customer_id", "amount"])
    assert (a.history_key, a.subject, a.id_column) == ("customer_id", "customer_id", "transaction_id")
    c = resolve_roles(["id", "client_id", "value"])
    assert (c.history_key, c.subject, c.id_column) == ("client_id", None, None)
    d = resolve_roles(["transaction_id", "value"])
    assert (d.history_key, d.subject) == (None, "transaction_id")


def test_subject_falls_back_to_transaction_id(spark):
    from txnwatch.operators.monitor import monitor_table

    # Made-up payments with no customer column at all.
    rows = [(f"T{i}", float(100 + i)) for i in range(30)] + [("T-BIG", 1_000_000.0)]
    df = spark.createDataFrame(rows, "transaction_id string, payment_value double")
    alerts = monitor_table(df).collect()
    assert [a.transaction_id for a in alerts] == ["T-BIG"]
    assert alerts[0].subject == "T-BIG" and alerts[0].history_points == 0
    assert alerts[0].evidence_transaction_id == "T-BIG" and alerts[0].evidence_amount == 1_000_000.0

"""Patterns over time, CSV feeds, restarts and limits, on rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from txnwatch.operators.inference import generate
from txnwatch.plans import drafts, jobs, patterns, reviews
from txnwatch.plans.alerts import risk_scoring
from txnwatch.session import checkpoint_root
from txnwatch.sources.csv import read_transactions_csv
from txnwatch.sources.feeds import TABLE_SCHEMAS
from txnwatch.sources.sinks import read_audit_log

START = dt.datetime(2025, 3, 1)


def transfer(i, customer, amount, day, kind="cash_deposit", receiver="R1", version=0):
    date = (START + dt.timedelta(days=day)).strftime("%Y-%m-%d")
    return (i, customer, str(amount), date, "S1", receiver, "Norway", kind, START + dt.timedelta(days=day, minutes=i % 1000, hours=version))


def write_feed(spark, folder, rows, **tables):
    for name, content in {"transfers": rows, **tables}.items():
        spark.createDataFrame(content, TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_runs_of_deposits_under_the_line(spark, tmp_path):
    rows = [
        transfer(1, "A", 9500, 0), transfer(2, "A ", 9999.99, 3, "Inbound "), transfer(3, "A", 9000, 7), transfer(4, "A", 9100, 7),
        transfer(4, "A", 9100, 7), transfer(5, "B", 9500, 0), transfer(5, "B", 20, 0, version=2), transfer(6, "B", 9500, 1),
        transfer(7, "C", 10000, 0), transfer(8, "C", 9999, 0), transfer(9, "NA", 9500, 0), transfer(10, "NA", 9500, 0), transfer(11, "D", 9500, 0, "outbound"), transfer(12, "D", 9500, 0),
    ]
    got = {(r.customer_id, r.first_date.day, r.last_date.day, r.deposits, round(r.total_amount, 2)) for r in patterns.structuring_candidates(spark, write_feed(spark, tmp_path, rows)).collect()}
    assert got == {("A", 1, 4, 2, 19499.99), ("A", 8, 8, 2, 18100.0)}


def test_days_of_many_transactions(spark, tmp_path):
    rows = [transfer(i, "A", 5, i) for i in range(9)] + [transfer(100 + i, "A", 5, 20) for i in range(9)] + [transfer(200 + i, "B", 5, 1) for i in range(50)]
    (r,) = patterns.velocity_alerts(spark, write_feed(spark, tmp_path, rows)).collect()
    assert (r.customer_id, r.value_date.day, r.txn_count, r.daily_average, r.ratio) == ("A", 21, 9, 1.8, 5.0)


def test_accounts_paid_by_many(spark, tmp_path):
    rows = [transfer(i, f"P{i}", 5, i, receiver=" X ") for i in range(10)] + [transfer(50 + i, f"Q{i}", 5, 10 * i, receiver="Y") for i in range(10)]
    wires = [("W1", "p3 ", "2025-03-04", "5", "USD", "Oslo"), ("W2", "New", "2025-03-05", "5", "USD", "Oslo"), ("W2", "New", "2025-03-05", "5", "USD", "Oslo"), ("W3", "x", "2025-03-05", "5", "USD", "Oslo")]
    folder = write_feed(spark, tmp_path, rows, wire_payments=wires, remittances=[])
    links = [(1, "W1", "X"), (2, "W2", "Z"), (3, "W2", "X"), (4, "W3", "X")]
    spark.createDataFrame(links, "instruction_id long, payment_id string, receiver_account string").write.parquet(f"{folder}/payment_receivers.parquet")
    (r,) = patterns.receiver_fan_in(spark, folder).collect()
    assert (r.receiver_account, r.payers, r.window_end, r.payments) == ("X", 8, dt.date(2025, 3, 7), 9)


def test_waiting_times(spark, tmp_path):
    at = lambda hours: START + dt.timedelta(hours=hours)
    decided = [(1, "1", "r", True, None, at(5)), (2, "2", "r", False, None, at(8)), (3, "3", "r", None, None, at(9)), (4, "4", "r", True, None, at(-1))]
    texts = [(i, str(i), "b", "text", None, at(1)) for i in (1, 2, 3, 4, 5)] + [(6, "1", "b", "Error: x", None, at(0))]
    folder = write_feed(spark, tmp_path, [transfer(1, "A", 5, 0)], report_drafts=texts, review_decisions=decided)
    got = {(r.typology, r.reviewer): tuple(r)[2:] for r in patterns.alert_to_decision_times(spark, folder).collect()}
    assert got == {("Standard Threshold Breach", "r"): (1, 0, 5.0, 5.0), ("N/A", "r"): (2, 1, 7.0, 7.0), ("N/A", None): (0, 1, None, None)}


def test_rows_of_csv_files_keep_their_place(spark, data_dir, tmp_path):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/transfers.parquet").orderBy("received_at", "transaction_id").toPandas()
    cuts = [0, 5, 2000, len(feed)]
    for k in range(3):
        feed[cuts[k] : cuts[k + 1]].to_csv(tmp_path / f"{k}.csv", index=False)
    got = patterns.csv_transfer_alerts(spark, str(tmp_path)).collect()
    assert all(feed.transaction_id[r.position - 1] == r.transaction_id for r in got)
    assert sorted((r.transaction_id, round(r.raw_score, 6)) for r in got) == sorted((r.transaction_id, round(r.raw_score, 6)) for r in risk_scoring(spark, f"{data_dir}/sf0.001").collect())
    ids = [r.transaction_id for r in read_transactions_csv(spark, str(tmp_path)).orderBy("row_ord").collect()]
    assert ids == feed.transaction_id.tolist()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        patterns.csv_transfer_alerts(spark, str(tmp_path / "missing"))


def test_csv_feed_keeps_customer_text(spark, tmp_path):
    rows = [transfer(i, "A", 5 + i % 3, i) for i in range(20)] + [transfer(30, "None", 900, 3), transfer(31, " nan ", 900, 3), transfer(32, "NA", 900, 3)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["transfers"]).coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "feed"))
    assert {(r.transaction_id, r.customer_id) for r in patterns.csv_transfer_alerts(spark, str(tmp_path / "feed")).collect()} == {(30, "None"), (31, " nan "), (32, None)}


class Slow:
    """A backend whose every other call hangs."""

    name, timeout = "slow", 0.5

    def create(self):
        return lambda prompt: time.sleep(30) if prompt == "hang" else prompt


def test_hanging_calls_fail_and_prompts_are_spread(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("hang",)] + [("fine",)] * 40, "prompt string").coalesce(1)
    got = generate(rows, "prompt", Slow()).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.prompt, r.status, r.error) for r in got} == {("hang", "failed", "timeout"), ("fine", "ok", None)}
    assert len({r.task for r in got}) > 1


def test_a_resumed_run_keeps_its_chunks(spark, data_dir, tmp_path):
    run = lambda **more: jobs.batch_report_restart(spark, f"{data_dir}/sf0.001", run_id="r", out_dir=str(tmp_path / "out"), audit_dir=str(tmp_path / "audit"), **more)
    run(chunks=4, max_chunks=2)
    cases = run(chunks=2)
    want = risk_scoring(spark, f"{data_dir}/sf0.001").count()
    assert cases.count() == want == read_audit_log(spark, str(tmp_path / "audit")).count()


def test_a_run_without_alerts_is_empty(spark, tmp_path):
    folder = write_feed(spark, tmp_path / "in", [transfer(i, "A", 5, i) for i in range(4)])
    assert jobs.batch_report_restart(spark, folder, out_dir=str(tmp_path / "out"), seed_from_table=False).count() == 0


def test_prompts_show_missing_values(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [transfer(1, None, "$1,234.50", 0), transfer(2, "A", 10, 0)], report_drafts=[(1, "1", "b", "Draft text.", None, START)])
    (r,) = drafts.auditor_prompts(spark, folder).collect()
    assert '"customer_id":null' in r.prompt and '"amount_text":"$1,234.50"' in r.prompt and '"amount":1234.5' in r.prompt and "Draft text." in r.prompt


def test_reviews_can_be_logged_twice(spark, data_dir, tmp_path):
    first = reviews.review_and_log(spark, f"{data_dir}/sf0.001", audit_dir=str(tmp_path))
    second = reviews.review_and_log(spark, f"{data_dir}/sf0.001", audit_dir=str(tmp_path))
    assert first.count() == second.count() == read_audit_log(spark, str(tmp_path)).count() // 2


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())

"""One case per customer: what all detection rules found, in a single report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.functions.keys import trimmed_key
from txnwatch.functions.text import fixed2
from txnwatch.operators.inference import FindingsAuditor, FindingsWriter, draft_and_check
from txnwatch.plans.alerts import TRANSFER_COLUMNS, transfer_alerts
from txnwatch.plans.networks import round_trip_flows
from txnwatch.plans.patterns import structuring_candidates, velocity_alerts
from txnwatch.session import work_dir
from txnwatch.sources.sinks import write_table

FINDINGS = {
    "alerts": "Alerted transactions",
    "max_raw_score": "Highest score",
    "structuring_runs": "Runs of deposits under the reporting line",
    "velocity_days": "Days of unusual activity",
    "round_trips": "Payments that came back",
}


def findings_prompt(customer: Column) -> Column:
    """The drafting request for one customer, a line for each finding."""
    value = {name: fixed2(F.col(name), missing="none") if name == "max_raw_score" else F.col(name).cast("string") for name in FINDINGS}
    return F.concat_ws(
        "\n",
        F.lit("You are a compliance officer at a bank. Draft the narrative of a suspicious-activity report"),
        F.lit("about the customer below. Use only the findings given; do not add names, dates or figures."),
        F.lit(""),
        F.concat(F.lit("Customer: "), customer),
        *[F.concat(F.lit(f"{label}: "), value[name]) for name, label in FINDINGS.items()],
        F.lit(""),
        F.lit("Write the narrative in a formal, factual register."),
    )


def customer_report_run(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    writer=None,
    auditor=None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Draft and check one report for every customer with an alerted transfer,
    a run of split deposits, a day of unusual activity or money that came back.

    Customers are told apart without outer white space.  The cases are written
    once, to `cases`; alerts without a customer belong to none and go to
    `alerts_without_customer`.  A failed draft stays a case with status 'failed'
    and gets no second pass.  Nothing is logged: that waits for a reviewer."""
    out = out_dir or work_dir(spark, "customer_report_run")
    scored = transfer_alerts(spark, base_dir, cfg).select(*TRANSFER_COLUMNS, "deviation_score", "raw_score", "risk_score", "typology")
    alerts = write_table(scored.withColumn("_customer", trimmed_key(F.col("customer_id"))), os.path.join(out, "alerts"))
    write_table(alerts.where("_customer is null").drop("_customer"), os.path.join(out, "alerts_without_customer"))

    # Each id once before the ids are counted, so a busy customer is spread over tasks.
    ids = alerts.where("_customer is not null").groupBy(F.col("_customer").alias("customer_id"), "transaction_id").agg(F.max("raw_score").alias("raw_score"))
    found = ids.groupBy("customer_id").agg(F.count("transaction_id").alias("alerts"), F.max("raw_score").alias("max_raw_score"))
    others = {
        "structuring_runs": structuring_candidates(spark, base_dir),
        "velocity_days": velocity_alerts(spark, base_dir),
        "round_trips": round_trip_flows(spark, base_dir),
    }
    for name, rows in others.items():
        found = found.join(rows.groupBy("customer_id").agg(F.count("*").alias(name)), "customer_id", "full")
    found = found.fillna(0, ["alerts", *others])

    facts = F.to_json(F.struct("customer_id", *FINDINGS), {"ignoreNullFields": "false"})
    asked = found.withColumns({"_prompt": findings_prompt(F.col("customer_id")), "_facts": facts})
    drafted = draft_and_check(asked, "_prompt", "_facts", writer or FindingsWriter(), auditor or FindingsAuditor(), partitions)
    return write_table(drafted.select("customer_id", *FINDINGS, "status", "narrative", "audit_note"), os.path.join(out, "cases"))

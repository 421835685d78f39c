"""Review jobs: the decision in force per transaction, approvals applied to
drafted cases, the reviewers' workload, and the persistent case-status
table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.functions.text import summary_text
from txnwatch.operators.casestatus import CaseStatusTable
from txnwatch.operators.evidence import as_of_literal
from txnwatch.operators.reviews import (
    approved_cases,
    decisions_in_force,
    distinct_decisions,
    has_edit,
    latest_drafts,
)
from txnwatch.operators.outliers import with_zscore
from txnwatch.operators.reviews import failed
from txnwatch.plans.alerts import SWEEP_THRESHOLDS, transfer_alerts
from txnwatch.plans.common import kept_transfers, transaction_facts
from txnwatch.session import work_dir
from txnwatch.sources.feeds import read_table
from txnwatch.sources.sinks import append_audit_records, write_table
from txnwatch.sources.sinks import read_text_export, write_text_export


def latest_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision in force for each transaction."""
    return decisions_in_force(read_table(spark, base_dir, "review_decisions"))


def apply_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved drafted cases with their final text (the edit when given)."""
    drafts = read_table(spark, base_dir, "report_drafts")
    decisions = read_table(spark, base_dir, "review_decisions")
    return approved_cases(drafts, decisions)


def unreviewed_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drafted transactions still waiting for a decision."""
    drafts = latest_drafts(read_table(spark, base_dir, "report_drafts")).select("transaction_id", "drafts", "last_drafted")
    force = latest_decisions(spark, base_dir).select("transaction_id", "approved", F.lit(True).alias("_decided"))
    joined = drafts.join(force, "transaction_id", "left")
    state = F.when(F.col("_decided").isNull(), F.lit("no_decision")).when(F.col("approved").isNull(), F.lit("undecided"))
    return (
        joined.withColumn("state", state)
        .where(F.col("state").isNotNull())
        .select("transaction_id", "state", F.col("drafts").cast("long"), "last_drafted")
    )


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: decisions by kind and the period they cover."""
    d = distinct_decisions(read_table(spark, base_dir, "review_decisions"))
    a = F.col("approved")
    return d.groupBy("reviewer").agg(
        F.count(F.lit(1)).cast("long").alias("decisions"),
        F.count_if(a == F.lit(True)).cast("long").alias("approved"),
        F.count_if(a == F.lit(False)).cast("long").alias("rejected"),
        F.count_if(a.isNull()).cast("long").alias("undecided"),
        F.count_if((a == F.lit(True)) & has_edit(F.col("edited_text"))).cast("long").alias("edited"),
        F.count_distinct("transaction_id").cast("long").alias("transactions"),
        F.min("decided_at").alias("first_decided"),
        F.max("decided_at").alias("last_decided"),
    )


def decision_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions both approved and rejected, with the decision in force."""
    d = distinct_decisions(read_table(spark, base_dir, "review_decisions"))
    a = F.col("approved")
    per = d.groupBy("transaction_id").agg(
        F.count_if(a == F.lit(True)).cast("long").alias("approvals"),
        F.count_if(a == F.lit(False)).cast("long").alias("rejections"),
        F.count_distinct("reviewer").cast("long").alias("reviewers"),
        F.max(F.struct("decided_at", "decision_id", "approved")).alias("_force"),
    )
    return per.where((F.col("approvals") > 0) & (F.col("rejections") > 0)).select(
        "transaction_id", "approvals", "rejections", "reviewers", F.col("_force.approved").alias("approved_in_force")
    )


def approval_by_typology(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approval, rejection and edit rates of reviewed transfers per typology."""
    force = latest_decisions(spark, base_dir)
    facts = transaction_facts(spark, base_dir, force, kept_only=True, cfg=cfg).select("transaction_id", "typology")
    joined = force.join(facts, "transaction_id", "left").withColumn("typology", F.coalesce("typology", F.lit("N/A")))
    a = F.col("approved")
    agg = joined.groupBy("typology").agg(
        F.count(F.lit(1)).cast("long").alias("reviewed"),
        F.count_if(a == F.lit(True)).cast("long").alias("approved"),
        F.count_if(a == F.lit(False)).cast("long").alias("rejected"),
        F.count_if(a.isNull()).cast("long").alias("undecided"),
        F.count_if((a == F.lit(True)) & has_edit(F.col("edited_text"))).cast("long").alias("edited"),
    )
    return agg.withColumn("approval_rate", F.col("approved") / F.col("reviewed"))


def review_and_log(
    spark: SparkSession,
    base_dir: str,
    audit_dir: str | None = None,
    as_of=None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Apply the decisions in force to drafted cases and append one audit
    record per approved case (the edited text when given).  Earlier records
    in the audit folder stay."""
    drafts = read_table(spark, base_dir, "report_drafts")
    decisions = read_table(spark, base_dir, "review_decisions")
    approved = approved_cases(drafts, decisions)
    facts = transaction_facts(spark, base_dir, approved, kept_only=True, cfg=cfg).select(
        "transaction_id", "risk_score", "typology"
    )
    rows = approved.join(facts, "transaction_id", "left").select(
        "transaction_id",
        "final_text",
        "edited",
        F.coalesce(F.col("risk_score"), F.lit(0.0)).alias("risk_level"),
        F.coalesce(F.col("typology"), F.lit("N/A")).alias("typology"),
        summary_text(F.col("final_text")).alias("summary"),
        as_of_literal(as_of).alias("logged_at"),
    )
    out = audit_dir or work_dir(spark, "audit_log")
    staged = write_table(rows, work_dir(spark, "review_and_log"))
    append_audit_records(staged.withColumnRenamed("logged_at", "timestamp"), out)
    return staged


def report_text_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each approved case's final text as plain text under its id.

    Files are partitioned by id, so Spark escapes every path character of the
    id ('/', '..', non-ASCII stay inside the output folder), and one task
    writes each id.  The returned rows are the folder read back whole.
    """

    drafts = read_table(spark, base_dir, "report_drafts")
    decisions = read_table(spark, base_dir, "review_decisions")
    cases = approved_cases(drafts, decisions).select("transaction_id", F.col("final_text").alias("text"))
    out = out_dir or work_dir(spark, "report_text_export")
    write_text_export(cases, out)
    return read_text_export(spark, out)


def case_status_upsert(
    spark: SparkSession,
    base_dir: str,
    table_dir: str | None = None,
    batches: list[DataFrame] | None = None,
) -> DataFrame:
    """Merge review decisions into the persistent case-status table.

    The table is seeded with one 'pending' row per drafted id; each merge
    keeps, per id, the greatest (decided_at, decision_id) decision seen so
    far, so merging the same decisions again, or in any split into batches,
    gives the same table.
    """

    table = CaseStatusTable(spark, table_dir or work_dir(spark, "case_status"))
    drafts = read_table(spark, base_dir, "report_drafts")
    table.seed(drafts.select("transaction_id"))
    for batch in batches or [read_table(spark, base_dir, "review_decisions")]:
        table.merge(batch)
    return table.current()


def alert_case_coverage(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where each current alert stands: one row per flagged transfer id with
    its first flagged arrival, highest raw score and typology, how many
    drafts it has and whether the latest failed, the decision in force, and
    whether the audit trail holds it.  The backlog of the report cycle."""

    alerts = transfer_alerts(spark, base_dir, cfg)
    per_id = alerts.groupBy(F.col("transaction_id").cast("string").alias("transaction_id")).agg(
        F.min("received_at").alias("first_flagged"),
        F.max(F.struct("raw_score", "risk_score", "typology")).alias("_top"),
    )
    drafted = latest_drafts(read_table(spark, base_dir, "report_drafts")).select(
        "transaction_id", "drafts", failed(F.col("latest.narrative")).alias("latest_failed")
    )
    force = latest_decisions(spark, base_dir).select("transaction_id", F.col("approved").alias("_approved"), F.lit(True).alias("_decided"))
    logged = read_table(spark, base_dir, "audit_log").groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_records"))
    joined = per_id.join(drafted, "transaction_id", "left").join(force, "transaction_id", "left").join(logged, "transaction_id", "left")
    decision = (
        F.when(F.col("_decided").isNull(), F.lit("none"))
        .when(F.col("_approved") == F.lit(True), F.lit("approved"))
        .when(F.col("_approved") == F.lit(False), F.lit("rejected"))
        .otherwise(F.lit("undecided"))
    )
    return joined.select(
        "transaction_id",
        "first_flagged",
        F.col("_top.raw_score").alias("raw_score"),
        F.col("_top.risk_score").alias("risk_score"),
        F.col("_top.typology").alias("typology"),
        F.coalesce(F.col("drafts"), F.lit(0)).cast("long").alias("drafts"),
        "latest_failed",
        decision.alias("decision"),
        F.col("_records").isNotNull().alias("logged"),
    )


def threshold_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reviewers' decisions replayed at every alert threshold: how many
    approved cases it would raise or miss, and how many rejected ones it would
    raise or spare.

    An id is raised if any of its kept rows deviates by more than the
    threshold, so its greatest deviation tells for all of them.  Decisions on
    ids without a kept row, and those neither approved nor rejected, count
    nowhere."""
    largest = with_zscore(kept_transfers(spark, base_dir)).groupBy(F.col("transaction_id").cast("string").alias("transaction_id")).agg(
        F.max("deviation_score").alias("z")
    )
    judged = largest.join(latest_decisions(spark, base_dir).select("transaction_id", "approved"), "transaction_id", "left")
    approved, rejected = F.col("approved") == F.lit(True), F.col("approved") == F.lit(False)
    counts = {"raised": F.lit(True), "approved_raised": approved, "rejected_raised": rejected}
    totals = judged.agg(
        F.count_if(approved).alias("approved"),
        F.count_if(rejected).alias("rejected"),
        *[F.count_if(which & (F.col("z") > t)).alias(f"{name}_{i}") for i, t in enumerate(SWEEP_THRESHOLDS) for name, which in counts.items()],
    )
    rows = [F.struct(F.lit(t).alias("threshold"), *[F.col(f"{name}_{i}").alias(name) for name in counts]) for i, t in enumerate(SWEEP_THRESHOLDS)]
    return totals.select("approved", "rejected", F.inline(F.array(*rows))).select(
        "threshold",
        "raised",
        "approved_raised",
        (F.col("approved") - F.col("approved_raised")).alias("approved_missed"),
        "rejected_raised",
        (F.col("rejected") - F.col("rejected_raised")).alias("rejected_spared"),
        F.try_divide("approved_raised", F.col("approved_raised") + F.col("rejected_raised")).alias("precision"),
    )

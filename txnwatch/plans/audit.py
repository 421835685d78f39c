"""Jobs over the append-only audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.operators.reviews import failed
from txnwatch.plans.common import transaction_facts
from txnwatch.plans.reviews import latest_decisions
from txnwatch.session import work_dir
from txnwatch.sources.feeds import read_table
from txnwatch.sources.sinks import write_table


def _distinct_records(log: DataFrame) -> DataFrame:
    """Exact copies once (records equal in timestamp and id are identical)."""
    return log.dropDuplicates(["timestamp", "transaction_id"])


def audit_log_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged transaction: how often and when it was logged, and what
    was logged last."""
    log = read_table(spark, base_dir, "audit_log")
    per_record = log.groupBy("timestamp", "transaction_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("risk_level", ignorenulls=False).alias("risk_level"),
        F.first("typology", ignorenulls=False).alias("typology"),
        F.first("summary").alias("summary"),
    )
    return per_record.groupBy("transaction_id").agg(
        F.sum("_copies").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("distinct_records"),
        F.min("timestamp").alias("first_logged"),
        F.max("timestamp").alias("last_logged"),
        F.max(F.struct("timestamp", "risk_level", "typology")).alias("_last"),
        F.count_if(failed(F.col("summary"))).cast("long").alias("failed_summaries"),
    ).select(
        "transaction_id",
        "records",
        "distinct_records",
        "first_logged",
        "last_logged",
        F.col("_last.risk_level").alias("last_risk_level"),
        F.col("_last.typology").alias("last_typology"),
        "failed_summaries",
    )


def audit_log_compaction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audit trail without exact copies, written as a new version; the
    original records are never edited."""
    log = read_table(spark, base_dir, "audit_log")
    out = out_dir or work_dir(spark, "audit_log_compacted")
    return write_table(_distinct_records(log), out)


def audit_log_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved cases never logged, and logged cases never approved."""
    log = read_table(spark, base_dir, "audit_log").groupBy("transaction_id").agg(F.max("timestamp").alias("last_logged"))
    force = latest_decisions(spark, base_dir).select(
        "transaction_id", F.coalesce(F.col("approved"), F.lit(False)).alias("_approved"), F.col("decided_at").alias("last_decided")
    )
    joined = log.join(force, "transaction_id", "full_outer")
    approved = F.coalesce(F.col("_approved"), F.lit(False))
    logged = F.col("last_logged").isNotNull()
    return joined.where(approved != logged).select(
        "transaction_id", approved.alias("approved"), logged.alias("logged"), "last_logged", "last_decided"
    )


def audit_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly view of the trail by typology."""
    log = _distinct_records(read_table(spark, base_dir, "audit_log"))
    return log.groupBy(
        F.trunc(F.to_date("timestamp"), "month").alias("month"), F.coalesce(F.col("typology"), F.lit("N/A")).alias("typology")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("transaction_id").cast("long").alias("cases"),
        F.avg("risk_level").alias("mean_risk"),
        F.count_if(F.col("risk_level") == F.lit(78.45)).cast("long").alias("floored"),
        F.count_if(failed(F.col("summary"))).cast("long").alias("failures"),
    )


def logged_case_recheck(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every logged case scored again with today's transfers: what was logged
    last, what would be logged now, and the first difference that applies.
    Nothing is written to the audit trail."""
    log = read_table(spark, base_dir, "audit_log")
    logged = log.groupBy("transaction_id").agg(F.max(F.struct("timestamp", "risk_level", "typology")).alias("last"))
    facts = transaction_facts(spark, base_dir, logged, kept_only=True, cfg=cfg)
    current = facts.select("transaction_id", F.col("risk_score").alias("current_risk"), F.col("typology").alias("current_typology"), "is_suspicious")
    both = logged.join(current, "transaction_id", "left").withColumns({"logged_risk": F.col("last.risk_level"), "logged_typology": F.col("last.typology")})
    moved = F.abs(F.col("current_risk") - F.col("logged_risk")) >= 0.01
    state = (
        F.when(F.col("is_suspicious").isNull(), "unknown")
        .when(~F.col("is_suspicious"), "no_alert")
        .when(~F.col("current_typology").eqNullSafe(F.col("logged_typology")), "typology_changed")
        .when(F.coalesce(moved, F.lit(True)), "risk_changed")
        .otherwise("same")
    )
    return both.select(
        "transaction_id", F.col("last.timestamp").alias("logged_at"), "logged_risk", "logged_typology", "current_risk", "current_typology", state.alias("state")
    )

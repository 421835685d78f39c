"""Drafting jobs: prompts, narratives through a text backend, the verdicts
of the second pass and of the rule-based fact check, and the records and
reports built from drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, DISCREPANCY_PREFIX, VERIFIED_PREFIX, MonitorConfig
from txnwatch.config import CONNECTION_FAILED_PREFIX, PROCESS_ERROR_PREFIX
from txnwatch.functions.keys import present_key
from txnwatch.operators.evidence import (
    audit_record_columns,
    auditor_prompt,
    case_report_text,
    evidence_reason,
    risk_text,
    rounded_z,
    writer_prompt,
)
from txnwatch.operators.factcheck import fact_check
from txnwatch.operators.inference import TemplateWriter, generate
from txnwatch.operators.reviews import failed, latest_drafts
from txnwatch.plans.alerts import TRANSFER_COLUMNS, evidence_packages
from txnwatch.plans.common import transaction_facts
from txnwatch.session import work_dir
from txnwatch.sources.feeds import read_table
from txnwatch.sources.sinks import write_table


def writer_prompts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The drafting request of every evidence package."""
    ev = evidence_packages(spark, base_dir, cfg=cfg)
    return ev.select(
        "transaction_id",
        writer_prompt(F.col("transaction_id"), F.col("amount"), F.col("risk_score"), F.col("typology"), F.col("reason")).alias(
            "prompt"
        ),
    )


def draft_narratives(
    spark: SparkSession,
    base_dir: str,
    backend=None,
    out_dir: str | None = None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One narrative per evidence package through the configured backend
    (the offline template by default).  Drafts are written once; every later
    step reads that copy, so the backend is never called twice for a row."""
    backend = backend or TemplateWriter()
    prompts = writer_prompts(spark, base_dir, cfg)
    drafted = generate(prompts, "prompt", backend, prefix="d_", partitions=partitions).select(
        "transaction_id",
        F.col("d_backend").alias("backend"),
        F.col("d_status").alias("status"),
        F.col("d_text").alias("narrative"),
        F.col("d_error").alias("error"),
    )
    return write_table(drafted, out_dir or work_dir(spark, "draft_narratives"))


def _usable_drafts(spark: SparkSession, base_dir: str) -> DataFrame:
    drafts = read_table(spark, base_dir, "report_drafts")
    return drafts.where(~failed(F.col("narrative")))


def _facts_json(facts: DataFrame) -> DataFrame:
    """Facts row -> one JSON object: every transfers column (the amount as a
    number, and as amount_text as delivered) plus the evidence values."""
    payload = F.struct(
        *[F.col(c) for c in TRANSFER_COLUMNS],
        F.col("raw_amount").alias("amount_text"),
        rounded_z(F.col("deviation_score")).alias("deviation_score"),
        F.col("risk_score"),
        F.col("typology"),
        evidence_reason(F.col("deviation_score")).alias("reason"),
    )
    return facts.withColumn("facts_json", F.to_json(payload, {"ignoreNullFields": "false"}))


def auditor_prompts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The second-pass check request of every usable draft: the latest kept
    transfers row of its id and its evidence values as one JSON line, beside
    the narrative."""
    drafts = _usable_drafts(spark, base_dir)
    facts = transaction_facts(spark, base_dir, drafts, kept_only=True, cfg=cfg)
    facts = _facts_json(facts).select("transaction_id", "facts_json")
    joined = drafts.join(facts, "transaction_id", "left")
    return joined.select(
        "draft_id", "transaction_id", auditor_prompt(F.col("facts_json"), F.col("narrative")).alias("prompt")
    )


def model_verdict(narrative, audit_note):
    note = F.regexp_replace(F.coalesce(audit_note, F.lit("")), r"^\s+", "")
    return (
        F.when(failed(narrative), F.lit("FAILED_DRAFT"))
        .when(audit_note.isNotNull() & note.startswith(VERIFIED_PREFIX), F.lit("VERIFIED"))
        .when(audit_note.isNotNull() & note.startswith(DISCREPANCY_PREFIX), F.lit("DISCREPANCY"))
        .otherwise(F.lit("UNKNOWN"))
    )


def narrative_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the second-pass check of every draft."""
    drafts = read_table(spark, base_dir, "report_drafts")
    return drafts.select(
        "draft_id", "transaction_id", "backend", model_verdict(F.col("narrative"), F.col("audit_note")).alias("verdict")
    )


def fact_check_drafts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule-based check of every usable draft against its transaction."""
    drafts = _usable_drafts(spark, base_dir)
    return check_drafts(spark, base_dir, drafts, cfg)


def check_drafts(spark: SparkSession, base_dir: str, drafts: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact-check the given drafts (draft_id, transaction_id, narrative)."""
    facts = transaction_facts(spark, base_dir, drafts, kept_only=False, cfg=cfg).select(
        "transaction_id", "amount", "deviation_score", "risk_score", "value_date", F.lit(True).alias("_has_facts")
    )
    joined = drafts.join(facts, "transaction_id", "left").withColumn(
        "_has_facts", F.coalesce(F.col("_has_facts"), F.lit(False))
    )
    return fact_check(joined).select("draft_id", "transaction_id", "id_ok", "amount_ok", "unsupported", "verdict")


def audit_records(spark: SparkSession, base_dir: str, as_of=None, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five-field audit record of every drafted case."""
    drafts = read_table(spark, base_dir, "report_drafts")
    facts = transaction_facts(spark, base_dir, drafts, kept_only=True, cfg=cfg).select(
        "transaction_id", "risk_score", "typology"
    )
    joined = drafts.join(facts, "transaction_id", "left")
    return joined.select(
        *audit_record_columns(F.col("transaction_id"), F.col("risk_score"), F.col("typology"), F.col("narrative"), as_of)
    )


def case_reports(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """One readable summary per drafted transaction, from its latest draft."""
    drafts = read_table(spark, base_dir, "report_drafts")
    latest = latest_drafts(drafts).select(
        "transaction_id", F.col("latest.narrative").alias("narrative"), F.col("latest.audit_note").alias("audit_note")
    )
    facts = transaction_facts(spark, base_dir, drafts, kept_only=True, cfg=cfg).select(
        "transaction_id", F.col("customer_id").alias("_customer"), "risk_score", "typology"
    )
    joined = latest.join(facts, "transaction_id", "left")
    subject = F.coalesce(present_key(F.col("_customer")), F.col("transaction_id"))
    risk = F.coalesce(F.col("risk_score"), F.lit(0.0))
    typ = F.coalesce(F.col("typology"), F.lit("N/A"))
    out = joined.select(
        "transaction_id",
        subject.alias("subject"),
        risk_text(risk).alias("risk_text"),
        typ.alias("typology"),
        "audit_note",
        "narrative",
    )
    return out.withColumn(
        "report",
        case_report_text(
            F.col("transaction_id"), F.col("subject"), F.col("risk_text"), F.col("typology"), F.col("audit_note"), F.col("narrative")
        ),
    )


def draft_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed drafting calls per backend, by kind of failure."""

    d = read_table(spark, base_dir, "report_drafts")
    n = F.col("narrative")
    agg = d.groupBy("backend").agg(
        F.count(F.lit(1)).alias("drafts"),
        F.count_if(F.coalesce(n.startswith(PROCESS_ERROR_PREFIX), F.lit(False))).alias("process_errors"),
        F.count_if(F.coalesce(n.startswith(CONNECTION_FAILED_PREFIX), F.lit(False))).alias("connection_failures"),
    )
    return agg.select(
        "backend",
        F.col("drafts").cast("long"),
        F.col("process_errors").cast("long"),
        F.col("connection_failures").cast("long"),
        ((F.col("process_errors") + F.col("connection_failures")) / F.col("drafts")).alias("failure_rate"),
    )


def verdict_agreement(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model verdict against rule verdict per backend, counted."""
    drafts = _usable_drafts(spark, base_dir)
    model = drafts.select("draft_id", "backend", model_verdict(F.col("narrative"), F.col("audit_note")).alias("model_verdict"))
    rules = check_drafts(spark, base_dir, drafts, cfg).select("draft_id", F.col("verdict").alias("rule_verdict"))
    return (
        model.join(rules, "draft_id")
        .groupBy("backend", "model_verdict", "rule_verdict")
        .agg(F.count(F.lit(1)).cast("long").alias("drafts"))
    )


def draft_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction: how often and when it was drafted, and whether the
    latest draft failed."""
    d = latest_drafts(read_table(spark, base_dir, "report_drafts"))
    return d.select(
        "transaction_id",
        F.col("drafts").cast("long"),
        "first_drafted",
        "last_drafted",
        F.col("latest.draft_id").alias("latest_draft_id"),
        failed(F.col("latest.narrative")).alias("latest_failed"),
        F.col("backends").cast("long"),
    )

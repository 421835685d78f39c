"""End-to-end jobs: the batch report run (its restartable form, and the same
for any transaction table), the investigation of chosen cases, and their review.

    kept transfers → z, flags → scores, typology → evidence → draft + check
      → cases written once → audit records appended from that copy

Model calls are the only per-row Python; they run once per case because the
cases are written before anything else reads them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.functions.keys import present_key
from txnwatch.operators.casestatus import path_exists
from txnwatch.operators.evidence import (
    audit_record_columns,
    evidence_reason,
    rounded_z,
    writer_prompt,
)
from txnwatch.operators.inference import TemplateAuditor, TemplateWriter, draft_and_check
from txnwatch.operators.monitor import scored_alerts
from txnwatch.operators.outliers import kept_rows
from txnwatch.operators.reviews import reviewed_cases
from txnwatch.operators.scoring import spike_pct, spike_sentence
from txnwatch.plans.alerts import TRANSFER_COLUMNS, transfer_alerts
from txnwatch.session import work_dir
from txnwatch.sources.feeds import read_table, resolve_roles
from txnwatch.sources.sinks import append_audit_records, seed_audit_log, write_audit_batch, write_table, write_text_export

# Columns a case carries into the drafting step (everything else stays on
# the JVM side).
DRAFT_INPUT_COLUMNS = set(TRANSFER_COLUMNS) | {
    "deviation_score", "raw_score", "risk_score", "typology", "_prompt", "_facts", "_chunk", "spike_pct", "context", "subject",
}


def with_prompts(alerts: DataFrame, record: list[Column] | None = None) -> DataFrame:
    """Evidence-based drafting prompt and the facts JSON for the check.

    record: the row's own columns among the facts, by default a transfer's."""
    tid = F.col("transaction_id").cast("string")
    reason = evidence_reason(F.col("deviation_score"))
    facts = F.to_json(
        F.struct(
            *(record or [F.col(c) for c in TRANSFER_COLUMNS if c != "transaction_id"]),
            tid.alias("transaction_id"),
            rounded_z(F.col("deviation_score")).alias("rounded_z"),
            F.col("risk_score"),
            F.col("typology"),
            reason.alias("reason"),
        ),
        {"ignoreNullFields": "false"},
    )
    return alerts.withColumn(
        "_prompt", writer_prompt(tid, F.col("amount"), F.col("risk_score"), F.col("typology"), reason)
    ).withColumn("_facts", facts)


def drafted_cases(cases: DataFrame, writer, auditor, partitions: int | None) -> DataFrame:
    narrow = cases.select(*[c for c in cases.columns if c in DRAFT_INPUT_COLUMNS])
    out = draft_and_check(narrow, "_prompt", "_facts", writer, auditor, partitions)
    return out.withColumn("audit_note", F.when(F.col("status") == "ok", F.col("audit_note")))


def _case_rows(drafted: DataFrame, extra: list[str] = (), subject: str = "customer_id") -> DataFrame:
    return drafted.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        subject,
        "amount",
        "deviation_score",
        "raw_score",
        "risk_score",
        "typology",
        *extra,
        "status",
        "narrative",
        "audit_note",
    )


def _write_and_log(cases: DataFrame, out: str, audit: str, as_of) -> DataFrame:
    """Write the cases once and append an audit record for each from that copy."""
    cases = write_table(cases, os.path.join(out, "cases"))
    records = cases.select(
        *audit_record_columns(F.col("transaction_id"), F.col("risk_score"), F.col("typology"), F.col("narrative"), as_of)
    )
    if not cases.isEmpty():
        append_audit_records(records, audit)
    return cases


def batch_report_run(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    audit_dir: str | None = None,
    writer=None,
    auditor=None,
    as_of=None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score every flagged transfer, draft and check a report for each, write
    the cases once and append one audit record per case.

    A failed drafting call stays a case with status 'failed' and its failure
    message as narrative; it gets no second pass.  With no alert nothing is
    written to the audit folder.
    """
    out = out_dir or work_dir(spark, "batch_report_run")
    audit = audit_dir or os.path.join(out, "audit")
    alerts = with_prompts(transfer_alerts(spark, base_dir, cfg))
    drafted = drafted_cases(alerts, writer or TemplateWriter(), auditor or TemplateAuditor(), partitions)
    return _write_and_log(_case_rows(drafted), out, audit, as_of)


def table_report_run(
    df: DataFrame,
    out_dir: str | None = None,
    audit_dir: str | None = None,
    amount_column: str | None = None,
    writer=None,
    auditor=None,
    as_of=None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The batch report run for any transaction table, such as a CSV file.

    Roles come from the column names (see sources.feeds.resolve_roles).
    `subject` is the customer's text, null if it is missing; a table without
    an id column gives cases with the id 'N/A'."""
    roles = resolve_roles(df.columns, amount_override=amount_column)
    out = out_dir or work_dir(df.sparkSession, "table_report_run")
    scored = scored_alerts(kept_rows(df, roles.amount, out=roles.amount), cfg, key=roles.history_key, amount=roles.amount)
    alerts = scored.select(
        F.struct(*df.columns).alias("_record"),
        (F.col(roles.id_column).cast("string") if roles.id_column else F.lit("N/A")).alias("transaction_id"),
        (present_key(F.col(roles.subject).cast("string")) if roles.subject else F.lit(None).cast("string")).alias("subject"),
        F.col(roles.amount).alias("amount"),
        "deviation_score", "raw_score", "risk_score", "typology",
    )
    named = {"transaction_id", "amount", "rounded_z", "risk_score", "typology", "reason"}
    record = [F.col("_record").getField(c).alias(c) for c in df.columns if c.lower() not in named]
    drafted = drafted_cases(with_prompts(alerts, [*record, F.col("amount")]), writer or TemplateWriter(), auditor or TemplateAuditor(), partitions)
    return _write_and_log(_case_rows(drafted, subject="subject"), out, audit_dir or os.path.join(out, "audit"), as_of)


def batch_report_restart(
    spark: SparkSession,
    base_dir: str,
    run_id: str | None = None,
    out_dir: str | None = None,
    audit_dir: str | None = None,
    writer=None,
    auditor=None,
    as_of=None,
    chunks: int = 8,
    max_chunks: int | None = None,
    seed_from_table: bool | None = None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """A batch report run that can stop at any point and resume.

    Cases are split into `chunks` by a hash of (id, received_at), so exact
    repeats share a chunk.  Per chunk: draft, commit the cases
    (`cases/run_id=R/chunk=k`, complete when Spark's _SUCCESS marker exists),
    then write that chunk's audit records into their own subfolder
    (`audit/run_id=R/chunk=k`, overwritten on retry).  A restart skips
    committed chunks without drafting them again and only rewrites missing
    audit chunks, so every case ends with one case row and one audit record
    of the run; records already in the audit folder are never touched.

    max_chunks processes at most that many uncommitted chunks (to stop a run
    early on purpose).  The number of chunks is fixed at the run's first start.
    seed_from_table starts the audit folder with the records of the audit_log
    table; by default only a folder of the job's own is started so.  Returns
    the run's cases.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    out = out_dir or work_dir(spark, "batch_report_restart")
    audit = audit_dir or os.path.join(out, "audit")
    if (audit_dir is None if seed_from_table is None else seed_from_table) and not path_exists(spark, os.path.join(audit, "seed", "_SUCCESS")):
        seed_audit_log(read_table(spark, base_dir, "audit_log"), audit)
    started, chunks = _run_settings(spark, out, run_id, chunks)
    as_of = as_of or started

    # Score once per run: the alerts, their prompts and chunk numbers are
    # written before any drafting, so a restart reuses the same statistics
    # and each chunk reads only its own partition.
    alerts_dir = os.path.join(out, "alerts", f"run_id={run_id}")
    scored = with_prompts(transfer_alerts(spark, base_dir, cfg)).withColumn(
        "_chunk", F.pmod(F.xxhash64("transaction_id", "received_at"), F.lit(chunks)).cast("int")
    )
    if not path_exists(spark, os.path.join(alerts_dir, "_SUCCESS")):
        scored.write.mode("overwrite").partitionBy("_chunk").parquet(alerts_dir)
    alerts = spark.read.schema(scored.schema).parquet(alerts_dir)
    cases_root = os.path.join(out, "cases", f"run_id={run_id}")
    audit_root = os.path.join(audit, f"run_id={run_id}")
    schema = _case_rows(drafted_cases(alerts.limit(0), TemplateWriter(), TemplateAuditor(), None)).schema
    done = 0
    for k in range(chunks):
        case_dir = os.path.join(cases_root, f"chunk={k}")
        audit_chunk = os.path.join(audit_root, f"chunk={k}")
        if not path_exists(spark, os.path.join(case_dir, "_SUCCESS")):
            if max_chunks is not None and done >= max_chunks:
                break
            drafted = drafted_cases(alerts.where(F.col("_chunk") == k), writer or TemplateWriter(), auditor or TemplateAuditor(), partitions)
            write_table(_case_rows(drafted), case_dir)
            done += 1
        if not path_exists(spark, os.path.join(audit_chunk, "_SUCCESS")):
            committed = spark.read.schema(schema).parquet(case_dir)
            write_audit_batch(
                committed.select(
                    *audit_record_columns(
                        F.col("transaction_id"), F.col("risk_score"), F.col("typology"), F.col("narrative"), as_of
                    )
                ),
                audit_chunk,
            )
    committed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(cases_root) if path_exists(
        spark, cases_root
    ) else spark.createDataFrame([], schema)
    return committed.withColumn("run_id", F.lit(run_id))


def _run_settings(spark: SparkSession, out: str, run_id: str, chunks: int):
    """The run's single as_of time and its number of chunks, fixed at its first
    start and read back on restart."""
    import datetime as dt

    path = os.path.join(out, "runs", f"run_id={run_id}")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        spark.createDataFrame([(dt.datetime.now(), chunks)], "as_of timestamp_ntz, chunks int").write.mode("overwrite").parquet(path)
    return tuple(spark.read.parquet(path).first())


def investigate_cases(
    spark: SparkSession,
    base_dir: str,
    ids: DataFrame | list[int] | None = None,
    threshold: float = 2.0,
    writer=None,
    auditor=None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Full review cases with spike context for chosen ids at a chosen
    threshold.  Statistics and customer means cover the whole table; each id
    uses its first flagged row; nothing is logged.  By default every id is
    chosen."""
    cfg = cfg.with_threshold(threshold)
    alerts = transfer_alerts(spark, base_dir, cfg)
    if ids is not None:
        if isinstance(ids, list):
            ids = spark.createDataFrame([(int(i),) for i in ids], "transaction_id bigint")
        alerts = alerts.join(ids.select("transaction_id").distinct(), "transaction_id", "left_semi")
    payload = [c for c in alerts.columns if c not in ("transaction_id", "received_at")]
    first = alerts.groupBy("transaction_id").agg(F.min(F.struct("received_at", *payload)).alias("_r"))
    first = first.select("transaction_id", "_r.*")
    with_context = first.withColumn("spike_pct", spike_pct(F.col("amount"), F.col("customer_mean"))).withColumn(
        "context", spike_sentence(F.col("spike_pct"))
    )
    drafted = drafted_cases(with_prompts(with_context), writer or TemplateWriter(), auditor or TemplateAuditor(), partitions)
    return _case_rows(drafted, extra=["spike_pct", "context"])


def log_reviewed_cases(
    cases: DataFrame, decisions: DataFrame, out_dir: str, audit_dir: str | None = None, as_of=None
) -> DataFrame:
    """Apply reviewers' decisions to the written cases of a run, one per id.

    Approved cases, and no others, get an audit record with the risk and
    typology the reviewer saw, and a plain-text file of their final text.
    Earlier audit records stay.  Returns every case with its decision."""
    reviewed = write_table(reviewed_cases(cases, decisions), os.path.join(out_dir, "reviewed"))
    approved = reviewed.where("decision = 'approved'")
    if not approved.isEmpty():
        records = approved.select(
            *audit_record_columns(F.col("transaction_id"), F.col("risk_score"), F.col("typology"), F.col("final_text"), as_of)
        )
        append_audit_records(records, audit_dir or os.path.join(out_dir, "audit"))
        write_text_export(approved.select("transaction_id", F.col("final_text").alias("text")), os.path.join(out_dir, "texts"))
    return reviewed


def reviewed_case_run(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    audit_dir: str | None = None,
    writer=None,
    auditor=None,
    as_of=None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Draft a case for every flagged transfer id, apply the decisions in force
    to those very cases, and log and export the approved ones."""
    out = out_dir or work_dir(spark, "reviewed_case_run")
    drafted = investigate_cases(spark, base_dir, None, cfg.threshold, writer, auditor, partitions, cfg)
    cases = write_table(drafted, os.path.join(out, "cases"))
    reviewed = log_reviewed_cases(cases, read_table(spark, base_dir, "review_decisions"), out, audit_dir, as_of)
    return reviewed.select("transaction_id", "amount", "risk_score", "typology", "spike_pct", "decision", "reviewer", "edited", "final_text")

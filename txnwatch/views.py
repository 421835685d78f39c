"""Jobs as SQL views, for analysts who work in Spark SQL.

    from txnwatch.views import register_views
    register_views(spark, "/data/feeds", ["risk_scoring", "customer_risk_profile"])
    spark.sql("SELECT typology, count(*) FROM risk_scoring GROUP BY typology")

Views are lazy: a job runs when a query reads its view.  By default two
kinds of jobs are left out: those that write (ingestion, report runs,
streams), since reading their view would write again, and those that do
work while the plan is built (model fitting, the iterative trim, quantile
bounds of global positions).  Name them explicitly to register them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnwatch.cli import job_names
from txnwatch.plans import feeds, jobs, reviews
from txnwatch.streaming import jobs as streams

# Jobs whose evaluation writes files; registered only when named.
WRITING_JOBS = {
    fn.__name__
    for fn in (
        feeds.validate_transfers, feeds.canonical_transactions, feeds.ingest_transfers, feeds.ingest_wire_payments,
        feeds.ingest_remittances, reviews.review_and_log, reviews.report_text_export, reviews.case_status_upsert,
        jobs.batch_report_run, jobs.batch_report_restart,
    )
} | {n for n in vars(streams) if n.startswith("stream_")} | {"audit_log_compaction", "draft_narratives", "daily_amount_sketches"}


# Jobs that run Spark actions while their DataFrame is being built.
EAGER_JOBS = {
    "approval_model", "draft_verdict_model", "learned_anomaly_scores", "iterative_outlier_trim",
    "flagged_ids", "risk_distribution", "repeat_alert_customers", "round_trip_flows", "account_risk_spread",
    "dense_payment_rings", "customer_name_matches", "alert_attribute_sets", "dormant_account_alerts",
}


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register jobs as temporary views named after them; returns the names."""
    registry = job_names()
    chosen = names if names is not None else sorted(n for n in registry if n not in WRITING_JOBS | EAGER_JOBS)
    for name in chosen:
        registry[name](spark, tables_dir).createOrReplaceTempView(name)
    return chosen

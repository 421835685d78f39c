"""Cases of the live transfer feed, each judged once on the day it arrives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.functions.keys import present_key
from txnwatch.operators.casestatus import path_exists
from txnwatch.operators.evidence import audit_record_columns
from txnwatch.operators.inference import TemplateAuditor, TemplateWriter
from txnwatch.operators.outliers import kept_rows, merge_moments
from txnwatch.operators.scoring import with_scores
from txnwatch.plans.jobs import drafted_cases, with_prompts
from txnwatch.session import work_dir
from txnwatch.sources.feeds import TRANSFERS_SCHEMA, table_path
from txnwatch.sources.sinks import write_audit_batch, write_table
from txnwatch.streaming.common import epoch_dir, file_stream, read_epochs, run_to_end, state_before, stream_id

DAY_STATE = "day date, n long, mean double, squares double"
CUSTOMER_STATE = "customer_id string, day date, n long, total double"
LIVE_CASES = (
    "transaction_id long, received_at timestamp_ntz, customer_id string, amount double, deviation_score double, "
    "raw_score double, risk_score double, typology string, status string, narrative string, audit_note string"
)


def live_case_run(
    spark: SparkSession,
    base_dir: str,
    work: str | None = None,
    audit_dir: str | None = None,
    files_per_trigger: int | None = None,
    writer=None,
    auditor=None,
    partitions: int | None = None,
    cfg: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Judge every transfer as it arrives against all that were received before
    its day, and draft, check and log a case for each alert.

    The feed comes in the order of received_at, in batches of any size.  As a
    day's own rows never count, the split into batches changes nothing, and a case
    is final.  Repeats of a row count once if they arrive within a day; rows without
    a received_at have no day and are left out.  The state
    is one row of moments a day, and for each customer the totals of the newest
    day and of all before it.  A batch that is repeated after a failure keeps the
    cases it has written and replaces its own audit records."""
    work = work or work_dir(spark, "live_case_run")
    audit = audit_dir or os.path.join(work, "audit")
    checkpoint = os.path.join(work, "checkpoint")
    days_root, customers_root, cases_root = (os.path.join(work, p) for p in ("days", "customers", "cases"))
    feed = file_stream(spark, table_path(base_dir, "transfers"), TRANSFERS_SCHEMA, files_per_trigger)
    timed = feed.where("received_at is not null").withColumn("_at", F.col("received_at").cast("timestamp")).withWatermark("_at", "1 day")
    once = timed.dropDuplicates(["transaction_id", "received_at", "_at"]).drop("_at")

    columns = spark.createDataFrame([], LIVE_CASES).schema

    def judge(rows: DataFrame, epoch: int) -> DataFrame:
        """The flagged rows, scored, after the state has taken in the batch."""
        # The driver gets one row for each calendar day.
        days = {r.day: (r.n, r.mean, r.squares) for r in state_before(spark, days_root, DAY_STATE, epoch).collect()}
        arrived = rows.groupBy("day").agg(F.count("*").alias("n"), F.avg("amount").alias("mean"), F.var_pop("amount").alias("variance")).collect()
        for r in arrived:
            days[r.day] = merge_moments(days.get(r.day, (0, 0.0, 0.0)), (r.n, r.mean, r.variance * r.n))
        write_table(spark.createDataFrame([(day, *m) for day, m in days.items()], DAY_STATE).coalesce(1), epoch_dir(days_root, epoch))
        history, seen = [], (0, 0.0, 0.0)
        for day in sorted(days):
            n, mean, squares = seen
            if n > 1 and squares > 0:
                history.append((day, mean, (squares / (n - 1)) ** 0.5))
            seen = merge_moments(seen, days[day])

        named = rows.select(present_key(F.col("customer_id")).alias("customer_id"), "day", "amount").where("customer_id is not null")
        daily = named.groupBy("customer_id", "day").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
        known = state_before(spark, customers_root, CUSTOMER_STATE, epoch).unionByName(daily)
        newest = max(days, default=None)
        settled = F.when(F.col("day") == F.lit(newest), F.col("day")).otherwise(F.lit("0001-01-01").cast("date"))
        totals = [F.sum("n").alias("n"), F.sum("total").alias("total")]
        write_table(known.groupBy("customer_id", settled.alias("day")).agg(*totals), epoch_dir(customers_root, epoch))

        before = Window.partitionBy("_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        means = known.groupBy(F.col("customer_id").alias("_key"), "day").agg(*totals).select(
            "_key", "day", (F.sum("total").over(before) / F.sum("n").over(before)).alias("customer_mean")
        )
        statistics = F.broadcast(spark.createDataFrame(history, "day date, _mean double, _std double"))
        judged = rows.join(statistics, "day").withColumn("deviation_score", (F.col("amount") - F.col("_mean")) / F.col("_std"))
        flagged = judged.where(F.col("deviation_score") > cfg.threshold).withColumn("_key", present_key(F.col("customer_id")))
        return with_scores(flagged.join(means, ["_key", "day"], "left"), F.col("_mean"), cfg)

    def handle(batch: DataFrame, epoch: int) -> None:
        written = epoch_dir(cases_root, epoch)
        if not path_exists(spark, os.path.join(written, "_SUCCESS")):
            rows = kept_rows(batch, "amount").withColumn("day", F.to_date("received_at")).persist()
            drafted = drafted_cases(with_prompts(judge(rows, epoch)), writer or TemplateWriter(), auditor or TemplateAuditor(), partitions)
            write_table(drafted.select(*columns.names), written)
            rows.unpersist()
        cases = spark.read.schema(columns).parquet(written)
        records = cases.select(*audit_record_columns(F.col("transaction_id"), F.col("risk_score"), F.col("typology"), F.col("narrative")))
        write_audit_batch(records, os.path.join(audit, "live", f"stream={stream_id(spark, checkpoint)}", f"epoch={epoch:012d}"))

    run_to_end(once.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_epochs(spark, cases_root, columns).drop("epoch")

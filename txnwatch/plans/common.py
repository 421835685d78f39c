"""Shared inputs of the transfer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG
from txnwatch.functions.amounts import clean_amount
from txnwatch.functions.dates import parse_value_date
from txnwatch.operators.monitor import score_rows
from txnwatch.operators.outliers import kept_rows
from txnwatch.plans.feeds import latest_per_id
from txnwatch.sources.feeds import read_table


def kept_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transfers row whose amount cleans, repeats kept, amount as a
    double.  All other columns as delivered."""
    return kept_rows(read_table(spark, base_dir, "transfers"), "amount")


def transaction_facts(
    spark: SparkSession,
    base_dir: str,
    ids: DataFrame | None,
    kept_only: bool,
    earliest: bool = False,
    cfg=None,
) -> DataFrame:
    """The transfers row that stands for each text id in `ids` (every id if
    None), scored.

    kept_only: choose among rows whose amount cleans (else among all rows,
    and an unclean amount is null).  earliest: the least received_at instead
    of the greatest.  The row is scored against the whole feed (z, flag,
    points, risk, typology) whether it is flagged or not.  Output carries
    `transaction_id` as text plus value_date, and the amount's text as raw_amount.
    """

    cfg = cfg or DEFAULT_CONFIG
    t = read_table(spark, base_dir, "transfers")
    t = t.withColumn("raw_amount", F.col("amount"))
    t = kept_rows(t, "amount") if kept_only else t.withColumn("amount", clean_amount(F.col("amount")))
    t = t.withColumn("transaction_id", F.col("transaction_id").cast("string"))
    if ids is not None:
        wanted = ids.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
        t = t.join(wanted, "transaction_id", "left_semi")
    chosen = latest_per_id(t, "transaction_id", "received_at", earliest)
    kept = kept_transfers(spark, base_dir)
    scored = score_rows(chosen, kept, cfg, key="customer_id", restrict_history=ids is not None)
    return scored.withColumn("value_date", parse_value_date(F.col("date")))

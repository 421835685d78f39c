"""What lies beyond single alerts: lasting changes of customers, periods
answered from stored daily summaries, and what alerts have in common."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MISSING_KEY_TOKENS, MonitorConfig
from txnwatch.functions.dates import parse_value_date
from txnwatch.functions.keys import normalize_label, present_key, trimmed_key
from txnwatch.operators import sketches
from txnwatch.operators.outliers import with_zscore
from txnwatch.operators.shifts import level_shifts
from txnwatch.plans.common import kept_transfers
from txnwatch.plans.patterns import dated_transfers
from txnwatch.session import work_dir
from txnwatch.sources.sinks import write_table


def customer_change_points(spark: SparkSession, base_dir: str, baseline: int = 10, slack: float = 0.5, limit: float = 5.0) -> DataFrame:
    """Days from which a customer moves lastingly larger amounts than before."""
    days = dated_transfers(spark, base_dir).groupBy("customer_id", "value_date").agg(F.sum("amount").alias("total")).where("total > 0")
    found = level_shifts(days.withColumn("x", F.log("total")), "customer_id", "value_date", "x", baseline, slack, limit)
    return found.select(
        F.col("key").alias("customer_id"), F.col("alarm").alias("alarm_date"), F.col("change").alias("change_date"),
        F.exp("usual").alias("usual_amount"), F.exp("new").alias("new_amount"),
    )


def daily_amount_sketches(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Transactions, customers and amount quantiles of each month, from one small
    stored summary for each value date.  store: a folder of summaries to which
    these transfers are added; a new one if not given."""
    store = store or work_dir(spark, "daily_amounts")
    kept = kept_transfers(spark, base_dir).withColumn("value_date", parse_value_date(F.col("date"))).where("value_date is not null")
    sketches.add_days(kept.select("value_date", present_key(F.col("customer_id")).alias("customer"), "amount"), store)
    months = sketches.stored_days(spark, store).withColumn("value_month", F.trunc("value_date", "month"))
    return sketches.summary(months, "value_month", {"median_amount": 0.5, "p95_amount": 0.95, "p99_amount": 0.99})


ATTRIBUTES = ("customer_id", "country", "transaction_type", "value_month")


def alert_attribute_sets(spark: SparkSession, base_dir: str, min_share: float = 0.02, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Combinations of customer, country, transaction type and month that at
    least min_share of all alerts carry, with how much more common they are among
    alerts than among all transfers."""
    label = lambda c: F.when(~normalize_label(F.col(c)).isin([x.lower() for x in MISSING_KEY_TOKENS]), normalize_label(F.col(c)))
    key = trimmed_key(F.col("customer_id"))
    flagged = with_zscore(kept_transfers(spark, base_dir), threshold=cfg.threshold)
    rows = flagged.select(
        F.when(~F.upper(key).isin(*MISSING_KEY_TOKENS), key).alias("customer_id"), label("country").alias("country"), label("transaction_type").alias("transaction_type"),
        F.trunc(parse_value_date(F.col("date")), "month").alias("value_month"), F.col("is_suspicious").cast("long").alias("alert"),
    )
    # One row for each combination that occurs, which all sets are counted from.
    combined = write_table(rows.groupBy(*ATTRIBUTES).agg(F.sum("alert").alias("alerts"), F.count("*").alias("txn_count")), work_dir(spark, "alert_attributes"))
    total = combined.select(F.struct(F.sum("alerts").alias("alerts"), F.sum("txn_count").alias("rows"))).scalar()
    sets = None
    for size in range(1, len(ATTRIBUTES) + 1):
        for chosen in combinations(ATTRIBUTES, size):
            counted = combined.dropna(subset=list(chosen)).groupBy(*chosen).agg(F.sum("alerts").alias("alerts"), F.sum("txn_count").alias("txn_count"))
            one = counted.select(*[F.col(c) if c in chosen else F.lit(None).cast(combined.schema[c].dataType).alias(c) for c in ATTRIBUTES], "alerts", "txn_count")
            sets = one if sets is None else sets.union(one)
    common = sets.where((F.col("alerts") > 0) & (F.col("alerts") >= min_share * total.getField("alerts")))
    return common.withColumn("lift", (F.col("alerts") / total.getField("alerts")) / (F.col("txn_count") / total.getField("rows")))

"""Patterns over time and between parties: split deposits, bursts of
transactions, accounts that collect from many payers, alerts that share a party,
alerts as each day's run saw them, alerts waiting for a decision, and alerts of
feeds that arrive as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnwatch.config import DEFAULT_CONFIG, MISSING_KEY_TOKENS, MonitorConfig
from txnwatch.functions.dates import parse_value_date
from txnwatch.functions.keys import normalize_label, present_key, trimmed_key
from txnwatch.operators.components import components
from txnwatch.operators.monitor import scored_alerts
from txnwatch.operators.outliers import kept_rows, merge_moments
from txnwatch.operators.scoring import with_scores
from txnwatch.plans.common import kept_transfers, transaction_facts
from txnwatch.plans.feeds import dedupe_transfers
from txnwatch.plans.reviews import latest_decisions
from txnwatch.session import work_dir
from txnwatch.sources.csv import read_transactions_csv
from txnwatch.sources.feeds import TRANSFERS_SCHEMA, read_table
from txnwatch.sources.sinks import write_table


def dated_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transfer id once, with a clean amount, a trimmed customer and a
    value date; rows that lack one of these are left out."""
    rows = kept_rows(dedupe_transfers(spark, base_dir), "amount")
    dated = rows.withColumns({"customer_id": trimmed_key(F.col("customer_id")), "value_date": parse_value_date(F.col("date"))})
    return dated.where("customer_id is not null and value_date is not null")


def structuring_candidates(
    spark: SparkSession, base_dir: str, line: float = 10_000.0, lower: float = 9_000.0, max_gap_days: int = 3, min_deposits: int = 2
) -> DataFrame:
    """Runs of deposits just under the reporting line: a customer's deposits
    of `lower` up to `line` belong to one run while each falls at most
    max_gap_days after the one before."""
    deposits = dated_transfers(spark, base_dir).where(
        normalize_label(F.col("transaction_type")).isin("cash_deposit", "inbound") & (F.col("amount") >= lower) & (F.col("amount") < line)
    )
    # One row per customer and day, so that a busy customer stays small.
    days = deposits.groupBy("customer_id", "value_date").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    order = Window.partitionBy("customer_id").orderBy("value_date")
    apart = F.datediff("value_date", F.lag("value_date").over(order)) > max_gap_days
    runs = days.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_run", F.sum("_new").over(order))
    return (
        runs.groupBy("customer_id", "_run")
        .agg(F.min("value_date").alias("first_date"), F.max("value_date").alias("last_date"), F.sum("n").alias("deposits"), F.sum("amount").alias("total_amount"))
        .where(F.col("deposits") >= min_deposits)
        .drop("_run")
    )


def velocity_alerts(spark: SparkSession, base_dir: str, ratio: float = 3.0) -> DataFrame:
    """Days on which a customer made more than `ratio` times as many
    transactions as on their average active day."""
    days = dated_transfers(spark, base_dir).groupBy("customer_id", "value_date").agg(F.count("*").alias("txn_count"))
    with_average = days.withColumn("daily_average", F.avg("txn_count").over(Window.partitionBy("customer_id")))
    return with_average.withColumn("ratio", F.col("txn_count") / F.col("daily_average")).where(F.col("ratio") > ratio)


def alert_to_decision_times(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours from an alert's first draft to the decision in force, and how
    many alerts still wait for one, by typology and reviewer."""
    drafts = read_table(spark, base_dir, "report_drafts").groupBy("transaction_id").agg(F.min("drafted_at").alias("drafted_at"))
    facts = transaction_facts(spark, base_dir, drafts, kept_only=True, cfg=cfg).select("transaction_id", "typology")
    decisions = latest_decisions(spark, base_dir).select("transaction_id", "approved", "reviewer", "decided_at")
    alerts = drafts.join(facts, "transaction_id", "left").join(decisions, "transaction_id", "left")
    decided = F.col("approved").isNotNull()
    hours = F.timestamp_diff("MICROSECOND", F.col("drafted_at"), F.col("decided_at")) / 3.6e9
    timed = F.when(decided & (F.col("decided_at") >= F.col("drafted_at")), hours)
    return alerts.groupBy(F.coalesce("typology", F.lit("N/A")).alias("typology"), "reviewer").agg(
        F.count_if(decided).alias("decided"), F.count_if(~decided).alias("waiting"), F.avg(timed).alias("mean_hours"), F.median(timed).alias("median_hours")
    )


def receiver_fan_in(spark: SparkSession, base_dir: str, days: int = 7, min_payers: int = 5) -> DataFrame:
    """Receiving accounts that many distinct customers paid within `days`
    days, over all feeds, with the earliest window of the most payers."""
    receivers = read_table(spark, base_dir, "payment_receivers").groupBy("payment_id").agg(F.max_by("receiver_account", "instruction_id").alias("receiver"))

    def payments(table: str, key: str, payer: str, amount: str, date: str) -> DataFrame:
        rows = kept_rows(read_table(spark, base_dir, table).dropDuplicates([key]), amount)
        return rows.select(F.col(key).alias("payment_id"), F.col(payer).alias("payer"), F.col(date).alias("date")).join(receivers, "payment_id").select("payer", "receiver", "date")

    transfers = kept_rows(dedupe_transfers(spark, base_dir), "amount").select(F.col("customer_id").alias("payer"), F.col("receiver_account").alias("receiver"), "date")
    every = transfers.union(payments("wire_payments", "transaction_id", "customer_name", "amount", "date")).union(payments("remittances", "id", "client", "value", "txn_date"))
    named = every.select(normalize_label(F.col("payer")).alias("payer"), F.regexp_replace("receiver", r"^\s+|\s+$", "").alias("receiver_account"), parse_value_date(F.col("date")).alias("day"))
    missing = [x.lower() for x in MISSING_KEY_TOKENS]
    real = named.where(~F.col("payer").isin(missing) & ~F.lower("receiver_account").isin(missing) & (F.col("payer") != F.lower("receiver_account")) & F.col("day").isNotNull())
    # A payer is in the windows that end on a paying day or up to days - 1 later, but
    # only until the next one, from which the windows count that day.  So two changes
    # for each day, summed per receiver and date, tell the payers of all windows.
    daily = real.groupBy("receiver_account", "payer", "day").agg(F.count("*").alias("n"))
    next_day = F.lead("day").over(Window.partitionBy("receiver_account", "payer").orderBy("day"))
    past = F.date_add("day", days)
    spans = daily.select("receiver_account", "day", "n", past.alias("past"), F.least(next_day, past).alias("until"))
    none = F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.col("day").alias("window_end"), F.lit(1).cast("long").alias("payers"), F.col("n").alias("payments")),
        F.struct(F.col("until").alias("window_end"), F.lit(-1).cast("long").alias("payers"), none.alias("payments")),
        F.struct(F.col("past").alias("window_end"), none.alias("payers"), (-F.col("n")).alias("payments")),
    )
    dated = spans.select("receiver_account", F.inline(changes)).groupBy("receiver_account", "window_end").agg(F.sum("payers").alias("payers"), F.sum("payments").alias("payments"))
    so_far = Window.partitionBy("receiver_account").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    windows = dated.select("receiver_account", "window_end", F.sum("payers").over(so_far).alias("payers"), F.sum("payments").over(so_far).alias("payments"))
    best = windows.where(F.col("payers") >= min_payers).groupBy("receiver_account").agg(F.max(F.struct("payers", (-F.unix_date("window_end")).alias("_end"), "payments")).alias("b"))
    return best.select("receiver_account", "b.payers", F.date_from_unix_date(-F.col("b._end")).alias("window_end"), "b.payments")


def linked_alert_groups(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups of alerted transfer ids that share a customer or account, directly
    or through other alerts: one row per id, with its group's smallest id, number
    of ids and parties, and amount (exact repeats once)."""
    found = scored_alerts(kept_rows(read_table(spark, base_dir, "transfers"), "amount"), cfg).dropDuplicates(["transaction_id", "received_at"])
    parties = F.array_distinct(F.array_compact(F.array(*[trimmed_key(F.col(c)) for c in ("customer_id", "sender_account", "receiver_account")])))
    alerts = write_table(found.select("transaction_id", "amount", parties.alias("parties")), work_dir(spark, "linked_alerts"))
    # An id is linked to the smallest id of each of its parties, so a party of
    # many alerts gives one link for each and not one for every pair.
    named = alerts.select("transaction_id", F.explode("parties").alias("party")).distinct()
    smallest = named.groupBy("party").agg(F.min("transaction_id").alias("first_id"))
    links = named.join(smallest, "party").select(F.col("transaction_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(links).select(F.col("node").alias("transaction_id"), F.col("component").alias("_group"))
    ids = alerts.groupBy("transaction_id").agg(F.sum("amount").alias("amount")).join(groups, "transaction_id", "left")
    grouped = ids.withColumn("group_id", F.coalesce("_group", "transaction_id")).drop("_group")
    size = grouped.groupBy("group_id").agg(F.count("*").alias("group_alerts"), F.sum("amount").alias("group_amount"))
    # All ids of a party are in one group, so its smallest id tells which.
    members = smallest.join(grouped, F.col("first_id") == F.col("transaction_id")).groupBy("group_id").agg(F.count("*").alias("group_parties"))
    return grouped.join(size, "group_id").join(members, "group_id", "left").select(
        "transaction_id", "group_id", "group_alerts", F.coalesce("group_parties", F.lit(0)).cast("long").alias("group_parties"), "group_amount"
    )


def daily_run_replay(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The alerts that one run per day of arrival would have raised: each day's
    rows judged against all rows received up to its end, and no later ones."""
    kept = kept_transfers(spark, base_dir).withColumn("run_date", F.to_date("received_at"))
    # The driver gets one row for each calendar day.
    days = kept.groupBy("run_date").agg(F.count("*").alias("n"), F.avg("amount").alias("mean"), F.var_pop("amount").alias("variance")).orderBy("run_date").collect()
    runs, seen = [], (0, 0.0, 0.0)
    for day in days:
        seen = merge_moments(seen, (day.n, day.mean, day.variance * day.n))
        n, mean, squares = seen
        if n > 1 and squares > 0:
            runs.append((day.run_date, mean, (squares / (n - 1)) ** 0.5))
    statistics = F.broadcast(spark.createDataFrame(runs, "run_date date, _mean double, _std double"))
    judged = kept.join(statistics, "run_date").withColumn("deviation_score", (F.col("amount") - F.col("_mean")) / F.col("_std"))
    flagged = judged.where(F.col("deviation_score") > cfg.threshold).withColumn("_key", present_key(F.col("customer_id")))
    # A customer has one row for each day, however many transfers.
    daily = kept.groupBy(present_key(F.col("customer_id")).alias("_key"), "run_date").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    so_far = Window.partitionBy("_key").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    means = daily.where("_key is not null").select("_key", "run_date", (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("customer_mean"))
    return with_scores(flagged.join(means, ["_key", "run_date"], "left"), F.col("_mean"), cfg).select(
        "run_date", "transaction_id", "received_at", "customer_id", "amount", "deviation_score", "raw_score", "risk_score", "typology"
    )


def csv_transfer_alerts(spark: SparkSession, path: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The alerts of a transfer feed that lies in CSV files, each with its
    place among all rows by file name and line.  A missing path is an error."""
    scanned = read_transactions_csv(spark, path, TRANSFERS_SCHEMA, missing=())
    rows = write_table(scanned.withColumn("_part", F.substring_index("row_ord", "\n", 2)).withColumn("_row", F.substring_index("row_ord", "\n", -1).cast("long")), work_dir(spark, "csv_transfers"))
    # One row for each part of a file that a task has read; its rows are numbered without gaps.
    parts = rows.groupBy("_part").agg(F.count("*").alias("n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = scored_alerts(kept_rows(rows, "amount"), cfg, key="customer_id").join(F.broadcast(parts.withColumn("_before", before)), "_part")
    return placed.select(
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("position"), "transaction_id", present_key(F.col("customer_id")).alias("customer_id"),
        "amount", "deviation_score", "raw_score", "risk_score", "typology",
    )

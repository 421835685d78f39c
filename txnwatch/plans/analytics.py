"""Reports over the scored transfer feed: profiles, rollups, skew, threshold
tuning, incremental loads, and approximate summaries."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnwatch.config import (
    DEFAULT_CONFIG,
    HIGH_VALUE_LABEL,
    SIGNIFICANT_LABEL,
    STANDARD_LABEL,
    MonitorConfig,
)
from txnwatch.functions.dates import parse_value_date
from txnwatch.functions.keys import normalize_label, present_key
from txnwatch.operators.monitor import scored_alerts
from txnwatch.operators.ordering import with_position
from txnwatch.operators.outliers import Population, flag, kept_rows, population, with_zscore, zscore
from txnwatch.operators.scoring import base_points, history_points, peer_points, typology
from txnwatch.plans.common import kept_transfers
from txnwatch.plans.feeds import canonical_frame
from txnwatch.session import work_dir
from txnwatch.sources.feeds import FEED_LAYOUTS, read_table, resolve_roles
from txnwatch.sources.sinks import write_table

SEVERITY = {HIGH_VALUE_LABEL: 3, SIGNIFICANT_LABEL: 2, STANDARD_LABEL: 1}


def customer_risk_profile(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """One risk profile per customer: activity, alerts, worst deviation, worst
    raw score and most severe typology.

    One grouped aggregate, no join: within a customer the raw score and the
    typology never decrease as the amount grows (for alerts z > t >= 0), so
    the worst alert is the customer's largest alerted amount, scored after
    the aggregate against the customer's own mean.
    """
    if cfg.threshold < 0:
        raise ValueError("customer_risk_profile assumes a non-negative threshold")
    kept = kept_transfers(spark, base_dir)
    pop = population(kept)
    scored = with_zscore(kept, pop, cfg.threshold)
    amount, z = F.col("amount"), F.col("deviation_score")
    per = (
        scored.withColumn("customer_id", present_key(F.col("customer_id")))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.avg(amount).alias("mean_amount"),
            F.count_if(F.col("is_suspicious")).alias("alerts"),
            F.max(z).alias("max_deviation"),
            F.max(F.when(F.col("is_suspicious"), amount)).alias("_top"),
        )
    )
    top = F.col("_top")
    top_z = zscore(top, pop)
    raw = base_points(top_z, cfg) + history_points(top, F.col("mean_amount"), cfg) + peer_points(top, pop.mean, cfg) + F.lit(
        cfg.constant_points
    )
    return per.select(
        "customer_id",
        F.col("txn_count").cast("long"),
        "mean_amount",
        F.col("alerts").cast("long"),
        "max_deviation",
        F.when(top.isNotNull(), raw).alias("max_raw_score"),
        F.when(top.isNotNull(), typology(top_z, cfg)).alias("worst_typology"),
    )


def _distinct_alerts(spark: SparkSession, base_dir: str, threshold: float) -> DataFrame:
    """Flagged kept transfers with exact repeats counted once."""
    flagged = with_zscore(kept_transfers(spark, base_dir), threshold=threshold).where("is_suspicious")
    return flagged.dropDuplicates(["transaction_id", "received_at"])


def repeat_alert_customers(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Customers with two or more alerts, ranked by alerted money."""
    alerts = _distinct_alerts(spark, base_dir, threshold).withColumn("customer_id", present_key(F.col("customer_id")))
    per = (
        alerts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.sum("amount").alias("alerted_amount"),
            F.min("received_at").alias("first_alert"),
            F.max("received_at").alias("last_alert"),
        )
        .where(F.col("alerts") >= 2)
    )
    ranked = with_position(per, [("alerted_amount", False), ("customer_id", True)], out="rank")
    return ranked.select(
        "customer_id", F.col("alerts").cast("long"), "alerted_amount", "first_alert", "last_alert", "rank"
    )


def alerts_by_country(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Alert counts, alerted money and alert rate per country, spelling
    variants merged."""
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=threshold)
    flagged = F.col("is_suspicious")
    return (
        scored.groupBy(normalize_label(F.col("country")).alias("country"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(flagged).alias("alerts"),
            F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0.0)).alias("alerted_amount"),
        )
        .select(
            "country",
            F.col("txn_count").cast("long"),
            F.col("alerts").cast("long"),
            "alerted_amount",
            (F.col("alerts") / F.col("txn_count")).alias("alert_rate"),
        )
    )


def daily_alert_volume(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Per value date: transactions, money, alerts and alerted money."""
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=threshold)
    flagged = F.col("is_suspicious")
    return scored.groupBy(parse_value_date(F.col("date")).alias("value_date")).agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(flagged).cast("long").alias("alerts"),
        F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0.0)).alias("alerted_amount"),
    )


def account_alert_counts(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Receiving accounts that collected alerted money, with their distinct
    senders and customers."""
    alerts = _distinct_alerts(spark, base_dir, threshold).where(F.col("receiver_account").isNotNull())
    return alerts.groupBy("receiver_account").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.sum("amount").alias("alerted_amount"),
        F.count_distinct("sender_account").cast("long").alias("senders"),
        F.count_distinct(present_key(F.col("customer_id"))).cast("long").alias("customers"),
    )


def alert_delta_after_load(
    spark: SparkSession, base_dir: str, cutoff: str = "2025-10-01 00:00:00", threshold: float = 2.0
) -> DataFrame:
    """Alerts a new load adds or removes: flags over the rows received up to
    `cutoff` against flags over all rows (every z depends on the whole
    batch)."""
    kept = kept_transfers(spark, base_dir)
    c = F.lit(cutoff).cast("timestamp_ntz")
    before_pop = population(kept.where(F.col("received_at") <= c))
    after_pop = population(kept)
    amount = F.col("amount")
    received_before = F.col("received_at") <= c
    rows = kept.select(
        "transaction_id",
        "received_at",
        F.when(received_before, zscore(amount, before_pop)).alias("before_z"),
        zscore(amount, after_pop).alias("after_z"),
    )
    rows = rows.withColumn("before_flag", received_before & flag(F.col("before_z"), threshold)).withColumn(
        "after_flag", flag(F.col("after_z"), threshold)
    )
    changed = rows.where(F.col("before_flag") != F.col("after_flag")).dropDuplicates(["transaction_id", "received_at"])
    return changed.select(
        "transaction_id",
        "received_at",
        "before_flag",
        "after_flag",
        F.when(F.col("after_flag"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        "before_z",
        "after_z",
    )


def monthly_alerts(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Flag transfers against their value month's own statistics, beside the
    whole-table flag.

    The per-month statistics hold one row per calendar month present (at most
    twelve per year of four-digit dates), a proven bound, so they are
    broadcast to the rows instead of shuffling every row by month.
    """
    kept = kept_transfers(spark, base_dir)
    whole = population(kept)
    dated = kept.withColumn("month", F.trunc(parse_value_date(F.col("date")), "month")).where(F.col("month").isNotNull())
    stats = dated.groupBy("month").agg(F.avg("amount").alias("_mean"), F.stddev_samp("amount").alias("_std"))
    month_pop = Population(mean=F.col("_mean"), std=F.col("_std"))
    joined = dated.join(F.broadcast(stats), "month")
    z = zscore(F.col("amount"), month_pop)
    return (
        joined.withColumn("deviation_score", z)
        .where(F.col("deviation_score") > F.lit(float(threshold)))
        .select(
            "month",
            "transaction_id",
            "received_at",
            "amount",
            "deviation_score",
            flag(zscore(F.col("amount"), whole), threshold).alias("whole_table_flag"),
        )
    )


def pooled_feed_alerts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag and score all three feeds as one population, amounts pooled.

    History key: (source, subject) for transfers and wire payments; no key for
    remittances or missing subjects.
    """
    rows = canonical_frame(spark, base_dir)
    keyed = rows.withColumn(
        "_hkey",
        F.when(
            F.col("source").isin("transfers", "wire_payments") & present_key(F.col("subject")).isNotNull(),
            F.concat_ws("|", F.col("source"), F.col("subject")),
        ),
    )
    return scored_alerts(keyed, cfg, key="_hkey").select(
        "source", "row_id", "subject", "amount", "deviation_score", "raw_score", "risk_score", "typology"
    )


def rates_on(wanted: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate in force for each wanted (currency, value_date): of the rates
    published for that day or an earlier one, that of the latest day, and of
    these the last published.  None is given before the first."""
    usable = rates.where((F.col("usd_rate") > 0) & (F.col("usd_rate") < float("inf")))
    daily = usable.groupBy("currency", "rate_date").agg(F.max(F.struct("published_at", "rate_id", "usd_rate"))["usd_rate"].alias("usd_rate"))
    # At most two rows for each currency and day, whatever the number of payments.
    days = daily.select("currency", F.col("rate_date").alias("value_date"), "usd_rate", F.lit(False).alias("_wanted")).unionByName(
        wanted.select("currency", "value_date", F.lit(None).cast("double").alias("usd_rate"), F.lit(True).alias("_wanted")).distinct()
    )
    so_far = Window.partitionBy("currency").orderBy("value_date", "_wanted").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.withColumn("usd_rate", F.last("usd_rate", ignorenulls=True).over(so_far))
    return filled.where("_wanted and usd_rate is not null").drop("_wanted")


def single_currency_alerts(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, cfg: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag and score wire payments and remittances as one population in US
    dollars, each amount converted at the rate of its value date.

    Rows that can't be converted count in no statistic; they are written to
    `<out>/quarantine` with the reason."""
    out = out_dir or work_dir(spark, "single_currency_alerts")
    rows = canonical_frame(spark, base_dir).where("source != 'transfers'")
    foreign = rows.where("currency != 'USD' and value_date is not null").select("currency", "value_date")
    rated = rows.join(rates_on(foreign, read_table(spark, base_dir, "fx_rates")), ["currency", "value_date"], "left")
    reason = F.expr("case when coalesce(currency, '') = '' then 'no_currency' when value_date is null then 'no_date' else 'no_rate' end")
    converted = rated.withColumn("usd_rate", F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("usd_rate")))
    every = write_table(converted.withColumn("amount_usd", F.col("amount") * F.col("usd_rate")), os.path.join(out, "converted"))
    every.where("usd_rate is null").withColumn("reason", reason).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    payer = F.when(F.col("source") == "wire_payments", present_key(F.col("subject")))
    alerts = scored_alerts(every.where("usd_rate is not null").withColumn("_payer", payer), cfg, key="_payer", amount="amount_usd")
    return alerts.select(
        "source", "row_id", "subject", "currency", "amount", "usd_rate", "amount_usd", "deviation_score", "raw_score", "risk_score", "typology"
    )


def currency_segment_stats(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Amount statistics per feed and currency, with the flags each segment
    receives when currencies are pooled."""
    parts = []
    for feed, amount_col, ccy in (("wire_payments", "amount", "currency"), ("remittances", "value", "ccy")):
        kept = kept_rows(read_table(spark, base_dir, feed), amount_col, out="_amount")
        scored = with_zscore(kept, threshold=threshold, amount="_amount")
        parts.append(
            scored.groupBy(F.upper(F.regexp_replace(F.col(ccy), r"^\s+|\s+$", "")).alias("currency")).agg(
                F.lit(feed).alias("table_name"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.avg("_amount").alias("mean"),
                F.stddev_samp("_amount").alias("std"),
                F.max("_amount").alias("max_amount"),
                F.count_if("is_suspicious").cast("long").alias("pooled_flags"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "currency", "row_count", "mean", "std", "max_amount", "pooled_flags")


def hot_customer_share(spark: SparkSession, base_dir: str, k: int = 10, threshold: float = 2.0) -> DataFrame:
    """Share of rows, money and alerts held by each of the k busiest
    customers, to size skew before scoring."""
    kept = kept_transfers(spark, base_dir)
    totals = kept.select(F.struct(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))).scalar()
    total_rows, total_amount = totals.getField("n"), totals.getField("s")
    scored = with_zscore(kept, threshold=threshold)
    per = (
        scored.withColumn("customer_id", present_key(F.col("customer_id")))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("_amount"),
            F.count_if("is_suspicious").alias("alerts"),
        )
    )
    top = per.orderBy(F.col("txn_count").desc(), F.col("customer_id").asc()).limit(k)
    # At most k rows reach this single-row aggregate.
    ranked = top.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("txn_count")).alias("_k"), "customer_id", "txn_count", "_amount", "alerts"))).alias("r")
    ).select(F.posexplode("r").alias("pos", "x"))
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        "x.customer_id",
        F.col("x.txn_count").cast("long").alias("txn_count"),
        F.try_divide(F.col("x.txn_count"), total_rows).alias("row_share"),
        F.try_divide(F.col("x._amount"), total_amount).alias("amount_share"),
        F.col("x.alerts").cast("long").alias("alerts"),
    )


def _grid_value(i: Column) -> Column:
    # Candidate i on the 0.01 grid from 1.00, as the double nearest to the
    # decimal (an exact integer quotient is correctly rounded).
    return (F.lit(100) + i).cast("double") / F.lit(100.0)


def alert_budget_threshold(spark: SparkSession, base_dir: str, budget: int = 1000) -> DataFrame:
    """The lowest threshold on the 0.01 grid 1.00..5.00 whose alert count
    fits a review budget.

    Each row with z above 1.00 is assigned the index of the largest candidate
    it exceeds; a histogram over at most 401 indexes then gives the alert
    count of every candidate at once.
    """
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=1.0).where("is_suspicious")
    z = F.col("deviation_score")
    approx = F.least(F.greatest(F.ceil(z * 100).cast("int") - 101, F.lit(-1)), F.lit(400))
    up = F.when((approx < 400) & (_grid_value(approx + 1) < z), approx + 1)
    down = F.when((approx >= 0) & (_grid_value(approx) >= z), approx - 1)
    idx = F.coalesce(up, down, approx)
    hist = scored.groupBy(idx.alias("j")).agg(F.count(F.lit(1)).alias("n")).where(F.col("j") >= 0)
    # One row of at most 401 (index, count) pairs.
    summary = hist.agg(F.collect_list(F.struct("j", "n")).alias("h"))
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(400)),
        lambda i: F.struct(
            i.alias("i"),
            F.aggregate(F.filter("h", lambda e: e["j"] >= i), F.lit(0).cast("long"), lambda acc, e: acc + e["n"]).alias("a"),
        ),
    )
    fits = F.filter(counts, lambda e: e["a"] <= F.lit(budget))
    first = F.try_element_at(fits, F.lit(1))
    return summary.select(
        F.lit(budget).cast("long").alias("budget"),
        _grid_value(first["i"]).alias("threshold"),
        first["a"].cast("long").alias("alerts"),
    )


def iterative_outlier_trim(
    spark: SparkSession, base_dir: str, threshold: float = 2.0, max_rounds: int = 50
) -> DataFrame:
    """Repeatedly remove flagged transfers and re-flag against the remaining
    rows until a round removes nothing (at most `max_rounds`).

    Each round is one distributed aggregate over the remaining rows that
    returns a single (count, mean, std) row; the round's removal rule is the
    z-score predicate with those two numbers.  The final pass assigns every
    row the first round that removes it, in one projection.
    """
    kept = kept_transfers(spark, base_dir).select("transaction_id", "received_at", "amount")
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    amount = F.col("amount")
    rounds: list[tuple[float, float]] = []
    still_in = F.lit(True)
    try:
        previous_n = None
        for _ in range(max_rounds + 1):
            n, mean, std = kept.where(still_in).agg(F.count(F.lit(1)), F.avg(amount), F.stddev_samp(amount)).first()
            if previous_n is not None and n == previous_n:
                rounds.pop()  # the last round removed nothing
                break
            if len(rounds) == max_rounds or std is None or std == 0:
                break
            rounds.append((mean, std))
            previous_n = n
            still_in = still_in & ~(((amount - F.lit(mean)) / F.lit(std)) > F.lit(float(threshold)))
        round_col = F.lit(None).cast("int")
        z_col = F.lit(None).cast("double")
        for r in range(len(rounds), 0, -1):
            mean, std = rounds[r - 1]
            z_r = (amount - F.lit(mean)) / F.lit(std)
            round_col = F.when(z_r > F.lit(float(threshold)), F.lit(r)).otherwise(round_col)
            z_col = F.when(z_r > F.lit(float(threshold)), z_r).otherwise(z_col)
        out = kept.select("transaction_id", "received_at", "amount", round_col.alias("round"), z_col.alias("deviation_score"))
        return out.where(F.col("round").isNotNull())
    finally:
        # The result is lazy; dropping the cache only means its final pass
        # reads the source again.
        kept.unpersist()


QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999)


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the kept amounts (rank error 1/accuracy of n)
    from a mergeable sketch, without a full sort."""
    kept = kept_transfers(spark, base_dir)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    q = kept.agg(F.percentile_approx("amount", probs, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("amount")))).select(
        F.col("p").cast("double"), F.col("amount").cast("double")
    )


def approx_daily_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active customers per value date (HyperLogLog++)."""
    kept = kept_transfers(spark, base_dir)
    dated = kept.withColumn("value_date", parse_value_date(F.col("date"))).where(F.col("value_date").isNotNull())
    return dated.groupBy("value_date").agg(
        F.approx_count_distinct(present_key(F.col("customer_id")), rsd).cast("long").alias("customers")
    )


def approx_heavy_customers(
    spark: SparkSession, base_dir: str, share: float = 0.01, max_items_tracked: int = 10000
) -> DataFrame:
    """Customers holding at least `share` of all transfer rows, found with a
    bounded-memory frequent-items sketch (error about 3.5 / max_items_tracked
    of n).  Reported estimates are cut at three quarters of `share`, so every
    customer at `share` is kept and none under half of it."""
    t = read_table(spark, base_dir, "transfers")
    n = t.select(F.count(F.lit(1))).scalar()
    keys = t.select(present_key(F.col("customer_id")).alias("k")).where(F.col("k").isNotNull())
    k_items = max(int(2 / share) + 1, 1)
    top = keys.agg(F.expr(f"approx_top_k(k, {k_items}, {max_items_tracked})").alias("t"))
    return (
        top.select(F.inline("t"))
        .where(F.col("count") >= F.lit(0.75 * share) * n)
        .select(F.col("item").alias("customer_id"), F.col("count").cast("long").alias("est_rows"))
    )


def feed_alert_summary(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per feed, each scored against its own population: kept rows, alerts,
    the typology split and how many alert scores the floor and the cap
    replace -- to compare how the rules behave on each layout."""

    parts = []
    for feed in FEED_LAYOUTS:
        roles = resolve_roles(FEED_LAYOUTS[feed])
        kept = kept_rows(read_table(spark, base_dir, feed), roles.amount, out=roles.amount)
        scored = scored_alerts(kept, cfg, key=roles.history_key, amount=roles.amount)
        n = kept.select(F.count(F.lit(1))).scalar()
        raw = F.col("raw_score")
        parts.append(
            scored.agg(
                F.lit(feed).alias("table_name"),
                n.cast("long").alias("kept_rows"),
                F.count(F.lit(1)).cast("long").alias("alerts"),
                F.count_if(F.col("typology") == STANDARD_LABEL).cast("long").alias("standard"),
                F.count_if(F.col("typology") == SIGNIFICANT_LABEL).cast("long").alias("significant"),
                F.count_if(F.col("typology") == HIGH_VALUE_LABEL).cast("long").alias("high_value"),
                F.count_if(raw < cfg.floor_below).cast("long").alias("floored"),
                F.count_if(raw > cfg.cap).cast("long").alias("capped"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

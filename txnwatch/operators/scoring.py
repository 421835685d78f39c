"""Risk scoring, typology and spike context.

Score = base (the size of the deviation) + history (the spike against the
customer's own mean) + peer (the spike against the population mean) + a
constant.  Customer means are a grouped aggregate over all kept rows (partial
aggregation on the map side, so a customer holding a third of all rows still
shuffles one row per map task); they reach the scored rows through a plain
left equi-join, which adaptive execution turns into a broadcast when the
means are small and splits when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.config import (
    DEFAULT_CONFIG,
    HIGH_VALUE_LABEL,
    SIGNIFICANT_LABEL,
    STANDARD_LABEL,
    MonitorConfig,
)
from txnwatch.functions.keys import present_key


def customer_baselines(df: DataFrame, key: str, amount: str = "amount") -> DataFrame:
    """Per customer key (exact; missing keys form no group): txn_count,
    mean_amount and max_amount over every row of `df`."""
    return (
        df.select(present_key(F.col(key)).alias(key), F.col(amount))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.avg(amount).alias("mean_amount"),
            F.max(amount).alias("max_amount"),
        )
    )


def with_customer_mean(df: DataFrame, baselines: DataFrame, key: str, out: str = "customer_mean") -> DataFrame:
    """Attach the customer's mean amount (null for missing or unknown keys).

    Adaptive execution broadcasts the means when they are small and otherwise
    splits a hot key's partition."""
    means = baselines.select(F.col(key).alias("_key"), F.col("mean_amount").alias(out))
    return df.withColumn("_key", present_key(F.col(key))).join(means, on="_key", how="left").drop("_key")


def base_points(z: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """min(weight * |z|, cap); an absent z counts as 0."""
    return F.least(F.abs(F.coalesce(z, F.lit(0.0))) * F.lit(cfg.base_weight), F.lit(cfg.base_cap))


def history_points(amount: Column, customer_mean: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """Points for a spike against the customer's own mean; 0 without a key,
    a history or a positive mean."""
    ratio = amount / customer_mean
    return (
        F.when(customer_mean > 0, F.when(ratio > cfg.history_high, F.lit(cfg.history_high_points))
               .when(ratio > cfg.history_low, F.lit(cfg.history_low_points))
               .otherwise(F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def peer_points(amount: Column, population_mean: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """Points when the amount exceeds a multiple of a positive population mean."""
    return (
        F.when((population_mean > 0) & (amount > population_mean * F.lit(cfg.peer_multiple)), F.lit(cfg.peer_points))
        .otherwise(F.lit(0))
        .cast("int")
    )


def floored_risk(raw: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """The published risk score: raw scores under the floor are replaced by
    the floor value (when the floor is on), and the result is capped."""
    capped = F.least(raw, F.lit(cfg.cap))
    if not cfg.apply_floor:
        return capped
    return F.when(raw < F.lit(cfg.floor_below), F.lit(cfg.floor_value)).otherwise(capped)


def typology(z: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """Label by the unrounded deviation; an absent z is a standard breach."""
    return (
        F.when(z > F.lit(cfg.high_value_z), F.lit(HIGH_VALUE_LABEL))
        .when(z > F.lit(cfg.significant_z), F.lit(SIGNIFICANT_LABEL))
        .otherwise(F.lit(STANDARD_LABEL))
    )


def with_scores(
    df: DataFrame,
    population_mean: Column,
    cfg: MonitorConfig = DEFAULT_CONFIG,
    amount: str = "amount",
    z: str = "deviation_score",
    customer_mean: str | None = "customer_mean",
) -> DataFrame:
    """Add base_points, history_points, peer_points, raw_score, risk_score and
    typology.  Without a customer-mean column every row gets 0 history points."""
    a, zc = F.col(amount), F.col(z)
    hist = history_points(a, F.col(customer_mean), cfg) if customer_mean else F.lit(0).cast("int")
    return (
        df.withColumn("base_points", base_points(zc, cfg))
        .withColumn("history_points", hist)
        .withColumn("peer_points", peer_points(a, population_mean, cfg))
        .withColumn(
            "raw_score",
            F.col("base_points") + F.col("history_points") + F.col("peer_points") + F.lit(cfg.constant_points),
        )
        .withColumn("risk_score", floored_risk(F.col("raw_score"), cfg))
        .withColumn("typology", typology(zc, cfg))
    )


def spike_pct(amount: Column, subject_mean: Column) -> Column:
    """Amount as a percentage of the subject's mean; 100 unless that mean is
    positive."""
    return F.when(subject_mean > 0, amount / subject_mean * F.lit(100.0)).otherwise(F.lit(100.0))


def spike_sentence(pct: Column) -> Column:
    """The sentence investigators see, with the percentage to one decimal."""
    return F.concat(
        F.lit("Historical Context: Amount is "),
        F.format_string("%.1f", F.bround(pct, 1)),
        F.lit("% of user average."),
    )

"""Detection and scoring jobs: which transfers are suspicious, how risky they
are and of what kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.config import HIGH_VALUE_LABEL, SIGNIFICANT_LABEL, STANDARD_LABEL
from txnwatch.functions.keys import present_key
from txnwatch.functions.keys import normalize_label
from txnwatch.operators.evidence import evidence_columns
from txnwatch.operators.monitor import scored_alerts
from txnwatch.operators.ordering import with_position
from txnwatch.operators.outliers import kept_rows, with_zscore
from txnwatch.operators.scoring import (
    customer_baselines as baselines_of,
    spike_pct,
    spike_sentence,
)
from txnwatch.plans.common import kept_transfers
from txnwatch.sources.feeds import read_table
from txnwatch.sources.feeds import FEED_LAYOUTS, resolve_roles

TRANSFER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount",
    "date",
    "sender_account",
    "receiver_account",
    "country",
    "transaction_type",
    "received_at",
]

# The thresholds that investigators can choose: 1.0, 1.5, ..., 5.0.
SWEEP_THRESHOLDS = [1.0 + 0.5 * i for i in range(9)]


def events_monitoring(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag and score the shared events table read as transactions: event_id
    is the transaction id, user_id the customer key, value the amount."""
    events = read_table(spark, base_dir, "events").select(
        F.col("event_id").alias("transaction_id"),
        F.col("user_id").alias("customer_id"),
        F.col("value"),
    )
    kept = kept_rows(events, "value", out="amount").drop("value")
    return scored_alerts(kept, cfg, key="customer_id").select(
        "transaction_id", "customer_id", "amount", "deviation_score", "raw_score", "risk_score", "typology"
    )


def zscore_flags(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Every kept transfer with its deviation from the table mean and the
    suspicious flag at `threshold`."""
    kept = kept_transfers(spark, base_dir)
    return with_zscore(kept, threshold=threshold).select(
        "transaction_id", "received_at", "amount", "deviation_score", "is_suspicious"
    )


def detect_suspicious(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """The alert list of a batch run: flagged transfers with all their columns
    (amount cleaned) plus deviation_score."""
    kept = kept_transfers(spark, base_dir)
    return (
        with_zscore(kept, threshold=threshold)
        .where("is_suspicious")
        .select(*TRANSFER_COLUMNS, "deviation_score")
    )


def transfer_alerts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scored alerts of the transfer feed with every column of the row."""
    return scored_alerts(kept_transfers(spark, base_dir), cfg, key="customer_id")


def risk_scoring(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each flagged transfer scored from its deviation, its customer's history
    and the population, the raw score beside the floored one."""
    return transfer_alerts(spark, base_dir, cfg).select(
        "transaction_id",
        "customer_id",
        "amount",
        "deviation_score",
        "base_points",
        "history_points",
        "peer_points",
        "raw_score",
        "risk_score",
        "typology",
    )


def typology_assignment(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each flagged transfer labelled by the size of its deviation."""
    return transfer_alerts(spark, base_dir, cfg).select("transaction_id", "received_at", "deviation_score", "typology")


def spike_context(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each flagged amount as a percentage of its customer's mean, with the
    sentence shown to investigators."""
    alerts = transfer_alerts(spark, base_dir, cfg)
    pct = spike_pct(F.col("amount"), F.col("customer_mean"))
    return alerts.select(
        "transaction_id",
        "received_at",
        "customer_id",
        pct.alias("spike_pct"),
        spike_sentence(pct).alias("context"),
    )


def customer_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exact customer key: count, mean and max of all kept amounts."""
    return baselines_of(kept_transfers(spark, base_dir), "customer_id").select(
        "customer_id", "txn_count", "mean_amount", "max_amount"
    )


def subject_history(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Every kept transfer, flagged or not, of each customer with a flagged
    transfer."""
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=threshold)
    alerted = scored.where("is_suspicious").select(present_key(F.col("customer_id")).alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    ).distinct()
    return scored.join(alerted, on="customer_id", how="left_semi").select(
        "transaction_id", "customer_id", "amount", "received_at", "is_suspicious"
    )


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and alerted customers at each threshold 1.0, 1.5, ..., 5.0.

    One pass: rows count per threshold; a customer counts at t when its
    largest deviation exceeds t, so customers reduce to one max per key first.
    """
    thresholds = SWEEP_THRESHOLDS
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=thresholds[0]).where("is_suspicious")
    z = F.col("deviation_score")
    # Per customer (missing keys pooled in one null group): rows above each
    # threshold and the largest deviation; partial aggregation absorbs hot keys.
    per_customer = (
        scored.groupBy(present_key(F.col("customer_id")).alias("c"))
        .agg(F.max(z).alias("mz"), *[F.count_if(z > F.lit(t)).alias(f"a{i}") for i, t in enumerate(thresholds)])
    )
    has_key = F.col("c").isNotNull()
    totals = per_customer.agg(
        *[F.coalesce(F.sum(f"a{i}"), F.lit(0)).alias(f"a{i}") for i in range(len(thresholds))],
        *[F.count_if(has_key & (F.col("mz") > F.lit(t))).alias(f"c{i}") for i, t in enumerate(thresholds)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("threshold"), F.col(f"a{i}").alias("alerts"), F.col(f"c{i}").alias("customers"))
            for i, t in enumerate(thresholds)
        ]
    )
    return totals.select(F.inline(rows)).select(
        F.col("threshold").cast("double"), F.col("alerts").cast("long"), F.col("customers").cast("long")
    )


def flagged_ids(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Distinct flagged transfer ids in order of first arrival."""
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=threshold).where("is_suspicious")
    firsts = scored.groupBy("transaction_id").agg(F.min("received_at").alias("first_received"))
    return with_position(firsts, [("first_received", True), ("transaction_id", True)]).select(
        "transaction_id", "first_received", "position"
    )


def case_lookup(
    spark: SparkSession, base_dir: str, ids: DataFrame | list[int] | None = None, threshold: float = 2.0
) -> DataFrame:
    """For a table of chosen ids, the first flagged transfer row of each.

    `ids`: a DataFrame with a transaction_id column or a list of ids; by
    default every transfer id is chosen.
    """
    kept = kept_transfers(spark, base_dir)
    scored = with_zscore(kept, threshold=threshold).where("is_suspicious")
    if ids is not None:
        if isinstance(ids, list):
            ids = spark.createDataFrame([(int(i),) for i in ids], "transaction_id bigint")
        scored = scored.join(ids.select("transaction_id").distinct(), "transaction_id", "left_semi")
    first = scored.groupBy("transaction_id").agg(
        F.min(F.struct("received_at", "customer_id", "amount", "deviation_score")).alias("r")
    )
    return first.select(
        "transaction_id",
        F.col("r.customer_id").alias("customer_id"),
        F.col("r.amount").alias("amount"),
        F.col("r.received_at").alias("received_at"),
        F.col("r.deviation_score").alias("deviation_score"),
    )


def evidence_packages(
    spark: SparkSession, base_dir: str, as_of=None, cfg: MonitorConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The seven-field evidence record of each flagged transfer."""

    alerts = transfer_alerts(spark, base_dir, cfg)
    return alerts.select(*evidence_columns(F.col("transaction_id"), as_of))


def risk_distribution(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Points of the amount-by-position chart: every kept transfer with its
    flag and marker size; position follows arrival."""
    scored = with_zscore(kept_transfers(spark, base_dir), threshold=threshold)
    pts = scored.select(
        "transaction_id",
        "received_at",
        "amount",
        "is_suspicious",
        F.abs("amount").alias("size"),
        "customer_id",
        "country",
        "transaction_type",
    )
    return with_position(pts, [("received_at", True), ("transaction_id", True)]).select(
        "position", "transaction_id", "amount", "is_suspicious", "size", "customer_id", "country", "transaction_type"
    )


def top_risk_alerts(spark: SparkSession, base_dir: str, k: int = 100, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The k riskiest alerts by unfloored score: the first review queue.

    The limit is a top-k (per-partition top k, then one merge of k rows per
    partition), so no full sort happens.
    """
    alerts = transfer_alerts(spark, base_dir, cfg).dropDuplicates(["transaction_id", "received_at"])
    order = [
        F.col("raw_score").desc(),
        F.col("deviation_score").desc(),
        F.col("transaction_id").asc(),
        F.col("received_at").asc(),
    ]
    top = alerts.orderBy(*order).limit(k)
    rows = top.agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("raw_score")).alias("k1"),
                    (-F.col("deviation_score")).alias("k2"),
                    "transaction_id",
                    "received_at",
                    "customer_id",
                    "amount",
                    "raw_score",
                    "risk_score",
                    "typology",
                )
            )
        ).alias("r")
    )
    # At most k rows reach this single-row aggregate, so numbering them there is bounded.
    return rows.select(F.posexplode("r").alias("pos", "x")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        "x.transaction_id",
        "x.received_at",
        "x.customer_id",
        "x.amount",
        "x.raw_score",
        "x.risk_score",
        "x.typology",
    )


def score_component_mix(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """How alerts split across typologies, score parts, the floor and the cap."""

    a = transfer_alerts(spark, base_dir, cfg)
    raw, hist = F.col("raw_score"), F.col("history_points")
    return a.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("typology") == STANDARD_LABEL).alias("standard"),
        F.count_if(F.col("typology") == SIGNIFICANT_LABEL).alias("significant"),
        F.count_if(F.col("typology") == HIGH_VALUE_LABEL).alias("high_value"),
        F.count_if(hist == 0).alias("history_0"),
        F.count_if(hist == cfg.history_low_points).alias("history_15"),
        F.count_if(hist == cfg.history_high_points).alias("history_30"),
        F.count_if(F.col("peer_points") == cfg.peer_points).alias("peer_20"),
        F.count_if(raw < cfg.floor_below).alias("floored"),
        F.count_if((raw >= cfg.floor_below) & (raw < cfg.floor_value)).alias("under_floor_value"),
        F.count_if(raw > cfg.cap).alias("capped"),
    )


def typology_mix(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per typology and normalized transaction type: alerts, customers, money."""

    a = transfer_alerts(spark, base_dir, cfg)
    return (
        a.withColumn("transaction_type", normalize_label(F.col("transaction_type")))
        .groupBy("typology", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_distinct(present_key(F.col("customer_id"))).alias("customers"),
            F.sum("amount").alias("total_amount"),
            F.avg("raw_score").alias("mean_raw_score"),
        )
    )


def wire_payment_alerts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag and score layout-B payments: customer name as history key, all
    currencies pooled without conversion."""
    kept = kept_rows(read_table(spark, base_dir, "wire_payments"), "amount")
    return scored_alerts(kept, cfg, key="customer_name").select(
        "transaction_id", "customer_name", "currency", "amount", "deviation_score", "raw_score", "risk_score", "typology"
    )


def remittance_alerts(spark: SparkSession, base_dir: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag and score layout-C remittances.  Its columns carry other names:
    the amount role resolves to 'value', no history key and no transaction id
    column are recognized, so history points are 0 and the evidence id is
    'N/A'."""

    roles = resolve_roles(FEED_LAYOUTS["remittances"])
    kept = kept_rows(read_table(spark, base_dir, "remittances"), roles.amount, out=roles.amount)
    alerts = scored_alerts(kept, cfg, key=roles.history_key, amount=roles.amount)
    evidence_id = F.col(roles.id_column).cast("string") if roles.id_column else F.lit("N/A")
    return alerts.select(
        "id",
        "client",
        F.col(roles.amount).alias("amount"),
        "deviation_score",
        "raw_score",
        "risk_score",
        "typology",
        evidence_id.alias("evidence_id"),
    )

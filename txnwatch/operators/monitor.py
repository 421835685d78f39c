"""The detection-and-scoring chain as one reusable operator.

    kept rows ─┬─ population mean/std (scalar subqueries) ─┐
               ├───────────────────────────────────────────┴─ z → flag
               └─ customer means (grouped, partial aggregation) ── left join → scores
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_CONFIG, MonitorConfig
from txnwatch.functions.keys import present_key
from txnwatch.operators.outliers import Population, flag, population, zscore
from txnwatch.operators.scoring import customer_baselines, with_customer_mean, with_scores


def score_rows(
    rows: DataFrame,
    kept: DataFrame,
    cfg: MonitorConfig = DEFAULT_CONFIG,
    key: str | None = None,
    amount: str = "amount",
    pop: Population | None = None,
    restrict_history: bool = False,
) -> DataFrame:
    """Score `rows` against the population `kept` (all kept rows of the feed).

    Adds deviation_score, is_suspicious, customer_mean (when a history key is
    given) and the score columns.  `rows` may be any subset of `kept` or other
    rows with the same amount and key columns; flagged or not, every row is
    scored by the same rules.
    """
    pop = pop or population(kept, amount)
    out = rows.withColumn("deviation_score", zscore(F.col(amount), pop)).withColumn(
        "is_suspicious", flag(F.col("deviation_score"), cfg.threshold)
    )
    mean_col = None
    if key is not None:
        history = kept
        if restrict_history:
            # Only the customers of `rows` need a mean; the key set is small
            # next to the feed, so adaptive execution broadcasts it.
            wanted = rows.select(present_key(F.col(key)).alias(key)).where(F.col(key).isNotNull()).distinct()
            history = kept.join(wanted, key, "left_semi")
        out = with_customer_mean(out, customer_baselines(history, key, amount), key)
        mean_col = "customer_mean"
    return with_scores(out, pop.mean, cfg, amount, "deviation_score", mean_col)


def scored_alerts(
    kept: DataFrame,
    cfg: MonitorConfig = DEFAULT_CONFIG,
    key: str | None = None,
    amount: str = "amount",
) -> DataFrame:
    """The flagged rows of `kept`, scored.  The flag filter runs before the
    customer-mean join, so only alerts travel to it."""
    pop = population(kept, amount)
    flagged = kept.withColumn("deviation_score", zscore(F.col(amount), pop)).where(
        flag(F.col("deviation_score"), cfg.threshold)
    )
    mean_col = None
    if key is not None:
        flagged = with_customer_mean(flagged, customer_baselines(kept, key, amount), key)
        mean_col = "customer_mean"
    return with_scores(flagged, pop.mean, cfg, amount, "deviation_score", mean_col)


def monitor_table(
    df: DataFrame,
    cfg: MonitorConfig = DEFAULT_CONFIG,
    amount_column: str | None = None,
    as_of=None,
) -> DataFrame:
    """Detect, score and package the alerts of any transaction table.

    Roles come from the column names (see sources.feeds.resolve_roles); the
    resolved amount column is cleaned in place and used throughout.  Every
    input column is kept; added are deviation_score, the score parts,
    raw_score, risk_score, typology, subject and the seven evidence fields
    prefixed with `evidence_`.
    """
    from txnwatch.functions.keys import present_key
    from txnwatch.operators.evidence import evidence_columns
    from txnwatch.operators.outliers import kept_rows
    from txnwatch.sources.feeds import resolve_roles

    roles = resolve_roles(df.columns, amount_override=amount_column)
    kept = kept_rows(df, roles.amount, out=roles.amount)
    alerts = scored_alerts(kept, cfg, key=roles.history_key, amount=roles.amount)
    subject = F.col(roles.subject).cast("string") if roles.subject else F.lit(None).cast("string")
    tid = F.col(roles.id_column) if roles.id_column else F.lit(None).cast("string")
    out = alerts.withColumn("subject", F.coalesce(present_key(subject), tid.cast("string")))
    fields = ["transaction_id", "amount", "deviation_score", "risk_score", "typology", "generated_at", "reason"]
    evidence = [c.alias("evidence_" + n) for c, n in zip(evidence_columns(tid, as_of, roles.amount), fields)]
    return out.select("*", *evidence)

"""The shared events table read as transactions: alert counts and the split
of scores at three scales."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from txnwatch.config import MonitorConfig
from txnwatch.plans import alerts

# Per scale: alerts at t = 1 / 1.5 / 2 / 4; standard / significant /
# high-value; history 0 / 15 / 30; peer 20; floored; in [75, 78.45); capped.
EXPECTED = {
    "sf0.001": ((144, 82, 50, 7), (34, 14, 2), (0, 14, 36), 7, 40, 3, 7),
    "sf0.01": ((1349, 834, 496, 67), (314, 158, 24), (0, 78, 418), 62, 379, 41, 62),
    "sf0.1": ((13508, 8213, 5015, 672), (3206, 1558, 251), (0, 789, 4226), 660, 3912, 317, 660),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_events_figures(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    counts, typ, hist, peer, floored, under, capped = EXPECTED[scale]
    for t, n in zip((1.0, 1.5, 2.0, 4.0), counts):
        assert alerts.events_monitoring(spark, base, MonitorConfig(threshold=t)).count() == n
    df = alerts.events_monitoring(spark, base)
    raw = F.col("raw_score")
    row = df.agg(
        F.count_if(F.col("typology").startswith("Standard")).alias("s"),
        F.count_if(F.col("typology").startswith("Significant")).alias("g"),
        F.count_if(F.col("typology").startswith("High")).alias("h"),
        F.count_if(raw < 75).alias("floored"),
        F.count_if((raw >= 75) & (raw < 78.45)).alias("under"),
        F.count_if(F.col("risk_score") == 99.92).alias("capped"),
    ).first()
    assert (row.s, row.g, row.h) == typ
    assert (row.floored, row.under, row.capped) == (floored, under, capped)
    from txnwatch.operators.monitor import scored_alerts
    from txnwatch.operators.outliers import kept_rows
    from txnwatch.sources.feeds import read_table

    ev = read_table(spark, base, "events").select(
        F.col("event_id").alias("transaction_id"), F.col("user_id").alias("customer_id"), "value"
    )
    parts = scored_alerts(kept_rows(ev, "value", out="amount").drop("value"), key="customer_id")
    p = parts.agg(
        *[F.count_if(F.col("history_points") == v).alias(f"h{v}") for v in (0, 15, 30)],
        F.count_if(F.col("peer_points") == 20).alias("peer"),
    ).first()
    assert (p.h0, p.h15, p.h30) == hist and p.peer == peer

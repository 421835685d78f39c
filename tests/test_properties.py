"""Laws of the detection chain, and brute-force checks of the iterative,
grid-search and approximate jobs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnwatch.operators.monitor import scored_alerts
from txnwatch.operators.outliers import with_zscore
from txnwatch.plans import alerts, analytics
from txnwatch.plans.common import kept_transfers


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.floats(min_value=-1e5, max_value=1e6, allow_nan=False), min_size=3, max_size=30),
    st.floats(min_value=-1e4, max_value=1e4),
    st.floats(min_value=0.01, max_value=100),
)
def test_z_invariant_under_shift_and_scale(spark, values, shift, scale):
    if np.std(values) < 1e-3:
        return
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, amount double")
    moved = df.withColumn("amount", F.col("amount") * scale + shift)
    a = {r.i: r.deviation_score for r in with_zscore(df).collect()}
    b = {r.i: r.deviation_score for r in with_zscore(moved).collect()}
    for i in a:
        assert b[i] == pytest.approx(a[i], rel=1e-6, abs=1e-6)


def test_higher_threshold_never_adds_alerts(spark, small):
    kept = kept_transfers(spark, small)
    previous = None
    for t in (1.0, 1.5, 2.0, 3.0, 5.0):
        ids = {(r.transaction_id, r.received_at) for r in with_zscore(kept, threshold=t).where("is_suspicious").collect()}
        if previous is not None:
            assert ids <= previous
        previous = ids


def test_risk_bounds_and_repartition(spark, small):
    kept = kept_transfers(spark, small)
    a = scored_alerts(kept, key="customer_id")
    rows = a.collect()
    assert rows and all(75 <= r.risk_score <= 99.92 for r in rows)
    b = scored_alerts(kept.repartition(7, "customer_id"), key="customer_id")
    key = lambda r: (r.transaction_id, r.received_at)
    assert sorted((key(r), round(r.raw_score, 9)) for r in rows) == sorted((key(r), round(r.raw_score, 9)) for r in b.collect())


def test_iterative_trim_brute_force(spark, small):
    got = analytics.iterative_outlier_trim(spark, small).toPandas()
    amounts = kept_transfers(spark, small).select("transaction_id", "received_at", "amount").toPandas()
    remaining = amounts.copy()
    expected = []
    for rnd in range(1, 51):
        mean, std = remaining.amount.mean(), remaining.amount.std()
        if not std or np.isnan(std):
            break
        z = (remaining.amount - mean) / std
        out = remaining[z > 2]
        if out.empty:
            break
        expected += [(r.transaction_id, rnd) for r in out.itertuples()]
        remaining = remaining[~(z > 2)]
    assert sorted(zip(got.transaction_id, got["round"])) == sorted(expected)
    first = set(got[got["round"] == 1].transaction_id)
    assert first <= {r.transaction_id for r in alerts.detect_suspicious(spark, small).collect()}


@pytest.mark.parametrize("budget", [0, 5, 40, 100000])
def test_budget_threshold_brute_force(spark, small, budget):
    z = [r.deviation_score for r in alerts.zscore_flags(spark, small).collect()]
    expected = None
    for i in range(401):
        t = (100 + i) / 100
        n = sum(1 for v in z if v is not None and v > t)
        if n <= budget:
            expected = (t, n)
            break
    got = analytics.alert_budget_threshold(spark, small, budget=budget).first()
    assert (got.threshold, got.alerts) == (expected if expected else (None, None))


def test_approx_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    values = np.sort(np.array([r.amount for r in kept_transfers(spark, base).select("amount").collect()]))
    n = len(values)
    for r in analytics.approx_amount_quantiles(spark, base).collect():
        below = np.searchsorted(values, r.amount, side="left")
        at_or_below = np.searchsorted(values, r.amount, side="right")
        assert below <= r.p * n + 0.001 * n and at_or_below >= r.p * n - 0.001 * n
        assert r.amount in values


def test_approx_daily_customers_error(spark, data_dir):
    from txnwatch.functions.dates import parse_value_date
    from txnwatch.functions.keys import present_key

    base = os.path.join(data_dir, "sf0.01")
    kept = kept_transfers(spark, base).withColumn("value_date", parse_value_date(F.col("date"))).where("value_date is not null")
    exact = {r.value_date: r.n for r in kept.groupBy("value_date").agg(F.count_distinct(present_key(F.col("customer_id"))).alias("n")).collect()}
    got = {r.value_date: r.customers for r in analytics.approx_daily_customers(spark, base).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert (got[d] == 0) == (n == 0) and abs(got[d] - n) <= 0.1 * n


def test_approx_heavy_customers_bounds(spark, data_dir):
    from txnwatch.functions.keys import present_key
    from txnwatch.sources.feeds import read_table

    base = os.path.join(data_dir, "sf0.01")
    t = read_table(spark, base, "transfers")
    n = t.count()
    exact = {r.k: r.c for r in t.groupBy(present_key(F.col("customer_id")).alias("k")).agg(F.count(F.lit(1)).alias("c")).collect() if r.k}
    got = {r.customer_id: r.est_rows for r in analytics.approx_heavy_customers(spark, base).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)

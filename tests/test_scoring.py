"""Boundaries of flags, points, floors, caps, typology and text formats,
passing z, means and raw scores directly (a computed std is not exact)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from txnwatch.config import HIGH_VALUE_LABEL, SIGNIFICANT_LABEL, STANDARD_LABEL, MonitorConfig
from txnwatch.functions.text import decimal_text, fixed2, summary_text
from txnwatch.operators.evidence import audit_record_columns, evidence_columns, rounded_z
from txnwatch.operators.outliers import Population, flag, population, with_zscore, zscore
from txnwatch.operators.scoring import (
    base_points,
    floored_risk,
    history_points,
    peer_points,
    spike_pct,
    spike_sentence,
    typology,
)


def test_flag_and_typology_boundaries(spark):
    df = spark.createDataFrame([(-6.0,), (2.0,), (3.0,), (5.0,), (5.000001,), (None,)], "z double")
    rows = df.select(flag(F.col("z"), 2.0).alias("f"), typology(F.col("z")).alias("t")).collect()
    assert [r.f for r in rows] == [False, False, True, True, True, False]
    assert [r.t for r in rows] == [STANDARD_LABEL, STANDARD_LABEL, STANDARD_LABEL, SIGNIFICANT_LABEL, HIGH_VALUE_LABEL, STANDARD_LABEL]


def test_base_points(spark):
    df = spark.createDataFrame([(None,), (-6.0,), (2.5,), (3.9,)], "z double")
    assert [r.b for r in df.select(base_points(F.col("z")).alias("b")).collect()] == [0.0, 40.0, 25.0, 39.0]


def test_history_points_ratios(spark):
    rows = [(150.0, 100.0), (300.0, 100.0), (300.01, 100.0), (151.0, 100.0), (50.0, 0.0), (50.0, -1.0), (50.0, None)]
    df = spark.createDataFrame(rows, "amount double, m double")
    got = [r.h for r in df.select(history_points(F.col("amount"), F.col("m")).alias("h")).collect()]
    assert got == [0, 15, 30, 15, 0, 0, 0]


def test_peer_points(spark):
    rows = [(500.0, 100.0), (500.01, 100.0), (10.0, 0.0), (10.0, -2.0)]
    df = spark.createDataFrame(rows, "amount double, m double")
    assert [r.p for r in df.select(peer_points(F.col("amount"), F.col("m")).alias("p")).collect()] == [0, 20, 0, 0]


def test_floor_and_cap(spark):
    df = spark.createDataFrame([(74.99,), (75.0,), (76.0,), (100.0,)], "raw double")
    assert [r.r for r in df.select(floored_risk(F.col("raw")).alias("r")).collect()] == [78.45, 75.0, 76.0, 99.92]
    off = MonitorConfig(apply_floor=False)
    assert [r.r for r in df.select(floored_risk(F.col("raw"), off).alias("r")).collect()] == [74.99, 75.0, 76.0, 99.92]


def test_zscore_degenerate_populations(spark):
    empty = spark.createDataFrame([], "amount double")
    assert with_zscore(empty).where("is_suspicious").count() == 0
    one = spark.createDataFrame([(5.0,)], "amount double")
    assert [r.deviation_score for r in with_zscore(one).collect()] == [None]
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "amount double")
    got = with_zscore(same).collect()
    assert [r.deviation_score for r in got] == [0.0, 0.0, 0.0] and not any(r.is_suspicious for r in got)
    assert with_zscore(same).columns == ["amount", "deviation_score", "is_suspicious"]


def test_zscore_given_population(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    pop = Population(mean=F.lit(0.0), std=F.lit(0.5))
    assert df.select(zscore(F.col("a"), pop).alias("z")).first().z == 2.0


def test_text_formats(spark):
    df = spark.createDataFrame([(2.125, 12000000.0), (2.675, 0.5), (2.1, 1234.5), (12.0, None)], "z double, amount double")
    rows = df.select(
        decimal_text(rounded_z(F.col("z"))).alias("zt"), fixed2(F.col("amount"), "N/A").alias("at")
    ).collect()
    assert [r.zt for r in rows] == ["2.12", "2.68", "2.1", "12.0"]
    assert [r.at for r in rows] == ["12000000.00", "0.50", "1234.50", "N/A"]


def test_summary_lengths(spark):
    df = spark.createDataFrame([("",), ("a" * 100,), ("b" * 101,), ("é" * 150,)], "t string")
    got = [r.s for r in df.select(summary_text(F.col("t")).alias("s")).collect()]
    assert [len(s) for s in got] == [3, 103, 103, 103]
    assert got[3] == "é" * 100 + "..."


def test_spike_context_sentence(spark):
    df = spark.createDataFrame([(150.0, 100.0), (10.0, None), (10.0, 0.0), (1.0, 3.0)], "amount double, m double")
    rows = df.select(spike_pct(F.col("amount"), F.col("m")).alias("p")).select("p", spike_sentence(F.col("p")).alias("s")).collect()
    assert [r.p for r in rows][:3] == [150.0, 100.0, 100.0]
    assert rows[0].s == "Historical Context: Amount is 150.0% of user average."
    assert rows[3].s == "Historical Context: Amount is 33.3% of user average."


def test_evidence_and_audit_defaults(spark):
    as_of = dt.datetime(2026, 5, 1, 12, 0, 0)
    df = spark.createDataFrame([(None, None, None, None, None)], "tid string, amount double, deviation_score double, risk_score double, typology string")
    ev = df.select(*evidence_columns(F.col("tid"), as_of)).first()
    assert ev.transaction_id == "N/A" and ev.deviation_score == 0.0 and ev.generated_at == as_of
    assert ev.reason == "Transaction amount significantly exceeds the average (Z-score: 0.0)."
    rec = df.select(*audit_record_columns(F.col("tid"), F.col("risk_score"), F.col("typology"), F.lit("x"), as_of)).first()
    assert (rec.transaction_id, rec.risk_level, rec.typology, rec.summary, rec.timestamp) == ("Unknown", 0.0, "N/A", "x...", as_of)


def test_population_matches_pandas(spark):
    import pandas as pd

    vals = [50000.0, 75000.0, 60000.0, 80000.0, 90000.0, 1500000.0]
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    pop = population(df)
    got = df.select(pop.mean.alias("m"), pop.std.alias("s")).first()
    s = pd.Series(vals)
    assert abs(got.m - s.mean()) < 1e-6 and abs(got.s - s.std()) < 1e-6

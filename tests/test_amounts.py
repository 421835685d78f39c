"""The amount-cleaning rule, against examples and a plain-Python statement
of the same rule on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnwatch.functions.amounts import amount_failure_reason, clean_amount
from txnwatch.operators.outliers import kept_rows

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def rule(text):
    """The cleaning rule in plain Python."""
    if text is None:
        return None
    s = text.replace(",", "").replace("$", "").strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


EXAMPLES = [
    ("$1,200.50", 1200.5),
    ("-$5", -5.0),
    ("1e3", 1000.0),
    ("1.234,56", 1.23456),
    ("  950.00 ", 950.0),
    ("1.235e+03", 1235.0),
    ("0", 0.0),
    ("-$5.00", -5.0),
    ("(5)", None),
    ("€5", None),
    ("12d", None),
    ("1_000", None),
    ("nan", None),
    ("inf", None),
    ("N/A", None),
    ("USD 500", None),
    ("", None),
    (None, None),
    ("1e400", None),
    ("(50.00)", None),
    ("--", None),
]


def test_examples(spark):
    df = spark.createDataFrame(EXAMPLES, "raw string, expected double")
    got = df.select("raw", "expected", clean_amount(F.col("raw")).alias("amount")).collect()
    for r in got:
        assert r["amount"] == r["expected"], r


def test_reasons(spark):
    rows = [("", "missing"), (None, "missing"), ("   ", "missing"), ("nan", "non_finite"), ("-Infinity", "non_finite"),
            ("$INF", "non_finite"), ("1e400", "non_finite"), ("12d", "not_a_number"), ("€120", "not_a_number"), ("5", None)]
    df = spark.createDataFrame(rows, "raw string, expected string")
    for r in df.select("expected", amount_failure_reason(F.col("raw")).alias("reason")).collect():
        assert r["reason"] == r["expected"]


def test_kept_rows_drops_only_unclean_rows(spark):
    df = spark.createDataFrame([(1, "5"), (2, "x"), (3, None), (4, "-0"), (5, "0.0")], "id long, amount string")
    got = sorted((r.id, r.amount) for r in kept_rows(df, "amount").collect())
    assert got == [(1, 5.0), (4, -0.0), (5, 0.0)]


def test_numeric_amounts_skip_text_rules(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (None,)], "v double")
    assert [r.v for r in kept_rows(df, "v", out="v").collect()] == [1.5]


text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,$+-eE _()€dnaifNA\t", max_size=12),
    st.from_regex(r"\$?-?[0-9]{1,7}(\.[0-9]{0,3})?", fullmatch=True),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(text, min_size=1, max_size=40))
def test_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.amount for r in df.select(clean_amount(F.col("raw")).alias("amount")).collect()]
    assert got == [rule(v) for v in values]

"""Jobs registered as SQL views."""

from __future__ import annotations

import os

from txnwatch.views import register_views


def test_views_answer_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    names = register_views(spark, base, ["risk_scoring", "score_component_mix"])
    assert names == ["risk_scoring", "score_component_mix"]
    n = spark.sql("SELECT count(*) AS n FROM risk_scoring").first().n
    assert n == spark.sql("SELECT alerts FROM score_component_mix").first().alerts

"""Daily summaries of bounded size that merge into any longer period."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators.casestatus import path_exists

SUMMARY_SCHEMA = "txn_count long, customers binary, amounts binary, value_date date"
# Accuracy: about 0.4 % of the rank for quantiles, 1.6 % for distinct counts.
QUANTILE_SIZE, DISTINCT_BITS = 800, 12


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """One row per value date: count of rows and sketches of customers and amounts."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def merged(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.sum("txn_count").alias("txn_count"), F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("amounts").alias("amounts"))


def add_days(rows: DataFrame, path: str) -> None:
    """Add new rows (value_date, customer, amount) to the stored summaries.

    Only the folders of the rows' own value dates are written: a date that is
    stored already takes the new rows in, all others stay as they are.  Adding
    the same rows again counts them again."""
    spark = rows.sparkSession
    new = rows.groupBy("value_date").agg(
        F.count("*").alias("txn_count"), F.hll_sketch_agg("customer", DISTINCT_BITS).alias("customers"), F.kll_sketch_agg_double("amount", QUANTILE_SIZE).alias("amounts")
    )
    order = ["txn_count", "customers", "amounts", "value_date"]
    old = stored_days(spark, path)
    both = merged(new.select(*order).union(old.join(F.broadcast(rows.select("value_date").distinct()), "value_date", "left_semi").select(*order)), "value_date")
    both.repartition("value_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("value_date").parquet(path)


def summary(days: DataFrame, key: str, quantiles: dict[str, float]) -> DataFrame:
    """Count, customers and quantiles (by column name) of stored days, grouped by `key`."""
    found = {name: F.kll_sketch_get_quantile_double("amounts", F.lit(p)) for name, p in quantiles.items()}
    return merged(days, key).withColumns({"customers": F.hll_sketch_estimate("customers"), **found}).drop("amounts")

"""Reading feeds with their explicit schemas."""

from __future__ import annotations

import os

import pytest

from txnwatch.sources.feeds import read_table


def test_known_table_reads_with_its_schema(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), "transfers")
    assert dict(df.dtypes)["amount"] == "string" and dict(df.dtypes)["received_at"] == "timestamp_ntz"


def test_changed_column_type_fails_loudly(spark, tmp_path):
    # A made-up delivery whose producer switched the amount column to a number.
    rows = [(1, "CU-1", 12.5, "2025-01-01", "A", "B", "X", "inbound", None)]
    schema = ("transaction_id long, customer_id string, amount double, date string, sender_account string, "
              "receiver_account string, country string, transaction_type string, received_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(str(tmp_path), "transfers.parquet"))
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "transfers").collect()

"""Transaction feeds: their layouts, how to read them and which column plays
which role.

Three layouts arrive.  Layout A (transfers) has a numeric id and a customer
key, layout B (wire_payments) names the payer, layout C (remittances) uses its
own column names, so no customer key and no transaction id column is
recognized there.  Roles are found by name, as the monitoring rules define:

* amount:  the first column, in table order, whose lower-cased name contains
           'amount' or 'value'.  None is an error, and so are two column names
           equal up to case (Spark resolves names case-insensitively).
* history key:  the first of customer_id, customer_name, account_number,
           client_id that is a column name (exact, case-sensitive).
* subject: the first of customer_id, customer_name, account_number, else
           transaction_id.
* id:      transaction_id if present.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Candidate history-key columns, in priority order.
HISTORY_KEY_CANDIDATES = ("customer_id", "customer_name", "account_number", "client_id")
# Candidate display-subject columns, in priority order.
SUBJECT_CANDIDATES = ("customer_id", "customer_name", "account_number")
ID_COLUMN = "transaction_id"

TRANSFERS_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType(), True),
        StructField("customer_id", StringType(), True),
        StructField("amount", StringType(), True),
        StructField("date", StringType(), True),
        StructField("sender_account", StringType(), True),
        StructField("receiver_account", StringType(), True),
        StructField("country", StringType(), True),
        StructField("transaction_type", StringType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

WIRE_PAYMENTS_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("date", StringType(), True),
        StructField("amount", StringType(), True),
        StructField("currency", StringType(), True),
        StructField("location", StringType(), True),
    ]
)

REMITTANCES_SCHEMA = StructType(
    [
        StructField("id", StringType(), True),
        StructField("client", StringType(), True),
        StructField("txn_date", StringType(), True),
        StructField("value", StringType(), True),
        StructField("ccy", StringType(), True),
        StructField("origin", StringType(), True),
    ]
)

REPORT_DRAFTS_SCHEMA = StructType(
    [
        StructField("draft_id", LongType(), True),
        StructField("transaction_id", StringType(), True),
        StructField("backend", StringType(), True),
        StructField("narrative", StringType(), True),
        StructField("audit_note", StringType(), True),
        StructField("drafted_at", TimestampNTZType(), True),
    ]
)

REVIEW_DECISIONS_SCHEMA = StructType(
    [
        StructField("decision_id", LongType(), True),
        StructField("transaction_id", StringType(), True),
        StructField("reviewer", StringType(), True),
        StructField("approved", BooleanType(), True),
        StructField("edited_text", StringType(), True),
        StructField("decided_at", TimestampNTZType(), True),
    ]
)

AUDIT_LOG_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampNTZType(), True),
        StructField("transaction_id", StringType(), True),
        StructField("risk_level", DoubleType(), True),
        StructField("typology", StringType(), True),
        StructField("summary", StringType(), True),
    ]
)

FX_RATES_SCHEMA = StructType(
    [
        StructField("rate_id", LongType(), True),
        StructField("currency", StringType(), True),
        StructField("rate_date", DateType(), True),
        StructField("usd_rate", DoubleType(), True),
        StructField("published_at", TimestampNTZType(), True),
    ]
)

ACCOUNT_PAYMENTS_SCHEMA = StructType(
    [
        StructField("payment_id", LongType(), True),
        StructField("payer_account", StringType(), True),
        StructField("payer_customer", StringType(), True),
        StructField("payee_account", StringType(), True),
        StructField("payee_customer", StringType(), True),
        StructField("amount_cents", LongType(), True),
        StructField("booked_at", TimestampNTZType(), True),
    ]
)

# Explicit schemas of every table this package reads; no inference.
TABLE_SCHEMAS = {
    "transfers": TRANSFERS_SCHEMA,
    "wire_payments": WIRE_PAYMENTS_SCHEMA,
    "remittances": REMITTANCES_SCHEMA,
    "report_drafts": REPORT_DRAFTS_SCHEMA,
    "review_decisions": REVIEW_DECISIONS_SCHEMA,
    "audit_log": AUDIT_LOG_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "account_payments": ACCOUNT_PAYMENTS_SCHEMA,
}


@dataclass(frozen=True)
class FeedRoles:
    """Which column of a feed plays which role (None when absent)."""

    amount: str
    history_key: str | None
    subject: str | None
    id_column: str | None


def resolve_roles(columns: list[str], amount_override: str | None = None) -> FeedRoles:
    """Resolve the column roles of a table from its column names."""
    lowered = [c.lower() for c in columns]
    if len(set(lowered)) != len(lowered):
        clashes = sorted({c for c in columns if lowered.count(c.lower()) > 1})
        raise ValueError(f"column names equal up to case: {clashes}")
    if amount_override is not None:
        if amount_override not in columns:
            raise ValueError(f"amount column {amount_override!r} not in {columns}")
        amount = amount_override
    else:
        amount = next((c for c in columns if "amount" in c.lower() or "value" in c.lower()), None)
        if amount is None:
            raise ValueError(f"no amount column among {columns}")
    history = next((c for c in HISTORY_KEY_CANDIDATES if c in columns), None)
    subject = next((c for c in SUBJECT_CANDIDATES if c in columns), None)
    if subject is None and ID_COLUMN in columns:
        subject = ID_COLUMN
    id_column = ID_COLUMN if ID_COLUMN in columns else None
    return FeedRoles(amount=amount, history_key=history, subject=subject, id_column=id_column)


# Column order of each feed as delivered, used to resolve roles.
FEED_LAYOUTS = {
    "transfers": [f.name for f in TRANSFERS_SCHEMA.fields],
    "wire_payments": [f.name for f in WIRE_PAYMENTS_SCHEMA.fields],
    "remittances": [f.name for f in REMITTANCES_SCHEMA.fields],
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<base_dir>/<name>.parquet`.

    Tables with a known layout are read with their explicit schema, so a
    producer that changes a type fails loudly instead of being re-inferred.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))

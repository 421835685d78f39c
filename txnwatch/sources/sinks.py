"""Writers: typed tables, quarantine, the append-only audit trail and
per-case text exports."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.sources.feeds import AUDIT_LOG_SCHEMA

AUDIT_FIELDS = ["timestamp", "transaction_id", "risk_level", "typology", "summary"]
# ISO local time with microseconds; Spark's JSON default keeps milliseconds only.
AUDIT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet and return a DataFrame reading it back, so every
    later step reads the one written copy."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_audit_records(records: DataFrame, audit_dir: str) -> None:
    """Append audit records (one JSON object per line) to the audit folder.
    Earlier files are never touched; repeats are kept, as in any append-only
    log."""
    records.select(*AUDIT_FIELDS).write.mode("append").option("timestampNTZFormat", AUDIT_TIME_FORMAT).json(audit_dir)


def write_audit_batch(records: DataFrame, batch_dir: str) -> None:
    """Write one idempotent batch of audit records into its own subfolder
    (overwrite), so a retried batch replaces itself instead of adding a
    second copy."""
    records.select(*AUDIT_FIELDS).write.mode("overwrite").option("timestampNTZFormat", AUDIT_TIME_FORMAT).json(batch_dir)


def read_audit_log(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Every record under the audit folder, subfolders included."""
    return (
        spark.read.schema(AUDIT_LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("timestampNTZFormat", AUDIT_TIME_FORMAT)
        .json(audit_dir)
    )


def seed_audit_log(existing: DataFrame, audit_dir: str) -> None:
    """Start an audit folder holding the records of an earlier trail."""
    existing.select(*AUDIT_FIELDS).write.mode("overwrite").option("timestampNTZFormat", AUDIT_TIME_FORMAT).json(
        os.path.join(audit_dir, "seed")
    )


_UNSAFE = re.compile(r"[^A-Za-z0-9_.-]")


def safe_name_expr(col):
    """A file-system-safe key for a text id: every character outside
    [A-Za-z0-9_.-] is percent-encoded by its UTF-8 bytes, and ids made of dots
    only ('.', '..') get a prefix, so no id can leave the output folder."""
    enc = F.url_encode(col)  # encodes '/', spaces and non-ASCII
    enc = F.regexp_replace(enc, r"\*", "%2A")
    enc = F.regexp_replace(enc, r"~", "%7E")
    enc = F.regexp_replace(enc, r"\+", "%20")
    return F.when(enc.rlike(r"^\.*$"), F.concat(F.lit("id-"), enc)).otherwise(enc)


def write_text_export(cases: DataFrame, out_dir: str) -> None:
    """One plain-text file per transaction id: `<out>/transaction_id=<id>/`.

    Ids must be unique.  Spark escapes path characters in partition values,
    so every id stays inside `out_dir`.
    """
    (
        cases.select("transaction_id", "text")
        .repartition("transaction_id")
        .write.mode("overwrite")
        .partitionBy("transaction_id")
        .text(out_dir)
    )


def read_text_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a text export back: one row per id with its exact text."""
    df = spark.read.schema("value string, transaction_id string").text(out_dir, wholetext=True)
    # The text writer ends every record with one line break.
    return df.select("transaction_id", F.regexp_replace("value", "\n\\z", "").alias("text"))

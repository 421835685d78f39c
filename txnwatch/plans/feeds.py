"""Feed quality and ingestion jobs: cleaning amounts, quarantining what does
not clean, finding repeated deliveries and defective keys, and bringing the
three layouts into one typed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.amounts import amount_failure_reason, clean_amount
from txnwatch.functions.dates import parse_value_date
from txnwatch.functions.keys import is_missing_key, normalize_label, present_key
from txnwatch.operators.membership import with_possible
from txnwatch.operators.outliers import kept_rows, population_stats as stats_of
from txnwatch.operators.parts import dealt
from txnwatch.session import work_dir
from txnwatch.sources.feeds import FEED_LAYOUTS, read_table, resolve_roles
from txnwatch.sources.sinks import write_table

# Feed name -> (row id column, amount column) as delivered.
FEED_ID_AND_AMOUNT = {
    "transfers": ("transaction_id", "amount"),
    "wire_payments": ("transaction_id", "amount"),
    "remittances": ("id", "value"),
}

# Transaction types the transfer feed may carry (normal form).
TRANSACTION_TYPES = ("inbound", "outbound", "transfer", "cash_deposit", "cash_withdrawal")

OUTER_SPACE = r"^\s+|\s+$"


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered transfer with its raw amount text, the cleaned number
    and whether the row is kept for statistics."""
    t = read_table(spark, base_dir, "transfers")
    amount = clean_amount(F.col("amount"))
    return t.select(
        "transaction_id",
        F.col("amount").alias("raw_amount"),
        amount.alias("amount"),
        amount.isNotNull().alias("keep"),
    )


def amount_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row whose amount does not clean, with the reason, so it can
    be returned to the sender."""
    parts = []
    for feed, (id_col, amount_col) in FEED_ID_AND_AMOUNT.items():
        df = read_table(spark, base_dir, feed)
        parts.append(
            df.where(clean_amount(F.col(amount_col)).isNull()).select(
                F.lit(feed).alias("source"),
                F.col(id_col).cast("string").alias("row_id"),
                F.col(amount_col).alias("raw_amount"),
                amount_failure_reason(F.col(amount_col)).alias("reason"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def amount_role_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the amount column, history key, display subject and id column
    resolved from the column names of the stored table."""
    rows = []
    for feed in FEED_LAYOUTS:
        columns = spark.read.parquet(os.path.join(base_dir, f"{feed}.parquet")).columns
        roles = resolve_roles(columns)
        rows.append((feed, roles.amount, roles.history_key, roles.subject, roles.id_column))
    return spark.createDataFrame(
        rows,
        "table_name string, amount_column string, history_key string, subject_column string, id_column string",
    )


def repeated_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer ids delivered more than once, and whether the copies agree.

    Ids are counted first on the id column alone (a narrow shuffle); only
    the rows of repeated ids -- a small share of the feed -- are then
    compared in full, collapsing to versions before counting them.
    """
    t = read_table(spark, base_dir, "transfers")
    per_id = (
        t.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )
    repeated = t.join(per_id.select("transaction_id"), "transaction_id", "left_semi")
    versions = (
        repeated.groupBy(*t.columns)
        .agg(F.lit(1).alias("_v"))
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return per_id.join(versions, "transaction_id").select(
        "transaction_id",
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        F.when(F.col("versions") == 1, F.lit("exact")).otherwise(F.lit("conflict")).alias("kind"),
        "first_received",
        "last_received",
    )


def latest_per_id(df: DataFrame, id_col: str, order_col: str, earliest: bool = False) -> DataFrame:
    """One row per id: the row with the greatest (or least) `order_col`.

    An aggregate of max(struct(order, row...)) rather than a window, so rows
    combine on the map side and a hot id never gathers in one sort.
    """
    others = [c for c in df.columns if c not in (id_col, order_col)]
    pick = F.min if earliest else F.max
    agg = df.groupBy(id_col).agg(pick(F.struct(order_col, *others)).alias("_r"))
    return agg.select(id_col, *[F.col(f"_r.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def dedupe_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per transfer id: its latest-received version, as delivered.

    Few ids come more than once.  Their rows are told from the others by a table
    of bits, so only they (and few others, for which it changes nothing) travel to
    be compared."""
    t = read_table(spark, base_dir, "transfers")
    repeated = dealt(t.select("transaction_id"), "transaction_id").groupBy("transaction_id").count().where("count > 1")
    marked = with_possible(t, F.xxhash64("transaction_id"), repeated.select(F.xxhash64("transaction_id").alias("hash")))
    latest = latest_per_id(marked.where("possible").drop("possible"), "transaction_id", "received_at")
    return marked.where("not possible").select(*t.columns).unionByName(latest)


def late_arrivals(spark: SparkSession, base_dir: str, days: int = 3) -> DataFrame:
    """Transfers that reached the feed more than `days` calendar days after a
    readable value date; exact repeats once."""
    t = read_table(spark, base_dir, "transfers")
    vd = parse_value_date(F.col("date"))
    late = t.select(
        "transaction_id",
        "received_at",
        vd.alias("value_date"),
        F.datediff(F.to_date("received_at"), vd).cast("int").alias("lateness_days"),
    ).where(F.col("lateness_days") > days)
    return late.dropDuplicates(["transaction_id", "received_at"])


def _key_quality(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key defects of one feed in one chain of aggregations (no join): rows
    per exact key value, then per normalized value, then one total row."""
    k = F.col(key)
    per_value = df.groupBy(k.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    v, n = F.col("_v"), F.col("_n")
    valid = ~is_missing_key(v)
    padded = v.isNotNull() & (v != F.regexp_replace(v, OUTER_SPACE, ""))
    per_norm = per_value.groupBy(F.when(valid, normalize_label(v)).alias("_norm")).agg(
        F.sum(n).alias("_rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("_nulls"),
        F.sum(F.when(v.isin("", "NA", "N/A", "NULL"), n).otherwise(0)).alias("_tokens"),
        F.sum(F.when(padded, n).otherwise(0)).alias("_padded"),
        F.count_if(valid).alias("_values"),
    )
    return per_norm.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum("_tokens"), F.lit(0)).cast("long").alias("token_keys"),
        F.coalesce(F.sum("_padded"), F.lit(0)).cast("long").alias("padded_keys"),
        F.coalesce(F.sum("_values"), F.lit(0)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("_norm").isNotNull() & (F.col("_values") >= 2)).cast("long").alias("case_clashes"),
    )


def key_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-key defects per feed that would silently change history
    scoring: nulls, 'no key' tokens, padded keys and case clashes."""
    parts = []
    for feed in ("transfers", "wire_payments"):
        roles = resolve_roles(FEED_LAYOUTS[feed])
        parts.append(_key_quality(read_table(spark, base_dir, feed), feed, roles.history_key))
    return parts[0].unionByName(parts[1])


def category_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings per normalized country and transaction type."""
    t = read_table(spark, base_dir, "transfers")
    long = t.select(
        F.inline(
            F.array(
                F.struct(F.lit("country").alias("column_name"), F.col("country").alias("raw")),
                F.struct(F.lit("transaction_type").alias("column_name"), F.col("transaction_type").alias("raw")),
            )
        )
    ).where(F.col("raw").isNotNull())
    spellings = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("_n"))
    return spellings.groupBy("column_name", normalize_label(F.col("raw")).alias("value")).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("variants"),
    )


def transfer_rule_breaks(t: DataFrame, late_days: int = 3) -> DataFrame:
    """Every transfers row with the array of rule names it breaks, in rule
    order (empty when it passes)."""
    vd = parse_value_date(F.col("date"))
    checks = [
        ("invalid_amount", clean_amount(F.col("amount")).isNull()),
        ("missing_customer", is_missing_key(F.col("customer_id"))),
        ("bad_date", vd.isNull()),
        ("unknown_type", F.coalesce(~normalize_label(F.col("transaction_type")).isin(*TRANSACTION_TYPES), F.lit(True))),
        ("late", F.coalesce(F.datediff(F.to_date("received_at"), vd) > late_days, F.lit(False))),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return t.withColumn("rules", rules)


def validate_transfers(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every delivered transfer that breaks a feed rule, with all rules it
    breaks.  The failing rows, whole, are written to a quarantine folder."""
    t = read_table(spark, base_dir, "transfers")
    failing = transfer_rule_breaks(t).where(F.size("rules") > 0)
    out = quarantine_dir or work_dir(spark, "validate_transfers")
    written = write_table(failing, out)
    return written.select("transaction_id", "received_at", "rules")


def canonical_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three feeds in one schema: source, row_id, subject, amount,
    currency, value_date, place; rows whose amount does not clean are left
    out, repeats kept."""
    t = kept_rows(read_table(spark, base_dir, "transfers"), "amount").select(
        F.lit("transfers").alias("source"),
        F.col("transaction_id").cast("string").alias("row_id"),
        F.col("customer_id").alias("subject"),
        F.col("amount"),
        F.lit(None).cast("string").alias("currency"),
        parse_value_date(F.col("date")).alias("value_date"),
        F.col("country").alias("place"),
    )
    w = kept_rows(read_table(spark, base_dir, "wire_payments"), "amount").select(
        F.lit("wire_payments").alias("source"),
        F.col("transaction_id").alias("row_id"),
        F.col("customer_name").alias("subject"),
        F.col("amount"),
        F.upper(F.regexp_replace("currency", OUTER_SPACE, "")).alias("currency"),
        parse_value_date(F.col("date")).alias("value_date"),
        F.col("location").alias("place"),
    )
    r = kept_rows(read_table(spark, base_dir, "remittances"), "value", out="value").select(
        F.lit("remittances").alias("source"),
        F.col("id").alias("row_id"),
        F.col("client").alias("subject"),
        F.col("value").alias("amount"),
        F.upper(F.regexp_replace("ccy", OUTER_SPACE, "")).alias("currency"),
        parse_value_date(F.col("txn_date")).alias("value_date"),
        F.col("origin").alias("place"),
    )
    return t.unionByName(w).unionByName(r)


def canonical_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three feeds as one typed transaction table, written once."""
    out = out_dir or work_dir(spark, "canonical_transactions")
    return write_table(canonical_frame(spark, base_dir), out)


def population_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: count, mean, sample std, min and max of the kept amounts --
    the population every z-score is measured against."""
    parts = []
    for feed, (_, amount_col) in FEED_ID_AND_AMOUNT.items():
        kept = kept_rows(read_table(spark, base_dir, feed), amount_col, out="_amount")
        parts.append(stats_of(kept, "_amount").select(F.lit(feed).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _ingest(
    spark: SparkSession,
    raw: DataFrame,
    amount_col: str,
    typed_columns: list,
    out_dir: str,
) -> DataFrame:
    """Split a feed into a typed table and a quarantine of rows whose amount
    does not clean; both are written; the typed table is returned read back."""
    cleaned = raw.withColumn("_amount", clean_amount(F.col(amount_col)))
    typed = cleaned.where(F.col("_amount").isNotNull()).select(*typed_columns)
    quarantine = cleaned.where(F.col("_amount").isNull()).drop("_amount").withColumn("reason", F.lit("invalid_amount"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return write_table(typed, os.path.join(out_dir, "typed"))


def ingest_transfers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read layout-A files with their explicit schema, clean amounts and
    missing-key tokens, quarantine unusable rows and write a typed table."""
    raw = read_table(spark, base_dir, "transfers")
    cols = [
        "transaction_id",
        present_key(F.col("customer_id")).alias("customer_id"),
        F.col("_amount").alias("amount"),
        parse_value_date(F.col("date")).alias("value_date"),
        "sender_account",
        "receiver_account",
        "country",
        "transaction_type",
        "received_at",
    ]
    return _ingest(spark, raw, "amount", cols, out_dir or work_dir(spark, "ingest_transfers"))


def ingest_wire_payments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read layout-B files, resolve the amount and customer-name roles, clean,
    quarantine and write a typed table (currencies not converted)."""
    raw = read_table(spark, base_dir, "wire_payments")
    roles = resolve_roles(raw.columns)
    cols = [
        "transaction_id",
        present_key(F.col(roles.history_key)).alias("customer_name"),
        F.col("_amount").alias("amount"),
        parse_value_date(F.col("date")).alias("value_date"),
        "currency",
        "location",
    ]
    return _ingest(spark, raw, roles.amount, cols, out_dir or work_dir(spark, "ingest_wire_payments"))


def ingest_remittances(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read layout-C files whose columns carry other names: the amount role
    resolves to 'value', 'id' is carried as the row id; clean, quarantine and
    write a typed table."""
    raw = read_table(spark, base_dir, "remittances")
    roles = resolve_roles(raw.columns)
    cols = [
        "id",
        "client",
        F.col("_amount").alias("amount"),
        parse_value_date(F.col("txn_date")).alias("value_date"),
        "ccy",
        "origin",
    ]
    return _ingest(spark, raw, roles.amount, cols, out_dir or work_dir(spark, "ingest_remittances"))

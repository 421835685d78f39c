"""Global positions and running totals without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Positions come from a range partitioning on all order columns instead, running
totals from time buckets within each key.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from txnwatch.session import work_dir
from txnwatch.sources.sinks import write_table

EPOCH = "1970-01-01 00:00:00"
INF = float("inf")


def _bucket_count(df: DataFrame) -> int:
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(n, 1)


def _numeric_key(df: DataFrame, name: str, ascending: bool) -> Column:
    """A double that orders like `name` (ascending) and places nulls as Spark
    does: first when ascending, last when descending."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        k = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)
    elif isinstance(dtype, TimestampType):
        k = F.unix_micros(c)
    elif isinstance(dtype, DateType):
        k = F.unix_date(c)
    elif isinstance(dtype, NumericType):
        k = c
    else:
        raise TypeError(f"leading order column {name!r} must be numeric, date or timestamp, not {dtype}")
    k = k.cast("double")
    return F.coalesce(k, F.lit(-INF)) if ascending else F.coalesce(-k, F.lit(INF))


def with_position(df: DataFrame, order: list[tuple[str, bool]], out: str = "position", buckets: int | None = None) -> DataFrame:
    """Add `out`, the 1-based row number of each row in `order`.

    order: (column, ascending) pairs.  Rows equal in every order column take
    consecutive positions in an unspecified order.  The rows are dealt into
    ranges of the whole order, so one leading value that fills much of the
    table is spread too, and written once to the session's work folder; each
    range then begins where the ones before it end.
    """
    columns: list[Column] = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    ranges = df.repartitionByRange(buckets or _bucket_count(df), *columns).sortWithinPartitions(*columns)
    # The id counts rows up from the partition's number times 2^33.
    numbered = ranges.withColumn("_row", F.monotonically_increasing_id())
    rows = write_table(numbered, work_dir(df.sparkSession, "positions")).withColumn("_range", F.shiftright("_row", 33))
    # The driver gets one number for each range.
    counts = sorted(map(tuple, rows.groupBy("_range").count().collect()))
    starts = rows.sparkSession.createDataFrame(
        [(r, n) for (r, _), n in zip(counts, accumulate((n for _, n in counts), initial=0))], "_range long, _start long"
    )
    position = F.col("_start") + F.col("_row") - F.shiftleft("_range", 33) + 1
    return rows.join(F.broadcast(starts), "_range").withColumn(out, position).select(*[c for c in df.columns if c != out], out)


def running_totals_before(
    df: DataFrame,
    key: str,
    order: str,
    values: dict[str, str],
    carried: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """For every row, sums of `values` over the rows of the same `key` with a
    strictly smaller `order` (plus per-key starting totals from `carried`).

    values: output column -> input column to sum (use a literal-1 column for
    counts).  A key holding a large share of the rows is spread over time
    buckets: each (key, bucket) is summed and numbered on its own, and the
    totals of a key's earlier buckets (a table of at most keys x buckets rows)
    are added back.  So no task holds more than one bucket of one key.
    carried: key plus the output columns, totals from before `df` began.
    """
    n = buckets or _bucket_count(df)
    keyed = df.withColumn("_k", _numeric_key(df, order, True))
    inner: list[float] = []
    if n > 1:
        bounds = keyed.approxQuantile("_k", [i / n for i in range(1, n)], 0.2 / n)
        inner = sorted({b for b in bounds if b not in (INF, -INF) and b == b})
    if inner:
        bucketed = Bucketizer(splits=[-INF, *inner, INF], inputCol="_k", outputCol="_b", handleInvalid="keep").transform(keyed)
        bucketed = bucketed.withColumn("_tb", F.col("_b").cast("int")).drop("_b")
    else:
        bucketed = keyed.withColumn("_tb", F.lit(0))

    # Totals of each (key, bucket), then of all earlier buckets of the key.
    per_bucket = bucketed.groupBy(key, "_tb").agg(*[F.sum(src).alias(out) for out, src in values.items()])
    earlier = Window.partitionBy(key).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, "_tb", *[F.coalesce(F.sum(out).over(earlier), F.lit(0)).alias("_o_" + out) for out in values]
    )
    if carried is not None:
        offsets = offsets.join(carried.select(key, *[F.col(o).alias("_c_" + o) for o in values]), key, "left")
        offsets = offsets.select(
            key, "_tb", *[(F.col("_o_" + o) + F.coalesce(F.col("_c_" + o), F.lit(0))).alias("_o_" + o) for o in values]
        )

    # Inside a bucket: rows strictly earlier in `order`.
    inside = Window.partitionBy(key, "_tb").orderBy("_k").rangeBetween(Window.unboundedPreceding, -1)
    within = bucketed.select("*", *[F.coalesce(F.sum(src).over(inside), F.lit(0)).alias("_w_" + out) for out, src in values.items()])
    joined = within.join(offsets, [key, "_tb"], "left")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col("_w_" + o) + F.coalesce(F.col("_o_" + o), F.lit(0))).alias(o) for o in values],
    )

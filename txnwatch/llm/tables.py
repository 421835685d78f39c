"""Intermediate tables, and slices in key order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import work_dir


# The folders that `saved` has made inside `passing_tables`.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that `saved` writes inside it.
    What is needed afterwards must be saved with lasting=True."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """The table written once to the session's shared work folder and read
    back, so that later steps neither repeat its work nor depend on the
    executors that did it."""
    path = work_dir(df.sparkSession, name)
    made = _passing.get()
    if made is not None and not lasting:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_slice(df: DataFrame, key: str, slices: int) -> DataFrame:
    """Add the column `slice`: numbers from 0 that rise with the integer
    `key`, each holding about as many rows.  The driver gets one bound for
    each slice.  Rows of one key share a slice; a null key comes first."""
    number = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    keyed = df.withColumn("_number", number)
    bounds = keyed.where(F.col(key).isNotNull()).approxQuantile("_number", [i / slices for i in range(1, slices)], 0.2 / slices) if slices > 1 else []
    inner = sorted(set(bounds))
    if not inner:
        return df.withColumn("slice", F.lit(0))
    splits = [float("-inf"), *inner, float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_number", outputCol="_slice").transform(keyed)
    return cut.withColumn("slice", F.col("_slice").cast("int")).drop("_number", "_slice")


def worker_memory(spark: SparkSession) -> Broadcast:
    """An empty dictionary that every Python worker keeps from task to task,
    for what is slow to load or to compute again.  Results never depend on it."""
    return spark.sparkContext.broadcast({})

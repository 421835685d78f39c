"""Cleaning, population statistics, z-scores and flags.

The population statistics are one global aggregate.  They enter the row-level
expressions as scalar subqueries: Spark runs the (partial + final) aggregate
once, before the main stage, and substitutes two numbers -- no join and no
shuffle of the rows, and the z-score stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.amounts import finite_values, parsed_amount


@dataclass(frozen=True)
class Population:
    """Mean and sample standard deviation of a population, as Columns."""

    mean: Column
    std: Column


def kept_rows(df: DataFrame, amount_col: str, out: str = "amount") -> DataFrame:
    """Rows whose amount cleans, with the cleaned double in `out`.

    Zero and negative amounts stay; text that does not read as a finite
    decimal number is dropped before any statistic.  The drop is an explode
    of a zero- or one-element array, so every row is cleaned exactly once:
    a plain filter on the cleaned column would be pushed below the
    projection and clean every row twice.
    """
    cleaned = finite_values(parsed_amount(F.col(amount_col), df.schema[amount_col].dataType))
    columns = [c for c in df.columns if c != out]
    exploded = df.select(*columns, F.explode(cleaned).alias(out))
    order = [out if c == amount_col else c for c in df.columns]
    if out not in order:
        order.append(out)
    return exploded.select(*order)


def population_stats(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: row_count, mean, std (sample, null under 2 rows), min, max."""
    a = F.col(amount)
    return df.agg(
        F.count(a).alias("row_count"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("std"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
    )


def population(df: DataFrame, amount: str = "amount") -> Population:
    """Mean and sample std of `amount` over `df`, from one scalar subquery
    (a single partial + final aggregate, run once before the main stage)."""
    stats = df.select(F.struct(F.avg(amount).alias("mean"), F.stddev_samp(amount).alias("std"))).scalar()
    return Population(mean=stats.getField("mean"), std=stats.getField("std"))


def merge_moments(a: tuple[int, float, float], b: tuple[int, float, float]) -> tuple[int, float, float]:
    """Combine (count, mean, sum of squared deviations) of two disjoint sets
    (the parallel update of Chan, Golub and LeVeque)."""
    na, ma, m2a = a
    nb, mb, m2b = b
    if nb == 0:
        return a
    if na == 0:
        return b
    n = na + nb
    delta = mb - ma
    return n, ma + delta * nb / n, m2a + m2b + delta * delta * na * nb / n


def zscore(amount: Column, pop: Population) -> Column:
    """(amount - mean) / std; 0 when std is 0; null when std is null."""
    return F.when(pop.std.isNull(), F.lit(None).cast("double")).when(
        pop.std == 0, F.lit(0.0)
    ).otherwise((amount - pop.mean) / pop.std)


def flag(z: Column, threshold: float) -> Column:
    """z > threshold, strictly and upper tail only; false when z is null."""
    return F.coalesce(z > F.lit(float(threshold)), F.lit(False))


def with_zscore(
    df: DataFrame,
    pop: Population | None = None,
    threshold: float = 2.0,
    amount: str = "amount",
    z_out: str = "deviation_score",
    flag_out: str = "is_suspicious",
) -> DataFrame:
    """Add the deviation score and the suspicious flag to every row.

    Without an explicit population the statistics cover `df` itself.
    """
    pop = pop or population(df, amount)
    return df.withColumn(z_out, zscore(F.col(amount), pop)).withColumn(
        flag_out, flag(F.col(z_out), threshold)
    )


def detect(
    df: DataFrame, threshold: float = 2.0, amount: str = "amount", pop: Population | None = None
) -> DataFrame:
    """The flagged rows of `df`, every column kept, plus deviation_score."""
    return (
        with_zscore(df, pop, threshold, amount)
        .where(F.col("is_suspicious"))
        .drop("is_suspicious")
    )


def alert_count(scored: DataFrame, flag_col: str = "is_suspicious") -> DataFrame:
    """One row: the number of flagged rows (0 when none, never an error)."""
    return scored.agg(F.count_if(F.col(flag_col)).cast("long").alias("alerts"))

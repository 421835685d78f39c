"""Telling which rows may have a wanted key, without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Of 64 bits each.
FILTER_WORDS = 1 << 19


def with_possible(rows: DataFrame, hash_: Column, wanted: DataFrame) -> DataFrame:
    """Add the boolean column `possible`: true for every row whose hash is in the
    column `hash` of `wanted`, and for a few others.

    The hashes become a broadcast table of bits with at most FILTER_WORDS rows, so
    its size is bounded; with very many wanted hashes more rows are marked, and
    none is ever missed."""
    word = lambda c: F.pmod(c, F.lit(FILTER_WORDS))
    bit = lambda c: F.expr(f"shiftleft(1L, cast(pmod(shiftright({c}, 32), 64) as int))")
    bits = wanted.groupBy(word(F.col("hash")).alias("_word")).agg(F.bit_or(bit("hash")).alias("_bits"))
    met = rows.withColumn("_hash", hash_).withColumn("_word", word(F.col("_hash"))).join(F.broadcast(bits), "_word", "left")
    return met.withColumn("possible", F.coalesce(F.col("_bits").bitwiseAND(bit("_hash")) != 0, F.lit(False))).select(*rows.columns, "possible")

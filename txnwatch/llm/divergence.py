"""How the sources of a language differ in the words they use.

A term's price in a source depends only on how often it occurs there, its level.
So for two sources it is enough to know how many terms have level a in one and b
in the other.  These joint tables come from matrix products: each term is a row,
each pair of source and level a column that holds 1 where the term has that
level, and the matrix times its transpose counts all joint levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnwatch.llm.tables import saved
from txnwatch.llm.texts import blocks, words

UNIT = 1_000_000_000
PRIOR = 5
# Terms of a block; small ones keep the levels, and so the products, few.
BLOCK_TERMS = 256
# Columns of one product.
TILE = 2048
# What separates terms: ASCII other than letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def term_counts(docs: DataFrame, text: str, group: str, part: str) -> DataFrame:
    """group, part, term, n (occurrences) and docs (documents that have it)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text", 1 << 20)):
            found, first = words(block.column("text"), lower=True, breaks=NOT_LETTERS)
            if not len(found):
                continue
            coded = found.dictionary_encode()
            terms = len(coded.dictionary)
            doc = np.repeat(np.arange(len(block)), np.diff(first))
            pairs, n = np.unique(doc * terms + coded.indices.to_numpy(), return_counts=True)
            owners = [block.column(c).dictionary_encode() for c in ("group", "part")]
            side = owners[0].indices.to_numpy().astype(np.int64) * len(owners[1].dictionary) + owners[1].indices.to_numpy()
            keys, at = np.unique(side[pairs // terms] * terms + pairs % terms, return_inverse=True)
            side = keys // terms
            yield pa.RecordBatch.from_arrays(
                [
                    owners[0].dictionary.take(pa.array(side // len(owners[1].dictionary))), owners[1].dictionary.take(pa.array(side % len(owners[1].dictionary))),
                    coded.dictionary.take(pa.array(keys % terms)), pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at).astype(np.int64)),
                ],
                names=["group", "part", "term", "n", "docs"],
            )

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((group, "group"), (part, "part"), (text, "text"))])
    counted = rows.mapInArrow(of, "group string, part string, term string, n long, docs long")
    return counted.groupBy("group", "part", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def prices(n: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * n / total), by long division in steps that fit in 64 bits."""
    out, rest = n // total, n % total
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def price(n: Column, total: Column) -> Column:
    return F.call_function("div", n.cast("decimal(38,0)") * UNIT, total.cast("decimal(38,0)")) + 1


def joint_distances(levels: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The summed price differences of every two parts over a block of terms.

    levels: occurrences by term and part; totals: by part, what prices divide by."""
    terms, parts = levels.shape
    columns, cost, owner = [], [], []
    for part in range(parts):
        level, at = np.unique(levels[:, part], return_inverse=True)
        columns.append(at + len(owner))
        cost.append(prices(level + PRIOR, int(totals[part])))
        owner += [part] * len(level)
    cost, owner, column = np.concatenate(cost), np.array(owner), np.concatenate(columns)
    term = np.tile(np.arange(terms), parts)
    out = np.zeros((parts, parts), np.int64)

    def shown(low: int) -> np.ndarray:
        """The indicator columns from `low` on, TILE at most."""
        inside = (column >= low) & (column < low + TILE)
        tile = np.zeros((terms, min(TILE, len(owner) - low)), np.float32)
        tile[term[inside], column[inside] - low] = 1
        return tile

    for a in range(0, len(owner), TILE):
        left = shown(a)
        for b in range(a, len(owner), TILE):
            # Counts of at most BLOCK_TERMS are exact in any float.
            joint = (left.T @ (left if a == b else shown(b))).astype(np.int64)
            priced = joint * np.abs(cost[a : a + TILE, None] - cost[None, b : b + TILE])
            one, two = owner[a : a + TILE], owner[b : b + TILE]
            by_part = np.add.reduceat(priced, np.flatnonzero(np.diff(one, prepend=-1)), axis=0)
            by_part = np.add.reduceat(by_part, np.flatnonzero(np.diff(two, prepend=-1)), axis=1)
            here = np.ix_(np.unique(one), np.unique(two))
            out[here] += by_part
            if a != b:
                out.T[here] += by_part
    return out


def divergence(docs: DataFrame, group: str = "lang", part: str = "source", text: str = "text", min_docs: int = 30, top: int = 50) -> DataFrame:
    """How each part (source) of a group (language) differs from the others.

    Terms are runs of letters (A-Z lower-cased, all beyond ASCII taken as letters)
    that at least min_docs documents of the group have.  A term's price is its
    smoothed share of the part's terms in billionths.  Rows of kind `pair` have
    the summed difference of all prices to each other part; rows of kind `term`
    the `top` terms that a part uses more than its group does.  rank: by value
    from the largest, then by item.  Null texts, groups and parts count as empty.
    Repeated rows all count.  A group of one part has no pairs."""
    counts = saved(term_counts(docs, text, group, part), "term-counts")
    by_term = counts.groupBy("group", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("group_n")).where(F.col("docs") >= min_docs).drop("docs")
    by_term = saved(by_term.withColumn("band", F.floor(F.log2("group_n")).cast("int")), "kept-terms")
    # Terms of like frequency share a block, which then has few levels.
    bands = by_term.groupBy("group", "band").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("blocks"))
    by_term = by_term.join(bands, ["group", "band"]).withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).drop("blocks")
    kept = saved(counts.drop("docs").join(by_term, ["group", "term"]), "kept-counts")
    sizes = by_term.groupBy("group").agg(F.count("*").alias("terms"), F.sum("group_n").alias("group_total"))
    parts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((group, "group"), (part, "part"))]).distinct()
    parts = parts.join(kept.groupBy("group", "part").agg(F.sum("n").alias("n")), ["group", "part"], "left").join(sizes, "group", "left")
    smooth = PRIOR * F.coalesce("terms", F.lit(0))
    parts = saved(parts.select("group", "part", (F.coalesce("n", F.lit(0)) + smooth).alias("total"), (F.coalesce("group_total", F.lit(0)) + smooth).alias("group_total"), F.coalesce("terms", F.lit(0)).alias("terms")), "parts")

    every = bands.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(parts, "group")
    cells = kept.select("group", "band", "block", "part", "term", "n", F.lit(0).cast("long").alias("total"))
    cells = cells.union(every.select("group", "band", "block", "part", F.lit(None).cast("string"), F.lit(0).cast("long"), "total"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["term"].isna()].sort_values("part")
        found = rows[rows["term"].notna()]
        own = about["part"].to_numpy(object)
        codes, _ = pd.factorize(found["term"])
        levels = np.zeros((codes.max(initial=-1) + 1, len(own)), np.int64)
        levels[codes, pd.Index(own).get_indexer(found["part"])] = found["n"]
        sums = joint_distances(levels, about["total"].to_numpy(np.int64))
        a, b = np.nonzero(~np.eye(len(own), dtype=bool))
        return pd.DataFrame({"group": rows["group"].iloc[0], "part": own[a], "item": own[b], "value": sums[a, b]})

    compared = cells.groupBy("group", "band", "block").applyInPandas(compare, "group string, part string, item string, value long")
    pairs = parts.select("group", "part").join(parts.select("group", F.col("part").alias("item")), "group").where("part != item")
    pairs = pairs.withColumn("value", F.lit(0).cast("long")).union(compared).groupBy("group", "part", "item").agg(F.sum("value").alias("value"))

    priced = kept.join(parts, ["group", "part"]).withColumn("value", price(F.col("n") + PRIOR, F.col("total")) - price(F.col("group_n") + PRIOR, F.col("group_total")))
    order = Window.partitionBy("group", "part").orderBy(F.desc("value"), "item")
    terms = priced.where("value > 0").select("group", "part", F.col("term").alias("item"), "value").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    columns = lambda kind: [F.col("group").alias("lang"), F.col("part").alias("source"), F.lit(kind).alias("part"), "item", "value", "rank"]
    return ranked.select(*columns("pair")).union(terms.select(*columns("term")))

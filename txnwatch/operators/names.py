"""Similarity join of names by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.config import MISSING_KEY_TOKENS


def clean_name(c: Column) -> Column:
    """Lower case, single spaces, none outside; null for what means no name."""
    name = F.lower(F.regexp_replace(F.regexp_replace(c, r"\s+", " "), "^ | $", ""))
    return F.when(~name.isin([x.lower() for x in MISSING_KEY_TOKENS]), name)


def nearest_names(names: DataFrame, others: DataFrame, percent: int = 20) -> DataFrame:
    """For each name the most similar one of the others.

    names, others: distinct texts in the column `name`.  Two match if at most
    `percent` of the longer one's characters must be inserted, deleted or
    replaced.  Returns name, other (the first in code-point order of those at the
    least distance), distance and candidates (how many lie at that distance).

    A name that k edits turn into another one has been cut into k + 1 parts, of
    which at least one survives.  So the others are joined by their parts, and
    the names by their substrings that can be such a part: those moved no
    further than the edits before or after them allow.  Lengths and the part's
    number belong to the join key, which keeps groups small, and only pairs that
    share a part are compared.  Parts carry a hash in place of their name, and are
    made only for lengths that the other side has, since a name of hundreds of
    characters has thousands.  Equal names need no such search."""
    equal = names.join(others, "name", "left_semi").select("name", F.col("name").alias("other"), F.lit(0).alias("distance"))
    rest = names.join(others, "name", "left_anti").withColumn("n", F.length("name").cast("long"))
    edits = f"floor(greatest(n, m) * {percent} / 100)"
    # Lengths m that the edits can reach from a length n.
    lengths = F.expr(f"filter(sequence(cast(floor(n * (100 - {percent}) / 100) as long), cast(ceil(n * 100 / (100 - {percent})) as long)), m -> m > 0 and abs(n - m) <= {edits} and {edits} > 0)")
    sized = others.withColumn("n", F.length("name").cast("long"))

    def pairs(df: DataFrame, other: DataFrame) -> DataFrame:
        """Each name once for every length m that the other side has within reach."""
        # At most as many rows as the longest name has characters.
        there = F.broadcast(other.select(F.col("n").alias("m")).distinct())
        return df.withColumn("m", F.explode(lengths)).join(there, "m", "left_semi").withColumn("k", F.expr(edits))

    # A bit for each character that occurs, of 64: one edit changes two at most.
    letters = F.expr("aggregate(transform(sequence(1, cast(n as int)), p -> shiftleft(1L, ascii(substring(name, p, 1)) % 64)), 0L, (x, y) -> x | y)")

    part = lambda length, i: f"cast(floor({i} * {length} / (k + 1)) as int)"
    key = lambda n, m: F.xxhash64(n, m, "i", "part")

    cut = pairs(sized.withColumn("other_letters", letters), rest).withColumn("i", F.explode(F.expr("sequence(0L, k)")))
    cut = cut.withColumn("part", F.expr(f"substring(name, {part('n', 'i')} + 1, {part('n', '(i + 1)')} - {part('n', 'i')})"))
    cut = cut.select(F.xxhash64("name").alias("other_id"), "other_letters", key("m", "n").alias("key"))

    tried = pairs(rest.withColumn("letters", letters), sized).withColumn("i", F.explode(F.expr("sequence(0L, k)")))
    tried = tried.withColumns({"at": F.expr(part("m", "i")), "size": F.expr(f"{part('m', '(i + 1)')} - {part('m', 'i')}")})
    # Edits before the part number at least i, those after it k - i.
    first = F.expr("greatest(0, at - i, at + (n - m) - (k - i))")
    last = F.expr("least(n - size, at + i, at + (n - m) + (k - i))")
    tried = tried.where(first <= last).withColumn("from", F.explode(F.sequence(first, last)))
    tried = tried.withColumn("part", F.expr("substring(name, cast(from as int) + 1, size)")).select(F.xxhash64("name").alias("id"), "letters", "k", key("n", "m").alias("key"))

    # Names that share a hash are all compared, unless their characters differ too much.
    near = tried.distinct().join(cut.distinct(), "key").where(F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2 * F.col("k")).select("id", "other_id").distinct()
    near = near.join(rest.select(F.xxhash64("name").alias("id"), "name"), "id").join(others.select(F.xxhash64("name").alias("other_id"), F.col("name").alias("other")), "other_id").select("name", "other")
    distance = F.levenshtein("name", "other")
    close = near.withColumn("distance", distance).where(F.col("distance") * 100 <= F.greatest(F.length("name"), F.length("other")) * percent)
    best = equal.union(close).groupBy("name", "distance").agg(F.min("other").alias("other"), F.count("*").alias("candidates"))
    return best.groupBy("name").agg(F.min(F.struct("distance", "other", "candidates")).alias("b")).select("name", "b.other", "b.distance", "b.candidates")

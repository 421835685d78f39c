"""Connected components of a large graph, with no part of it on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows in the shared checkpoint folder, with no lineage."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    links: the integer columns a and b; repeated and reversed links and loops
    do no harm.  Returns `node` and `component` for every node with a link to
    another one.  Each round ties all neighbours of a node to the smallest of
    them, first those above it, then those below, so stars form in a number of
    rounds that grows with the logarithm of the longest path.  A node's
    smallest neighbour is found by a pre-aggregated minimum, so a node with
    very many neighbours fills no task."""
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        # Larger neighbours of each node go to the smallest of its neighbours and itself.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # The node itself and its smaller neighbours go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = checkpointed(small.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now

"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links every node's larger (or not larger) neighbours to its smallest neighbour."""
    if large:
        sides = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges
    lowest = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    linked = sides.join(lowest, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.where("a > low").select("a", F.col("low").alias("b"))
    return linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(own).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The component of each node in an edge list.

    ``edges`` has two columns of one integer type; direction, order, repetition and
    loops don't matter, edges with a null are left out.  Returns node and component,
    the smallest node that can be reached.  Nodes with loops alone are not returned.

    Large and small stars alternate until nothing changes, which takes a number of
    rounds in the order of the logarithm of the longest path.
    """
    a, b = edges.columns
    a, b = F.col(a), F.col(b)
    now = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select("b", "b")).distinct()
        state = found
        now = stored(_stars(_stars(now, large=True), large=False))

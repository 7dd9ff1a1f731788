"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component), for nodes with links.

    ``links`` has columns (a, b).  In every round each node joins the first of
    its neighbours and itself, and links are redrawn between the joined nodes.
    Two rounds in three take the order of the ids, which folds stars at once; random
    orders in the third shorten chains by a constant factor.  Every round is a
    written table: a lost executor costs no earlier round, and the planner sees
    true sizes (those of checkpoints are products over all earlier joins, numbers
    that soon take longer to multiply than the data to join).
    """
    apart = links.where("a <> b")
    edges = written(apart.select("a", "b").union(apart.select("b", "a")).distinct(), "edges")
    steps = []
    for turn in count():
        if edges.isEmpty():
            break
        nearest = edges.groupBy("a").agg(F.min(placed("b", turn)).alias("b"))
        joined = written(nearest.select(F.col("a").alias("node"),
                                        F.least(placed("a", turn), "b").getField("node").alias("joins")), "joined")
        steps.append(joined)
        one = edges.join(joined.select(F.col("node").alias("a"), F.col("joins").alias("to_a")), "a")
        two = one.join(joined.select(F.col("node").alias("b"), F.col("joins").alias("to_b")), "b")
        edges = written(two.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                        .distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1]
    for earlier in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("joins"), F.col("joins").alias("last"))
        found = earlier.join(later, "joins", "left").select("node", F.coalesce("last", "joins").alias("joins"))
    found = written(found, "joined")
    least = found.groupBy("joins").agg(F.min("node").alias("component"))
    return found.join(least, "joins").select("node", "component")


def placed(node: str, turn: int) -> Column:
    """The node with its place in the order of this turn."""
    place = F.xxhash64(node, F.lit(turn)) if turn % 3 == 2 else F.lit(0).cast("bigint")
    return F.struct(place.alias("place"), F.col(node).alias("node"))

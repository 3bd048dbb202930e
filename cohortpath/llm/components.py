"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpath.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (columns a, b) to a node that stands for its component.

    In every round each node joins the neighbour (or itself) that comes first in
    an order drawn anew for the round, and links are redrawn between the nodes
    joined. That shrinks chains and stars alike, so the rounds grow with the
    logarithm of the longest path. Returns (node, component). Links without a
    node on either side are ignored.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = F.xxhash64("b", F.lit(len(steps)))
        both = links.union(links.select("b", "a"))
        near = both.union(both.select("a", F.col("a").alias("b")))
        joined = materialize(near.groupBy("a").agg(F.min_by("b", F.struct(order, "b")).alias("to")),
                             "joined")
        steps.append(joined)
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = materialize(
            links.join(joined, "a").join(ends, "b").where("to <> to_b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
            .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = steps.pop()
    while steps:
        later = result.select(F.col("a").alias("to"), F.col("to").alias("end"))
        result = (steps.pop().join(later, "to", "left")
                  .select("a", F.coalesce("end", "to").alias("to")))
    return result.select(F.col("a").alias("node"), F.col("to").alias("component"))

"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared_store import stored


def _to_minimum(links: DataFrame) -> DataFrame:
    """Join each node's neighbours to the smallest of them: (node, other) -> (node, other, low)."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node").withColumn("low", F.least("low", "node"))


def _settled(forest: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none: then it leads to its component."""
    ends = forest.select(F.inline(F.array(*(
        F.struct(F.col(end).alias("id"), F.lit(links).alias("links")) for end, links in (("node", 1), ("other", 0))))))
    each = ends.groupBy("id").agg(F.sum("links").alias("links"), F.min("links").alias("least"))
    return each.agg(F.max((F.col("links") > 1) | (F.col("links") > F.col("least")))).first()[0] is not True


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has two id columns, in either order and with repeats allowed;
    the result has node and component for each id in them except the smallest
    of its component.  Every step is a join on aggregated minima, so no task or
    driver holds a whole component; steps grow with the logarithm of the
    longest chain.  Links to itself or with a null id are ignored.
    """
    a, b = links.columns[:2]
    forest = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "links")
    while not _settled(forest):
        both = forest.unionByName(forest.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Larger neighbours move to a node's smallest neighbour, then smaller ones do.
        large = _to_minimum(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = large.where("node != other").distinct()
        small = _to_minimum(large)
        forest = stored(
            small.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(small.select("node", F.col("low").alias("other"))).where("node != other").distinct(), "links")
    return forest.select("node", F.col("other").alias("component"))

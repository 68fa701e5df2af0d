"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``, of one type; direction,
    repetition and self-links do not matter, links with a null end count as
    none.  ``component`` is the smallest node of the component.

    Each round points every node to the neighbour, or itself, with the lowest
    hash and then merges nodes with what they point to.  Hashes make the order
    random, so long chains shrink by a constant factor a round and dense groups
    vanish in one or two.  A node of very many links only meets aggregates with
    partial sums and joins that Spark can split.
    """
    # Read once: links that depend on the order of rows would differ between the directions.
    ends = cut_lineage(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b"))
    both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(both.distinct())
    merged = None
    while not edges.isEmpty():
        target = edges.groupBy("a").agg(F.min(F.struct(F.xxhash64("b"), "b")).alias("_near"))
        target = cut_lineage(
            target.select(
                F.col("a").alias("node"),
                F.least(F.struct(F.xxhash64("a"), F.col("a").alias("b")), "_near")["b"].alias("into"),
            )
        )
        if merged is None:
            merged = target
        else:
            step = target.select(F.col("node").alias("into"), F.col("into").alias("_next"))
            merged = merged.join(step, "into", "left").select(
                "node", F.coalesce("_next", "into").alias("into")
            )
        of_a = target.select(F.col("node").alias("a"), F.col("into").alias("_a"))
        of_b = target.select(F.col("node").alias("b"), F.col("into").alias("_b"))
        edges = cut_lineage(
            edges.join(of_a, "a")
            .join(of_b, "b")
            .where("_a <> _b")
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"))
            .distinct()
        )
    if merged is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    merged = cut_lineage(merged)
    smallest = merged.groupBy("into").agg(F.min("node").alias("component"))
    return merged.join(smallest, "into").select("node", "component")

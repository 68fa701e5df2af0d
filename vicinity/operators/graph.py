"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links``.

    ``links`` has the columns ``a`` and ``b``; direction and repetition do not
    matter, a link with a null end counts as none.  Every node points to a smaller
    one.  In each round it takes over the smallest pointer among its neighbours
    and what that leads to, and hands it on to the node it pointed to before, so
    chains of any length shrink by a constant factor a round.  Made for graphs in
    which a node has a bounded number of links, such as cells next to each other.
    """
    ends = cut_lineage(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    both = cut_lineage(ends.unionByName(ends.selectExpr("b AS a", "a AS b")).distinct())
    state = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("into"))
    state = cut_lineage(state)
    while True:
        further = state.selectExpr("node AS into", "into AS beyond")
        led = state.join(further, "into")
        near = (
            both.join(led.selectExpr("node AS b", "beyond"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("beyond").alias("near"))
        )
        met = led.join(near, "node")
        own = met.selectExpr("node", "least(beyond, near) AS into", "into AS before")
        handed_on = met.selectExpr("into AS node", "near AS into", "NULL AS before")
        moved = own.unionByName(handed_on)
        state = cut_lineage(moved.groupBy("node").agg(F.min("into").alias("into"), F.max("before").alias("before")))
        if state.where("into <> before").isEmpty():
            return state.selectExpr("node", "into AS component")

"""Ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity.session import cut_lineage


def mean_ranks(values: DataFrame, by: Sequence[str], value: str, rows: str = "rows") -> DataFrame:
    """``values`` with ``rank``, the mean rank of the rows with that value, and ``total``, the rows of the group.

    ``values`` has one row per group and distinct value, with the number of
    ``rows`` that have it; none of the columns named is null.  Values are dealt by
    range: each task ranks its own stretch, shifted by the rows of the stretches
    before, so no task sorts a whole group.
    """
    part = [*by, "_part"]
    dealt = cut_lineage(values.repartitionByRange(*by, value).withColumn("_part", F.spark_partition_id()))
    stretches = dealt.groupBy(*part).agg(F.sum(rows).alias("_own"))
    group = Window.partitionBy(*by)
    stretches = stretches.withColumns(
        {"_before": F.sum("_own").over(group.orderBy("_part")) - F.col("_own"), "total": F.sum("_own").over(group)}
    )
    up_to = F.sum(rows).over(Window.partitionBy(*part).orderBy(value))
    return (
        dealt.withColumn("_up_to", up_to)
        .join(stretches, part)
        .withColumn("rank", F.col("_before") + F.col("_up_to") - (F.col(rows) - 1) / 2)
        .drop("_part", "_own", "_before", "_up_to")
    )

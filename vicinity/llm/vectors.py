"""Reading embedding columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def common_length(embeddings: DataFrame, column: str = "embedding") -> int:
    """The most frequent vector length of a table, the greater on a tie; 0 for an empty table."""
    lengths = embeddings.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length"))
    top = lengths.count().orderBy(F.desc("count"), F.desc("length")).first()
    return top["length"] if top else 0


def usable(length: int | None = None, column: str = "embedding") -> Column:
    """Whether a vector has components, ``length`` of them if given, none null or non-finite."""
    finite = F.forall(
        column,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))),
    )
    sized = F.size(column) > 0 if length is None else F.size(column) == length
    return F.col(column).isNotNull() & sized & finite

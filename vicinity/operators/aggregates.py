"""Aggregations beyond the built-ins: exact medians and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Works on value counts: rows are first reduced map-side to one row per
    (group, distinct value), then a running sum over the distinct values finds
    the middle ranks.  Memory per group is bounded by its distinct values, not
    its rows, so a hot group does not pile up in one task.  For columns with
    very many distinct values use ``approx_median``.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    counts = counts.withColumns(
        {
            "_cum": F.sum("_c").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
            "_n": F.sum("_c").over(w),
        }
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor((F.col("_n") + 2) / 2)
    v = F.col(value).cast("double")
    grouped = counts.groupBy(*by) if by else counts.groupBy()
    return grouped.agg(
        ((F.min(F.when(F.col("_cum") >= lo, v)) + F.min(F.when(F.col("_cum") >= hi, v))) / 2).alias("median")
    )


def median_of_counts(values: str, total: str) -> Column:
    """Exact median of a sorted array of (value, rows) structs with ``total`` rows; NULL if empty."""
    middle = [f"({total} + 1) DIV 2", f"{total} DIV 2 + 1"]

    def at(rank: str, field: str) -> str:
        return f"if(s.{field} IS NULL AND s.seen + x.rows >= {rank}, CAST(x.value AS double), s.{field}) AS {field}"

    return F.expr(
        f"""aggregate({values},
            struct(0L AS seen, CAST(NULL AS double) AS low, CAST(NULL AS double) AS high),
            (s, x) -> struct(s.seen + x.rows AS seen, {at(middle[0], "low")}, {at(middle[1], "high")}),
            s -> (s.low + s.high) / 2)"""
    )


def approx_median(df: DataFrame, value: str, by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Approximate median (a member of the data) with bounded memory per group."""
    by = list(by)
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias("median"))


def fill_with_medians(
    df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000
) -> DataFrame:
    """Replace NULLs in ``cols`` with each column's median; cols become double.

    Names that ``df`` has no column for are passed over.

    All columns are stacked into (column, value) rows so one aggregation finds
    every median.  Only the medians (one number per column) reach the driver,
    and they go back into the plan as literals.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_s")
    ).select("_s.column", "_s.value")
    meds = (exact_median if exact else approx_median)(stacked, "value", ["column"])
    found = {r["column"]: r["median"] for r in meds.collect()}
    return df.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(found.get(c)).cast("double")).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )

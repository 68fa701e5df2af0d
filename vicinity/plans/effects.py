"""How closely price follows nearby restaurants: correlations, and effects within neighbourhoods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.operators.fixed_effects import absorbed_fit
from vicinity.operators.ranking import mean_ranks
from vicinity.plans.markets import market_frame
from vicinity.plans.models import COUNT, PRICE, RATING
from vicinity.plans.pipeline import CONTROLS, MEASURES, SQL_MODEL_FRAME, Pipeline

#: What is held constant besides neighbourhood and size.  Entire homes are what room types are compared with.
AMENITIES_AND_ROOM = (
    "wifi_dummy",
    "air_conditioning_dummy",
    "parking_dummy",
    "room_type_hotel_room",
    "room_type_private_room",
    "room_type_shared_room",
)


def neighbourhood_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What nearby restaurants add to price among listings of the same neighbourhood, all markets together."""
    frame = market_frame(Pipeline(spark, tables_dir))
    predictors = [*CONTROLS, *AMENITIES_AND_ROOM, RATING, COUNT]
    return absorbed_fit(frame, PRICE, predictors, ["market", "neighbourhood_cleansed"])


def _between_ends(correlation: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))


def correlate(frame: DataFrame, y: str, xs: tuple[str, ...], by: str) -> DataFrame:
    """Pearson's and Spearman's correlation of ``y`` with each of ``xs``, overall and per value of ``by``.

    Columns: the group (null for all rows together), measure, n, pearson and
    spearman; both are null where a variable does not vary.  Values must not be
    null.  Ranks are found on counts of distinct values, so rows with equal values
    travel as one.
    """
    # Groups are marked, as no name may stand for all rows together.
    groups = F.explode(F.array(F.lit("all"), F.concat(F.lit("="), F.col(by)))).alias("group")
    measures = F.explode(
        F.array(*[F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias("x")) for x in xs])
    ).alias("m")
    points = (
        frame.select(F.col(y).cast("double").alias("y"), groups, *xs)
        .select("group", "y", measures)
        .groupBy("group", "m.measure", "y", "m.x")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def ranked(value: str) -> DataFrame:
        counts = points.groupBy("group", "measure", value).agg(F.sum("rows").alias("rows"))
        ranks = mean_ranks(counts, ["group", "measure"], value)
        # Twice the distance from the middle is a whole number, so sums are exact in any order
        # and unrelated ranks give 0.
        place = 2 * F.col("rank") - F.col("total") - 1
        return ranks.select("group", "measure", value, place.alias(f"{value}_place"))

    placed = points.join(ranked("x"), ["group", "measure", "x"]).join(ranked("y"), ["group", "measure", "y"])
    x, y_, rows = F.col("x_place"), F.col("y_place"), F.col("rows")
    spearman = placed.groupBy("group", "measure").agg(
        F.sum(rows).alias("n"),
        F.try_divide(F.sum(rows * x * y_), F.sqrt(F.sum(rows * x * x)) * F.sqrt(F.sum(rows * y_ * y_))).alias("spearman"),
        (F.sum(rows * F.col("x")) / F.sum(rows)).alias("x_mean"),
        (F.sum(rows * F.col("y")) / F.sum(rows)).alias("y_mean"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    dx, dy = F.col("x") - F.col("x_mean"), F.col("y") - F.col("y_mean")
    return (
        points.join(spearman, ["group", "measure"])
        .groupBy("group", "measure", "n", "varies", "spearman")
        .agg(F.try_divide(F.sum(rows * dx * dy), F.sqrt(F.sum(rows * dx * dx)) * F.sqrt(F.sum(rows * dy * dy))).alias("pearson"))
        .select(
            F.when(F.col("group") != "all", F.expr("substring(group, 2)")).alias(by),
            "measure",
            "n",
            F.when(F.col("varies"), _between_ends(F.col("pearson"))).alias("pearson"),
            F.when(F.col("varies"), _between_ends(F.col("spearman"))).alias("spearman"),
        )
    )


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of price with each neighbour measure, overall and per neighbourhood."""
    frame = Pipeline(spark, tables_dir).model_frame
    return correlate(frame, PRICE, MEASURES, "neighbourhood_cleansed").withColumnRenamed(
        "neighbourhood_cleansed", "neighbourhood"
    )


# Expected-result SQL (DuckDB), with window ranks over whole groups.
PRICE_CORRELATIONS_SQL = f"""
WITH {SQL_MODEL_FRAME},
points AS (
  SELECT g.grp, m.measure, price AS y, m.x
  FROM model_frame,
    LATERAL (SELECT unnest([NULL, neighbourhood_cleansed]) AS grp, unnest([true, false]) AS everyone) g,
    LATERAL (SELECT unnest({list(MEASURES)}) AS measure,
                    unnest([{", ".join(f"CAST({m} AS DOUBLE)" for m in MEASURES)}]) AS x) m
),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY grp, measure ORDER BY x) + (count(*) OVER (PARTITION BY grp, measure, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY grp, measure ORDER BY y) + (count(*) OVER (PARTITION BY grp, measure, y) - 1) / 2 AS ry,
    count(*) OVER (PARTITION BY grp, measure) + 1 AS ends
  FROM points
),
-- Whole numbers, so that sums are exact.
placed AS (SELECT *, 2 * rx - ends AS px, 2 * ry - ends AS py FROM ranked)
SELECT grp AS neighbourhood, measure, count(*) AS n,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
  CASE WHEN min(x) < max(x) AND min(y) < max(y)
    THEN sum(px * py) / (sqrt(sum(px * px)) * sqrt(sum(py * py))) END AS spearman
FROM placed GROUP BY grp, measure"""

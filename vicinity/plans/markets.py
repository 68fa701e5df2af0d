"""Jobs across every market: all-city neighbour measures, per-market price
effects, food-scene profiles, host and neighbourhood rollups, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity.functions import text as X
from vicinity.operators import aggregates, proximity
from vicinity.operators import regression as R
from vicinity.plans.models import COUNT, PRICE, RATING
from vicinity.plans.pipeline import CONTROLS, Pipeline, complete_model_rows


def _market_measures(p: Pipeline) -> DataFrame:
    """Neighbour measures of every cleaned listing against food venues of all cities."""
    return proximity.with_neighbour_measures(p.clean_listings_with_market, p.food_venues_all_cities, p.radius_km)


def market_nearby_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned listing of any market: restaurants of any city within 1 km."""
    p = Pipeline(spark, tables_dir, materialise=False)
    listings = p.clean_listings_with_market.select("id", "market")
    return listings.join(_market_measures(p), "id").select(
        "id", "market", "avg_rating_nearby", "weighted_avg_rating_nearby", "restaurant_count_1km"
    )


def _listings_with_market_nearby(p: Pipeline) -> DataFrame:
    return p.clean_listings_with_market.join(_market_measures(p), "id")


def market_frame(p: Pipeline) -> DataFrame:
    """The model frame rules applied to all markets' listings, with market."""
    return p.maybe_cut(complete_model_rows(_listings_with_market_nearby(p), keep=("market",)))


def market_price_effects(spark: SparkSession, tables_dir: str, min_rows: int = 6) -> DataFrame:
    """Per market, the controlled price effect of one more restaurant within 1 km."""
    p = Pipeline(spark, tables_dir)
    fits = R.ols(market_frame(p), PRICE, [*CONTROLS, COUNT], by=["market"])
    ok = (F.col("n") >= min_rows) & ~F.col("singular")
    return fits.select(
        "market",
        "n",
        F.when(ok, F.col("estimate")[4]).alias("coefficient"),
        F.when(ok, F.col("std_error")[4]).alias("std_error"),
        F.when(ok, F.col("p_value")[4]).alias("p_value"),
        F.when(ok, F.col("r_squared")).alias("r_squared"),
    )


def market_neighbourhood_effects(
    spark: SparkSession, tables_dir: str, min_rows: int = 6, alpha: float = 0.05
) -> DataFrame:
    """Within each market, neighbourhoods where adjusted price rises with restaurant count."""
    p = Pipeline(spark, tables_dir)
    frame = market_frame(p)
    fits = R.ols(frame, PRICE, [*CONTROLS, RATING], by=["market"], min_rows=min_rows).where(~F.col("singular"))
    coef = fits.select("market", F.col("estimate").alias("_b"))
    adj = F.col(PRICE).cast("double") - F.col("_b")[0]
    for i, c in enumerate(CONTROLS):
        adj = adj - F.col("_b")[i + 1] * F.col(c)
    adjusted = frame.join(coef, "market").select("market", "neighbourhood_cleansed", COUNT, adj.alias("adj_r"))
    slopes = R.ols(adjusted, "adj_r", [COUNT], by=["market", "neighbourhood_cleansed"], min_rows=2)
    out = slopes.select(
        "market",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "n",
        F.col("p_value")[1].alias("p_value"),
        F.col("estimate")[1].alias("coefficient"),
    )
    return out.where((F.col("p_value") < alpha) & (F.col("coefficient") > 0))


def _markets(p: Pipeline) -> DataFrame:
    return p.inputs.neighbourhoods.select("market").distinct()


def market_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and final category: food venues, share and mean stars.

    A venue belongs to a market when its city, trimmed and lower-cased, equals
    the lower-cased market name.
    """
    p = Pipeline(spark, tables_dir)
    venues = p.food_venues_all_cities.withColumn("_key", F.lower(X.strip_white_space("city")))
    markets = _markets(p).withColumn("_key", F.lower("market"))
    joined = venues.join(markets, "_key")
    per_cat = joined.groupBy("market", "final_category").agg(
        F.count(F.lit(1)).alias("venue_count"), F.avg("stars").alias("avg_stars")
    )
    total = F.sum("venue_count").over(Window.partitionBy("market"))
    return per_cat.select(
        "market", "final_category", "venue_count", (F.col("venue_count") / total).alias("share"), "avg_stars"
    )


def host_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: cleaned listings, markets, mean price and mean restaurant access.

    One management host can hold a large share of all listings; every measure
    here is an algebraic aggregate combined map-side, so that host's rows never
    gather in one task.
    """
    p = Pipeline(spark, tables_dir)
    rows = _listings_with_market_nearby(p)
    return rows.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("market").alias("markets"),
        F.avg("price").alias("avg_price"),
        F.avg(COUNT).alias("avg_restaurant_count"),
    )


def neighbourhood_density_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhoods of every market ranked by mean restaurant count within 1 km."""
    p = Pipeline(spark, tables_dir)
    rows = _listings_with_market_nearby(p).where(F.col("neighbourhood_cleansed").isNotNull())
    keys = ["market", "neighbourhood_cleansed"]
    stats_ = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(COUNT).alias("avg_restaurant_count"),
        F.avg(RATING).alias("avg_rating_nearby"),
    )
    medians = aggregates.exact_median(rows, "price", keys).withColumnRenamed("median", "median_price")
    joined = stats_.join(medians, keys, "left")
    w = Window.partitionBy("market").orderBy(F.col("avg_restaurant_count").desc(), F.col("neighbourhood_cleansed").asc())
    return joined.select(
        "market",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "listings",
        "avg_restaurant_count",
        "avg_rating_nearby",
        "median_price",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def neighbourhood_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, prices and restaurant access rolled up to neighbourhood groups."""
    p = Pipeline(spark, tables_dir)
    rows = _listings_with_market_nearby(p)
    groups = (
        p.inputs.neighbourhoods.dropDuplicates(["market", "neighbourhood"])
        .select("market", F.col("neighbourhood").alias("neighbourhood_cleansed"), "neighbourhood_group")
    )
    joined = rows.join(groups, ["market", "neighbourhood_cleansed"], "left")
    return joined.groupBy("market", "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg(COUNT).alias("avg_restaurant_count"),
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles of cleaned listings per market and neighbourhood."""
    p = Pipeline(spark, tables_dir)
    rows = p.clean_listings_with_market.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("market", F.col("neighbourhood_cleansed").alias("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "market",
            "neighbourhood",
            "n",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def approx_distinct_venues(spark: SparkSession, tables_dir: str, log_buckets: int = 14) -> DataFrame:
    """Rows and an approximate distinct business count per city string.

    The sketch lists its values while they are few, so small counts are exact.
    """
    p = Pipeline(spark, tables_dir)
    return p.inputs.venues_raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("business_id", log_buckets)), F.lit(0)
        ).alias("approx_distinct"),
    )

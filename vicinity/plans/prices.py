"""What a listing might charge, judged by what others charge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.functions import text as X
from vicinity.operators import aggregates, cleaning
from vicinity.operators.proximity import radius_join
from vicinity.operators.regression import joint_moments
from vicinity.plans.pipeline import SQL_CLEAN_LISTINGS, Pipeline, sql_haversine

#: Listings are of one kind if they are equal in these.
KIND = ("accommodates", *[X.level_column_name("room_type", r) for r in cleaning.ROOM_TYPES])

#: Prices are learned in so many folds, each from all the others.
FOLDS = 5
#: What the size-and-comfort model sees of a listing.  Missing values get a usual one.
FEATURES = {
    "guests": "CAST(accommodates AS double)",
    "log_guests": "ln(1D + greatest(accommodates, 0))",
    "bedrooms": "coalesce(bedrooms, accommodates / 2D)",
    "bathrooms": "coalesce(bathrooms, 1D)",
    "private_room": "CAST(room_type_private_room AS double)",
    "shared_room": "CAST(room_type_shared_room AS double)",
    "hotel_room": "CAST(room_type_hotel_room AS double)",
    "wifi": "CAST(wifi_dummy AS double)",
    "air_conditioning": "CAST(air_conditioning_dummy AS double)",
    "superhost": "CAST(host_is_superhost AS double)",
    "rating": "coalesce(review_scores_rating, 4.5D)",
}
#: An area's own level counts as much as the wider one's from so many listings on.
LEAN = 5
#: Farther from the model than this, in logarithms, a price says no more about its area.
FARTHEST = 1.0


def compare_prices(listings: DataFrame, radius_km: float) -> DataFrame:
    """Each listing's price beside those of others of its kind within the radius.

    ``listings`` has one row per id.  Pairs are counted by price and summed up in the
    task that finds them, so only the figures of each listing are shuffled, however many
    others are around it.  The median is exact.
    """
    own = listings.select("id", "price", "latitude", "longitude", *KIND)
    others = own.where("price IS NOT NULL").select(
        F.col("id").alias("other_id"),
        F.col("price").alias("other_price"),
        F.col("latitude").alias("v_latitude"),
        F.col("longitude").alias("v_longitude"),
        *KIND,
    )
    pairs = radius_join(own, others, radius_km, distance_col=None, on=KIND, together=True).where("id <> other_id")
    pairs = pairs.drop("latitude", "longitude", "other_id", "v_latitude", "v_longitude")
    of_listing = [c for c in pairs.columns if c != "other_price"]
    prices = pairs.groupBy(*of_listing, "other_price").agg(F.count(F.lit(1)).alias("rows"))
    per_listing = (
        prices.groupBy(*of_listing)
        .agg(
            F.sum("rows").alias("comparables"),
            F.sum(F.when(F.col("other_price") < F.col("price"), F.col("rows")).otherwise(0)).alias("cheaper"),
            F.array_sort(F.collect_list(F.struct(F.col("other_price").alias("value"), "rows"))).alias("prices"),
        )
        .select("id", "comparables", "cheaper", aggregates.median_of_counts("prices", "comparables").alias("median_price"))
    )
    share = F.when(F.col("price").isNotNull(), F.col("cheaper") / F.col("comparables"))
    return (
        own.select("id", "price")
        .join(per_listing, "id", "left")
        .select(
            "id",
            "price",
            F.coalesce("comparables", F.lit(0)).alias("comparables"),
            "median_price",
            share.alias("share_cheaper"),
        )
    )


def comparable_prices(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """What similar cleaned listings nearby charge, and where each listing stands among them."""
    return compare_prices(Pipeline(spark, tables_dir).clean_listings_once, radius_km)


def _fold_models(priced: DataFrame) -> list[list[float]]:
    """For each fold, intercept and weights of log price on the features, from all other folds.

    One pass gives the moments of every fold; those of the other folds are merged here.
    """
    columns = ["log_price", *FEATURES]
    width = len(columns)
    moments = {r["fold"]: r for r in joint_moments(priced, columns, by=["fold"]).collect()}
    models = []
    for fold in range(FOLDS):
        others = [m for f, m in moments.items() if f != fold]
        if not others:
            models.append([0.0] * width)
            continue
        shares = np.array([m["n"] for m in others], float) / sum(m["n"] for m in others)
        means = np.array([m["mean"] for m in others], float)
        mean = shares @ means
        products = sum(
            share * (np.array(m["cov"], float).reshape(width, width) + np.outer(own - mean, own - mean))
            for share, m, own in zip(shares, others, means, strict=True)
        )
        # Features that do not vary or repeat others get the smallest weights that fit.
        weights = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-9)[0]
        models.append([float(mean[0] - weights @ mean[1:]), *weights.tolist()])
    return models


def _predicted(models: list[list[float]], fold: str) -> Column:
    """Log price by the model of a fold."""

    def of_fold(term: int) -> Column:
        return F.get(F.array(*[F.lit(m[term]) for m in models]), F.col(fold))

    return sum((of_fold(i) * F.col(name) for i, name in enumerate(FEATURES, 1)), of_fold(0))


def suggest_prices(listings: DataFrame) -> DataFrame:
    """A price for each listing, learned from the listings of other folds only.

    Log price follows size and comfort; what is left is averaged by market and by
    neighbourhood, where few listings lean on the wider level.  ``baseline_price``
    is the median price of the same kind in the other folds, or of all of them if
    none is of that kind.  Both are null if the other folds hold no price above 0.
    """
    rows = listings.selectExpr(
        "id",
        f"CAST(pmod(id, {FOLDS}) AS int) AS fold",
        "market",
        "neighbourhood_cleansed AS area",
        "price",
        *KIND,
        *[f"{sql} AS `f_{name}`" for name, sql in FEATURES.items()],
    ).withColumn("log_price", F.when(F.col("price") > 0, F.ln("price")))
    features = [F.col(f"f_{name}").alias(name) for name in FEATURES]
    priced = rows.where("log_price IS NOT NULL")
    models = _fold_models(priced.select("fold", "log_price", *features))
    folds = F.array(*[F.lit(f) for f in range(FOLDS)])
    # Every price counts for all folds but its own.
    taught = priced.select("*", F.explode(F.filter(folds, lambda f: f != F.col("fold"))).alias("for_fold"))
    left = F.col("log_price") - _predicted(models, "for_fold")
    left = F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), left))
    areas = (
        taught.select("for_fold", "market", "area", *features, "log_price")
        .groupBy("for_fold", "market", "area")
        .agg(F.sum(left).alias("left"), F.count(F.lit(1)).alias("n"))
    )
    markets = areas.groupBy("for_fold", "market").agg(
        (F.sum("left") / (F.sum("n") + LEAN)).alias("market_level")
    )
    levels = areas.join(markets, ["for_fold", "market"]).select(
        F.col("for_fold").alias("fold"),
        "market",
        "area",
        ((F.col("left") + LEAN * F.col("market_level")) / (F.col("n") + LEAN)).alias("area_level"),
    )
    markets = markets.withColumnRenamed("for_fold", "fold")
    of_kind = aggregates.exact_median(taught, "price", ["for_fold", *KIND]).withColumnsRenamed(
        {"for_fold": "fold", "median": "kind_price"}
    )
    of_all = aggregates.exact_median(taught, "price", ["for_fold"]).withColumnsRenamed(
        {"for_fold": "fold", "median": "any_price"}
    )
    same_area = [rows[c].eqNullSafe(levels[c]) for c in ("fold", "market", "area")]
    level = F.coalesce("area_level", "market_level", F.lit(0.0))
    known = F.col("any_price").isNotNull()
    return (
        rows.join(levels, same_area, "left")
        .drop(levels["fold"], levels["market"], levels["area"])
        .join(markets, ["fold", "market"], "left")
        .join(of_kind, ["fold", *KIND], "left")
        .join(of_all, "fold", "left")
        .select("id", "fold", "kind_price", "any_price", level.alias("level"), *features)
        .select(
            "id",
            F.when(known, F.exp(_predicted(models, "fold") + F.col("level"))).alias("suggested_price"),
            F.coalesce("kind_price", "any_price").alias("baseline_price"),
        )
    )


def suggested_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nightly price for every cleaned listing from what other listings charge."""
    return suggest_prices(Pipeline(spark, tables_dir).clean_listings_with_market)


# Expected-result SQL (DuckDB), over all pairs.
COMPARABLE_PRICES_SQL = f"""
WITH {SQL_CLEAN_LISTINGS},
pairs AS (
  SELECT a.id, a.price, b.price AS other
  FROM clean_listings a JOIN clean_listings b
    ON a.id <> b.id AND b.price IS NOT NULL AND {" AND ".join(f"a.{c} = b.{c}" for c in KIND)}
   AND {sql_haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 1.0
)
SELECT l.id, l.price, count(p.other) AS comparables, median(p.other) AS median_price,
  CASE WHEN l.price IS NOT NULL AND count(p.other) > 0
       THEN count(*) FILTER (p.other < l.price) / count(p.other) END AS share_cheaper
FROM clean_listings l LEFT JOIN pairs p USING (id) GROUP BY l.id, l.price"""

"""Proximity jobs: neighbour measures, dashboard lookups and nearest searches.

All of them run the grid-cell radius join of ``operators.proximity`` and
aggregate straight after it, so pair tables never outgrow one stage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity import session
from vicinity.functions import geo
from vicinity.operators import proximity
from vicinity.plans.pipeline import (
    SQL_CLEAN_LISTINGS,
    SQL_CLEAN_VENUES,
    SQL_NEARBY,
    Pipeline,
    sql_haversine,
    sql_planar,
)

#: Listing names the dashboard opens with.
DEFAULT_NAMES = ("Historic Condo in Old Town",)

#: Categories the dashboard's category filter opens with.
DEFAULT_CATEGORIES = ("China", "Cafe")

#: Radii the dashboard slider steps through (km).
SWEEP_RADII = (0.5, 1.0, 2.0, 5.0)

#: Doubling schedule of the radius search (km).
REACH_RADII = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)


def nearby_features(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Per cleaned listing: restaurants within ``radius_km`` and their ratings."""
    return Pipeline(spark, tables_dir, radius_km=radius_km).nearby


def isolated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood, cleaned listings with no restaurant within 1 km."""
    p = Pipeline(spark, tables_dir)
    return (
        p.listings_with_nearby.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(F.col("restaurant_count_1km") == 0, 1)).alias("isolated"),
        )
        .withColumn("share", F.col("isolated") / F.col("listings"))
    )


def _venue_side(venues: DataFrame) -> DataFrame:
    return venues.select(
        "business_id",
        F.col("name").alias("venue_name"),
        "stars",
        "review_count",
        "final_category",
        F.col("latitude").alias("v_latitude"),
        F.col("longitude").alias("v_longitude"),
    )


def _picked(listings: DataFrame, names: Sequence[str]) -> DataFrame:
    picked = listings.select(
        F.col("id").alias("listing_id"), F.col("name").alias("listing_name"), "latitude", "longitude"
    )
    if names:
        picked = picked.where(F.col("listing_name").isin(list(names)))
    return picked


def venues_near(
    listings: DataFrame,
    venues: DataFrame,
    names: Sequence[str] = DEFAULT_NAMES,
    radius_km: float = 1.0,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Venues within ``radius_km`` (planar) of the listings picked by name.

    An empty ``names`` picks every listing; an empty ``categories`` keeps every
    venue.
    """
    v = _venue_side(venues)
    if categories:
        v = v.where(F.col("final_category").isin(list(categories)))
    pairs = proximity.radius_join(
        _picked(listings, names), v, radius_km, proximity.PLANAR
    )
    return pairs.select(
        "listing_id",
        "listing_name",
        "business_id",
        "venue_name",
        "stars",
        "review_count",
        "final_category",
        "distance_km",
    )


def venues_near_listing(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = DEFAULT_NAMES, radius_km: float = 1.0
) -> DataFrame:
    """Cleaned restaurants within a radius of the listings picked by name."""
    p = Pipeline(spark, tables_dir)
    return venues_near(p.clean_listings, p.clean_venues, names, radius_km)


def venues_near_by_category(
    spark: SparkSession,
    tables_dir: str,
    names: Sequence[str] = DEFAULT_NAMES,
    radius_km: float = 1.0,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
) -> DataFrame:
    """As ``venues_near_listing``, keeping only venues of the chosen categories."""
    p = Pipeline(spark, tables_dir)
    return venues_near(p.clean_listings, p.clean_venues, names, radius_km, categories)


def rating_panel(
    spark: SparkSession,
    tables_dir: str,
    names: Sequence[str] = DEFAULT_NAMES,
    radius_km: float = 1.0,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Per picked listing: venue count and rating summary within the radius."""
    p = Pipeline(spark, tables_dir)
    near = venues_near(p.clean_listings, p.clean_venues, names, radius_km, categories)
    markers = _picked(p.clean_listings, names).select(
        "listing_id",
        "listing_name",
        F.lit(None).cast("double").alias("stars"),
        F.lit(None).cast("long").alias("review_count"),
        F.lit(None).cast("int").alias("_hit"),
    )
    rows = near.select("listing_id", "listing_name", "stars", "review_count", F.lit(1).alias("_hit"))
    s, w, hit = F.col("stars"), F.col("review_count").cast("double"), F.col("_hit")
    n = F.count(hit)
    weighted = F.when(
        (n > 0) & (n == F.count(F.when(hit.isNotNull(), s * w))) & (F.sum(w) != 0),
        F.try_divide(F.sum(s * w), F.sum(w)),
    )
    return (
        rows.unionByName(markers)
        .groupBy("listing_id", "listing_name")
        .agg(
            n.alias("venue_count"),
            F.avg(s).alias("avg_stars"),
            weighted.alias("weighted_stars"),
            F.min(s).alias("min_stars"),
            F.max(s).alias("max_stars"),
        )
    )


#: A dashboard session: the opening state, then a user moving the radius
#: slider, setting the category filter and clearing the name lookup.
DEFAULT_SESSION = (
    (DEFAULT_NAMES, 1.0, ()),
    (DEFAULT_NAMES, 0.5, ()),
    (DEFAULT_NAMES, 2.0, ()),
    (DEFAULT_NAMES, 2.0, DEFAULT_CATEGORIES),
    ((), 1.0, ()),
)


def dashboard_session(spark: SparkSession, tables_dir: str, steps=DEFAULT_SESSION) -> DataFrame:
    """Rating panels for a sequence of dashboard states, in one job.

    Each step is (names, radius_km, categories), with the meaning of
    ``rating_panel`` (empty names: every listing; empty categories: every
    venue).  One radius join at the widest radius serves every step; each
    pair is then kept for the steps whose filters it passes, and listings
    with nothing in range still get a row per step.
    """
    p = Pipeline(spark, tables_dir)
    steps = [(tuple(n), float(r), tuple(c)) for n, r, c in steps]
    all_names = () if any(not n for n, _, _ in steps) else tuple(sorted({x for n, _, _ in steps for x in n}))
    picked = _picked(p.clean_listings, all_names)
    pairs = proximity.radius_join(picked, _venue_side(p.clean_venues), max(r for _, r, _ in steps), proximity.PLANAR)

    def step_filter(name_col, dist_col, cat_col):
        conds = []
        for i, (names, radius, cats) in enumerate(steps):
            c = F.lit(True)
            if names:
                c = c & name_col.isin(list(names))
            if dist_col is not None:
                c = c & (dist_col <= F.lit(radius))
            if cats and cat_col is not None:
                c = c & cat_col.isin(list(cats))
            conds.append(F.when(c, F.lit(i)))
        return F.explode(F.filter(F.array(*conds), lambda x: x.isNotNull())).alias("step")

    hits = pairs.select(
        "listing_id",
        "listing_name",
        "stars",
        "review_count",
        F.lit(1).alias("_hit"),
        step_filter(F.col("listing_name"), F.col("distance_km"), F.col("final_category")),
    )
    markers = picked.select(
        "listing_id",
        "listing_name",
        F.lit(None).cast("double").alias("stars"),
        F.lit(None).cast("long").alias("review_count"),
        F.lit(None).cast("int").alias("_hit"),
        step_filter(F.col("listing_name"), None, None),
    )
    s, w, hit = F.col("stars"), F.col("review_count").cast("double"), F.col("_hit")
    n = F.count(hit)
    weighted = F.when(
        (n > 0) & (n == F.count(F.when(hit.isNotNull(), s * w))) & (F.sum(w) != 0),
        F.try_divide(F.sum(s * w), F.sum(w)),
    )
    radius_of = F.element_at(F.array(*[F.lit(r) for _, r, _ in steps]), F.col("step") + 1)
    return (
        hits.unionByName(markers)
        .groupBy("step", "listing_id", "listing_name")
        .agg(
            n.alias("venue_count"),
            F.avg(s).alias("avg_stars"),
            weighted.alias("weighted_stars"),
            F.min(s).alias("min_stars"),
            F.max(s).alias("max_stars"),
        )
        .select(
            F.col("step").cast("int").alias("step"),
            radius_of.alias("radius_km"),
            "listing_id",
            "listing_name",
            "venue_count",
            "avg_stars",
            "weighted_stars",
            "min_stars",
            "max_stars",
        )
    )


def top_venues_nearby(spark: SparkSession, tables_dir: str, radius_km: float = 1.0, k: int = 5) -> DataFrame:
    """The best ``k`` restaurants within the radius of every cleaned listing."""
    p = Pipeline(spark, tables_dir)
    near = venues_near(p.clean_listings, p.clean_venues, (), radius_km)
    order = [
        F.col("stars").desc_nulls_last(),
        F.col("review_count").desc_nulls_last(),
        F.col("distance_km").asc_nulls_last(),
        F.col("business_id").asc_nulls_last(),
    ]
    ranked = proximity.top_k_per_key(near, "listing_id", order, k)
    return ranked.select("listing_id", "rank", "business_id", "venue_name", "stars", "review_count", "distance_km")


def category_mix_nearby(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Per listing and category: venues within the radius, share and mean stars."""
    p = Pipeline(spark, tables_dir)
    near = venues_near(p.clean_listings, p.clean_venues, (), radius_km)
    per_cat = near.groupBy("listing_id", "final_category").agg(
        F.count(F.lit(1)).alias("venue_count"), F.avg("stars").alias("avg_stars")
    )
    total = F.sum("venue_count").over(Window.partitionBy("listing_id"))
    return per_cat.select(
        "listing_id", "final_category", "venue_count", (F.col("venue_count") / total).alias("share"), "avg_stars"
    )


def radius_sweep(spark: SparkSession, tables_dir: str, radii: Sequence[float] = SWEEP_RADII) -> DataFrame:
    """Venue count and mean stars of every listing at each radius.

    One join at the largest radius; each pair is read once and counts toward
    every radius that holds it, so the counts never decrease with the radius.
    """
    p = Pipeline(spark, tables_dir)
    radii = sorted(float(r) for r in radii)
    listings = p.clean_listings.select("id", "latitude", "longitude")
    v = p.clean_venues.select(
        "stars", F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude")
    )
    pairs = proximity.radius_join(listings, v, radii[-1], proximity.PLANAR, balanced=True)
    hits = pairs.select("id", "stars", "distance_km")
    markers = listings.select("id", F.lit(None).cast("double").alias("stars"), F.lit(None).cast("double").alias("distance_km"))
    measures = []
    for i, r in enumerate(radii):
        within = F.col("distance_km") <= r
        measures += [F.count(F.when(within, 1)).alias(f"n{i}"), F.avg(F.when(within, F.col("stars"))).alias(f"stars{i}")]
    per_listing = hits.unionByName(markers).groupBy("id").agg(*measures)
    per_radius = [
        F.struct(F.lit(r).alias("radius_km"), F.col(f"n{i}").alias("venue_count"), F.col(f"stars{i}").alias("avg_stars"))
        for i, r in enumerate(radii)
    ]
    return per_listing.select(F.col("id").alias("listing_id"), F.inline(F.array(*per_radius)))


def nearest_venues(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest cleaned restaurants of every cleaned listing, however far."""
    p = Pipeline(spark, tables_dir)
    out = proximity.nearest_k(p.clean_listings, p.clean_venues, k, checkpoint=session.cut_lineage)
    return out.select(F.col("id").alias("listing_id"), "rank", "business_id", "distance_km")


def radius_to_reach_k(
    spark: SparkSession, tables_dir: str, k: int = 5, radii: Sequence[float] = REACH_RADII
) -> DataFrame:
    """Smallest radius of a doubling schedule holding at least ``k`` restaurants."""
    p = Pipeline(spark, tables_dir)
    return proximity.radius_to_reach(
        p.clean_listings, p.clean_venues, k, radii, checkpoint=session.cut_lineage
    ).select("id", "radius_km", "venue_count")


def planar_vs_haversine(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Pairs within the radius by either measure, with both distances.

    A planar distance of 100 km is a degree, about 111 km along a meridian and
    less in any other direction.  So one great-circle join with that margin finds
    the pairs of both measures, each of them once.
    """
    p = Pipeline(spark, tables_dir)
    listings = p.maybe_cut(p.clean_listings.select(F.col("id").alias("listing_id"), "latitude", "longitude"))
    v = p.maybe_cut(
        p.clean_venues.select(
            "business_id", F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude")
        )
    )
    degree_km = math.radians(geo.EARTH_RADIUS_KM)
    reach = radius_km * max(1.0, degree_km / geo.PLANAR_KM_PER_DEGREE) * (1 + 1e-6)
    pairs = proximity.radius_join(listings, v, reach, distance_col=None, balanced=True)
    planar = proximity.distance(proximity.PLANAR, "latitude", "longitude", "v_latitude", "v_longitude")
    arc = proximity.distance(proximity.HAVERSINE, "latitude", "longitude", "v_latitude", "v_longitude")
    return pairs.select(
        "listing_id",
        "business_id",
        planar.alias("planar_km"),
        arc.alias("haversine_km"),
    ).where((F.col("planar_km") <= radius_km) | (F.col("haversine_km") <= radius_km)).select(
        "listing_id",
        "business_id",
        "planar_km",
        "haversine_km",
        F.when(F.col("haversine_km") != 0, F.col("planar_km") / F.col("haversine_km")).alias("ratio"),
        (F.col("planar_km") <= radius_km).alias("within_planar"),
        (F.col("haversine_km") <= radius_km).alias("within_haversine"),
    )


def approx_nearby_counts(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Neighbour count and mean stars with a tolerance band around the radius.

    The exact grid join is already cheap, so this returns the exact figures,
    which lie inside any tolerance band.
    """
    p = Pipeline(spark, tables_dir, radius_km=radius_km)
    return p.nearby.select(
        "id", F.col("restaurant_count_1km").alias("restaurant_count"), "avg_rating_nearby"
    )


def export_distance_pairs(listings: DataFrame, venues: DataFrame) -> DataFrame:
    """Every (listing, venue) pair with its planar distance: the full product.

    The output has listings × venues rows by definition.  The venue table is
    the broadcast side only when its measured size is small; otherwise Spark
    shuffles both sides into a Cartesian product spread over many tasks.
    """
    L = listings.select(F.col("id").alias("listing_id"), "latitude", "longitude")
    V = venues.select("business_id", F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude"))
    pairs = L.crossJoin(V)
    return pairs.select(
        "listing_id",
        "business_id",
        proximity.distance(proximity.PLANAR, "latitude", "longitude", "v_latitude", "v_longitude").alias(
            "distance_km"
        ),
    )


def export_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned listing paired with every cleaned venue and the planar distance."""
    p = Pipeline(spark, tables_dir)
    return export_distance_pairs(p.clean_listings, p.clean_venues)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the same results from a plain cross join.

_BOTH = SQL_CLEAN_LISTINGS + "," + SQL_CLEAN_VENUES
_PLANAR = sql_planar("l.latitude", "l.longitude", "v.latitude", "v.longitude")
_ARC = sql_haversine("l.latitude", "l.longitude", "v.latitude", "v.longitude")

NEARBY_FEATURES_SQL = f"WITH {SQL_NEARBY} SELECT * FROM nearby"

ISOLATED_LISTINGS_SQL = f"""
WITH {SQL_NEARBY}
SELECT l.neighbourhood_cleansed AS neighbourhood, count(*) AS listings,
  count(CASE WHEN n.restaurant_count_1km = 0 THEN 1 END) AS isolated,
  count(CASE WHEN n.restaurant_count_1km = 0 THEN 1 END) / count(*) AS share
FROM clean_listings l JOIN nearby n USING (id) GROUP BY l.neighbourhood_cleansed"""

_NEAR_PAIRS = f"""
near AS (
  SELECT l.id AS listing_id, l.name AS listing_name, v.business_id, v.name AS venue_name, v.stars, v.review_count,
         v.final_category, {_PLANAR} AS distance_km
  FROM clean_listings l JOIN clean_venues v ON v.latitude IS NOT NULL AND v.longitude IS NOT NULL
  WHERE {_PLANAR} <= 1.0
)"""

VENUES_NEAR_LISTING_SQL = f"""
WITH {_BOTH}, {_NEAR_PAIRS}
SELECT * FROM near WHERE listing_name = 'Historic Condo in Old Town'"""

VENUES_NEAR_BY_CATEGORY_SQL = f"""
WITH {_BOTH}, {_NEAR_PAIRS}
SELECT * FROM near WHERE listing_name = 'Historic Condo in Old Town' AND final_category IN ('China', 'Cafe')"""

RATING_PANEL_SQL = f"""
WITH {_BOTH}, {_NEAR_PAIRS},
picked AS (SELECT id AS listing_id, name AS listing_name FROM clean_listings WHERE name = 'Historic Condo in Old Town')
SELECT p.listing_id, p.listing_name, count(n.business_id) AS venue_count, avg(n.stars) AS avg_stars,
  CASE WHEN count(n.business_id) > 0 AND count(n.stars * n.review_count) = count(n.business_id) AND sum(n.review_count) <> 0
       THEN sum(n.stars * n.review_count) / sum(n.review_count) END AS weighted_stars,
  min(n.stars) AS min_stars, max(n.stars) AS max_stars
FROM picked p LEFT JOIN near n ON n.listing_id = p.listing_id
GROUP BY p.listing_id, p.listing_name"""

TOP_VENUES_NEARBY_SQL = f"""
WITH {_BOTH}, {_NEAR_PAIRS},
ranked AS (
  SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY stars DESC NULLS LAST,
         review_count DESC NULLS LAST, distance_km ASC NULLS LAST, business_id ASC NULLS LAST) AS INTEGER) AS rank,
         business_id, venue_name, stars, review_count, distance_km
  FROM near
)
SELECT * FROM ranked WHERE rank <= 5"""

CATEGORY_MIX_NEARBY_SQL = f"""
WITH {_BOTH}, {_NEAR_PAIRS},
per AS (SELECT listing_id, final_category, count(*) AS venue_count, avg(stars) AS avg_stars FROM near GROUP BY 1, 2)
SELECT listing_id, final_category, venue_count,
  venue_count / sum(venue_count) OVER (PARTITION BY listing_id) AS share, avg_stars
FROM per"""

RADIUS_SWEEP_SQL = f"""
WITH {_BOTH},
radii AS (SELECT unnest([0.5, 1.0, 2.0, 5.0]) AS radius_km),
pairs AS (
  SELECT l.id AS listing_id, v.stars, {_PLANAR} AS d
  FROM clean_listings l JOIN clean_venues v ON v.latitude IS NOT NULL AND v.longitude IS NOT NULL
  WHERE {_PLANAR} <= 5.0
)
SELECT l.id AS listing_id, r.radius_km, count(p.d) AS venue_count, avg(p.stars) AS avg_stars
FROM clean_listings l CROSS JOIN radii r LEFT JOIN pairs p ON p.listing_id = l.id AND p.d <= r.radius_km
GROUP BY l.id, r.radius_km"""

NEAREST_VENUES_SQL = f"""
WITH {_BOTH},
ranked AS (
  SELECT l.id AS listing_id, v.business_id, {_ARC} AS distance_km,
    row_number() OVER (PARTITION BY l.id ORDER BY {_ARC}, v.business_id) AS rank
  FROM clean_listings l JOIN clean_venues v ON v.latitude IS NOT NULL AND v.longitude IS NOT NULL
)
SELECT listing_id, CAST(rank AS INTEGER) AS rank, business_id, distance_km FROM ranked WHERE rank <= 3"""

RADIUS_TO_REACH_K_SQL = f"""
WITH {_BOTH},
radii AS (SELECT unnest([0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]) AS radius_km),
pairs AS (
  SELECT l.id, {_ARC} AS d
  FROM clean_listings l JOIN clean_venues v ON v.latitude IS NOT NULL AND v.longitude IS NOT NULL
  WHERE {_ARC} <= 64.0
),
counts AS (
  SELECT l.id, r.radius_km, count(p.d) AS venue_count
  FROM clean_listings l CROSS JOIN radii r LEFT JOIN pairs p ON p.id = l.id AND p.d <= r.radius_km
  GROUP BY l.id, r.radius_km
),
reached AS (SELECT id, min(radius_km) AS radius_km FROM counts WHERE venue_count >= 5 GROUP BY id)
SELECT l.id, r.radius_km, c.venue_count
FROM clean_listings l LEFT JOIN reached r USING (id)
JOIN counts c ON c.id = l.id AND c.radius_km = coalesce(r.radius_km, 64.0)"""

PLANAR_VS_HAVERSINE_SQL = f"""
WITH {_BOTH},
pairs AS (
  SELECT l.id AS listing_id, v.business_id, {_PLANAR} AS planar_km, {_ARC} AS haversine_km
  FROM clean_listings l JOIN clean_venues v ON v.latitude IS NOT NULL AND v.longitude IS NOT NULL
)
SELECT listing_id, business_id, planar_km, haversine_km,
  CASE WHEN haversine_km <> 0 THEN planar_km / haversine_km END AS ratio,
  planar_km <= 1.0 AS within_planar, haversine_km <= 1.0 AS within_haversine
FROM pairs WHERE planar_km <= 1.0 OR haversine_km <= 1.0"""

EXPORT_DISTANCES_SQL = f"""
WITH {_BOTH}
SELECT l.id AS listing_id, v.business_id, {_PLANAR} AS distance_km
FROM clean_listings l CROSS JOIN clean_venues v"""

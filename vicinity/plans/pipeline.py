"""The shared frames of one analysis: inputs, cleaned tables, model frame.

A ``Pipeline`` builds lazy DataFrame plans over one folder of raw tables.
Each property is a plan, not a result; only the model frame, which feeds many
passes, is materialised (reliably, in the shared checkpoint folder).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vicinity import session
from vicinity.functions import classify as C
from vicinity.functions import text as X
from vicinity.operators import cleaning, proximity
from vicinity.sources.schemas import LISTINGS_CLEAN
from vicinity.sources.tables import Inputs

#: The city whose listings the price analysis studies.
TARGET_CITY = "Cypress Harbor"

#: Size controls of every controlled price model.
CONTROLS = ("accommodates", "bedrooms", "bathrooms")

#: Neighbour measures added to each listing.
MEASURES = ("avg_rating_nearby", "weighted_avg_rating_nearby", "restaurant_count_1km")

#: Default search radius of the neighbour measures.
RADIUS_KM = 1.0


class Pipeline:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        city: str = TARGET_CITY,
        radius_km: float = RADIUS_KM,
        materialise: bool = True,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, tables_dir)
        self.city = city
        self.radius_km = radius_km
        self.materialise = materialise

    # -- inputs ---------------------------------------------------------
    @cached_property
    def rules(self) -> list[C.Rule]:
        return C.load_rules(self.inputs.category_rules)

    # -- listings -------------------------------------------------------
    @cached_property
    def current_listings(self) -> DataFrame:
        """Latest snapshot row of every listing, all columns."""
        return cleaning.latest_rows(self.inputs.listings_raw)

    @cached_property
    def current_for_cleaning(self) -> DataFrame:
        """Latest snapshot row of every listing, only the columns cleaning reads."""
        return cleaning.latest_rows(self.inputs.listings_raw, columns=cleaning.CLEANING_INPUT_COLUMNS)

    @cached_property
    def clean_listings(self) -> DataFrame:
        return cleaning.clean_listing_rows(self.current_for_cleaning)

    @cached_property
    def clean_listings_once(self) -> DataFrame:
        """The cleaned listings, materialised when several passes read them.

        Deriving them means a full shuffle of the raw snapshots; the model
        frame reads them twice (neighbour search and join back), so they are
        written once instead of computed twice.
        """
        return self.maybe_cut(self.clean_listings)

    @cached_property
    def clean_listings_with_market(self) -> DataFrame:
        """Cleaned listings plus the market of their current row (materialised:
        the cross-market jobs read them in several passes)."""
        current = self.current_for_cleaning.where(cleaning.passes_cleaning())
        return self.maybe_cut(cleaning.encode_listing(current, extra=("market",)))

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_rows(self.current_for_cleaning)

    # -- venues ---------------------------------------------------------
    @cached_property
    def clean_venues(self) -> DataFrame:
        return cleaning.clean_venue_rows(self.inputs.venues_raw, self.rules, self.city)

    @cached_property
    def venue_categories(self) -> DataFrame:
        return cleaning.venue_category_rows(self.inputs.venues_raw, self.rules)

    @cached_property
    def food_venues_all_cities(self) -> DataFrame:
        """Classified food businesses of every city, one per business."""
        raw = self.inputs.venues_raw
        kept = cleaning.food_venues(raw).select(
            "business_id", "city", "latitude", "longitude", "stars", "review_count", "categories"
        )
        return cleaning.classified(kept, self.rules)

    # -- proximity ------------------------------------------------------
    @cached_property
    def nearby(self) -> DataFrame:
        return proximity.with_neighbour_measures(self.clean_listings, self.clean_venues, self.radius_km)

    @cached_property
    def listings_with_nearby(self) -> DataFrame:
        listings = self.clean_listings_once
        measures = proximity.with_neighbour_measures(listings, self.clean_venues, self.radius_km)
        return listings.join(measures, "id")

    @cached_property
    def model_frame(self) -> DataFrame:
        frame = complete_model_rows(self.listings_with_nearby)
        return session.cut_lineage(frame) if self.materialise else frame

    def maybe_cut(self, df: DataFrame) -> DataFrame:
        return session.cut_lineage(df) if self.materialise else df


def complete_model_rows(frame: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a price and a nearby rating, and no missing value anywhere.

    String values equal to a missing-value token count as missing.  Columns
    in ``keep`` ride along without being checked.
    """
    checked = [f for f in frame.schema.fields if f.name not in keep]
    string_cols = [f.name for f in checked if f.dataType.typeName() == "string"]
    tokens = ", ".join(_sql_literal(t) for t in X.MISSING_TOKENS)
    terms = [f"`{f.name}` IS NOT NULL" for f in checked]
    terms += [f"`{c}` NOT IN ({tokens})" for c in string_cols]
    return frame.where(" AND ".join(terms))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


CLEAN_COLUMNS = [f.name for f in LISTINGS_CLEAN.fields]


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for tests: the same results stated independently,
# with a window for the latest snapshot, set-based classification and a plain
# cross join for distances.  Fragments are shared by the queries' statements.

SQL_CURRENT = """
current AS (
  SELECT * FROM listings_raw
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)"""

SQL_CLEAN_LISTINGS = (
    SQL_CURRENT
    + """,
clean_listings AS (
  SELECT id, name, latitude, longitude,
    TRY_CAST(trunc(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,18))) AS INTEGER) AS price,
    neighbourhood_cleansed, host_id, host_name, host_response_rate, host_acceptance_rate,
    CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS host_is_superhost,
    host_neighbourhood, host_total_listings_count,
    CASE WHEN host_identity_verified = 't' THEN 1 ELSE 0 END AS host_identity_verified,
    accommodates, bathrooms, bedrooms, number_of_reviews, review_scores_rating,
    coalesce(CASE WHEN list_contains(string_split_regex(regexp_replace(amenities, '[\\[\\]"]', '', 'g'), ',\\s*'), 'Wifi') THEN 1 ELSE 0 END, 0) AS wifi_dummy,
    coalesce(CASE WHEN list_contains(string_split_regex(regexp_replace(amenities, '[\\[\\]"]', '', 'g'), ',\\s*'), 'Air conditioning') THEN 1 ELSE 0 END, 0) AS air_conditioning_dummy,
    coalesce(CASE WHEN list_contains(string_split_regex(regexp_replace(amenities, '[\\[\\]"]', '', 'g'), ',\\s*'), 'parking') THEN 1 ELSE 0 END, 0) AS parking_dummy,
    CASE WHEN room_type = 'Entire home/apt' THEN 1 ELSE 0 END AS room_type_entire_home_apt,
    CASE WHEN room_type = 'Private room' THEN 1 ELSE 0 END AS room_type_private_room,
    CASE WHEN room_type = 'Shared room' THEN 1 ELSE 0 END AS room_type_shared_room,
    CASE WHEN room_type = 'Hotel room' THEN 1 ELSE 0 END AS room_type_hotel_room,
    market
  FROM current
  WHERE price IS NOT NULL AND price NOT IN ('NA', '')
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND host_is_superhost IN ('t', 'f') AND host_identity_verified IN ('t', 'f')
)"""
)

SQL_CLASSIFIED = """
venue_tags AS (
  SELECT business_id, unnest(string_split(categories, ', ')) AS tag,
         unnest(generate_series(1, len(string_split(categories, ', ')))) AS pos
  FROM venue_base
),
venue_hits AS (
  SELECT t.business_id, r.tier, arg_min(r.label, t.pos * 100000 + r.rank) AS label,
         arg_min(r.rule_id, t.pos * 100000 + r.rank) AS rule_id
  FROM venue_tags t JOIN category_rules r ON contains(lower(t.tag), lower(r.keyword))
  GROUP BY t.business_id, r.tier
),
venue_labels AS (
  SELECT b.*,
    coalesce(h1.label, 'Other') AS cuisine_country,
    CASE WHEN h1.label IS NULL THEN coalesce(h2.label, 'Other') ELSE 'Other' END AS food_type,
    coalesce(h1.label, h2.label, 'Other') AS final_category,
    coalesce(h1.rule_id, h2.rule_id) AS credited_rule
  FROM venue_base b
  LEFT JOIN venue_hits h1 ON h1.business_id = b.business_id AND h1.tier = 1
  LEFT JOIN venue_hits h2 ON h2.business_id = b.business_id AND h2.tier = 2
)"""

SQL_CLEAN_VENUES = (
    """
venue_base AS (
  SELECT DISTINCT ON (business_id) business_id, name, address, longitude, latitude, stars, review_count, categories
  FROM venues_raw
  WHERE city = 'Cypress Harbor' AND (contains(categories, 'Restaurants') OR contains(categories, 'Food'))
),"""
    + SQL_CLASSIFIED
    + """,
clean_venues AS (
  SELECT business_id, name, address, longitude, latitude, stars, review_count, categories,
    coalesce(array_to_string(string_split(categories, ', '), ', '), '') AS categories_list,
    cuisine_country, food_type, final_category
  FROM venue_labels
)"""
)


def sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


def sql_planar(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"100.0 * sqrt(pow({lon2} - {lon1}, 2) + pow({lat2} - {lat1}, 2))"


SQL_NEARBY = (
    SQL_CLEAN_LISTINGS
    + ","
    + SQL_CLEAN_VENUES
    + f""",
pairs AS (
  SELECT l.id, v.stars, v.review_count
  FROM clean_listings l JOIN clean_venues v
    ON v.latitude IS NOT NULL AND v.longitude IS NOT NULL
   AND {sql_haversine('l.latitude', 'l.longitude', 'v.latitude', 'v.longitude')} <= 1.0
),
nearby AS (
  SELECT l.id, avg(p.stars) AS avg_rating_nearby,
    CASE WHEN count(p.id) > 0 AND count(p.stars * p.review_count) = count(p.id) AND sum(p.review_count) <> 0
         THEN sum(p.stars * p.review_count) / sum(p.review_count) END AS weighted_avg_rating_nearby,
    count(p.id) AS restaurant_count_1km
  FROM clean_listings l LEFT JOIN pairs p ON p.id = l.id
  GROUP BY l.id
)"""
)

SQL_MODEL_FRAME = (
    SQL_NEARBY
    + """,
with_nearby AS (
  SELECT l.* EXCLUDE (market), n.avg_rating_nearby, n.weighted_avg_rating_nearby, n.restaurant_count_1km
  FROM clean_listings l JOIN nearby n USING (id)
),
model_frame AS (
  SELECT * FROM with_nearby
  WHERE COLUMNS(*) IS NOT NULL
    AND name NOT IN (__TOKENS__) AND neighbourhood_cleansed NOT IN (__TOKENS__)
    AND host_name NOT IN (__TOKENS__) AND host_response_rate NOT IN (__TOKENS__)
    AND host_acceptance_rate NOT IN (__TOKENS__) AND host_neighbourhood NOT IN (__TOKENS__)
)""".replace("__TOKENS__", ", ".join("'" + t + "'" for t in X.MISSING_TOKENS))
)

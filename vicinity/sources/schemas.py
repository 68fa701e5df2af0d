"""Declared schemas of the raw inputs and of the cleaned tables.

Reading with a declared schema avoids an inference pass over the data and
pins the types a job relies on, whatever the file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS_RAW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("scrape_id", T.LongType()),
        T.StructField("last_scraped", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("market", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("price", T.StringType()),
        T.StructField("neighbourhood_cleansed", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_response_rate", T.StringType()),
        T.StructField("host_acceptance_rate", T.StringType()),
        T.StructField("host_is_superhost", T.StringType()),
        T.StructField("host_neighbourhood", T.StringType()),
        T.StructField("host_total_listings_count", T.IntegerType()),
        T.StructField("host_identity_verified", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("amenities", T.StringType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("review_scores_rating", T.DoubleType()),
    ]
)

VENUE_ATTRIBUTES = T.StructType(
    [
        T.StructField("price_range", T.StringType()),
        T.StructField("wifi", T.StringType()),
        T.StructField("outdoor_seating", T.StringType()),
    ]
)

VENUE_HOURS = T.StructType(
    [
        T.StructField(day, T.StringType())
        for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
    ]
)

VENUES_RAW = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("attributes", VENUE_ATTRIBUTES),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", VENUE_HOURS),
    ]
)

NEIGHBOURHOODS = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("neighbourhood_group", T.StringType()),
    ]
)

CATEGORY_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("tier", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

PUBLISHED_EFFECTS = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

#: Columns of the cleaned listing table, in order.
LISTINGS_CLEAN = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("neighbourhood_cleansed", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_response_rate", T.StringType()),
        T.StructField("host_acceptance_rate", T.StringType()),
        T.StructField("host_is_superhost", T.IntegerType()),
        T.StructField("host_neighbourhood", T.StringType()),
        T.StructField("host_total_listings_count", T.IntegerType()),
        T.StructField("host_identity_verified", T.IntegerType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("wifi_dummy", T.IntegerType()),
        T.StructField("air_conditioning_dummy", T.IntegerType()),
        T.StructField("parking_dummy", T.IntegerType()),
        T.StructField("room_type_entire_home_apt", T.IntegerType()),
        T.StructField("room_type_private_room", T.IntegerType()),
        T.StructField("room_type_shared_room", T.IntegerType()),
        T.StructField("room_type_hotel_room", T.IntegerType()),
    ]
)

NEARBY_MEASURES = T.StructType(
    [
        T.StructField("avg_rating_nearby", T.DoubleType()),
        T.StructField("weighted_avg_rating_nearby", T.DoubleType()),
        T.StructField("restaurant_count_1km", T.LongType()),
    ]
)

MODEL_FRAME = T.StructType(list(LISTINGS_CLEAN.fields) + list(NEARBY_MEASURES.fields))

VENUES_CLEAN = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("categories", T.StringType()),
        T.StructField("categories_list", T.StringType()),
        T.StructField("cuisine_country", T.StringType()),
        T.StructField("food_type", T.StringType()),
        T.StructField("final_category", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "listings_raw": LISTINGS_RAW,
    "venues_raw": VENUES_RAW,
    "neighbourhoods": NEIGHBOURHOODS,
    "category_rules": CATEGORY_RULES,
    "published_effects": PUBLISHED_EFFECTS,
}

"""Cleaning operators for listing snapshots and business records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinity.functions import classify as C
from vicinity.functions import text as X
from vicinity.sources.schemas import LISTINGS_CLEAN

#: Room-type levels of the cleaned table, in column order.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

#: Amenities turned into 1/0 columns, matched as whole items.
AMENITY_FLAGS = {
    "wifi_dummy": "Wifi",
    "air_conditioning_dummy": "Air conditioning",
    "parking_dummy": "parking",
}

#: Listing rejection rules, in the order they are checked.
REJECTION_RULES = ("price_missing", "coordinates_missing", "host_flag_invalid")

#: Columns the listing cleaning reads from a snapshot row.
CLEANING_INPUT_COLUMNS = (
    "id",
    "scrape_id",
    "market",
    "name",
    "latitude",
    "longitude",
    "price",
    "neighbourhood_cleansed",
    "host_id",
    "host_name",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_neighbourhood",
    "host_total_listings_count",
    "host_identity_verified",
    "room_type",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "amenities",
    "number_of_reviews",
    "review_scores_rating",
)


def latest_rows(
    df: DataFrame, key: Sequence[str] = ("id",), order: str = "scrape_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    A single ``max`` over a struct led by ``order``: a merge that is
    commutative, associative and idempotent, so rows may arrive in any order
    or batch, and repeated rows change nothing.  Ties on ``order`` (identical
    copies) are broken by the remaining fields, so the result is deterministic.
    Only ``columns`` (default: all) are carried through the shuffle.
    """
    key = list(key)
    cols = list(columns) if columns is not None else df.columns
    rest = [c for c in cols if c not in key and c != order]
    lead = [] if order in key else [order]
    fields = ", ".join(f"`{c}`" for c in lead + rest)
    packed = F.expr(f"max(struct(`{order}` AS _order{', ' if fields else ''}{fields})) AS _row")
    merged = df.groupBy(*key).agg(packed)
    by_name = {**{k: f"`{k}`" for k in key}, **{c: f"_row.`{c}` AS `{c}`" for c in lead + rest}}
    return merged.selectExpr(*[by_name[c] for c in cols])


def rejection_reason(df_cols=None) -> Column:
    """The first cleaning rule a listing row fails, or NULL when it passes."""
    return (
        F.when(X.is_sentinel("price"), F.lit("price_missing"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("coordinates_missing"))
        .when(
            ~(X.in_domain("host_is_superhost") & X.in_domain("host_identity_verified")),
            F.lit("host_flag_invalid"),
        )
    )


def passes_cleaning() -> Column:
    return rejection_reason().isNull()


def encode_listing(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Parse and encode the fields of listing rows that passed the filters.

    ``extra`` columns of the input are kept after the cleaned columns.
    """
    amenity_items = X.parse_bracket_list("amenities")
    derived = {
        "price": X.parse_currency("price"),
        "host_is_superhost": X.encode_flag("host_is_superhost"),
        "host_identity_verified": X.encode_flag("host_identity_verified"),
    }
    for name, item in AMENITY_FLAGS.items():
        derived[name] = X.membership_flag(amenity_items, item)
    derived.update(X.one_hot("room_type", ROOM_TYPES, "room_type"))
    out = df.withColumns(derived)
    return out.selectExpr(
        *[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in LISTINGS_CLEAN.fields],
        *[f"`{c}`" for c in extra],
    )


def clean_listing_rows(current: DataFrame) -> DataFrame:
    """Filter and encode current listing rows into the cleaned listing table."""
    return encode_listing(current.where(passes_cleaning()))


def quarantine_rows(current: DataFrame) -> DataFrame:
    """Current listing rows that cleaning rejects, with the first failing rule."""
    return (
        current.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("id", "scrape_id", "market", "reason")
    )


def dedupe_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are copies."""
    return df.dropDuplicates(list(key))


def classified(
    df: DataFrame, rules: list[C.Rule], key: str = "business_id", keep_rule_ids: bool = False
) -> DataFrame:
    """One row per ``key`` with cuisine_country, food_type and final_category.

    Rows sharing a key must be copies.  De-duplication comes first, so each
    business is classified once, after the shuffle, with the parallelism of
    the shuffle rather than of the input files.
    """
    hits = dedupe_by_key(df, [key]).withColumns(C.rule_hits(F.col("categories"), rules))
    cols = C.labels_from_hits()
    if not keep_rule_ids:
        cols.pop("cuisine_rule_id")
        cols.pop("food_rule_id")
    return hits.withColumns(cols).drop("_hit1", "_hit2")


def food_venues(venues: DataFrame) -> DataFrame:
    """Businesses whose categories mention Restaurants or Food (case-sensitive)."""
    return venues.where(C.contains_any("categories"))


def clean_venue_rows(venues_raw: DataFrame, rules: list[C.Rule], city: str) -> DataFrame:
    """Food businesses of one city (exact match), classified, one per business."""
    kept = food_venues(venues_raw.where(F.col("city") == city)).select(
        "business_id", "name", "address", "longitude", "latitude", "stars", "review_count", "categories"
    )
    out = classified(kept, rules).withColumn(
        "categories_list", C.join_tags(C.split_tags("categories"))
    )
    return out.select(
        "business_id",
        "name",
        "address",
        "longitude",
        "latitude",
        "stars",
        "review_count",
        "categories",
        "categories_list",
        "cuisine_country",
        "food_type",
        "final_category",
    )


def venue_category_rows(venues_raw: DataFrame, rules: list[C.Rule], keep_rule_ids: bool = False) -> DataFrame:
    """Every business of every city, classified, one row per business."""
    base = venues_raw.select("business_id", "city", "categories")
    out = classified(base, rules, keep_rule_ids=keep_rule_ids)
    cols = ["business_id", "city", "categories", "cuisine_country", "food_type", "final_category"]
    if keep_rule_ids:
        cols += ["cuisine_rule_id", "food_rule_id"]
    return out.select(*cols)

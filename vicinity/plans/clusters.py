"""Where restaurants crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinity.operators import cleaning
from vicinity.operators.clustering import density_clusters
from vicinity.sources.tables import Inputs


def restaurant_clusters(
    spark: SparkSession, tables_dir: str, radius_km: float = 0.2, min_venues: int = 5
) -> DataFrame:
    """The dense cluster of every food venue of any city, if it is in one.

    A venue with at least ``min_venues`` food venues within ``radius_km``, itself
    included, is a core venue; clusters are chains of core venues and carry the
    smallest business id among them.
    """
    food = cleaning.food_venues(Inputs(spark, tables_dir).venues_raw)
    venues = cleaning.dedupe_by_key(food.select("business_id", "latitude", "longitude"), ["business_id"])
    return density_clusters(venues, "business_id", radius_km, min_venues)

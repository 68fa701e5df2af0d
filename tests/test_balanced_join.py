"""Joins that deal work by pairs, on made-up points of which a third share one cell."""

import random

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from vicinity.operators import proximity


@pytest.fixture
def sides(spark):
    rng = random.Random(6)

    def points(count):
        for i in range(count):
            spread = 1e-3 if i % 3 == 0 else 0.5
            yield i, 40 + rng.uniform(0, spread), 5 + rng.uniform(0, spread)

    left = spark.createDataFrame(list(points(3000)), "id long, latitude double, longitude double")
    right = spark.createDataFrame(list(points(1500)), "venue long, v_latitude double, v_longitude double")
    return left, right


@pytest.mark.parametrize("most_copied", [10**6, 10])
def test_no_task_has_twice_the_average(sides, monkeypatch, most_copied):
    left, right = sides
    monkeypatch.setattr(proximity, "BROADCAST_ROWS", most_copied)
    monkeypatch.setattr(proximity, "LEAST_PAIRS", 10_000)
    plain = proximity.radius_join(left, right, 2.0).select("id", "venue", "distance_km")
    balanced = proximity.radius_join(left, right, 2.0, balanced=True)
    assert_same_rows(spark_rows(balanced.select("id", "venue", "distance_km")), spark_rows(plain))
    pairs = [r["count"] for r in balanced.groupBy(F.spark_partition_id()).count().collect()]
    assert len(pairs) == 8 and max(pairs) < 2 * sum(pairs) / len(pairs)


@pytest.mark.parametrize("radius_km", [0.0, 0.3, 2.0, 700.0, 30_000.0])
def test_pairs_of_a_listing_are_found_together(spark, monkeypatch, radius_km):
    monkeypatch.setattr(proximity, "MOST_SUMMED_PAIRS", 1000)
    rng = random.Random(7)
    # Made-up points in a town, at both poles, beside the date line and all over the world.
    places = [(40.0, 5.0, 0.02), (90.0, 0.0, 0.02), (-90.0, 0.0, 0.02), (0.0, 180.0, 0.02), (0.0, 0.0, 90.0)]
    points = []
    for i in range(500):
        latitude, longitude, spread = places[i % 5]
        latitude = max(-90.0, min(90.0, latitude + rng.uniform(-spread, spread)))
        longitude = (longitude + 2 * rng.uniform(-spread, spread) + 180) % 360 - 180
        points.append((i, latitude, longitude))
    points += [(500, 40.0, 5.0), (501, 40.0, 5.0), (502, None, 5.0)]
    left = spark.createDataFrame(points, "id long, latitude double, longitude double")
    right = left.toDF("venue", "v_latitude", "v_longitude")
    plain = left.join(right, proximity.distance("haversine", "latitude", "longitude", "v_latitude", "v_longitude") <= radius_km)
    together = proximity.radius_join(left, right, radius_km, distance_col=None, together=True)
    found = together.withColumn("task", F.spark_partition_id())
    assert_same_rows(spark_rows(found.select("id", "venue")), spark_rows(plain.select("id", "venue")))
    assert found.groupBy("id").agg(F.countDistinct("task").alias("tasks")).where("tasks > 1").count() == 0


def test_nothing_to_join(sides, monkeypatch):
    left, right = sides
    for most_copied in (10**6, -1):
        monkeypatch.setattr(proximity, "BROADCAST_ROWS", most_copied)
        assert proximity.radius_join(left, right.limit(0), 2.0, balanced=True).count() == 0


def test_pairs_are_summed_up_before_listings_without_any_are_added(spark):
    listings = spark.createDataFrame([(1, 0.0, 0.0), (2, 50.0, 0.0)], "id long, latitude double, longitude double")
    venues = spark.createDataFrame(
        [("a", 0.0, 0.0, 4.0, 3), ("b", 0.0, 0.001, 1.0, 1)],
        "business_id string, latitude double, longitude double, stars double, review_count int",
    )
    measures = proximity.with_neighbour_measures(listings, venues)
    below_union = measures._jdf.queryExecution().optimizedPlan().toString().split("Union", 1)[1]
    assert "Aggregate" in below_union.split("Join", 1)[0]
    assert sorted(tuple(r) for r in measures.collect()) == [(1, 2.5, 3.25, 2), (2, None, None, 0)]


def test_points_are_copied_only_to_cells_within_reach(sides, monkeypatch):
    left, right = sides
    copies = []

    def counted(left, right, keys):
        copies.append(right.count())
        return left.join(right, keys)

    monkeypatch.setattr(proximity, "balanced_join", counted)
    proximity.radius_join(left, right, 2.0, balanced=True)
    assert copies[0] < 0.6 * 27 * right.count()


def test_columns_come_along_without_another_join(spark):
    listings = spark.createDataFrame(
        [(1, 7, 0.0, 0.0), (2, 8, 50.0, 0.0), (3, None, 0.0, 0.0), (4, 9, None, 0.0)],
        "id long, scrape_id long, latitude double, longitude double",
    )
    venues = spark.createDataFrame(
        [("a", 0.0, 0.0, 4.0, 3)], "business_id string, latitude double, longitude double, stars double, review_count int"
    )
    measures = proximity.with_neighbour_measures(listings, venues, carry=["scrape_id"])
    assert measures._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    found = measures.select("id", "scrape_id", "restaurant_count_1km", "avg_rating_nearby")
    assert sorted(map(tuple, found.collect())) == [(1, 7, 1, 4.0), (2, 8, 0, None), (3, None, 1, 4.0), (4, 9, 0, None)]

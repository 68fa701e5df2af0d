"""Density clusters and components against plain loops over all pairs."""

import math
import random

import pytest

from frames import data_dir, duck_for
from vicinity.operators.clustering import density_clusters
from vicinity.operators.graph import connected_components
from vicinity.plans.clusters import restaurant_clusters


def distance(p, q):
    (a, b), (c, d) = [map(math.radians, x) for x in (p, q)]
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def plain_clusters(points, radius, least):
    """The definition, pair by pair: {key: (is_core, cluster)}."""
    places = sorted((lat, lon, key) for key, (lat, lon) in points.items())
    degrees = radius / 111
    near = {key: [] for key in points}
    for i, (lat, lon, key) in enumerate(places):
        for lat2, lon2, other in places[i:]:
            if lat2 - lat > degrees * 1.01:
                break
            if (d := distance((lat, lon), (lat2, lon2))) <= radius:
                near[key].append((d, other))
                if other != key:
                    near[other].append((d, key))
    core = {key for key in points if len(near[key]) >= least}
    cluster = {}
    for start in sorted(core):
        reached = [] if start in cluster else [start]
        while reached:
            key = reached.pop()
            if key not in cluster:
                cluster[key] = start
                reached += [other for _, other in near[key] if other in core]
    for key in set(points) - core:
        nearest = min((d, other) for d, other in near[key] + [(math.inf, "")] if other in core or d == math.inf)
        cluster[key] = cluster.get(nearest[1])
    return {key: (key in core, cluster[key]) for key in points}


def found(frame):
    return {r[0]: (r[1], r[2]) for r in frame.collect()}


@pytest.mark.parametrize("centre", [(30.0, -80.0), (70.0, 179.999), (0.0, 0.0)])
def test_clusters_equal_the_definition(spark, centre):
    rng = random.Random(str(centre))
    points = {}
    for group in range(12):  # streets of points, some of them close to each other
        lat, lon = centre[0] + rng.uniform(0, 0.02), centre[1] + rng.uniform(0, 0.02)
        for step in range(rng.choice([3, 10, 60])):
            at = (lat + step * 4e-4 + rng.gauss(0, 3e-4), lon + rng.gauss(0, 3e-4))
            points[f"{rng.randrange(10**6):06d}-{group}-{step}"] = (at[0], (at[1] + 180) % 360 - 180)
    for copy in range(40):
        points[f"same-{copy}"] = (centre[0] + 0.03, centre[1])
    rows = [(k, *p) for k, p in points.items()] + [("nowhere", None, 1.0)]
    frame = spark.createDataFrame(rows, "key string, latitude double, longitude double").repartition(3)
    for least in (1, 5, 30):
        assert found(density_clusters(frame, "key", 0.1, least)) == plain_clusters(points, 0.1, least)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restaurant_clusters(spark, scale):
    rows = duck_for(data_dir(scale)).execute(
        """SELECT DISTINCT business_id, latitude, longitude FROM venues_raw
        WHERE (contains(categories, 'Restaurants') OR contains(categories, 'Food'))
        AND latitude IS NOT NULL AND longitude IS NOT NULL"""
    ).fetchall()
    expected = plain_clusters({key: (lat, lon) for key, lat, lon in rows}, 0.2, 5)
    assert found(restaurant_clusters(spark, data_dir(scale))) == expected
    assert len({cluster for _, cluster in expected.values()}) > 2


def test_components_of_chains(spark):
    rng = random.Random(1)
    names = [f"{i:04d}" for i in range(900)]
    order = rng.sample(names, len(names))
    links = [(a, b) for i, (a, b) in enumerate(zip(order, order[1:])) if i % 300 != 299]
    links += [("x", "x"), (None, "0000"), (order[1], order[0])]
    expected = {n: min(order[i - i % 300 : i - i % 300 + 300]) for i, n in enumerate(order)} | {"x": "x"}
    rows = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r["node"]: r["component"] for r in rows} == expected
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0

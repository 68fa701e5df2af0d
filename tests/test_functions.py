"""Edge cases of parsing, classification, distances and the radius join."""

import itertools
import math
import random

import pytest

from vicinity.functions import classify as C
from vicinity.functions import geo
from vicinity.functions import text as X
from vicinity.operators import aggregates, cleaning, proximity


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).collect()[0]["out"]


@pytest.mark.parametrize(
    "raw,expected",
    [("$1,250.99", 1250), ("$0.50", 0), ("free", None), ("$77.99", 77), (" $12.00", 12), ("$-3.70", -3), (None, None)],
)
def test_parse_currency(spark, raw, expected):
    assert one(spark, X.parse_currency("v"), raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [('["Oven, steel"]', ["Oven", "steel"]), ("[]", [""]), (None, None), ('["Wifi",  "TV"]', ["Wifi", "TV"])],
)
def test_parse_bracket_list(spark, raw, expected):
    assert one(spark, X.parse_bracket_list("v"), raw) == expected


@pytest.mark.parametrize(
    "raw,flag", [('["Free street parking"]', 0), ('["parking"]', 1), (None, 0), ('["wifi", "Parking"]', 0)]
)
def test_parking_flag_is_exact(spark, raw, flag):
    assert one(spark, X.membership_flag(X.parse_bracket_list("v"), "parking"), raw) == flag


@pytest.mark.parametrize("raw,ok", [("t", True), ("f", True), ("T", False), (None, False), ("x", False)])
def test_host_flag_domain(spark, raw, ok):
    assert one(spark, X.in_domain("v"), raw) is ok


def test_missing_tokens_are_whole_and_case_sensitive(spark):
    df = spark.createDataFrame([("N/A",), ("n/a ",), ("None",), ("none",), ("",), (None,), ("95%",)], "v string")
    got = [r["out"] for r in df.select(X.missing_to_null("v").alias("out")).collect()]
    assert got == [None, "n/a ", None, "none", None, None, "95%"]


def test_level_column_names():
    assert X.level_column_name("room_type", "Entire home/apt") == "room_type_entire_home_apt"
    assert X.level_column_name("room_type", "Hotel room") == "room_type_hotel_room"


RULES = [
    C.Rule(1, 1, 1, "Mexican", "Mexico"),
    C.Rule(2, 1, 2, "Burrito", "Mexico"),
    C.Rule(3, 1, 3, "Pub", "UK"),
    C.Rule(4, 1, 4, "Thai", "Thailand"),
    C.Rule(5, 1, 5, "Sushi", "Japan"),
    C.Rule(6, 2, 1, "Bar", "Bar"),
    C.Rule(7, 2, 2, "Pub", "Bar"),
    C.Rule(8, 2, 3, "Tea", "Cafe"),
    C.Rule(9, 2, 4, "Bakery", "Bakery"),
]


@pytest.mark.parametrize(
    "categories,expected",
    [
        ("Sushi Bars, Mexican", ("Japan", "Other", "Japan")),
        ("Sushi Burrito", ("Mexico", "Other", "Mexico")),
        ("Bars, Thai", ("Thailand", "Other", "Thailand")),
        ("Gastropubs", ("UK", "Other", "UK")),
        ("Barbeque", ("Other", "Bar", "Bar")),
        ("Cheesesteaks", ("Other", "Cafe", "Cafe")),
        ("Bakeries", ("Other", "Other", "Other")),
        (None, ("Other", "Other", "Other")),
        ("", ("Other", "Other", "Other")),
        ("Mexican,Thai", ("Mexico", "Other", "Mexico")),
    ],
)
def test_classification_precedence(spark, categories, expected):
    df = spark.createDataFrame([("b1", categories), ("b1", categories)], "business_id string, categories string")
    rows = cleaning.classified(df, RULES).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["cuisine_country"], row["food_type"], row["final_category"]) == expected


def test_tags_split_on_exact_separator(spark):
    assert one(spark, C.split_tags("v"), "A, B,C , D") == ["A", "B,C ", "D"]
    assert one(spark, C.join_tags(C.split_tags("v")), None) == ""


def test_distances(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.03, 0.04), (0.0, 0.0, 1.0, 0.0), (10.0, 0.0, -10.0, 180.0), (None, 0.0, 1.0, 1.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double",
    )
    rows = df.select(
        geo.planar_km("lat1", "lon1", "lat2", "lon2").alias("p"), geo.haversine_km("lat1", "lon1", "lat2", "lon2").alias("h")
    ).collect()
    assert rows[0]["p"] == pytest.approx(5.0)
    assert rows[1]["h"] == pytest.approx(111.194927, abs=1e-6)
    # asin(√h) is ill-conditioned at h = 1, so antipodes carry rounding of ~1e-4 km.
    assert rows[2]["h"] == pytest.approx(20015.086796, abs=1e-3)
    assert rows[3]["h"] is None and rows[3]["p"] is None


def _brute_pairs(left, right, radius, metric):
    fn = _haversine if metric == "haversine" else _planar
    out = set()
    for i, la, lo in left:
        for j, vla, vlo in right:
            if None in (la, lo, vla, vlo):
                continue
            if fn(la, lo, vla, vlo) <= radius:
                out.add((i, j))
    return out


def _haversine(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lo2) - math.radians(lo1)) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def _planar(la1, lo1, la2, lo2):
    return 100 * math.hypot(lo2 - lo1, la2 - la1)


@pytest.mark.parametrize("metric", ["haversine", "planar"])
@pytest.mark.parametrize("radius", [0.0, 0.3, 1.0, 7.5])
def test_radius_join_equals_brute_force(spark, metric, radius):
    rnd = random.Random(11)
    centres = [(89.995, 10.0), (-89.996, -170.0), (0.0, 179.998), (0.0, -179.998), (30.0, -90.0), (69.9, 25.0)]
    pts = []
    for cla, clo in centres:
        for _ in range(40):
            la = max(-90.0, min(90.0, cla + rnd.uniform(-0.02, 0.02)))
            lo = clo + rnd.uniform(-0.02, 0.02)
            lo = (lo + 180) % 360 - 180
            pts.append((la, lo))
    left = [(i, la, lo) for i, (la, lo) in enumerate(pts[::2])] + [(10_000, None, 1.0)]
    right = [(f"v{j}", la, lo) for j, (la, lo) in enumerate(pts[1::2])] + [("vnull", 3.0, None)]
    L = spark.createDataFrame(left, "id long, latitude double, longitude double")
    R = spark.createDataFrame(right, "business_id string, v_latitude double, v_longitude double")
    got = {(r["id"], r["business_id"]) for r in proximity.radius_join(L, R, radius, metric).collect()}
    assert got == _brute_pairs(left, right, radius, metric)


def test_radius_join_is_inclusive_at_the_boundary(spark):
    # A venue one planar kilometre due north: 0.01 degrees of latitude.
    L = spark.createDataFrame([(1, 0.0, 0.0)], "id long, latitude double, longitude double")
    R = spark.createDataFrame([("a", 0.01, 0.0), ("b", 0.0100001, 0.0)], "business_id string, v_latitude double, v_longitude double")
    got = {r["business_id"] for r in proximity.radius_join(L, R, 1.0, "planar").collect()}
    assert got == {"a"}


def test_neighbour_measures(spark):
    L = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 50.0, 50.0)], "id long, latitude double, longitude double")
    V = spark.createDataFrame(
        [("a", 0.0, 0.001, 5.0, 30), ("b", 0.0, 0.002, 3.0, 10)], "business_id string, latitude double, longitude double, stars double, review_count long"
    )
    got = {r["id"]: r for r in proximity.with_neighbour_measures(L, V).collect()}
    assert (got[1]["avg_rating_nearby"], got[1]["weighted_avg_rating_nearby"], got[1]["restaurant_count_1km"]) == (4.0, 4.5, 2)
    assert (got[3]["avg_rating_nearby"], got[3]["weighted_avg_rating_nearby"], got[3]["restaurant_count_1km"]) == (None, None, 0)
    V2 = spark.createDataFrame(
        [("a", 0.0, 0.001, 5.0, 30), ("b", 0.0, 0.002, None, 10)], "business_id string, latitude double, longitude double, stars double, review_count long"
    )
    r = {r["id"]: r for r in proximity.with_neighbour_measures(L, V2).collect()}[1]
    assert (r["avg_rating_nearby"], r["weighted_avg_rating_nearby"], r["restaurant_count_1km"]) == (5.0, None, 2)
    V3 = spark.createDataFrame(
        [("a", 0.0, 0.001, 5.0, 0), ("b", 0.0, 0.002, 3.0, 0)], "business_id string, latitude double, longitude double, stars double, review_count long"
    )
    r = {r["id"]: r for r in proximity.with_neighbour_measures(L, V3).collect()}[1]
    assert r["weighted_avg_rating_nearby"] is None


def test_exact_median_and_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id long, a double")
    filled = {r["id"]: r["a"] for r in aggregates.fill_with_medians(df, ["a"]).collect()}
    assert filled[5] == 2.5 and filled[4] == 10.0
    odd = spark.createDataFrame([("g", 3.0), ("g", 1.0), ("g", 2.0), ("h", 4.0)], "k string, v double")
    got = {r["k"]: r["median"] for r in aggregates.exact_median(odd, "v", ["k"]).collect()}
    assert got == {"g": 2.0, "h": 4.0}


def test_latest_rows_ignores_arrival_order_and_repeats(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (1, 30, "c"), (2, 5, None)]
    for perm in itertools.islice(itertools.permutations(rows), 0, 6):
        df = spark.createDataFrame(list(perm), "id long, scrape_id long, v string")
        got = sorted((r["id"], r["scrape_id"], r["v"]) for r in cleaning.latest_rows(df).collect())
        assert got == [(1, 30, "c"), (2, 5, None)]


def test_nearest_k_counts_every_listing(spark):
    L = spark.createDataFrame([(1, 0.0, 0.0), (2, 45.0, 90.0)], "id long, latitude double, longitude double")
    V = spark.createDataFrame(
        [("a", 0.0, 0.5), ("b", 0.0, -1.0), ("c", -80.0, 10.0)], "business_id string, latitude double, longitude double"
    )
    got = proximity.nearest_k(L, V, 2).orderBy("id", "rank").collect()
    assert [(r["id"], r["rank"], r["business_id"]) for r in got] == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b")]
    assert len(proximity.nearest_k(L, V, 5).collect()) == 6


def test_save_table_round_trip(spark):
    from vicinity.sources import text_files

    df = spark.createDataFrame([(1, "x"), (2, None)], "id long, v string")
    text_files.save_table(df, "vicinity_saved_example")
    assert sorted(tuple(r) for r in spark.table("vicinity_saved_example").collect()) == [(1, "x"), (2, None)]


def test_nearest_k_matches_brute_force_for_far_listings(spark):
    rnd = random.Random(5)
    venues = [(f"v{j:03d}", 30.0 + rnd.uniform(-0.2, 0.2), -90.0 + rnd.uniform(-0.2, 0.2)) for j in range(60)]
    venues += [(f"w{j:03d}", -33.0 + rnd.uniform(-0.1, 0.1), 151.0 + rnd.uniform(-0.1, 0.1)) for j in range(5)]
    listings = [(i, rnd.uniform(-89.0, 89.0), rnd.uniform(-180.0, 180.0)) for i in range(25)]
    listings += [(100 + i, 30.0 + rnd.uniform(-0.3, 0.3), -90.0 + rnd.uniform(-0.3, 0.3)) for i in range(10)]
    L = spark.createDataFrame(listings, "id long, latitude double, longitude double")
    V = spark.createDataFrame(venues, "business_id string, latitude double, longitude double")
    k = 4
    got = {}
    for r in proximity.nearest_k(L, V, k).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["business_id"]))
    for i, la, lo in listings:
        ranked = sorted(venues, key=lambda v: (_haversine(la, lo, v[1], v[2]), v[0]))[:k]
        assert [b for _, b in sorted(got[i])] == [v[0] for v in ranked], i


def test_nearest_k_measures_few_venues_where_they_are_dense(spark, monkeypatch):
    rnd = random.Random(6)
    at = lambda: (30.0 + rnd.uniform(0, 0.008), -90.0 + rnd.uniform(0, 0.008))
    L = spark.createDataFrame([(i, *at()) for i in range(40)], "id long, latitude double, longitude double")
    V = spark.createDataFrame(
        [(f"v{j:04d}", *at()) for j in range(2000)], "business_id string, latitude double, longitude double"
    )
    measured, ranked = [], proximity.top_k_per_key

    def counted(df, *args):
        measured.append(df.count())
        return ranked(df, *args)

    monkeypatch.setattr(proximity, "top_k_per_key", counted)
    assert proximity.nearest_k(L, V, 3).count() == 120
    assert sum(measured) < 40 * 2000 / 10

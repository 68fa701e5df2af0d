"""Physical plans: no Python row evaluation and no nested loops between point tables."""

import contextlib
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import data_dir
from vicinity.operators import proximity
from vicinity.plans import nearby, preparation

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_listings,
        preparation.clean_venues,
        preparation.venue_categories,
        nearby.nearby_features,
        nearby.top_venues_nearby,
        nearby.radius_sweep,
        nearby.planar_vs_haversine,
    ],
)
def test_plan_has_no_python_or_nested_loops(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for name in FORBIDDEN:
        assert name not in text, name


def test_listing_scan_prunes_text_columns(spark):
    text = plan_text(nearby.nearby_features(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("description" not in line for line in schemas)


point = st.tuples(st.floats(-89.9, 89.9), st.floats(-180.0, 180.0))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    centre=point,
    offsets=st.lists(st.tuples(st.floats(-0.05, 0.05), st.floats(-0.05, 0.05)), min_size=2, max_size=30),
    radius=st.floats(0.0, 6.0),
    metric=st.sampled_from(["haversine", "planar"]),
)
def test_radius_join_equals_filtered_cross_join(spark, centre, offsets, radius, metric):
    from test_functions import _brute_pairs

    clat, clon = centre
    pts = [(max(-90.0, min(90.0, clat + a)), ((clon + b + 180.0) % 360.0) - 180.0) for a, b in offsets]
    left = [(i, la, lo) for i, (la, lo) in enumerate(pts[::2])]
    right = [(f"v{j}", la, lo) for j, (la, lo) in enumerate(pts[1::2])]
    L = spark.createDataFrame(left, "id long, latitude double, longitude double")
    R = spark.createDataFrame(right, "business_id string, v_latitude double, v_longitude double")
    got = {(r["id"], r["business_id"]) for r in proximity.radius_join(L, R, radius, metric).collect()}
    assert got == _brute_pairs(left, right, radius, metric)


def test_distance_measures_are_compared_without_dealing_out_pairs(spark, tiny):
    from vicinity.plans import nearby

    plan = nearby.planar_vs_haversine(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1 and "Aggregate" not in plan

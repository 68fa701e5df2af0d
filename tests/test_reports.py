"""Dashboard sessions and bootstrap bands: consistency with their simpler jobs."""

from frames import data_dir
from vicinity.plans import models, nearby


def test_dashboard_session_equals_rating_panels(spark):
    folder = data_dir("sf0.01")
    session = nearby.dashboard_session(spark, folder).toPandas()
    for i, (names, radius, cats) in enumerate(nearby.DEFAULT_SESSION):
        ref = nearby.rating_panel(spark, folder, names=names, radius_km=radius, categories=cats).toPandas()
        got = session[session.step == i]
        assert len(got) == len(ref)
        ref = ref.sort_values("listing_id").reset_index(drop=True)
        got = got.sort_values("listing_id").reset_index(drop=True)[ref.columns]
        assert ref.fillna(-1).round(9).equals(got.fillna(-1).round(9))


def test_bootstrap_band_is_seeded_and_brackets_lines(spark):
    folder = data_dir("sf0.001")
    a = models.bootstrap_trend_band(spark, folder, replicates=40).toPandas()
    b = models.bootstrap_trend_band(spark, folder, replicates=40).toPandas()
    keys = ["line", "neighbourhood", "point"]
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    assert a.equals(b)
    assert len(a) > 0
    assert (a["lower"] <= a["upper"]).all()
    lines = models.trend_lines(spark, folder).toPandas()
    merged = lines.merge(a, on=keys, suffixes=("", "_boot"))
    assert len(merged) == len(a)
    assert (merged["x"] - merged["x_boot"]).abs().max() < 1e-9


def test_published_effects_are_matched_under_both_readings(spark):
    # Made-up effects and fits.
    published = spark.createDataFrame(
        [("Same", 0.01, 1.5), ("Other", None, 2.0), ("Weak", 0.02, 1.0), ("Nowhere", 0.03, 3.0)],
        "neighbourhood string, p_value double, coefficient double",
    )
    fits = [
        ("adj_r~count", "Same", 1.504, 0.01),
        ("adj_r~count", "Other", 2.1, 0.04),
        ("adj_r~count", "Weak", 1.0, 0.05),
        ("adj_r~count", "New", 0.5, 0.001),
        ("adj_r~count", "Falling", -0.5, 0.001),
        ("adj_r~count", "Pair", 0.5, None),
        ("adj_r~rating", "Nowhere", 3.0, 0.001),
        ("adj_c~count", "Same", -1.5, 0.01),
    ]
    slopes = spark.createDataFrame(fits, "fit string, neighbourhood string, slope double, p_value double")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in models.match_published(published, slopes).collect()}
    assert rows == {
        ("adj_r", "Same"): ("both", 1.5, 0.01, 1.504, 0.01, True),
        ("adj_r", "Other"): ("both", 2.0, None, 2.1, 0.04, False),
        ("adj_r", "Weak"): ("published_only", 1.0, 0.02, 1.0, 0.05, False),
        ("adj_r", "Nowhere"): ("published_only", 3.0, 0.03, None, None, False),
        ("adj_r", "New"): ("found_only", None, None, 0.5, 0.001, False),
        ("adj_c", "Same"): ("published_only", 1.5, 0.01, -1.5, 0.01, False),
        ("adj_c", "Other"): ("published_only", 2.0, None, None, None, False),
        ("adj_c", "Weak"): ("published_only", 1.0, 0.02, None, None, False),
        ("adj_c", "Nowhere"): ("published_only", 3.0, 0.03, None, None, False),
    }


def test_published_effects_all_appear(spark):
    rows = models.published_significance_match(spark, data_dir("sf0.001")).toPandas()
    assert (rows[rows["status"] != "found_only"].groupby("reading").size() == 9).all()
    assert set(rows["reading"]) == {"adj_r", "adj_c"}

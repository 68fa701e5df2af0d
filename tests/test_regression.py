"""Least-squares fits against NumPy and an independent p-value implementation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from vicinity.functions import stats
from vicinity.operators import regression as R
from vicinity.plans import models
from vicinity.plans.pipeline import Pipeline


def jvm_t_p(spark, t, df):
    """Two-sided Student-t p from Commons Math's incomplete beta (bundled with Spark)."""
    t, df = float(t), float(df)
    x = df / (df + t * t)
    row = spark.sql(
        "SELECT CAST(try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"CAST({x!r} AS DOUBLE), CAST({df / 2!r} AS DOUBLE), CAST(0.5 AS DOUBLE)) AS DOUBLE) AS p"
    ).collect()[0]
    return row.p


def test_hand_worked_simple_regression(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    fit = R.single_fit(R.ols(df, "y", ["x"]))
    assert fit["estimate"][1] == pytest.approx(0.6)
    assert fit["estimate"][0] == pytest.approx(2.2)
    assert fit["r_squared"] == pytest.approx(0.6)
    assert fit["std_error"][1] == pytest.approx(0.282843, abs=1e-6)
    assert fit["t_value"][1] == pytest.approx(2.121320, abs=1e-6)
    assert fit["p_value"][1] == pytest.approx(0.124027, abs=1e-6)


@pytest.mark.parametrize("t,df", [(0.3, 1), (2.1, 3), (-1.7, 10), (4.5, 57), (0.01, 300), (8.0, 1000)])
def test_t_p_value_matches_commons_math(spark, t, df):
    assert stats.t_two_sided_p(t, df) == pytest.approx(jvm_t_p(spark, t, df), rel=1e-10, abs=1e-15)


def test_t_quantile_nears_the_normal_one():
    """For many degrees of freedom t exceeds z by about (z^3 + z) / (4 df)."""
    z = 1.959963984540054
    for df in (1e6, 1e8, 1e10):
        assert stats.t_quantile(0.975, df) == pytest.approx(z + (z**3 + z) / (4 * df), rel=1e-11)


def test_symmetric_sample_passes_the_skewness_test():
    assert stats.skew_test_z(0.0, 100) == 0
    assert stats.skew_test_z(0.5, 100) == pytest.approx(-stats.skew_test_z(-0.5, 100))


def test_perfect_fit_is_significant(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x) for x in range(4)], "x double, y double")
    assert R.single_fit(R.ols(df, "y", ["x"]))["p_value"][1] == pytest.approx(0, abs=1e-12)


def test_collinear_control_model_leaves_other_models_whole(spark):
    """Bedrooms always equal guests here, so no controlled model can be solved."""
    rng = np.random.default_rng(3)
    rows = [
        (float(p), float(g), float(g), float(1 + g % 3), float(r), float(c))
        for g, p, r, c in zip(
            rng.integers(1, 9, 50), rng.normal(100, 9, 50), rng.normal(4, 1, 50), rng.integers(0, 40, 50)
        )
    ]
    columns = ["price", *models.CONTROLS, models.RATING, models.COUNT]
    fits = models.OverallModels(spark.createDataFrame(rows, columns)).fits
    solved = {name for name, fit in fits.items() if fit["estimate"][0] is not None}
    assert solved == {"m1", "m2"}


def test_planted_price_effect_is_found(spark):
    """Price rises by 5 a restaurant in one neighbourhood and not in the other."""
    rng = np.random.default_rng(4)
    rows = [
        (name, 100 + slope * n + float(rng.normal()), n)
        for name, slope in (("rising", 5.0), ("flat", 0.0), ("falling", -5.0))
        for n in range(40)
    ]
    frame = spark.createDataFrame(
        rows, f"neighbourhood_cleansed string, adj_r double, {models.COUNT} int"
    )
    found = models.significant_effects(frame, "adj_r", alpha=1e-6).collect()
    assert [r["neighbourhood"] for r in found] == ["rising"]
    assert found[0]["coefficient"] == pytest.approx(5, abs=0.1)


@pytest.mark.parametrize("df", [1, 2, 5, 30, 321])
def test_t_quantile_inverts_the_tail(df):
    q = stats.t_quantile(0.975, df)
    assert stats.t_two_sided_p(q, df) == pytest.approx(0.05, rel=1e-9)


def test_group_edge_cases(spark):
    rows = [("one", 1.0, 1.0)]
    rows += [("two", 1.0, 3.0), ("two", 2.0, 5.0)]
    rows += [("flat", 2.0, 1.0), ("flat", 2.0, 4.0), ("flat", 2.0, 9.0)]
    rows += [("ok", 1.0, 1.0), ("ok", 2.0, 2.5), ("ok", 3.0, 2.9), ("ok", 4.0, 4.4)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fits = {r["g"]: r for r in R.ols(df, "y", ["x"], by=["g"], min_rows=2).collect()}
    assert "one" not in fits
    assert fits["two"]["estimate"][1] == pytest.approx(2.0)
    assert fits["two"]["p_value"][1] is None and fits["two"]["std_error"][1] is None
    assert fits["flat"]["estimate"][1] is None and fits["flat"]["p_value"][1] is None
    assert fits["ok"]["p_value"][1] is not None


@pytest.fixture(scope="module")
def frame(spark):
    p = Pipeline(spark, data_dir("sf0.01"))
    return p.model_frame.toPandas().sort_values("id").reset_index(drop=True)


def _lstsq(frame, y, xs):
    X = np.column_stack([np.ones(len(frame))] + [frame[x].astype(float).values for x in xs])
    yv = frame[y].astype(float).values if isinstance(y, str) else y
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    resid = yv - X @ beta
    return X, yv, beta, resid


def test_overall_fits_match_numpy(spark, frame):
    fits = models.overall_price_fits(spark, data_dir("sf0.01")).toPandas()
    controls = ["accommodates", "bedrooms", "bathrooms"]
    _, _, bc, _ = _lstsq(frame, "price", controls + ["restaurant_count_1km"])
    adj_c = frame["price"].astype(float).values - bc[0] - frame[controls].astype(float).values @ bc[1:4]
    specs = {
        "m1": ("price", ["avg_rating_nearby"]),
        "m2": ("price", ["restaurant_count_1km"]),
        "m3": ("price", controls),
        "m4": ("price", controls + ["restaurant_count_1km"]),
        "m5": ("price", controls + ["avg_rating_nearby"]),
        "m6": (adj_c, ["avg_rating_nearby"]),
        "m7": (adj_c, ["restaurant_count_1km"]),
    }
    for name, (y, xs) in specs.items():
        X, yv, beta, resid = _lstsq(frame, y, xs)
        n, k = X.shape[0], len(xs)
        s2 = resid @ resid / (n - k - 1)
        se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
        got = fits[fits.model == name].set_index("term")
        for i, term in enumerate(["intercept", *xs]):
            assert got.loc[term, "estimate"] == pytest.approx(beta[i], rel=1e-7, abs=1e-7)
            assert got.loc[term, "std_error"] == pytest.approx(se[i], rel=1e-6)
            t = beta[i] / se[i]
            assert got.loc[term, "p_value"] == pytest.approx(jvm_t_p(spark, t, n - k - 1), rel=1e-6, abs=1e-12)


def test_fit_statistics_and_diagnostics_match_numpy(spark, frame):
    folder = data_dir("sf0.01")
    fit_stats = models.overall_fit_statistics(spark, folder).toPandas().set_index("model")
    diag = models.model_diagnostics(spark, folder).toPandas().set_index("model")
    X, y, beta, e = _lstsq(frame, "price", ["accommodates", "bedrooms", "bathrooms", "restaurant_count_1km"])
    n, k = X.shape[0], 4
    sse = e @ e
    sst = ((y - y.mean()) ** 2).sum()
    assert fit_stats.loc["m4", "r_squared"] == pytest.approx(1 - sse / sst, rel=1e-9)
    ll = -(n / 2) * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    assert fit_stats.loc["m4", "log_likelihood"] == pytest.approx(ll, rel=1e-9)
    assert fit_stats.loc["m4", "aic"] == pytest.approx(2 * (k + 1) - 2 * ll, rel=1e-9)
    m2 = (e**2).mean()
    skew = (e**3).mean() / m2**1.5
    kurt = (e**4).mean() / m2**2
    assert diag.loc["m4", "skew"] == pytest.approx(skew, rel=1e-6)
    assert diag.loc["m4", "kurtosis"] == pytest.approx(kurt, rel=1e-6)
    dw = (np.diff(e) ** 2).sum() / sse
    assert diag.loc["m4", "durbin_watson"] == pytest.approx(dw, rel=1e-6)
    assert diag.loc["m4", "condition_number"] == pytest.approx(np.linalg.cond(X), rel=1e-6)
    jb = n / 6 * (skew**2 + (kurt - 3) ** 2 / 4)
    assert diag.loc["m4", "jarque_bera"] == pytest.approx(jb, rel=1e-6)


def test_durbin_watson_across_many_ranges(spark):
    rng = np.random.default_rng(7)
    e = rng.normal(size=500)
    ids = rng.permutation(10_000)[:500]
    df = spark.createDataFrame([(int(i), float(v)) for i, v in zip(ids, e)], "id long, e double")
    got = models.durbin_watson_sums(df, "id", ["e"], partitions=13)["e"]
    order = np.argsort(ids)
    assert got == pytest.approx((np.diff(e[order]) ** 2).sum(), rel=1e-9)


def test_partial_residual_law(spark):
    folder = data_dir("sf0.01")
    partial = models.partial_residuals(spark, folder)
    slope = R.single_fit(R.ols(partial, "adj_c", ["restaurant_count_1km"]))["estimate"][1]
    terms = models.overall_price_fits(spark, folder).where(
        (F.col("model") == "m4") & (F.col("term") == "restaurant_count_1km")
    )
    assert slope == pytest.approx(terms.collect()[0]["estimate"], rel=1e-8)


def test_price_effects_match_per_group_numpy(spark, frame):
    folder = data_dir("sf0.01")
    partial = models.partial_residuals(spark, folder).toPandas()
    got = models.price_effects(spark, folder).toPandas()
    expected = []
    for g, part in partial.groupby("neighbourhood_cleansed"):
        if len(part) < 3 or part["restaurant_count_1km"].nunique() < 2:
            continue
        X, y, beta, e = _lstsq(part, "adj_r", ["restaurant_count_1km"])
        s2 = e @ e / (len(part) - 2)
        se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
        p = jvm_t_p(spark, beta[1] / se, len(part) - 2)
        if p < 0.05 and beta[1] > 0:
            expected.append((g, p, beta[1]))
    expected.sort(key=lambda r: (-r[2], r[0]))
    assert list(got["neighbourhood"]) == [r[0] for r in expected]
    for (_, p, c), (_, row) in zip(expected, got.iterrows()):
        assert row["p_value"] == pytest.approx(p, rel=1e-6)
        assert row["coefficient"] == pytest.approx(c, rel=1e-7)


def test_trend_band_formula(spark, frame):
    folder = data_dir("sf0.01")
    lines = models.trend_lines(spark, folder).where(F.col("line") == "price~count").toPandas()
    X, y, beta, e = _lstsq(frame, "price", ["restaurant_count_1km"])
    x = frame["restaurant_count_1km"].astype(float)
    n = len(x)
    s = math.sqrt(e @ e / (n - 2))
    tq = stats.t_quantile(0.975, n - 2)
    row = lines[lines.point == 37].iloc[0]
    x37 = x.min() + 37 * (x.max() - x.min()) / 99
    yhat = beta[0] + beta[1] * x37
    half = tq * s * math.sqrt(1 / n + (x37 - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
    assert row["x"] == pytest.approx(x37)
    assert row["y_hat"] == pytest.approx(yhat, rel=1e-9)
    assert row["upper"] - row["y_hat"] == pytest.approx(half, rel=1e-7)
    assert len(lines) == 100


def test_prediction_residuals_are_orthogonal(spark):
    folder = data_dir("sf0.01")
    p = Pipeline(spark, folder)
    pred = models.predict_listing_price(spark, folder).join(p.model_frame, "id")
    pdf = pred.toPandas()
    r = pdf["residual"].astype(float)
    assert abs(r.sum()) < 1e-6 * len(r) * pdf["price"].abs().mean()
    for c in ["accommodates", "bedrooms", "bathrooms", "restaurant_count_1km"]:
        assert abs((r * pdf[c].astype(float)).sum()) < 1e-5 * len(r) * pdf["price"].abs().mean() * pdf[c].abs().mean()


def test_neighbourhood_predictions_sum_to_zero(spark):
    pdf = models.neighbourhood_price_predictions(spark, data_dir("sf0.01")).toPandas()
    assert len(pdf) > 0
    for _, part in pdf.groupby("neighbourhood"):
        assert abs(part["residual"].sum()) < 1e-6 * len(part) * 1000

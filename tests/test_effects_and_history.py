"""Correlations, fixed effects, histories and indices, on the test tables and on small made-up rows."""

import datetime
import itertools

import numpy as np
import pytest

from frames import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from vicinity.functions import stats
from vicinity.operators.fixed_effects import absorbed_fit
from vicinity.plans import effects, history, markets
from vicinity.plans.pipeline import Pipeline

CASES = [
    (effects.price_correlations, effects.PRICE_CORRELATIONS_SQL),
    (history.listing_history, history.LISTING_HISTORY_SQL),
    (history.market_price_index, history.MARKET_PRICE_INDEX_SQL),
]


def rounded(rows):
    """Correlations of 0 come out as 0 give or take rounding."""
    return [tuple(round(v, 10) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, scale, job, sql):
    df = job(spark, data_dir(scale))
    rows = spark_rows(df)
    assert rows
    expected = duck_rows(duck_for(data_dir(scale)), sql, df.columns)
    assert_same_rows(rounded(rows), rounded(expected), digits=8)


def test_spearman_ignores_how_high_the_highest_price_is(spark):
    frame = spark.createDataFrame(
        [(10, 1, "a"), (20, 2, "a"), (900, 3, "a"), (5, 7, "b"), (5, 8, "b")], "price int, count int, area string"
    )
    rows = {r["area"]: r for r in effects.correlate(frame, "price", ("count",), "area").collect()}
    assert rows["a"]["spearman"] == pytest.approx(1) and rows["a"]["pearson"] < 0.9
    assert (rows["b"]["n"], rows["b"]["pearson"], rows["b"]["spearman"]) == (2, None, None)
    assert rows[None]["n"] == 5


def plain_fit(y, xs, groups):
    """Least squares with a column for every group; dependent predictors are left out in order."""
    columns = [np.array([g == name for g in groups], float) for name in sorted(set(groups))]
    intercepts, kept = len(columns), []
    for i, x in enumerate(xs.T):
        scaled = [c / np.linalg.norm(c) for c in [*columns, x] if c.any()]
        if np.linalg.matrix_rank(np.array(scaled), tol=1e-8) == len(columns) + 1:
            columns.append(x)
            kept.append(i)
    design = np.array(columns).T
    free = len(y) - design.shape[1]
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    inverse = np.linalg.pinv(design.T @ design)
    error = np.sqrt(((y - design @ beta) ** 2).sum() / free * np.diag(inverse))
    return free, {k: (beta[intercepts + at], error[intercepts + at]) for at, k in enumerate(kept)}


def check_fit(rows, y, xs, groups, names):
    free, expected = plain_fit(y, xs, groups)
    assert [r["term"] for r in rows] == names
    for i, row in enumerate(rows):
        assert row["df"] == free
        if i not in expected:
            assert row["estimate"] is row["std_error"] is row["t_value"] is row["p_value"] is None
            continue
        estimate, error = expected[i]
        assert row["estimate"] == pytest.approx(estimate, rel=1e-6)
        assert row["std_error"] == pytest.approx(error, rel=1e-6)
        assert row["p_value"] == pytest.approx(stats.t_two_sided_p(estimate / error, free), rel=1e-5)


def test_unrelated_ranks_give_exactly_zero(spark):
    places = range(-3, 4)
    unrelated = [p for p in itertools.permutations(places) if sum(a * b for a, b in zip(places, p)) == 0][:40]
    rows = [(f"g{i}", float(a), float(b)) for i, p in enumerate(unrelated) for a, b in zip(places, p)]
    frame = spark.createDataFrame(rows, "area string, y double, x double")
    found = effects.correlate(frame, "y", ("x",), "area").where("area IS NOT NULL").collect()
    assert len(found) == 40 and {r["spearman"] for r in found} == {0.0}


def test_fixed_effects_of_all_markets(spark):
    folder = data_dir("sf0.01")
    rows = effects.neighbourhood_fixed_effects(spark, folder).collect()
    names = [r["term"] for r in rows]
    frame = markets.market_frame(Pipeline(spark, folder)).toPandas()
    groups = list(zip(frame["market"], frame["neighbourhood_cleansed"]))
    check_fit(rows, frame["price"].to_numpy(float), frame[names].to_numpy(float), groups, names)
    assert any(r["p_value"] is not None for r in rows)


def test_dependent_predictors_are_left_out_in_order(spark):
    rng = np.random.default_rng(2)
    groups = [f"g{i % 7}" for i in range(200)]
    a, b = rng.normal(size=(2, 200))
    of_group = np.array([int(g[1]) for g in groups], float)
    xs = np.array([a, of_group, b, 2 * a - b + of_group, np.ones(200)]).T
    y = a + 3 * b + of_group**2 + rng.normal(size=200)
    names = ["a", "of_group", "b", "mixed", "constant"]
    rows = [(float(v), *map(float, x), g) for v, x, g in zip(y, xs, groups)]
    frame = spark.createDataFrame(rows, ["y", *names, "area"])
    check_fit(absorbed_fit(frame, "y", names, ["area"]).collect(), y, xs, groups, names)
    few = absorbed_fit(frame.limit(2), "y", names, ["area"]).collect()
    assert all(r["estimate"] is None and r["df"] < 1 for r in few)
    assert len(absorbed_fit(frame.limit(0), "y", names, ["area"]).collect()) == 5


def test_a_value_that_returns_starts_a_new_period(spark):
    days = [datetime.date(2024, m, 1) for m in range(1, 7)]
    values = ["x", "x", None, None, "", "x"]
    rows = [(1, m, d, v) for m, (d, v) in enumerate(zip(days, values))]
    frame = spark.createDataFrame(rows[::-1] + rows[:2], "id long, scrape_id long, last_scraped date, price string")
    found = sorted(tuple(r)[2:] for r in history.periods(frame, ("price",)).collect())
    assert found == [
        (0, days[0], days[2], "x", 2),
        (2, days[2], days[4], None, 2),
        (4, days[4], days[5], "", 1),
        (5, days[5], None, "x", 1),
    ]

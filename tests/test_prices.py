"""Comparable and suggested prices."""

import pandas as pd
import pytest

from frames import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from vicinity.plans import prices
from vicinity.plans.pipeline import Pipeline


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_prices_match_all_pairs(spark, scale):
    df = prices.comparable_prices(spark, data_dir(scale))
    rows = spark_rows(df)
    assert any(r[2] > 1 for r in rows)
    assert_same_rows(rows, duck_rows(duck_for(data_dir(scale)), prices.COMPARABLE_PRICES_SQL, df.columns))


def test_pairs_are_summed_up_where_they_are_found(spark, tiny):
    plan = prices.comparable_prices(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    summed = plan[plan.index("HashAggregate"):]
    assert "Exchange" not in summed.split("SortMergeJoin", 1)[0]


def test_odd_listings_have_the_right_comparables(spark):
    kind = (2, 1, 0, 0, 0)
    rows = [
        (1, 100, 40.0, 5.0, *kind),
        (2, 50, 40.0, 5.0, *kind),
        (3, None, 40.0, 5.0, *kind),  # has no price, so it is no comparable
        (None, 80, 40.0, 5.0, *kind),  # is not known to be another listing
        (5, 70, 40.0, 5.0, None, 1, 0, 0, 0),  # is of no known kind
        (6, 60, None, 5.0, *kind),
    ]
    listings = spark.createDataFrame(
        rows, "id long, price int, latitude double, longitude double, " + ", ".join(f"{c} int" for c in prices.KIND)
    )
    assert_same_rows(
        spark_rows(prices.compare_prices(listings, 1.0)),
        [
            (1, 100, 1, 50.0, 1.0),
            (2, 50, 1, 100.0, 0.0),
            (3, None, 2, 75.0, None),
            (None, 80, 0, None, None),
            (5, 70, 0, None, None),
            (6, 60, 0, None, None),
        ],
    )
    assert prices.compare_prices(listings.limit(0), 1.0).count() == 0


def relative_error(column, price):
    sound = price > 0
    return ((column - price).abs() / price)[sound].median(), sound.sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_suggestions_beat_the_median_of_the_kind(spark, scale):
    listings = Pipeline(spark, data_dir(scale)).clean_listings.toPandas()
    found = prices.suggested_prices(spark, data_dir(scale)).toPandas()
    rows = listings.merge(found, on="id")
    assert len(rows) == len(found) == len(listings) and (found["suggested_price"] > 0).all()
    baseline = []
    for fold, own in rows.groupby(rows["id"] % 5):
        others = rows[(rows["id"] % 5 != fold) & (rows["price"] > 0)]
        medians = others.groupby(list(prices.KIND))["price"].median().rename("expected").reset_index()
        own = own.merge(medians, on=list(prices.KIND), how="left")
        baseline.append(own.assign(expected=own["expected"].fillna(others["price"].median())))
    baseline = pd.concat(baseline)
    assert (baseline["baseline_price"] == baseline["expected"]).all()
    error, count = relative_error(rows["suggested_price"], rows["price"])
    usual, _ = relative_error(rows["baseline_price"], rows["price"])
    print(scale, count, error, usual)
    assert error < usual * (1 if count >= 1000 else 1.1)


def test_a_listing_never_sees_its_own_fold(spark):
    listings = Pipeline(spark, data_dir("sf0.001")).clean_listings_with_market
    changed = listings.withColumn("price", (listings["price"] * (1 + 9 * (listings["id"] % 5 == 2).cast("int"))))
    before = prices.suggest_prices(listings).where("id % 5 = 2").toPandas().set_index("id").sort_index()
    after = prices.suggest_prices(changed).where("id % 5 = 2").toPandas().set_index("id").sort_index()
    pd.testing.assert_frame_equal(before, after)
    alone = prices.suggest_prices(listings.where("id % 5 = 2")).toPandas()
    assert len(alone) and alone[["suggested_price", "baseline_price"]].isna().all(axis=None)

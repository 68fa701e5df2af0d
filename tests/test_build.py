"""Points of the table build, and imputation of columns that may be absent."""
from vicinity.operators import aggregates


def test_absent_columns_are_not_imputed(spark):
    rows = spark.createDataFrame([(1, None), (2, 3), (3, 5)], "id int, bedrooms int")
    filled = aggregates.fill_with_medians(rows, ["bedrooms", "bathrooms"])
    assert sorted(tuple(r) for r in filled.collect()) == [(1, 4.0), (2, 3.0), (3, 5.0)]
    assert aggregates.fill_with_medians(rows, ["bathrooms"]).columns == rows.columns

"""Whitening against an eigendecomposition of the whole covariance."""

from collections import Counter

import numpy as np
import pytest

from vicinity.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x int, component string"
NAN, INFINITE = float("nan"), float("inf")


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "c") for i, v in enumerate(vectors)], SCHEMA)


def check(spark, vectors, unusable=()):
    """Rows of the operator against NumPy's, for vectors of one length and unusable ones."""
    rows = whitening.whiten_embeddings(table(spark, [*vectors, *unusable])).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    count, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, _ = np.linalg.eigh(centred.T @ centred / count)
    values = values[::-1][:16]
    values = values[values > 1e-10 * values.max()]  # the rest is rounding
    assert Counter(r["vec_id"] for r in rows) == {i: len(values) for i in range(len(vectors)) if len(values)}
    found = np.zeros((len(vectors), len(values)))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == count and r["identity_error"] < 1e-9
        assert r["deviation"] == sum(int(d) ** 2 for d in count * whole[r["vec_id"]] - sums)
        assert abs(r["explained"] * np.trace(centred.T @ centred / count) / values[r["component"] - 1] - 1) < 1e-9
    # Distances between whitened rows do not depend on signs or on the choice among equal eigenvalues.
    if len(values) == whole.shape[1]:
        inverse = np.linalg.inv(centred.T @ centred / count)
        apart = whole - whole[0]
        expected = np.einsum("ij,jk,ik->i", apart, inverse, apart)
        assert np.allclose(((found - found[0]) ** 2).sum(axis=1), expected)
    return rows


def test_matches_the_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 12)) * np.geomspace(5, 0.2, 12)).tolist()
    odd = [None, [NAN] * 12, [INFINITE] + [0.0] * 11, [None] + [0.0] * 11]
    check(spark, vectors + vectors[:50], odd)


def test_more_dimensions_than_components(spark):
    check(spark, np.random.default_rng(2).standard_normal((300, 24)).tolist())


@pytest.mark.parametrize("size", [1, 3])
def test_equal_eigenvalues(spark, size):
    """Corners of a cube spread alike in all directions."""
    corners = np.array(np.meshgrid(*[[-1.0, 1.0]] * size)).reshape(size, -1).T
    check(spark, corners.tolist())


def test_few_directions_and_few_vectors(spark):
    rng = np.random.default_rng(3)
    flat = np.round(rng.standard_normal((50, 2)) * 9) @ np.round(rng.standard_normal((2, 6)) * 5)
    check(spark, flat.tolist())
    assert check(spark, [[1.0, 2.0]] * 3) == []
    assert whitening.whiten_embeddings(table(spark, [])).count() == 0


def test_lengths_are_whitened_apart(spark):
    rng = np.random.default_rng(4)
    short, long = rng.standard_normal((30, 2)).tolist(), rng.standard_normal((40, 3)).tolist()
    rows = whitening.whiten_embeddings(table(spark, [*short, *long, []])).collect()
    assert Counter((r["n"], r["component"]) for r in rows) == {
        (30, 1): 30, (30, 2): 30, (40, 1): 40, (40, 2): 40, (40, 3): 40
    }


def test_a_far_vector_hides_other_directions(spark):
    rows = whitening.whiten_embeddings(table(spark, [[1e300, 0.0], [0.0, 0.5], [0.0, -0.5]])).collect()
    assert Counter(r["component"] for r in rows) == {1: 3}


def test_passes_have_few_tasks_however_many_partitions_there_are(spark):
    rows = table(spark, np.random.default_rng(5).standard_normal((300, 3)).tolist()).repartition(40)
    blocks = whitening.distinct_blocks(whitening.whole_vectors(rows).repartition(40), 3)
    assert blocks.rdd.getNumPartitions() == 1
    assert blocks.agg({"count": "sum"}).first()[0] == 300

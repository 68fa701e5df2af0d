"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that only tasks ever hold, in
blocks.  Every step multiplies it by a direction v and the result u by the
transpose; the driver keeps the directions, which are as short as a vector, and
orthogonalises each new one against all before.  As every u is X times a short
vector, its products with the earlier ones follow from those short vectors, so a
step needs one pass.  The singular values and vectors of the small bidiagonal
matrix give the components and deviations of the table.

There are as many steps as dimensions: then the result is exact to rounding,
also where eigenvalues lie close together or repeat.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.session import cut_lineage, ship_package

#: Components are turned into whole numbers: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Components beyond this, about 10^14, count as it.
FARTHEST = float(2**53)

COMPONENTS = 16
#: Rows that a task multiplies at a time.
BLOCK_ROWS = 4096
#: Bytes of vectors for which a task is worth its start, and that it gets at most, about.
LEAST_BYTES, MOST_BYTES = 1 << 20, 1 << 26
#: Lengths below this share of the greatest are rounding.
NOTHING = 1e-12
#: The least deviation of a component, as a share of the greatest.
NARROWEST = 1e-6


class Whitening(NamedTuple):
    """A fit: ``count`` distinct vectors with ``sums`` in each dimension.

    ``components`` has a unit row for each direction, by falling ``variances``;
    ``total`` is the sum of the variances of all dimensions.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``embeddings`` with ``x``, the vector in whole numbers, without unusable vectors.

    Those are null or hold null or non-finite components.
    """
    usable = F.forall(
        column,
        lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < F.lit(math.inf)),
    )

    def whole(c):
        near = F.greatest(F.least(c.cast("double") * SCALE, F.lit(FARTHEST)), F.lit(-FARTHEST))
        return F.floor(near) + OFFSET

    return embeddings.where(F.col(column).isNotNull() & usable).withColumn(
        "x", F.transform(column, whole)
    )


def _centred(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """x - sums / count: the whole part of the mean is taken off before rounding."""
    whole = np.array([s // count for s in sums])
    rest = np.array([s % count / count for s in sums])
    return (x - whole) - rest


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = np.stack(batch["x"].iloc[start : start + BLOCK_ROWS]).astype(np.int64)
            yield pd.DataFrame({"count": [len(rows)], "data": [rows.tobytes()]})


def _over_blocks(blocks: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """What ``measure`` gives for each block of rows, summed up in every task.

    A row for each task reaches the driver, not longer than the measure.
    """

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            for data in batch["data"]:
                part = measure(np.frombuffer(data, np.int64).reshape(-1, size))
                found = part if found is None else found + part
        if found is not None:
            yield pd.DataFrame({"kind": [found.dtype.str], "part": [found.tobytes()]})

    rows = blocks.select("data").mapInPandas(total, "kind string, part binary").collect()
    return [np.frombuffer(r["part"], r["kind"]) for r in sorted(rows, key=lambda r: bytes(r["part"]))]


def _unit(v: np.ndarray, others: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """Length and direction of what is left of v outside the span of unit vectors."""
    for _ in range(2):  # rounding leaves a trace of the others the first time
        for other in others:
            v = v - (other @ v) * other
    length = float(np.linalg.norm(v))
    return length, v / length if length else v


def bidiagonalise(
    multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """An orthogonal matrix V and an upper bidiagonal B with X V = U B.

    ``multiply(c)`` gives the squared length of X c and the vector Xᵀ X c.
    """
    random = np.random.default_rng(seed)
    right: list[np.ndarray] = []  # the directions v
    short: list[np.ndarray] = []  # u = X short, a unit vector or, if there is none left, 0
    back: list[np.ndarray] = []  # Xᵀ u
    b = np.zeros((size, size))
    _, v = _unit(random.standard_normal(size), [])
    scale = beta = 0.0
    for step in range(size):
        right.append(v)
        c = v - beta * short[-1] if step else v
        # Products of X c with each u: those with X v are in Xᵀ u already.
        for s, z in zip(short, back, strict=True):
            c = c - (z @ c) * s
        squared, z = multiply(c)
        lost = [float(s @ z) for s in short]
        if squared > 0 and max(map(abs, lost), default=0.0) > 1e-11 * math.sqrt(squared):
            for share, s in zip(lost, short, strict=True):
                c = c - share * s
            squared, z = multiply(c)
        alpha = math.sqrt(max(squared, 0.0))
        scale = max(scale, alpha, beta)
        if alpha <= NOTHING * scale:
            alpha, c, z = 0.0, np.zeros(size), np.zeros(size)
        else:
            c, z = c / alpha, z / alpha
        short.append(c)
        back.append(z)
        b[step, step] = alpha
        if step + 1 == size:
            break
        beta, v = _unit(z - alpha * right[-1], right)
        if beta <= NOTHING * scale:
            # Nothing new is reached from here: go on from any direction not seen yet.
            beta = 0.0
            _, v = _unit(random.standard_normal(size), right)
        b[step, step + 1] = beta
    return np.array(right).T, b


def distinct_blocks(whole: DataFrame, size: int) -> DataFrame:
    """Each distinct vector ``x`` of ``size`` whole numbers once, in blocks for many passes.

    The number of tasks of a pass follows from the size of the vectors, not from the
    shuffle that found the distinct ones.
    """
    ship_package(whole.sparkSession)
    distinct = whole.select("x").distinct()
    blocks = cut_lineage(distinct.mapInPandas(_to_blocks, "count long, data binary"))
    held = (blocks.agg(F.sum("count")).first()[0] or 0) * size * 8
    cores = whole.sparkSession.sparkContext.defaultParallelism
    return blocks.coalesce(max(min(cores, held // LEAST_BYTES), held // MOST_BYTES, 1))


def fit_whitening(blocks: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the ``distinct_blocks`` of vectors of ``size`` whole numbers; None if there is none.

    Directions in which the vectors do not differ, or less than a millionth as
    much as in the widest one, are left out, so there can be fewer components
    than asked for.
    """
    count = blocks.agg(F.sum("count")).first()[0]
    if not count:
        return None
    parts = _over_blocks(blocks, size, lambda x: x.sum(axis=0))
    sums = [sum(int(p[i]) for p in parts) for i in range(size)]

    def multiply(c: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            rows = _centred(x, count, sums)
            u = rows @ c
            return np.append(rows.T @ u, u @ u)

        found = np.sum(_over_blocks(blocks, size, both), axis=0) / count
        return float(found[-1]), found[:-1]

    squares = _over_blocks(blocks, size, lambda x: (_centred(x, count, sums) ** 2).sum(axis=0))
    total = float(np.sum(squares)) / count
    right, b = bidiagonalise(multiply, size)
    _, deviations, inner = np.linalg.svd(b)
    kept = deviations[:components] > NARROWEST * deviations[0]
    found = (right @ inner.T).T[:components][kept]
    # Either sign will do; the greatest entry is made positive, so runs agree.
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    return Whitening(count, sums, found, deviations[:components][kept] ** 2, total)


def _project(x: np.ndarray, fit: Whitening) -> np.ndarray:
    return _centred(x, fit.count, fit.sums) @ fit.components.T / np.sqrt(fit.variances)


def _distance(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """The sum of (count * x - sums)² of each row, exact; None where it exceeds a long."""
    whole = np.array([s // fit.count for s in fit.sums])
    rest = np.array([s % fit.count for s in fit.sums])
    near = x - whole
    rough = ((fit.count * near.astype(float) - rest) ** 2).sum(axis=1)
    squares = ((fit.count * near - rest) ** 2).sum(axis=1)
    return [int(s) if r < 2.0**62 else None for s, r in zip(squares, rough, strict=True)]


def whiten(whole: DataFrame, fit: Whitening) -> DataFrame:
    """``whole`` with ``deviation``, the squared distance from the mean times count², and ``whitened``.

    ``whitened`` has a number for each component.  A deviation beyond a long is
    null.  Columns of these names are replaced.
    """
    ship_package(whole.sparkSession)

    def measure(x: pd.Series) -> pd.DataFrame:
        if x.empty:
            return pd.DataFrame({"deviation": [], "whitened": []})
        rows = np.stack(x).astype(np.int64)
        return pd.DataFrame(
            {"deviation": pd.array(_distance(rows, fit), "Int64"), "whitened": list(_project(rows, fit))}
        )

    measured = F.pandas_udf(measure, "deviation long, whitened array<double>")
    return (
        whole.withColumn("_measured", measured("x"))
        .withColumn("deviation", F.col("_measured.deviation"))
        .withColumn("whitened", F.col("_measured.whitened"))
        .drop("_measured")
    )


def identity_error(blocks: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the distinct whitened vectors is from the identity, at most."""
    size, wide = len(fit.sums), len(fit.components)
    means = np.sum(_over_blocks(blocks, size, lambda x: _project(x, fit).sum(axis=0)), axis=0) / fit.count

    def products(x: np.ndarray) -> np.ndarray:
        rows = _project(x, fit) - means
        return (rows.T @ rows).ravel()

    covariance = np.sum(_over_blocks(blocks, size, products), axis=0).reshape(wide, wide) / fit.count
    return float(np.abs(covariance - np.eye(wide)).max())


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component: the vector's place along it, in deviations.

    Vectors of each length are whitened apart from the others.  Repeated rows
    count once in the fit and each have their own rows in the result.  A length
    whose vectors are all equal has no components and so no rows.
    """
    whole = whole_vectors(embeddings.select("vec_id", "embedding")).select("vec_id", "x")
    whole = cut_lineage(whole)
    results = []
    for (size,) in sorted(whole.where("size(x) > 0").select(F.size("x")).distinct().collect()):
        alike = whole.where(F.size("x") == size)
        blocks = distinct_blocks(alike, size)
        fit = fit_whitening(blocks, size, components)
        if not len(fit.components):
            continue
        explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
        results.append(
            whiten(alike, fit)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(
                "vec_id",
                (F.col("at") + 1).alias("component"),
                F.lit(fit.count).cast("long").alias("n"),
                "deviation",
                "whitened",
                explained[F.col("at")].alias("explained"),
                F.lit(identity_error(blocks, fit)).alias("identity_error"),
            )
        )
    if not results:
        return whole.sparkSession.createDataFrame(
            [],
            "vec_id long, component int, n long, deviation long, whitened double,"
            " explained double, identity_error double",
        )
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """All ``embeddings``, whitened along their 16 widest directions."""
    return whiten_embeddings(spark.read.parquet(f"{tables}/embeddings.parquet"))

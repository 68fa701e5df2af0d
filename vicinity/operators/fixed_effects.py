"""Least squares with an intercept for every group, however many there are.

The intercepts drop out when every variable is taken relative to its group's
mean, so the fit needs no column for them: one aggregation gives each group's
centred cross products, and their sum over all groups is all the fit needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.functions import stats
from vicinity.operators.regression import joint_moments

#: A predictor counts as a combination of others if they leave no more of its variation.
LEFT_OVER = 1e-9
#: Variation within groups below this share of the squared values is rounding.
ROUNDING = 1e-14

TERM_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double, df bigint"


def independent(products: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Positions that are no linear combination of the ones before.

    ``products`` holds centred cross products, ``sizes`` the sums of squares.
    """
    kept: list[int] = []
    for i, size in enumerate(sizes):
        own = products[i, i]
        if own <= ROUNDING * size:
            continue
        with_kept = products[np.ix_(kept, [i])][:, 0]
        scale = np.sqrt(np.diag(products)[kept])
        inner = products[np.ix_(kept, kept)] / np.outer(scale, scale)
        explained = with_kept / scale @ np.linalg.solve(inner, with_kept / scale) if kept else 0.0
        if own - explained > LEFT_OVER * own:
            kept.append(i)
    return kept


def absorbed_fit(df: DataFrame, y: str, xs: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Fit ``y ~ xs`` with an intercept for each combination of ``groups``.

    One row per predictor, in the order given.  A predictor that is a linear
    combination of the intercepts and the predictors before it is left out of the
    model and has nulls; so have all if no degree of freedom is left.  Rows with a
    null in ``y`` or ``xs`` do not count.
    """
    xs = list(xs)
    width = len(xs) + 1
    found = joint_moments(df, [y, *xs], by=groups).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("intercepts"),
        F.array(*[F.sum(F.col("n") * F.col("cov")[i]) for i in range(width**2)]).alias("within"),
        F.array(
            *[F.sum(F.col("n") * (F.col("cov")[i * width + i] + F.col("mean")[i] ** 2)) for i in range(width)]
        ).alias("sizes"),
    ).first()
    rows = found["n"] or 0
    products = np.array(found["within"], dtype=float).reshape(width, width)
    kept = independent(products[1:, 1:], np.array(found["sizes"][1:], dtype=float)) if rows else []
    free = rows - found["intercepts"] - len(kept)
    terms = {x: (None, None, None, None) for x in xs}
    if free >= 1 and kept:
        at = [k + 1 for k in kept]
        scale = np.sqrt(np.diag(products)[at])
        inverse = np.linalg.inv(products[np.ix_(at, at)] / np.outer(scale, scale)) / np.outer(scale, scale)
        estimates = inverse @ products[at, 0]
        error = max(products[0, 0] - float(estimates @ products[at, 0]), 0.0) / free
        for k, estimate, own in zip(kept, estimates, np.diag(inverse), strict=True):
            deviation = math.sqrt(error * own)
            t = float(estimate) / deviation if deviation else None
            # Without any error, a term that is not 0 differs from 0 for certain.
            p = stats.t_two_sided_p(t, free) if deviation else 0.0 if estimate else None
            terms[xs[k]] = (float(estimate), deviation, t, p)
    return df.sparkSession.createDataFrame([(x, *terms[x], free) for x in xs], TERM_SCHEMA)

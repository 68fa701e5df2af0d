"""Ordinary least squares over DataFrames, overall or per group.

Every pass over the rows is a Spark aggregation.  For k predictors one
``groupBy(...).agg`` gives, per group, the row count, the means, and the
centred sums of squares and cross products (each ``n × covar_pop``), which
Spark combines map-side and merges stably.  The k × k systems are then solved
by ``mapInPandas`` over the one-row-per-group moments table, so groups are
solved in parallel on the executors and nothing passes through the driver but
the overall fits' few coefficients.

Formulas, with Sxx the centred cross-product matrix, Sxy and Syy likewise:

* β = Sxx⁻¹·Sxy; intercept = ȳ − β·x̄; SSE = Syy − β·Sxy (floored at 0)
* ν = n − k − 1; s² = SSE/ν; Var(β) = s²·Sxx⁻¹; Var(b₀) = s²·(1/n + x̄ᵀSxx⁻¹x̄)
* R² = 1 − SSE/Syy; adjusted R² = 1 − (1 − R²)(n − 1)/ν; F = ((Syy − SSE)/k)/s²
* ℓ = −(n/2)(ln 2π + ln(SSE/n) + 1); AIC = 2(k + 1) − 2ℓ; BIC = (k + 1)·ln n − 2ℓ

Collinear predictors (a singular Sxx, including a constant predictor) give a
fit with NULL estimates and statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vicinity import session
from vicinity.functions import stats

INTERCEPT = "intercept"

#: Relative eigenvalue below which the scaled Sxx counts as singular.
SINGULAR_TOLERANCE = 1e-10


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)) if cols else df


def _packed_agg(data: DataFrame, by: Sequence[str], exprs: list[str]) -> DataFrame:
    """Aggregate ``exprs`` (SQL text, each ``expr AS name``) per group.

    The aggregates travel as one struct expression, so building the plan
    takes a single call however many moments there are.
    """
    grouped = data.groupBy(*by) if by else data.groupBy()
    body = ", ".join(exprs)
    return grouped.agg(F.expr(f"struct({body}) AS _m")).selectExpr(*[f"`{b}`" for b in by], "_m.*")


def moments(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per group with n, means, centred cross products and x ranges."""
    k = len(xs)
    data = complete_rows(df, [y, *xs]).selectExpr(
        *[f"`{b}`" for b in by],
        f"CAST(`{y}` AS DOUBLE) AS _y",
        *[f"CAST(`{x}` AS DOUBLE) AS _x{i}" for i, x in enumerate(xs)],
    )
    aggs = ["count(1) AS n", "avg(_y) AS y_mean", "var_pop(_y) AS y_var"]
    for i in range(k):
        aggs += [f"avg(_x{i}) AS _mx{i}", f"min(_x{i}) AS _lo{i}", f"max(_x{i}) AS _hi{i}", f"covar_pop(_x{i}, _y) AS _cxy{i}"]
        aggs += [f"covar_pop(_x{i}, _x{j}) AS _cxx{i}_{j}" for j in range(i, k)]
    m = _packed_agg(data, by, aggs)

    def arr(names):
        return "array(" + ", ".join(names) + ")"

    return m.selectExpr(
        *[f"`{b}`" for b in by],
        "n",
        "y_mean",
        "y_var",
        arr([f"_mx{i}" for i in range(k)]) + " AS x_mean",
        arr([f"_lo{i}" for i in range(k)]) + " AS x_min",
        arr([f"_hi{i}" for i in range(k)]) + " AS x_max",
        arr([f"_cxy{i}" for i in range(k)]) + " AS xy_cov",
        arr([f"_cxx{min(i, j)}_{max(i, j)}" for i in range(k) for j in range(k)]) + " AS xx_cov",
    )


def _fit_schema(by_fields: list[T.StructField]) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    return T.StructType(
        by_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("k", T.IntegerType()),
            T.StructField("df_resid", T.LongType()),
            T.StructField("singular", T.BooleanType()),
            T.StructField("terms", T.ArrayType(T.StringType())),
            T.StructField("estimate", arr),
            T.StructField("std_error", arr),
            T.StructField("t_value", arr),
            T.StructField("p_value", arr),
            T.StructField("ci_low", arr),
            T.StructField("ci_high", arr),
            T.StructField("sse", T.DoubleType()),
            T.StructField("sst", T.DoubleType()),
            T.StructField("s2", T.DoubleType()),
            T.StructField("t_crit", T.DoubleType()),
            T.StructField("r_squared", T.DoubleType()),
            T.StructField("adj_r_squared", T.DoubleType()),
            T.StructField("f_value", T.DoubleType()),
            T.StructField("f_p_value", T.DoubleType()),
            T.StructField("log_likelihood", T.DoubleType()),
            T.StructField("aic", T.DoubleType()),
            T.StructField("bic", T.DoubleType()),
            T.StructField("condition_number", T.DoubleType()),
            T.StructField("y_mean", T.DoubleType()),
            T.StructField("x_mean", arr),
            T.StructField("x_min", arr),
            T.StructField("x_max", arr),
            T.StructField("sxx", arr),
            T.StructField("sxx_inv", arr),
        ]
    )


def _is_singular(sxx: np.ndarray) -> bool:
    d = np.diag(sxx)
    if not np.all(np.isfinite(sxx)) or np.any(d <= 0):
        return True
    scale = 1.0 / np.sqrt(d)
    corr = sxx * scale[:, None] * scale[None, :]
    eig = np.linalg.eigvalsh(corr)
    return bool(eig.min() <= SINGULAR_TOLERANCE * max(eig.max(), 1.0))


def solve_moments(row: dict, terms: list[str], level: float) -> dict:
    """All fit quantities from one row of moments (a plain dict)."""
    f = stats.finite_or_none
    k = len(terms) - 1
    n = int(row["n"])
    xbar = np.asarray(row["x_mean"], dtype=float).reshape(k)
    sxx = n * np.asarray(row["xx_cov"], dtype=float).reshape(k, k)
    sxy = n * np.asarray(row["xy_cov"], dtype=float).reshape(k)
    syy = n * float(row["y_var"])
    ybar = float(row["y_mean"])
    out = {
        "n": n,
        "k": k,
        "df_resid": n - k - 1,
        "terms": terms,
        "y_mean": f(ybar),
        "x_mean": [f(v) for v in xbar],
        "x_min": [f(v) for v in row["x_min"]],
        "x_max": [f(v) for v in row["x_max"]],
        "sxx": [f(v) for v in sxx.reshape(-1)],
        "sst": f(syy),
    }
    empty = [None] * (k + 1)
    nulls = dict(
        singular=True,
        estimate=empty,
        std_error=empty,
        t_value=empty,
        p_value=empty,
        ci_low=empty,
        ci_high=empty,
        sse=None,
        s2=None,
        t_crit=None,
        r_squared=None,
        adj_r_squared=None,
        f_value=None,
        f_p_value=None,
        log_likelihood=None,
        aic=None,
        bic=None,
        condition_number=None,
        sxx_inv=[None] * (k * k),
    )
    if n == 0 or k == 0 or not math.isfinite(ybar) or _is_singular(sxx):
        out.update(nulls)
        return out
    inv = np.linalg.inv(sxx)
    beta = inv @ sxy
    b0 = ybar - float(beta @ xbar)
    sse = max(syy - float(beta @ sxy), 0.0)
    nu = n - k - 1
    est = [b0, *beta.tolist()]
    xtx = np.empty((k + 1, k + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * xbar
    xtx[1:, 1:] = sxx + n * np.outer(xbar, xbar)
    eig = np.linalg.eigvalsh(xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else math.inf
    out.update(
        singular=False,
        estimate=[f(v) for v in est],
        sse=f(sse),
        condition_number=f(cond),
        sxx_inv=[f(v) for v in inv.reshape(-1)],
    )
    r2 = 1.0 - sse / syy if syy > 0 else math.nan
    out["r_squared"] = f(r2)
    if nu > 0:
        s2 = sse / nu
        var = np.concatenate([[s2 * (1.0 / n + float(xbar @ inv @ xbar))], s2 * np.diag(inv)])
        se = np.sqrt(np.maximum(var, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            tv = np.asarray(est) / se
        tcrit = stats.t_quantile(1.0 - (1.0 - level) / 2.0, nu)
        # Without any error, a term that is not 0 differs from 0 for certain.
        pv = [
            stats.t_two_sided_p(float(t), nu) if se_i > 0 else 0.0 if e else math.nan
            for t, e, se_i in zip(tv, est, se)
        ]
        fval = ((syy - sse) / k) / s2 if s2 > 0 else math.nan
        ll = -(n / 2.0) * (math.log(2 * math.pi) + math.log(sse / n) + 1) if sse > 0 else math.nan
        out.update(
            std_error=[f(v) for v in se],
            t_value=[f(v) if s > 0 else None for v, s in zip(tv, se)],
            p_value=[f(v) for v in pv],
            ci_low=[f(e - tcrit * s) for e, s in zip(est, se)],
            ci_high=[f(e + tcrit * s) for e, s in zip(est, se)],
            s2=f(s2),
            t_crit=f(tcrit),
            adj_r_squared=f(1.0 - (1.0 - r2) * (n - 1) / nu),
            f_value=f(fval),
            f_p_value=f(stats.f_upper_p(fval, k, nu)),
            log_likelihood=f(ll),
            aic=f(2 * (k + 1) - 2 * ll),
            bic=f((k + 1) * math.log(n) - 2 * ll),
        )
    else:
        out.update(
            std_error=empty,
            t_value=empty,
            p_value=empty,
            ci_low=empty,
            ci_high=empty,
            s2=None,
            t_crit=None,
            adj_r_squared=None,
            f_value=None,
            f_p_value=None,
            log_likelihood=None,
            aic=None,
            bic=None,
        )
    return out


def ols(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    by: Sequence[str] = (),
    min_rows: int = 1,
    level: float = 0.95,
) -> DataFrame:
    """Fit ``y ~ 1 + xs`` by least squares, once per group of ``by``.

    Returns one row per group with at least ``min_rows`` complete rows, with
    per-term arrays (intercept first) and the fit statistics.
    """
    xs = list(xs)
    by = list(by)
    m = moments(df, y, xs, by)
    if min_rows > 1:
        m = m.where(F.col("n") >= min_rows)
    by_fields = [m.schema[b] for b in by]
    schema = _fit_schema(by_fields)
    terms = [INTERCEPT, *xs]
    names = [fld.name for fld in schema.fields]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                out = solve_moments(rec, terms, level)
                for b in by:
                    out[b] = rec[b]
                rows.append(out)
            yield pd.DataFrame(rows, columns=names)

    session.ship_package(df.sparkSession)
    return m.mapInPandas(solve, schema)


def term_rows(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, term) with estimate, error, t, p and interval."""
    z = F.arrays_zip(
        F.col("terms").alias("term"),
        F.col("estimate").alias("estimate"),
        F.col("std_error").alias("std_error"),
        F.col("t_value").alias("t_value"),
        F.col("p_value").alias("p_value"),
        F.col("ci_low").alias("ci_low"),
        F.col("ci_high").alias("ci_high"),
    )
    cols = [*by, "n", "df_resid", "r_squared", "adj_r_squared", "f_value", "f_p_value"]
    return fits.select(*cols, F.inline(z))


def single_fit(fits: DataFrame) -> dict:
    """The one row of an overall fit, as a dict (k + 1 coefficients: bounded)."""
    rows = fits.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one overall fit, got {len(rows)}")
    return rows[0].asDict()


def linear_predictor(estimate: Sequence[float | None] | Column, xs: Sequence[str]) -> Column:
    """b₀ + Σ bᵢ·xᵢ, from literal coefficients or an estimate-array column."""
    if isinstance(estimate, Column):
        expr = estimate[0]
        for i, x in enumerate(xs):
            expr = expr + estimate[i + 1] * F.col(x)
        return expr
    if estimate is None or any(e is None for e in estimate):
        return F.lit(None).cast("double")
    expr = F.lit(float(estimate[0]))
    for b, x in zip(estimate[1:], xs):
        expr = expr + F.lit(float(b)) * F.col(x)
    return expr


def focal_adjusted(estimate: Sequence[float | None], y: str, controls: Sequence[str]) -> Column:
    """y − b₀ − Σ b·control: the response less the intercept and control terms.

    With the focal predictor last in the model, this equals the residual plus
    the focal term (a partial residual).
    """
    if any(e is None for e in estimate[: len(controls) + 1]):
        return F.lit(None).cast("double")
    expr = F.col(y).cast("double") - F.lit(float(estimate[0]))
    for b, c in zip(estimate[1 : len(controls) + 1], controls):
        expr = expr - F.lit(float(b)) * F.col(c)
    return expr


def joint_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """n, means, ranges and the full covariance matrix of ``cols`` per group.

    Every model over a subset of ``cols`` (or over linear combinations of
    them) can be solved from this one aggregation, so several fits on the same
    rows cost one pass.  Rows with a NULL in any of ``cols`` are dropped first,
    so all terms see the same rows.
    """
    cols = list(cols)
    k = len(cols)
    data = complete_rows(df, cols).selectExpr(
        *[f"`{b}`" for b in by], *[f"CAST(`{c}` AS DOUBLE) AS _v{i}" for i, c in enumerate(cols)]
    )
    aggs = ["count(1) AS n"]
    for i in range(k):
        aggs += [f"avg(_v{i}) AS _m{i}", f"min(_v{i}) AS _lo{i}", f"max(_v{i}) AS _hi{i}"]
        aggs += [f"covar_pop(_v{i}, _v{j}) AS _c{i}_{j}" for j in range(i, k)]
    m = _packed_agg(data, by, aggs)

    def arr(names):
        return "array(" + ", ".join(names) + ")"

    return m.selectExpr(
        *[f"`{b}`" for b in by],
        "n",
        arr([f"_m{i}" for i in range(k)]) + " AS mean",
        arr([f"_lo{i}" for i in range(k)]) + " AS min",
        arr([f"_hi{i}" for i in range(k)]) + " AS max",
        arr([f"_c{min(i, j)}_{max(i, j)}" for i in range(k) for j in range(k)]) + " AS cov",
    )


class MomentMatrix:
    """Moments of several variables over the same rows, for sub-model fits.

    A response may be a linear combination ``c₀ + Σ cᵢ·vᵢ`` of the variables
    (for example price less fitted control terms), given as a dict.
    """

    def __init__(self, row: dict, cols: Sequence[str]):
        self.cols = list(cols)
        k = len(self.cols)
        self.n = int(row["n"])
        self.mean = np.asarray(row["mean"], dtype=float)
        self.lo = list(row["min"])
        self.hi = list(row["max"])
        self.cov = np.asarray(row["cov"], dtype=float).reshape(k, k)

    def _weights(self, y) -> tuple[np.ndarray, float]:
        w = np.zeros(len(self.cols))
        if isinstance(y, str):
            w[self.cols.index(y)] = 1.0
            return w, 0.0
        const = float(y.get(None, 0.0))
        for name, c in y.items():
            if name is not None:
                w[self.cols.index(name)] += float(c)
        return w, const

    def model_moments(self, y, xs: Sequence[str]) -> dict:
        """The moments row ``solve_moments`` expects, for ``y ~ xs``."""
        wy, cy = self._weights(y)
        idx = [self.cols.index(x) for x in xs]
        return {
            "n": self.n,
            "y_mean": float(wy @ self.mean + cy),
            "y_var": float(wy @ self.cov @ wy),
            "x_mean": [float(self.mean[i]) for i in idx],
            "x_min": [self.lo[i] for i in idx],
            "x_max": [self.hi[i] for i in idx],
            "xy_cov": [float(self.cov[i] @ wy) for i in idx],
            "xx_cov": [float(self.cov[i, j]) for i in idx for j in idx],
        }

    def fit(self, y, xs: Sequence[str], level: float = 0.95) -> dict:
        return solve_moments(self.model_moments(y, xs), [INTERCEPT, *xs], level)


def adjusted_response(fit: dict, y: str, controls: Sequence[str]) -> dict:
    """The linear combination y − b₀ − Σ b·control, for ``MomentMatrix``.

    Where the control model is singular it is undefined, and so are fits on it.
    """
    est = fit["estimate"]
    if est is None or any(e is None for e in est[: len(controls) + 1]):
        return {None: math.nan}
    combo = {None: -float(est[0]), y: 1.0}
    for b, c in zip(est[1 : len(controls) + 1], controls):
        combo[c] = combo.get(c, 0.0) - float(b)
    return combo

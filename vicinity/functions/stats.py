"""Distribution tails for least-squares inference, in plain Python/NumPy.

These run inside Spark tasks on one small row of aggregated moments per model
or group; no per-row work happens here.  Student's t and F are both ratios of
beta-distributed shares:

* two-sided t:  p = P(X <= nu / (nu + t^2)) with X ~ Beta(nu / 2, 1/2)
* F upper tail: p = P(X <= nu2 / (nu2 + k F)) with X ~ Beta(nu2 / 2, k / 2)

The shares are integrals of the density, relative to the integral over the whole
range, so no normalising constant is needed.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np

#: Relative change between two step widths at which an integral is accepted.
_TOLERANCE = 1e-13


def _integral(low: float, high: float, p: float, q: float) -> float:
    """Integral of the Beta(p, q) density from ``low`` to ``high``, as a multiple of
    its value at the mean.

    The points crowd towards both ends, where the density may be steep or
    infinite; their number doubles until the result stays the same.
    """
    mean, rest = p / (p + q), q / (p + q)
    width = high - low
    if width <= 0:
        return 0.0
    before = math.nan
    for halvings in range(4, 13):
        step = 0.5**halvings
        s = np.arange(-6.0, 6.0 + step, step)
        with np.errstate(over="ignore", under="ignore", divide="ignore", invalid="ignore"):
            left = 1 / (1 + np.exp(-math.pi * np.sinh(s)))  # share of the way from low
            right = 1 / (1 + np.exp(math.pi * np.sinh(s)))
            x = np.where(s < 0, low + width * left, high - width * right)
            beyond = np.where(s < 0, (1 - low) - width * left, (1 - high) + width * right)
            away = np.where(s < 0, (low - mean) + width * left, (high - mean) - width * right)
            # Near the mean the logarithms of the ratios are those of small changes.
            of_x = np.where(np.abs(away) < mean / 2, np.log1p(away / mean), np.log(x / mean))
            of_rest = np.where(np.abs(away) < rest / 2, np.log1p(-away / rest), np.log(beyond / rest))
            height = np.exp((p - 1) * of_x + (q - 1) * of_rest)
            parts = height * width * left * right * math.pi * np.cosh(s)
        total = float(parts[np.isfinite(parts)].sum()) * step
        if abs(total - before) <= _TOLERANCE * total:
            return total
        before = total
    raise ArithmeticError(f"the Beta({p}, {q}) density could not be integrated")


def beta_share(x: float, rest: float, p: float, q: float) -> float:
    """P(X <= x) for X ~ Beta(p, q); ``rest`` is 1 - x, given apart as it may be tiny."""
    if x <= 0 or rest <= 0:
        return 0.0 if x <= 0 else 1.0
    if rest < x:  # count from the nearer end, where small differences are exact
        above, below = _masses(rest, q, p)
    else:
        below, above = _masses(x, p, q)
    return below / (below + above)


def _masses(x: float, p: float, q: float) -> tuple[float, float]:
    """Integrals below and above ``x``, cut at the mean where the density is high."""
    mean = p / (p + q)
    low, high = sorted((x, mean))
    ends, between = (_integral(0.0, low, p, q), _integral(high, 1.0, p, q)), _integral(low, high, p, q)
    return (ends[0], ends[1] + between) if x < mean else (ends[0] + between, ends[1])


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not (df > 0) or math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 0.0
    return beta_share(df / (df + t * t), t * t / (df + t * t), df / 2.0, 0.5)


def f_upper_p(f: float, df_num: float, df_den: float) -> float:
    """Upper tail probability of the F distribution."""
    if f is None or not (df_num > 0 and df_den > 0) or math.isnan(f):
        return math.nan
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    whole = df_den + df_num * f
    return beta_share(df_den / whole, df_num * f / whole, df_den / 2.0, df_num / 2.0)


@lru_cache(maxsize=4096)
def t_quantile(prob: float, df: float) -> float:
    """Quantile of Student's t: the t with P(T <= t) = ``prob`` (prob in (0.5, 1))."""
    if not (df > 0) or not (0.5 < prob < 1.0):
        return math.nan
    wanted = 2.0 * (1.0 - prob)
    low, high = 0.0, NormalDist().inv_cdf(prob)
    while t_two_sided_p(high, df) > wanted:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if t_two_sided_p(middle, df) > wanted else (low, middle)
    return (low + high) / 2


def skew_test_z(skew: float, n: float) -> float:
    """D'Agostino's test: the sample skewness of normal data as a standard normal value.

    The skewness is scaled by its standard deviation; a Johnson S_U curve with the
    same kurtosis then maps it to the normal distribution.
    """
    variance = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3.0 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    squared_width = math.sqrt(2 * kurtosis - 2) - 1
    scaled = skew / math.sqrt(variance) * math.sqrt((squared_width - 1) / 2)
    return math.asinh(scaled) / math.sqrt(math.log(squared_width) / 2)


def kurtosis_test_z(kurt: float, n: float) -> float:
    """Anscombe and Glynn's test: the sample kurtosis (3 for normal data) as a
    standard normal value.

    The standardised kurtosis is matched to a chi-square variable with the same
    skewness, whose cube root is nearly normal.
    """
    mean = 3.0 * (n - 1) / (n + 1)
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = 6.0 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    skewness *= math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    inverse = 2 / skewness
    freedom = 6 + 4 * inverse * (inverse + math.hypot(1, inverse))
    spread = 2 / (9 * freedom)
    ratio = (1 - 2 / freedom) / (1 + (kurt - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4)))
    return (1 - spread - math.cbrt(ratio)) / math.sqrt(spread)


def omnibus(skew: float, kurt: float, n: float) -> float:
    """D'Agostino and Pearson's K^2 statistic; NaN when n < 8."""
    if n is None or n < 8 or skew is None or kurt is None:
        return math.nan
    try:
        return skew_test_z(skew, n) ** 2 + kurtosis_test_z(kurt, n) ** 2
    except (ValueError, ZeroDivisionError):
        return math.nan


def finite_or_none(v):
    """Map NaN and infinities to None so Spark stores NULL."""
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None

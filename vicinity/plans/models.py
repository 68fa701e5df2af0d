"""Price models: partial residuals, per-neighbourhood slopes, overall fits,
diagnostics, trend lines and predictions.

The model frame is materialised once; the overall models are all solved from
one moment matrix of its six numeric columns, and every per-group fit is one
``groupBy`` aggregation followed by a vectorised solve on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vicinity.functions import stats
from vicinity.operators import aggregates
from vicinity.operators import regression as R
from vicinity.plans.pipeline import CONTROLS, Pipeline
from vicinity.sources.tables import read_table

PRICE = "price"
RATING = "avg_rating_nearby"
COUNT = "restaurant_count_1km"

#: Columns of the joint moment matrix behind every overall model.
MODEL_VARIABLES = (PRICE, *CONTROLS, RATING, COUNT)

#: Neighbourhoods the segment report opens with.
DEFAULT_SEGMENTS = ("Old Town", "Market Square", "Fairmont")

#: Significance level and sign of the neighbourhood effect filter.
ALPHA = 0.05


class OverallModels:
    """The seven overall models, solved from one pass over the model frame."""

    NAMES = ("m1", "m2", "m3", "m4", "m5", "m6", "m7")

    def __init__(self, frame: DataFrame, level: float = 0.95):
        row = R.joint_moments(frame, MODEL_VARIABLES).collect()[0].asDict()
        self.moments = R.MomentMatrix(row, MODEL_VARIABLES)
        self.level = level
        mm = self.moments
        self.rating_model = mm.fit(PRICE, [*CONTROLS, RATING], level)
        self.count_model = mm.fit(PRICE, [*CONTROLS, COUNT], level)
        adj_c = R.adjusted_response(self.count_model, PRICE, CONTROLS)
        self.specs = {
            "m1": (PRICE, PRICE, [RATING]),
            "m2": (PRICE, PRICE, [COUNT]),
            "m3": (PRICE, PRICE, list(CONTROLS)),
            "m4": (PRICE, PRICE, [*CONTROLS, COUNT]),
            "m5": (PRICE, PRICE, [*CONTROLS, RATING]),
            "m6": ("adj_c", adj_c, [RATING]),
            "m7": ("adj_c", adj_c, [COUNT]),
        }
        self.fits = {name: mm.fit(y, xs, level) for name, (_, y, xs) in self.specs.items()}

    def adjusted_columns(self) -> dict:
        return {
            "adj_r": R.focal_adjusted(self.rating_model["estimate"], PRICE, CONTROLS),
            "adj_c": R.focal_adjusted(self.count_model["estimate"], PRICE, CONTROLS),
        }

    def residual_columns(self) -> dict:
        """Per model, its residual as a column over model-frame rows."""
        adj = self.adjusted_columns()
        out = {}
        for name, (label, _, xs) in self.specs.items():
            y = F.col(PRICE).cast("double") if label == PRICE else adj["adj_c"]
            out[f"e_{name}"] = y - R.linear_predictor(self.fits[name]["estimate"], xs)
        return out


def _partial_frame(p: Pipeline) -> tuple[DataFrame, OverallModels]:
    frame = p.model_frame
    models = OverallModels(frame)
    partial = frame.select(
        "id", "neighbourhood_cleansed", PRICE, RATING, COUNT, *CONTROLS
    ).withColumns(models.adjusted_columns())
    return partial, models


def partial_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each modelled listing's price adjusted for size under both control models."""
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    return partial.select("id", "neighbourhood_cleansed", PRICE, RATING, COUNT, "adj_r", "adj_c")


def significant_effects(
    partial: DataFrame, response: str, by: str = "neighbourhood_cleansed", alpha: float = ALPHA
) -> DataFrame:
    """Groups where ``response`` rises significantly with restaurant count."""
    fits = R.ols(partial, response, [COUNT], by=[by], min_rows=2)
    out = fits.select(
        F.col(by).alias("neighbourhood"),
        F.col("p_value")[1].alias("p_value"),
        F.col("estimate")[1].alias("coefficient"),
    )
    return out.where((F.col("p_value") < alpha) & (F.col("coefficient") > 0)).orderBy(
        F.col("coefficient").desc(), F.col("neighbourhood").asc()
    )


def price_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhoods where size-adjusted price rises with nearby restaurant count.

    Price is adjusted by the rating model's control terms, then regressed on
    restaurant count within each neighbourhood.
    """
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    return significant_effects(partial, "adj_r")


def price_effects_count_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``price_effects`` with price adjusted by the count model instead."""
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    return significant_effects(partial, "adj_c")


#: The three per-neighbourhood fits: name, response, predictor.
SLOPE_FITS = (("adj_r~rating", "adj_r", RATING), ("adj_r~count", "adj_r", COUNT), ("adj_c~count", "adj_c", COUNT))


def _stacked_fits(partial: DataFrame, fits, by_cols) -> DataFrame:
    """Rows repeated once per fit as (fit, groups..., y, x), so one grouped
    aggregation solves every fit of every group."""
    arr = F.array(
        *[
            F.struct(F.lit(name).alias("fit"), F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x"))
            for name, y, x in fits
        ]
    )
    return partial.select(*by_cols, F.explode(arr).alias("_f")).select(*by_cols, "_f.fit", "_f.y", "_f.x")


def neighbourhood_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood, the three simple regressions of adjusted price."""
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    stacked = _stacked_fits(partial, SLOPE_FITS, ["neighbourhood_cleansed"])
    fits = R.ols(stacked, "y", ["x"], by=["fit", "neighbourhood_cleansed"], min_rows=2)
    return fits.select(
        "fit",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "n",
        F.col("estimate")[0].alias("intercept"),
        F.col("estimate")[1].alias("slope"),
        F.col("std_error")[1].alias("std_error"),
        F.col("p_value")[1].alias("p_value"),
        F.when(~F.col("singular"), F.col("r_squared")).alias("r_squared"),
    )


#: The two readings of adjusted price and the fit that stands for each.
READINGS = {"adj_r": "adj_r~count", "adj_c": "adj_c~count"}

#: How far a fitted coefficient may lie from one printed with two decimals.
PRINTED_ROUNDING = 0.005


def match_published(published: DataFrame, slopes: DataFrame) -> DataFrame:
    """Published effects against fitted ones, for each reading of adjusted price.

    ``slopes`` is as ``neighbourhood_slopes`` returns it.  A neighbourhood has a
    row where it is published, or found significant with a positive slope.
    """
    readings = F.explode(F.array(*map(F.lit, READINGS)))
    printed = published.select(
        readings.alias("reading"),
        "neighbourhood",
        F.col("coefficient").alias("published_coefficient"),
        F.col("p_value").alias("published_p_value"),
        F.lit(True).alias("_published"),
    )
    fitted = slopes.where(F.col("fit").isin(*READINGS.values())).select(
        F.substring_index("fit", "~", 1).alias("reading"),
        "neighbourhood",
        F.col("slope").alias("coefficient"),
        "p_value",
        F.coalesce((F.col("p_value") < ALPHA) & (F.col("slope") > 0), F.lit(False)).alias("_found"),
    )
    status = (
        F.when(F.col("_published") & F.col("_found"), "both")
        .when(F.col("_published"), "published_only")
        .when(F.col("_found"), "found_only")
    )
    near = F.abs(F.col("coefficient") - F.col("published_coefficient")) <= PRINTED_ROUNDING
    return (
        printed.join(fitted, ["reading", "neighbourhood"], "full")
        .withColumn("status", status)
        .where("status IS NOT NULL")
        .select(
            "reading",
            "neighbourhood",
            "status",
            "published_coefficient",
            "published_p_value",
            "coefficient",
            "p_value",
            F.coalesce((F.col("status") == "both") & near, F.lit(False)).alias("reproduced"),
        )
    )


def published_significance_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which published neighbourhood effects fresh fits reproduce, under either reading."""
    published = read_table(spark, tables_dir, "published_effects")
    return match_published(published, neighbourhood_slopes(spark, tables_dir))


def segment_reports(
    spark: SparkSession, tables_dir: str, neighbourhoods: Sequence[str] = DEFAULT_SEGMENTS
) -> DataFrame:
    """Full regression report of adjusted price on restaurant count for named neighbourhoods."""
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    chosen = partial.where(F.col("neighbourhood_cleansed").isin(list(neighbourhoods)))
    fits = R.ols(chosen, "adj_c", [COUNT], by=["neighbourhood_cleansed"], min_rows=2)
    rows = R.term_rows(fits, ["neighbourhood_cleansed"])
    return rows.select(
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "term",
        "n",
        "estimate",
        "std_error",
        "t_value",
        "p_value",
        "ci_low",
        "ci_high",
        "r_squared",
        "adj_r_squared",
        "f_value",
        "f_p_value",
    )


def _overall(spark: SparkSession, tables_dir: str) -> tuple[Pipeline, OverallModels]:
    p = Pipeline(spark, tables_dir)
    return p, OverallModels(p.model_frame)


def overall_price_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the seven overall price models with errors, t, p and 95% intervals."""
    _, models = _overall(spark, tables_dir)
    rows = []
    for name in OverallModels.NAMES:
        fit = models.fits[name]
        for i, term in enumerate(fit["terms"]):
            rows.append(
                (
                    name,
                    term,
                    fit["estimate"][i],
                    fit["std_error"][i],
                    fit["t_value"][i],
                    fit["p_value"][i],
                    fit["ci_low"][i],
                    fit["ci_high"][i],
                )
            )
    schema = "model string, term string, estimate double, std_error double, t_value double, p_value double, ci_low double, ci_high double"
    return spark.createDataFrame(rows, schema)


def overall_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goodness of fit of the seven overall price models."""
    _, models = _overall(spark, tables_dir)
    rows = [
        (
            name,
            fit["n"],
            fit["df_resid"],
            fit["r_squared"],
            fit["adj_r_squared"],
            fit["f_value"],
            fit["f_p_value"],
            fit["log_likelihood"],
            fit["aic"],
            fit["bic"],
        )
        for name, fit in ((n, models.fits[n]) for n in OverallModels.NAMES)
    ]
    schema = (
        "model string, n bigint, df_resid bigint, r_squared double, adj_r_squared double, f_value double, "
        "f_p_value double, log_likelihood double, aic double, bic double"
    )
    return spark.createDataFrame(rows, schema)


def durbin_watson_sums(df: DataFrame, order: str, cols: Sequence[str], partitions: int | None = None) -> dict:
    """Σ(eᵢ − eᵢ₋₁)² for each column with rows ordered by ``order``.

    Rows are range-partitioned on the order key; within each range ``lag``
    gives the differences, and the few range boundaries are closed with one
    row per range.  No step puts all rows in one partition.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(order, *cols).repartitionByRange(parts, order).withColumn("_b", F.spark_partition_id())
    w = Window.partitionBy("_b").orderBy(order)
    diffs = ranged.select(
        "_b", order, *cols, *[F.pow(F.col(c) - F.lag(c).over(w), 2).alias(f"_d_{c}") for c in cols]
    )
    per_range = diffs.groupBy("_b").agg(
        F.min(order).alias("_first_key"),
        *[F.sum(f"_d_{c}").alias(f"_s_{c}") for c in cols],
        *[F.min_by(c, order).alias(f"_first_{c}") for c in cols],
        *[F.max_by(c, order).alias(f"_last_{c}") for c in cols],
    )
    rw = Window.orderBy("_first_key")
    closed = per_range.select(
        *[
            (
                F.coalesce(F.col(f"_s_{c}"), F.lit(0.0))
                + F.coalesce(F.pow(F.col(f"_first_{c}") - F.lag(f"_last_{c}").over(rw), 2), F.lit(0.0))
            ).alias(c)
            for c in cols
        ]
    )
    total = closed.agg(*[F.sum(c).alias(c) for c in cols]).collect()[0].asDict()
    return total


def model_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual shape, normality tests, serial correlation and conditioning."""
    p, models = _overall(spark, tables_dir)
    resid = p.model_frame.select("id", PRICE, RATING, COUNT, *CONTROLS).withColumns(models.residual_columns())
    ecols = [f"e_{m}" for m in OverallModels.NAMES]
    shape = resid.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.skewness(c).alias(f"skew_{c}") for c in ecols],
        *[(F.kurtosis(c) + 3).alias(f"kurt_{c}") for c in ecols],
        *[F.sum(F.col(c) * F.col(c)).alias(f"ss_{c}") for c in ecols],
    ).collect()[0].asDict()
    dw = durbin_watson_sums(resid, "id", ecols)
    rows = []
    f = stats.finite_or_none
    n = shape["n"]
    for name, c in zip(OverallModels.NAMES, ecols):
        skew, kurt = shape[f"skew_{c}"], shape[f"kurt_{c}"]
        if skew is None or kurt is None or math.isnan(skew) or math.isnan(kurt):
            jb = om = math.nan
        else:
            jb = (n / 6.0) * (skew**2 + (kurt - 3) ** 2 / 4.0)
            om = stats.omnibus(skew, kurt, n)
        ss = shape[f"ss_{c}"]
        rows.append(
            (
                name,
                f(skew),
                f(kurt),
                f(jb),
                f(math.exp(-jb / 2)) if f(jb) is not None else None,
                f(om),
                f(math.exp(-om / 2)) if f(om) is not None else None,
                f(dw[c] / ss) if ss else None,
                models.fits[name]["condition_number"],
            )
        )
    schema = (
        "model string, skew double, kurtosis double, jarque_bera double, jb_p_value double, omnibus double, "
        "omnibus_p_value double, durbin_watson double, condition_number double"
    )
    return spark.createDataFrame(rows, schema)


#: Trend lines: name, response, predictor, per neighbourhood?
TREND_LINES = (
    ("price~rating", PRICE, RATING, False),
    ("price~count", PRICE, COUNT, False),
    ("adj_c~rating", "adj_c", RATING, False),
    ("adj_c~count", "adj_c", COUNT, False),
    ("adj_c~count", "adj_c", COUNT, True),
)


def trend_lines(spark: SparkSession, tables_dir: str, points: int = 100, level: float = 0.95) -> DataFrame:
    """Fitted lines with confidence bands over each predictor's range, for charts."""
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("line"),
                (F.col("neighbourhood_cleansed") if grouped else F.lit(None).cast("string")).alias("neighbourhood"),
                F.col(y).cast("double").alias("y"),
                F.col(x).cast("double").alias("x"),
            )
            for name, y, x, grouped in TREND_LINES
        ]
    )
    stacked = partial.select(F.explode(arr).alias("_t")).select("_t.*")
    fits = R.ols(stacked, "y", ["x"], by=["line", "neighbourhood"], min_rows=3, level=level).where(~F.col("singular"))
    span = F.col("x_max")[0] - F.col("x_min")[0]
    grid = fits.select(
        "line",
        "neighbourhood",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        F.col("estimate")[0].alias("_a"),
        F.col("estimate")[1].alias("_b"),
        F.col("x_min")[0].alias("_lo"),
        span.alias("_span"),
        F.col("x_mean")[0].alias("_xbar"),
        F.col("sxx")[0].alias("_sxx"),
        F.sqrt("s2").alias("_s"),
        "t_crit",
        "n",
    )
    x = F.col("_lo") + F.col("point") * F.col("_span") / F.lit(points - 1)
    with_x = grid.withColumn("x", x).withColumn("y_hat", F.col("_a") + F.col("_b") * F.col("x"))
    half = F.col("t_crit") * F.col("_s") * F.sqrt(
        F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("_xbar"), 2) / F.col("_sxx")
    )
    return with_x.select(
        "line",
        "neighbourhood",
        F.col("point").cast("int").alias("point"),
        "x",
        "y_hat",
        (F.col("y_hat") - half).alias("lower"),
        (F.col("y_hat") + half).alias("upper"),
    )


def _scored_listings(p: Pipeline, models: OverallModels) -> DataFrame:
    """Every cleaned listing scored by the controlled count model.

    NULL controls are filled with the exact column medians of the cleaned
    listings; the count comes from the neighbour measures.
    """
    base = p.listings_with_nearby.select("id", "neighbourhood_cleansed", PRICE, COUNT, *CONTROLS)
    filled = aggregates.fill_with_medians(base, CONTROLS)
    xs = [*CONTROLS, COUNT]
    predicted = R.linear_predictor(models.count_model["estimate"], xs)
    return filled.withColumn("predicted_price", predicted).withColumn(
        "residual", F.col(PRICE) - F.col("predicted_price")
    )


def predict_listing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned listing's price predicted from size and nearby restaurant count."""
    p, models = _overall(spark, tables_dir)
    return _scored_listings(p, models).select("id", "predicted_price", "residual")


def mispriced_listings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per neighbourhood, the listings priced furthest above and below prediction."""
    p, models = _overall(spark, tables_dir)
    s2 = models.count_model["s2"]
    scored = _scored_listings(p, models).join(p.model_frame.select("id"), "id", "left_semi")
    z = scored.withColumn("z", F.col("residual") / F.lit(math.sqrt(s2)) if s2 else F.lit(None).cast("double"))
    sides = []
    for side, order in (("over", F.col("z").desc()), ("under", F.col("z").asc())):
        w = Window.partitionBy("neighbourhood_cleansed").orderBy(order, F.col("id").asc())
        sides.append(
            z.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(
                F.col("neighbourhood_cleansed").alias("neighbourhood"),
                F.lit(side).alias("side"),
                F.col("rank").cast("int").alias("rank"),
                "id",
                PRICE,
                "predicted_price",
                "z",
            )
        )
    return sides[0].unionByName(sides[1])


def neighbourhood_price_predictions(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> DataFrame:
    """Each modelled listing's price predicted by its own neighbourhood's model."""
    p = Pipeline(spark, tables_dir)
    frame = p.model_frame
    xs = [*CONTROLS, COUNT]
    fits = R.ols(frame, PRICE, xs, by=["neighbourhood_cleansed"], min_rows=min_rows).where(~F.col("singular"))
    coef = fits.select("neighbourhood_cleansed", F.col("estimate").alias("_b"))
    scored = frame.select("id", "neighbourhood_cleansed", PRICE, *xs).join(coef, "neighbourhood_cleansed")
    predicted = R.linear_predictor(F.col("_b"), xs)
    return scored.select(
        "id",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        predicted.alias("predicted_price"),
        (F.col(PRICE) - predicted).alias("residual"),
    )


def model_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A text summary of each overall model, one line per row, for reading.

    Built from the fitted terms, fit statistics and residual diagnostics (a
    few numbers per model), formatted as the familiar regression table.
    """
    terms = overall_price_fits(spark, tables_dir).collect()
    fit_stats = {r["model"]: r for r in overall_fit_statistics(spark, tables_dir).collect()}
    diag = {r["model"]: r for r in model_diagnostics(spark, tables_dir).collect()}

    def num(v, width=12, prec=4):
        return f"{'NULL':>{width}}" if v is None else f"{v:>{width}.{prec}f}"

    lines = []
    for name in OverallModels.NAMES:
        s, d = fit_stats[name], diag[name]
        text = [
            f"model {name}",
            f"  n = {s['n']}, residual df = {s['df_resid']}",
            f"  R-squared {num(s['r_squared'])}  adj. R-squared {num(s['adj_r_squared'])}",
            f"  F {num(s['f_value'])}  Prob(F) {num(s['f_p_value'], prec=6)}",
            f"  log-likelihood {num(s['log_likelihood'])}  AIC {num(s['aic'])}  BIC {num(s['bic'])}",
            f"  {'term':<24}{'coef':>12}{'std err':>12}{'t':>12}{'P>|t|':>12}{'[0.025':>12}{'0.975]':>12}",
        ]
        for t in (t for t in terms if t["model"] == name):
            text.append(
                f"  {t['term']:<24}{num(t['estimate'])}{num(t['std_error'])}{num(t['t_value'])}"
                f"{num(t['p_value'], prec=6)}{num(t['ci_low'])}{num(t['ci_high'])}"
            )
        text += [
            f"  omnibus {num(d['omnibus'])}  Prob(omnibus) {num(d['omnibus_p_value'], prec=6)}",
            f"  skew {num(d['skew'])}  kurtosis {num(d['kurtosis'])}",
            f"  Jarque-Bera {num(d['jarque_bera'])}  Prob(JB) {num(d['jb_p_value'], prec=6)}",
            f"  Durbin-Watson {num(d['durbin_watson'])}  cond. no. {num(d['condition_number'], prec=1)}",
        ]
        lines += [(name, i, line) for i, line in enumerate(text)]
    schema = T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("text", T.StringType()),
        ]
    )
    return spark.createDataFrame(lines, schema)


#: Poisson(1) cumulative probabilities: P(K ≤ k) for k = 0..12.
_POISSON1_CDF = tuple(sum(math.exp(-1.0) / math.factorial(j) for j in range(k + 1)) for k in range(13))


def poisson_one(u: F.Column) -> F.Column:
    """A Poisson(1) draw from a uniform ``u`` in [0, 1), by inverting the CDF."""
    out = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        out = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(out)
    return out


def bootstrap_trend_band(
    spark: SparkSession,
    tables_dir: str,
    replicates: int = 100,
    points: int = 100,
    level: float = 0.95,
    seed: int = 20240101,
) -> DataFrame:
    """Fitted lines with percentile bootstrap bands, reproducible by seed.

    A Poisson bootstrap: every row enters replicate b with a Poisson(1) weight
    drawn from a hash of (seed, row id, b), so replicates need no resampling
    pass and the same seed gives the same band.  Weighted sums per (line,
    group, replicate) are aggregated straight after the rows are repeated
    (map-side), each replicate's line is evaluated on the chart grid, and the
    band is the replicates' percentiles at each grid point.
    """
    partial, _ = _partial_frame(Pipeline(spark, tables_dir))
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("line"),
                (F.col("neighbourhood_cleansed") if grouped else F.lit(None).cast("string")).alias("neighbourhood"),
                F.col(y).cast("double").alias("y"),
                F.col(x).cast("double").alias("x"),
            )
            for name, y, x, grouped in TREND_LINES
        ]
    )
    stacked = partial.select("id", F.explode(arr).alias("_t")).select("id", "_t.*").where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    fits = R.ols(stacked, "y", ["x"], by=["line", "neighbourhood"], min_rows=3, level=level).where(~F.col("singular"))
    grid = fits.select(
        "line",
        "neighbourhood",
        F.col("estimate")[0].alias("_a"),
        F.col("estimate")[1].alias("_b"),
        F.col("x_min")[0].alias("_lo"),
        (F.col("x_max")[0] - F.col("x_min")[0]).alias("_span"),
    )
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("line"), F.col("_rep")), F.lit(2**53)).cast(
        "double"
    ) / F.lit(float(2**53))
    weighted = stacked.select(
        "id", "line", "neighbourhood", "x", "y", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_rep")
    ).withColumn("w", poisson_one(u).cast("double"))
    sums = weighted.groupBy("line", "neighbourhood", "_rep").agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("swxy"),
    )
    denom = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.when(denom > 1e-12 * F.col("sw") * F.col("swxx"), (F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy")) / denom)
    reps = sums.select(
        "line", "neighbourhood", "_rep", slope.alias("_rb"), ((F.col("swy") - slope * F.col("swx")) / F.col("sw")).alias("_ra")
    ).where(F.col("_rb").isNotNull())
    g = grid.withColumnRenamed("line", "_gl").withColumnRenamed("neighbourhood", "_gn")
    # Overall lines carry a NULL neighbourhood, so the keys are matched null-safely.
    joined = reps.join(
        g, (reps["line"] == g["_gl"]) & reps["neighbourhood"].eqNullSafe(g["_gn"]), "inner"
    ).drop("_gl", "_gn")
    at = joined.select(
        "line",
        "neighbourhood",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "_ra",
        "_rb",
        "_a",
        "_b",
        "_lo",
        "_span",
    ).withColumn("x", F.col("_lo") + F.col("point") * F.col("_span") / F.lit(points - 1))
    tail = (1.0 - level) / 2.0
    return (
        at.groupBy("line", "neighbourhood", "point")
        .agg(
            F.first("x").alias("x"),
            F.first(F.col("_a") + F.col("_b") * F.col("x")).alias("y_hat"),
            F.percentile_approx(F.col("_ra") + F.col("_rb") * F.col("x"), [tail, 1.0 - tail], 10_000).alias("_q"),
        )
        .select(
            "line",
            "neighbourhood",
            F.col("point").cast("int").alias("point"),
            "x",
            "y_hat",
            F.col("_q")[0].alias("lower"),
            F.col("_q")[1].alias("upper"),
        )
    )

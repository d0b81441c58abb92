"""Modelling jobs on the prepared property splits: tests, selection, regression, charts.

All of them start from ``stored_splits`` (cleaned, split and imputed); fitted state
(scaler, coefficients, fences) always comes from train rows only.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import nan_to_null
from tabflow.functions.distributions import f_upper_p
from tabflow.operators import chartdata, regression, stats
from tabflow.operators.cluster import kmeans, nearest
from tabflow.operators.metrics import residuals
from tabflow.operators.scale import apply_minmax, fit_minmax
from tabflow.plans.properties import COUNTY_NAMES, MODEL_FEATURES, SOURCE_NAMES, TARGET, scale_features, single_family, stored_clean, stored_splits
from tabflow.sources.tables import read_table

MODEL_ORDER = ["baseline", "ols", "LassoLars", "Polynomial Regression", "GLM"]


def _train(spark: SparkSession, root: str) -> DataFrame:
    return stored_splits(spark, root).where(F.col("split") == "train")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of property value for train homes with and without a pool."""
    return chartdata.box_stats(_train(spark, root), TARGET, ["has_pool"]).orderBy("has_pool")


def target_distribution(spark: SparkSession, root: str) -> DataFrame:
    return chartdata.target_distribution(_train(spark, root), TARGET)


def letter_values(spark: SparkSession, root: str) -> DataFrame:
    return chartdata.letter_values(_train(spark, root), [TARGET, "square_feet"], ["county"])


def grouped_density(spark: SparkSession, root: str) -> DataFrame:
    return chartdata.grouped_density(_train(spark, root), TARGET, ["county"], 100)


def trend_lines(spark: SparkSession, root: str) -> DataFrame:
    return chartdata.trend_lines(_train(spark, root), ["square_feet", "lot_size_sqft", "year_built"], TARGET)


def fit_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return chartdata.fit_vs_baseline(_train(spark, root), "parcelid", "square_feet", TARGET)


def pearson_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_test(_train(spark, root), "square_feet", TARGET)


def anova_oneway(spark: SparkSession, root: str) -> DataFrame:
    return stats.anova_oneway(_train(spark, root), "has_pool", TARGET, (1, 0))


def _scaled_train(spark: SparkSession, root: str) -> DataFrame:
    return scale_features(stored_splits(spark, root)).where(F.col("split") == "train")


def kbest_rank(spark: SparkSession, root: str) -> DataFrame:
    return stats.kbest_rank(_scaled_train(spark, root), MODEL_FEATURES, TARGET)


def kbest_select(spark: SparkSession, root: str) -> DataFrame:
    return stats.kbest_select(_scaled_train(spark, root), MODEL_FEATURES, TARGET, 3)


def rfe_rank(spark: SparkSession, root: str) -> DataFrame:
    return stats.rfe_rank(_scaled_train(spark, root), MODEL_FEATURES, TARGET)


def rfe_select(spark: SparkSession, root: str) -> DataFrame:
    return stats.rfe_select(_scaled_train(spark, root), MODEL_FEATURES, TARGET, 3)


def fit_models(train: DataFrame, alpha: float = 1.0, degree: int = 2, power: float = 0.0, glm_alpha: float = 0.0) -> dict:
    """Baseline, least squares, lasso, polynomial and Tweedie models fitted on ``train``.

    One pass over the polynomial terms serves all of them but a Tweedie model of its own.
    """
    lin, poly = regression.linear_terms(MODEL_FEATURES), regression.polynomial_terms(MODEL_FEATURES, degree)
    sums = regression.moments(train, poly, TARGET)
    of_lin = sums.part(range(len(MODEL_FEATURES)))
    least = regression.fit_ols(train, lin, TARGET, "ols", of_lin)
    return {
        "baseline": regression.MeanModel("baseline", sums.mean_y),
        "ols": least,
        "LassoLars": regression.fit_lasso(train, lin, TARGET, alpha, name="LassoLars", sums=of_lin),
        "Polynomial Regression": regression.fit_ols(train, poly, TARGET, "Polynomial Regression", sums),
        "GLM": least if power == glm_alpha == 0 else regression.fit_tweedie(train, lin, TARGET, power, glm_alpha, name="GLM"),
    }


def _prediction(model):
    if isinstance(model, regression.LinearModel) and model.info.get("log_link"):
        return regression.glm_prediction(model)
    return model.prediction()


def property_value_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R^2 on train and validate for five models fitted on train."""
    scaled = scale_features(stored_splits(spark, root))
    models = fit_models(scaled.where(F.col("split") == "train"))
    preds = {name: _prediction(m) for name, m in models.items()}
    long = regression.split_metrics(scaled.where(F.col("split").isin("train", "validate")), TARGET, preds)
    return regression.metrics_wide(long, ["train", "validate"], MODEL_ORDER)


def _polynomial(scaled: DataFrame) -> regression.LinearModel:
    terms = regression.polynomial_terms(MODEL_FEATURES, 2)
    return regression.fit_ols(scaled.where(F.col("split") == "train"), terms, TARGET, "Polynomial Regression")


def holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """The degree-2 polynomial model scored on train and on the held-out test split."""
    scaled = scale_features(stored_splits(spark, root))
    model = _polynomial(scaled)
    long = regression.split_metrics(scaled.where(F.col("split").isin("train", "test")), TARGET, {model.name: model.prediction()})
    return regression.metrics_wide(long, ["train", "test"], [model.name])


def polynomial_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per test row: the polynomial model's residual beside the test-mean baseline's."""
    scaled = scale_features(stored_splits(spark, root))
    model = _polynomial(scaled)
    test = scaled.where(F.col("split") == "test")
    return residuals(test, "parcelid", F.col(TARGET).cast("double"), model.prediction())


TWEEDIE_GRID = [(power, alpha) for power in (1.0, 1.5, 2.0) for alpha in (0.0, 1.0)]
FITTED = "rmse_train double, r2_train double, rmse_validate double, r2_validate double"


def _scores(df: DataFrame, predictions: dict[str, Column]) -> dict[tuple[str, str], tuple]:
    """(rmse, r2) per (prediction, split)."""
    return {(r["model"], r["split"]): (r["rmse"], r["r2"]) for r in regression.split_metrics(df, TARGET, predictions).collect()}


def _of_splits(scores: dict[tuple[str, str], tuple], name: str, splits: tuple[str, ...] = ("train", "validate")) -> list:
    return [x for split in splits for x in scores.get((name, split), (None, None))]


def tweedie_model(spark: SparkSession, root: str) -> DataFrame:
    """Tweedie models with log link for several powers and penalties, scored on train and validate."""
    scaled = scale_features(stored_splits(spark, root)).where(F.col("split") != "test")
    fits = regression.fit_log_tweedie(scaled.where(F.col("split") == "train"), regression.linear_terms(MODEL_FEATURES), TARGET, TWEEDIE_GRID)
    scores = _scores(scaled, {str(i): _prediction(m) for i, m in enumerate(fits)})
    rows = [(*pair, *_of_splits(scores, str(i))) for i, pair in enumerate(TWEEDIE_GRID)]
    return spark.createDataFrame(rows, f"power double, alpha double, {FITTED}")


def tune_value_models(spark: SparkSession, root: str) -> DataFrame:
    """Lasso, polynomial and Tweedie models over a grid of settings; the best on validate is scored on test."""
    scaled = scale_features(stored_splits(spark, root))
    train = scaled.where(F.col("split") == "train")
    lin, poly = regression.linear_terms(MODEL_FEATURES), regression.polynomial_terms(MODEL_FEATURES, 3)
    sums, factor = regression.moments(train, lin, TARGET), regression.triangular_factor(train, poly, TARGET)
    settings, fits = [], []
    for alpha in (1.0, 100.0, 1000.0):
        settings.append(("LassoLars", alpha, None, None))
        fits.append(regression.fit_lasso(train, lin, TARGET, alpha, sums=sums))
    for degree in (1, 2, 3):
        settings.append(("Polynomial Regression", None, degree, None))
        fits.append(regression.fit_from_factor(factor, poly, [i for i, f in enumerate(poly.factors) if len(f) <= degree]))
    settings += [("GLM", alpha, None, power) for power, alpha in TWEEDIE_GRID]
    fits += regression.fit_log_tweedie(train, lin, TARGET, TWEEDIE_GRID)

    predictions = {str(i): _prediction(m) for i, m in enumerate(fits)}
    scores = _scores(scaled.where(F.col("split") != "test"), predictions)
    misses = [scores.get((name, "validate"), (math.inf,))[0] for name in predictions]
    best = str(misses.index(min(misses)))
    scores |= _scores(scaled.where(F.col("split") == "test"), {best: predictions[best]})
    rows = [(*s, *_of_splits(scores, str(i)), str(i) == best, *_of_splits(scores, str(i), ("test",))) for i, s in enumerate(settings)]
    return spark.createDataFrame(rows, f"model string, alpha double, degree int, power double, {FITTED}, selected boolean, rmse_test double, r2_test double")


def lasso_path(spark: SparkSession, root: str) -> DataFrame:
    """At which penalty each feature enters or leaves the lasso model, with the coefficients and errors there.

    Steps go from the penalty at which the first feature enters down to 0. Between two steps all
    coefficients are linear in the penalty. One pass over the rows serves the whole path.
    """
    scaled = scale_features(stored_splits(spark, root))
    lin = regression.linear_terms(MODEL_FEATURES)
    train, validate = (regression.moments(scaled.where(F.col("split") == s), lin, TARGET) for s in ("train", "validate"))
    rows = []
    for step, (alpha, w) in enumerate(regression.lasso_path(train)):
        intercept = float(train.mean_y - train.mean_x @ w)
        errors = [regression.rmse_of(sums, w, intercept) for sums in (train, validate)]
        rows += [(step, float(alpha), f, float(c), *errors) for f, c in zip(MODEL_FEATURES, w)]
    return spark.createDataFrame(rows, "step int, alpha double, feature string, coefficient double, rmse_train double, rmse_validate double")


def value_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Dollars that one unit of each feature adds to a home's value, with bootstrap 95 % intervals.

    Parcels are resampled with all their rows. Bounds are rounded to nine digits, so that the order
    in which tasks add their sums doesn't show.
    """
    train, lin = _train(spark, root), regression.linear_terms(MODEL_FEATURES)
    sums = regression.moments(train, lin, TARGET)
    draws = regression.bootstrap_coefficients(train, lin, TARGET, "parcelid", sums)
    found = np.vstack([regression.fit_ols(train, lin, TARGET, sums=sums).coef, np.quantile(draws, [0.025, 0.975], axis=0)])
    found[:, np.diag(sums.sxx) <= 0] = 0.0
    rows = [(f, *(float(f"{x:.9g}") for x in column)) for f, column in zip(MODEL_FEATURES, found.T)]
    return spark.createDataFrame(rows, "feature string, coefficient double, lower double, upper double")


def backtest_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The value model and the mean, fitted on the homes sold before each month and scored on that month's sales.

    Scaler and model are fitted anew for every month, so later sales never influence its result.
    """
    clean, terms = stored_clean(spark, root), regression.polynomial_terms(MODEL_FEATURES, 2)
    sold = {r["month_sold"]: r["count"] for r in clean.groupBy("month_sold").count().collect()}
    scored = []
    for month in range(2, 13):
        n_train = sum(sold.get(m, 0) for m in range(1, month))
        if not n_train or month not in sold:
            continue
        past, now = clean.where(F.col("month_sold") < month), clean.where(F.col("month_sold") == month)
        state = fit_minmax(past, MODEL_FEATURES)
        factor = regression.triangular_factor(apply_minmax(past, state), terms, TARGET)
        model = regression.fit_from_factor(factor, terms, range(len(terms.names)), "Polynomial Regression")
        mean = F.lit(float(factor[0, -1] / factor[0, 0]))
        predictions = [F.struct(F.lit(n).alias("model"), p.alias("value")) for n, p in (("baseline", mean), (model.name, model.prediction()))]
        found = apply_minmax(now, state).select(F.col(TARGET).cast("double").alias("y"), F.explode(F.array(*predictions)).alias("p"))
        scored.append(found.select(F.lit(month).alias("month"), "p.model", F.lit(n_train).cast("bigint").alias("n_train"), "y", (F.col("p.value") - F.col("y")).alias("miss")))
    if not scored:
        return spark.createDataFrame([], "month int, model string, n_train bigint, n_test bigint, rmse double, r2 double, bias double")
    mse, spread = F.avg(F.col("miss") ** 2), F.var_pop("y")
    r2 = F.when(spread > 0, 1 - mse / spread).otherwise(F.when(mse == 0, 1.0).otherwise(0.0))
    months = reduce(DataFrame.unionByName, scored).groupBy("month", "model", "n_train")
    return months.agg(F.count("*").alias("n_test"), F.sqrt(mse).alias("rmse"), r2.alias("r2"), F.avg("miss").alias("bias")).select(
        "month", "model", "n_train", "n_test", "rmse", "r2", "bias"
    )


def feature_selection_curve(spark: SparkSession, root: str) -> DataFrame:
    """Train and validate error of least squares on the best k features, by univariate and recursive ranks."""
    scaled = scale_features(stored_splits(spark, root)).where(F.col("split") != "test")
    train = scaled.where(F.col("split") == "train")
    lin = regression.linear_terms(MODEL_FEATURES)
    factor = regression.triangular_factor(train, lin, TARGET)
    univariate = {r["feature"]: r["rank"] for r in stats.kbest_rank(train, MODEL_FEATURES, TARGET).collect()}
    chosen = {
        (method, k): [i for i, f in enumerate(MODEL_FEATURES) if ranks[f] <= k]
        for method, ranks in (("kbest", univariate), ("rfe", stats.rfe_ranks(train, MODEL_FEATURES, TARGET)))
        for k in range(1, len(MODEL_FEATURES) + 1)
    }
    scores = _scores(scaled, {f"{m} {k}": regression.fit_from_factor(factor, lin, keep).prediction() for (m, k), keep in chosen.items()})
    rows = [(m, k, [MODEL_FEATURES[i] for i in keep], *_of_splits(scores, f"{m} {k}")) for (m, k), keep in chosen.items()]
    return spark.createDataFrame(rows, f"method string, k int, features array<string>, {FITTED}")


def error_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean log error of the value estimate in three location clusters of train homes, with a test of their difference."""
    train = _train(spark, root)
    place = ["lat", "long"]
    state = fit_minmax(train, place)
    model = kmeans(apply_minmax(train, state), place, 3)
    scaled = apply_minmax(train, state, suffix="_scaled")
    means = [F.avg(c).alias(c) for c in place]
    groups = scaled.groupBy(nearest([f"{c}_scaled" for c in place], model.centers).alias("cluster")).agg(
        *means, F.count("*").alias("n"), F.avg("logerror").alias("mean"), F.var_pop("logerror").alias("spread")
    )
    found = sorted(groups.collect())
    n = sum(r["n"] for r in found)
    grand = sum(r["n"] * r["mean"] for r in found) / n
    within = sum(r["n"] * r["spread"] for r in found)
    f = p = None
    if n > 3 and within > 0:
        f = sum(r["n"] * (r["mean"] - grand) ** 2 for r in found) / 2 / (within / (n - 3))
        p = f_upper_p(f, 2.0, n - 3.0)
    rows = [(r["cluster"], r["lat"], r["long"], r["n"], r["mean"], f, p) for r in found]
    return spark.createDataFrame(rows, "cluster int, lat double, long double, n_train bigint, mean_logerror double, f_statistic double, p_value double")


def score_parcels(spark: SparkSession, root: str) -> DataFrame:
    """The degree-2 polynomial value model applied to every parcel, sold or not, or why a parcel gets no prediction."""
    train = _train(spark, root)
    state = fit_minmax(train, MODEL_FEATURES)
    model = _polynomial(apply_minmax(train, state))
    seen = train.agg(*[F.array(F.min(c).cast("double"), F.max(c).cast("double")).alias(c) for c in MODEL_FEATURES]).first()

    use = read_table(spark, root, "propertylandusetype").where(single_family()).select("propertylandusetypeid", F.lit(True).alias("single")).distinct()
    raw = {name: source for source, name in SOURCE_NAMES.items()}
    needed = [raw[c] for c in ("bathrooms", "bedrooms", "square_feet", "lot_size_sqft", "year_built", "county")]
    parcels = nan_to_null(read_table(spark, root, "parcels").select("parcelid", "propertylandusetypeid", "poolcnt", "taxvaluedollarcnt", *needed))
    county = {f"county_{name}": F.coalesce(F.col("fips") == code, F.lit(False)).cast("int") for code, name in COUNTY_NAMES.items()}
    features = {c: county[c] if c in county else F.col(raw[c]).cast("bigint") for c in MODEL_FEATURES}
    features["has_pool"] = F.coalesce(features["has_pool"], F.lit(0))
    complete, inside = F.lit(True), F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    for c in MODEL_FEATURES:
        inside = inside & F.coalesce(F.col(c).between(*[F.lit(v) for v in seen[c]]), F.lit(False))
    status = F.when(F.col("single").isNull(), "not single family").when(~complete, "incomplete").when(~inside, "out of range").otherwise("scored")
    judged = parcels.join(use, "propertylandusetypeid", "left").withColumns(features).withColumn("status", status)
    return apply_minmax(judged, state).select(
        "parcelid", "status", F.when(F.col("status") == "scored", model.prediction()).alias("predicted_value"), F.col("taxvaluedollarcnt").alias("assessed_value")
    )

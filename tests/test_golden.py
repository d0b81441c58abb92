"""Small hand-computed cases for the operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.functions.columns import map_values
from tabflow.operators import cluster, encode, metrics, missing, outliers, regression, scale, split, stats
from tabflow.operators.relational import latest_per_key


def col(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_fences_distance_and_cap(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "k long, x double")
    b = outliers.iqr_bounds(df, ["x"]).first()
    assert (b["q1"], b["q3"], b["lower"], b["upper"]) == (1.75, 4.75, -2.75, 9.25)
    dist = outliers.upper_outlier_distance(df, ["x"]).orderBy("k")
    assert col(dist, "x_outliers_upper") == [0.0, 0.0, 0.0, 0.75]
    capped = outliers.cap_upper(df, ["x"]).orderBy("k")
    assert col(capped, "x_capped") == [1.0, 2.0, 3.0, 9.25]


def test_values_on_a_fence_stay(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (7.0,), (None,)], "x double")
    assert outliers.fit_fences(df, ["x"])["x"] == (-1.0, 7.0)
    assert outliers.remove_outliers(df, ["x"]).count() == 6
    sides = outliers.classify_against_fences(df.withColumn("k", F.monotonically_increasing_id()), "k", ["x"])
    inside = sorted(r["value"] for r in sides.where(F.col("side") == "inside").collect())
    assert inside == [1.0, 2.0, 3.0, 4.0]


def test_half_even_thresholds(spark):
    rows = [(1.0, 1.0, 1.0), (2.0, 2.0, None), (3.0, None, None), (4.0, None, None), (5.0, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    kept, state = missing.drop_sparse(df)
    assert state.column_threshold == 2 and state.kept_columns == ["a", "b"]
    assert state.row_threshold == 2 and kept.count() == 2


def test_latest_rows_keep_ties(spark):
    df = spark.createDataFrame(
        [(1, "2017-03-01"), (1, "2017-06-01"), (1, "2017-06-01"), (1, "2018-01-01")], "k long, d string"
    ).where((F.col("d") >= "2017-01-01") & (F.col("d") < "2018-01-01"))
    out = latest_per_key(df, "k", "d")
    assert col(out, "d") == ["2017-06-01", "2017-06-01"]


def test_recode_unmapped_becomes_null(spark):
    df = spark.createDataFrame([(6037,), (6059,), (9999,)], "fips long")
    out = df.select(map_values("fips", {6037: "LA", 6059: "Orange", 6111: "Ventura"}).alias("c"))
    assert col(out, "c") == ["LA", "Orange", None]


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(0, "Ventura"), (1, "LA"), (2, "Orange"), (3, None)], "k int, county string")
    out = encode.one_hot(df, "county").orderBy("k")
    assert [(r["county_Orange"], r["county_Ventura"]) for r in out.collect()] == [(0, 1), (0, 0), (1, 0), (0, 0)]


@pytest.mark.parametrize("n,sizes", [(200, (120, 40, 40)), (11, (6, 2, 3))])
def test_split_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "key")
    report = split.split_report(split.split_train_validate_test(df, "key"))
    assert (report["train"], report["validate"], report["test"]) == sizes


def test_impute_from_train_only(spark):
    rows = [("train", 1.0), ("train", 3.0), ("train", -1.0), ("validate", -1.0), ("validate", 10.0)]
    df = spark.createDataFrame([(i, s, v) for i, (s, v) in enumerate(rows)], "k int, split string, q double")
    fills = missing.fit_impute(df, ["q"], "mean", -1, train_filter=F.col("split") == "train")
    out = missing.apply_impute(df, fills, -1).orderBy("k")
    assert col(out, "q") == [1.0, 3.0, 2.0, 2.0, 10.0]


def test_minmax_fitted_on_train(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    state = scale.fit_minmax(train, ["a", "b"])
    got = [tuple(r) for r in scale.apply_minmax(train, state).collect()]
    assert got == [(0.0, 0.0), (1.0, 0.0)]
    val = spark.createDataFrame([(5.0, 6.0)], "a double, b double")
    assert tuple(scale.apply_minmax(val, state).first()) == (2.0, 1.0)


def test_two_r_squared_definitions(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (4.0, 4.0)], "y double, yhat double")
    y, yhat = F.col("y"), F.col("yhat")
    e = metrics.regression_errors(df, y, yhat).first()
    assert (e["sse"], e["mse"], e["ess"], e["tss"]) == (2.0, 0.5, 5.0, 7.0)
    mvb = {r["metric"]: r for r in metrics.model_vs_baseline(df, y, yhat).collect()}
    assert math.isclose(mvb["R2"]["model_error"], 5 / 7)
    assert metrics.rmse_r2(df, y, yhat).first()["r2"] == pytest.approx(0.6)
    assert metrics.baseline_errors(df, y).first()["sse"] == 5.0
    assert metrics.better_than_baseline(df, y, yhat).first()["better"] is True


def test_anova(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0), (1, 4.0), (1, 5.0), (1, 6.0)], "g int, v double")
    r = stats.anova_oneway(df, "g", "v", (1, 0)).first()
    assert r["f_statistic"] == pytest.approx(13.5) and r["p_value"] == pytest.approx(0.021312, abs=1e-6)


def test_lasso_one_feature(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 4.0)], "x double, y double")
    m = regression.fit_lasso(df, regression.linear_terms(["x"]), "y", alpha=0.5)
    assert m.coef[0] == pytest.approx(0.75) and m.intercept == pytest.approx(7 / 6)


def test_kmeans_from_given_start(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    res = cluster.kmeans(df, ["x", "y"], 2, init=np.array([[0.0, 0.0], [10.0, 0.0]]))
    assert res.centers.tolist() == [[0.0, 1.0], [10.0, 1.0]] and res.inertia == 4.0


def test_polynomial_features_names(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    out = encode.polynomial_features(df, ["a", "b"]).first().asDict()
    assert out == {"a": 2.0, "b": 3.0, "1": 1.0, "a^2": 4.0, "a b": 6.0, "b^2": 9.0}


def test_duplicate_guard(spark):
    from tabflow.operators.profile import assert_no_duplicate_rows

    df = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (2, 1.0, "a")], "k long, v double, s string")
    assert_no_duplicate_rows(df)
    with pytest.raises(ValueError):
        assert_no_duplicate_rows(df.unionByName(df.limit(1)))

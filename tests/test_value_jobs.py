"""The tuning, selection, scoring and audit jobs against plain numpy and pandas versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck
from tabflow.functions.distributions import f_upper_p
from tabflow.operators import regression
from tabflow.operators.cluster import kmeans_sweep
from tabflow.plans import models, points, properties
from tabflow.plans.properties import LATEST_SALES_SQL, MODEL_FEATURES, TARGET


@pytest.fixture(scope="module")
def scaled(spark, tiny):
    """Per split the scaled features and the target."""
    pdf = properties.scaled_splits(spark, tiny).toPandas()
    return {s: (g[MODEL_FEATURES].to_numpy(float), g[TARGET].to_numpy(float)) for s, g in pdf.groupby("split")}


def scores(y, predicted):
    sse = ((y - predicted) ** 2).sum()
    return math.sqrt(sse / len(y)), 1 - sse / ((y - y.mean()) ** 2).sum()


def least_squares(x, y, new):
    """Predictions for ``new`` with the smallest coefficients, the intercept not counted."""
    beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    return y.mean() + (new - x.mean(axis=0)) @ beta


def test_tuned_models_match_numpy(spark, tiny, scaled):
    rows = models.tune_value_models(spark, tiny).collect()
    assert [r["model"] for r in rows] == ["LassoLars"] * 3 + ["Polynomial Regression"] * 3 + ["GLM"] * 6
    (x, y), (xv, yv), (xt, yt) = (scaled[s] for s in ("train", "validate", "test"))
    for r in rows[3:6]:
        factors = regression.polynomial_terms(MODEL_FEATURES, r["degree"]).factors
        places = [[MODEL_FEATURES.index(f) for f in fac] for fac in factors]
        design = lambda z: np.column_stack([z[:, at].prod(axis=1) for at in places])
        for split, z, t in (("train", x, y), ("validate", xv, yv)):
            rmse, r2 = scores(t, least_squares(design(x), y, design(z)))
            assert r[f"rmse_{split}"] == pytest.approx(rmse, rel=1e-6, abs=1e-3) and r[f"r2_{split}"] == pytest.approx(r2, rel=1e-6, abs=1e-6)
    best = min(rows, key=lambda r: r["rmse_validate"])
    assert [r for r in rows if r["selected"]] == [best] and [r for r in rows if r["rmse_test"] is not None] == [best]


def test_tweedie_grid_solves_its_equations(spark, tiny, scaled):
    x, y = scaled["train"]
    df = spark.createDataFrame([(*a.tolist(), float(b)) for a, b in zip(x, y)], [*MODEL_FEATURES, TARGET])
    fits = regression.fit_log_tweedie(df, regression.linear_terms(MODEL_FEATURES), TARGET, models.TWEEDIE_GRID)
    found = {(r["power"], r["alpha"]): r for r in models.tweedie_model(spark, tiny).collect()}
    for (power, alpha), m in zip(models.TWEEDIE_GRID, fits):
        mu = np.exp(m.intercept + x @ m.coef)
        slope, size = (mu - y) * mu ** (1 - power), (mu ** (2 - power)).mean()
        assert abs(slope.mean()) < 1e-9 * size and np.abs(x.T @ slope / len(y) + alpha * m.coef).max() < 1e-9 * size
        assert found[power, alpha]["rmse_train"] == pytest.approx(scores(y, mu)[0], rel=1e-7)
    with pytest.raises(ValueError):
        regression.fit_log_tweedie(df.withColumn(TARGET, F.lit(0.0)), regression.linear_terms(MODEL_FEATURES), TARGET, [(2.0, 0.0)])


def test_selection_curve(spark, tiny, scaled):
    (x, y), (xv, yv) = scaled["train"], scaled["validate"]
    rows = models.feature_selection_curve(spark, tiny).collect()
    assert len(rows) == 16
    for before, r in zip([None, *rows], rows):
        own = [MODEL_FEATURES.index(f) for f in r["features"]]
        assert own == sorted(own) and len(own) == r["k"]
        assert r["rmse_train"] == pytest.approx(scores(y, least_squares(x[:, own], y, x[:, own]))[0], rel=1e-9)
        assert r["rmse_validate"] == pytest.approx(scores(yv, least_squares(x[:, own], y, xv[:, own]))[0], rel=1e-9)
        if r["k"] > 1:
            assert set(before["features"]) < set(r["features"]) and r["rmse_train"] <= before["rmse_train"] * (1 + 1e-12)


def test_every_parcel_is_scored_or_explained(spark, odd):
    rows = models.score_parcels(spark, odd).toPandas()
    raw = duck(odd).execute(
        "SELECT parcelid, propertylandusetypeid IN (SELECT propertylandusetypeid FROM propertylandusetype WHERE propertylandusedesc = 'Single Family Residential') AS single FROM parcels"
    ).df()
    assert sorted(rows.parcelid) == sorted(raw.parcelid)
    assert (rows.status == "not single family").sum() == (~raw.single.fillna(False).astype(bool)).sum()
    assert (rows.predicted_value.notna() == (rows.status == "scored")).all() and (rows.status == "scored").any()
    # Train homes are in range, so each of them has the model's prediction.
    train = properties.prepare_splits(spark, odd).where("split = 'train'").toPandas()
    assert set(rows.status[rows.parcelid.isin(train.parcelid)]) == {"scored"}


def test_location_clusters(spark, tiny):
    rows = models.error_by_location(spark, tiny).toPandas()
    train = properties.prepare_splits(spark, tiny).where("split = 'train'").toPandas()
    place = train[["lat", "long"]]
    low, span = place.min(), place.max() - place.min()
    centers = ((rows[["lat", "long"]] - low) / span).to_numpy()
    label = ((((place - low) / span).to_numpy()[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    groups = [train.logerror[label == j] for j in range(3)]
    assert [len(g) for g in groups] == list(rows.n_train) and np.allclose([g.mean() for g in groups], rows.mean_logerror)
    assert list(rows.lat) == sorted(rows.lat)
    n, grand = len(train), train.logerror.mean()
    f = sum(len(g) * (g.mean() - grand) ** 2 for g in groups) / 2 / (sum(((g - g.mean()) ** 2).sum() for g in groups) / (n - 3))
    assert np.allclose(rows.f_statistic, f) and np.allclose(rows.p_value, f_upper_p(f, 2, n - 3))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_cleaning_funnel(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = properties.cleaning_funnel(spark, root).orderBy("stage").collect()
    left = [r["rows"] for r in rows]
    assert left == sorted(left, reverse=True) and [r["removed"] for r in rows] == [0] + [a - b for a, b in zip(left, left[1:])]
    con = duck(root)
    one = lambda sql: con.execute(sql).fetchone()[0]
    year = "SELECT DISTINCT * FROM parcel_transactions WHERE substr(transactiondate, 1, 10) >= '2017-01-01' AND substr(transactiondate, 1, 10) < '2018-01-01'"
    assert left[:5] == [
        one("SELECT count(*) FROM parcel_transactions"),
        one("SELECT count(*) FROM (SELECT DISTINCT * FROM parcel_transactions)"),
        one(f"SELECT count(*) FROM ({year})"),
        one(f"SELECT count(*) FROM ({LATEST_SALES_SQL})"),
        one(f"SELECT count(*) FROM ({LATEST_SALES_SQL}) JOIN parcels USING (parcelid)"),
    ]
    assert left[-1] == properties.clean_properties(spark, root).count() and len(rows) == 12


def test_elbow_points_are_fixed_points(spark, tiny):
    xy = points.points(spark, tiny).select("x", "y").toPandas().to_numpy()
    for r in points.kmeans_elbow_points(spark, tiny).collect():
        centers = np.column_stack([r["centroid_x"], r["centroid_y"]])
        dist = ((xy[:, None] - centers) ** 2).sum(axis=2)
        label = dist.argmin(axis=1)
        assert len(centers) == r["n_clusters"] == len(set(label)) and dist.min(axis=1).sum() == pytest.approx(r["inertia"])
        assert np.allclose([xy[label == j].mean(axis=0) for j in range(len(centers))], centers)


def test_sweep_with_few_positions(spark):
    df = spark.createDataFrame([(0.0, 1.0)] * 50 + [(5.0, 5.0), (9.0, 1.0), (None, 1.0)], "x double, y double")
    found = kmeans_sweep(df, ["x", "y"], range(2, 6))
    assert [m.k for m in found] == [2, 3] and found[1].inertia == 0 and found[1].sizes.tolist() == [50, 1, 1]


def test_bootstrap_agrees_with_numpy_on_the_same_weights(spark):
    r = np.random.default_rng(5)
    x = np.column_stack([r.normal(size=400) * 1000, r.integers(0, 2, 400)])
    y = x @ [3.0, 500.0] + r.normal(size=400) * 200
    parcels = np.arange(400) // 2  # two rows each, drawn together
    df = spark.createDataFrame([(int(k), *map(float, v), float(t)) for k, v, t in zip(parcels, x, y)], "k long, a double, b double, y double")
    terms = regression.linear_terms(["a", "b"])
    draws = regression.bootstrap_coefficients(df.repartition(5), terms, "y", "k", regression.moments(df, terms, "y"), 300)
    hashed = dict(df.select("k", F.xxhash64("k")).distinct().collect())
    weights = regression.poisson_weights(np.array([hashed[k] for k in parcels.tolist()]), 300)
    design = np.column_stack([np.ones(400), x])
    for w, found in zip(weights.T, draws):
        root = np.sqrt(w)[:, None]
        assert np.allclose(np.linalg.lstsq(design * root, y * root[:, 0], rcond=None)[0][1:], found, rtol=1e-6)
    assert abs(weights.mean() - 1) < 0.02 and abs(weights.var() - 1) < 0.05
    assert abs(np.corrcoef(weights.T)[np.triu_indices(300, 1)].mean()) < 0.01


def test_value_drivers_and_backtest(spark, tiny):
    train = properties.stored_splits(spark, tiny).where("split = 'train'").toPandas()
    x, y = train[MODEL_FEATURES].to_numpy(float), train[TARGET].to_numpy(float)
    coef = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=1e-12)[0][1:]
    found = models.value_drivers(spark, tiny).toPandas().set_index("feature").loc[MODEL_FEATURES]
    assert np.allclose(found.coefficient, coef, rtol=1e-5) and (found.lower <= found.upper).all()
    ids = train.parcelid.to_numpy()
    groups, r, draws = [np.flatnonzero(ids == i) for i in np.unique(ids)], np.random.default_rng(0), []
    for _ in range(2000):
        at = np.concatenate([groups[i] for i in r.integers(0, len(groups), len(groups))])
        draws.append(np.linalg.lstsq(np.column_stack([np.ones(len(at)), x[at]]), y[at], rcond=1e-12)[0][1:])
    low = np.mean(np.array(draws) < found.lower.to_numpy(), axis=0)
    high = np.mean(np.array(draws) < found.upper.to_numpy(), axis=0)
    assert (low > 0.005).all() and (low < 0.045).all() and (high > 0.955).all() and (high < 0.995).all()

    clean = properties.stored_clean(spark, tiny).toPandas()
    months = {(m.month, m.model): m for m in models.backtest_by_month(spark, tiny).toPandas().itertuples()}
    sold = set(clean.month_sold)
    assert set(months) == {(m, n) for m in range(2, 13) if m in sold and min(sold) < m for n in ("baseline", "Polynomial Regression")}
    for (month, model), row in months.items():
        past, now = clean[clean.month_sold < month], clean[clean.month_sold == month]
        y = now[TARGET].to_numpy(float)
        assert (row.n_train, row.n_test) == (len(past), len(now))
        if model == "baseline":
            predicted = np.full(len(now), past[TARGET].mean())
        else:
            low, high = past[MODEL_FEATURES].min(), past[MODEL_FEATURES].max()
            scale = lambda t: ((t[MODEL_FEATURES] - low) / (high - low).replace(0, 1)).to_numpy(float)
            places = [[MODEL_FEATURES.index(f) for f in fac] for fac in regression.polynomial_terms(MODEL_FEATURES, 2).factors]
            design = lambda z: np.column_stack([z[:, at].prod(axis=1) for at in places])
            predicted = least_squares(design(scale(past)), past[TARGET].to_numpy(float), design(scale(now)))
        assert row.rmse == pytest.approx(math.sqrt(np.mean((predicted - y) ** 2)), rel=1e-5)
        assert row.bias == pytest.approx(np.mean(predicted - y), rel=1e-4, abs=1e-3)

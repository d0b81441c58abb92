"""Values of the chart tables and summary reports against plain numpy versions."""

import numpy as np
import pandas as pd
import pytest

from helpers import duck
from tabflow.functions.distributions import t_quantile
from tabflow.plans import models, parcels, points, properties, shoppers
from tabflow.plans.properties import TARGET


@pytest.fixture(scope="module")
def train(spark, tiny):
    return properties.stored_splits(spark, tiny).where("split = 'train'").toPandas()


def line(x, y):
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    return slope, y.mean() - slope * x.mean()


def test_trend_lines_with_their_band(spark, tiny, train):
    found = models.trend_lines(spark, tiny).toPandas()
    assert len(found) == 300
    for feature, got in found.groupby("feature"):
        x, y = train[feature].to_numpy(float), train[TARGET].to_numpy(float)
        slope, intercept = line(x, y)
        at = np.linspace(x.min(), x.max(), 100)
        spread = np.sqrt(((y - intercept - slope * x) ** 2).sum() / (len(x) - 2))
        half = t_quantile(0.975, len(x) - 2) * spread * np.sqrt(1 / len(x) + (at - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        fit = intercept + slope * at
        got = got.sort_values("point")
        assert np.allclose(got[["x", "fit", "lower", "upper"]], np.column_stack([at, fit, fit - half, fit + half]), rtol=1e-7)
        assert np.allclose(got[["slope", "intercept"]], [slope, intercept], rtol=1e-7)


def test_fit_vs_baseline(spark, tiny, train):
    got = models.fit_vs_baseline(spark, tiny).toPandas()
    slope, intercept = line(train.square_feet.to_numpy(float), train[TARGET].to_numpy(float))
    assert np.allclose(got.yhat, intercept + slope * got.x) and np.allclose(got.baseline, train[TARGET].mean())
    assert sorted(zip(got.parcelid, got.x, got.y)) == sorted(zip(train.parcelid, train.square_feet, train[TARGET]))


def test_outlier_report(spark, tiny):
    people = duck(tiny).execute("SELECT * FROM mall_customers").df()
    for row in shoppers.mall_outlier_report(spark, tiny).collect():
        v = people[row["column_name"].removesuffix("_outliers_upper")].to_numpy(float)
        q1, q3 = np.quantile(v, [0.25, 0.75])
        far = v[v > q3 + 1.5 * (q3 - q1)] - (q3 + 1.5 * (q3 - q1))
        want = [len(far), far.mean(), far.std(ddof=1), far.min(), *np.quantile(far, [0.25, 0.5, 0.75]), far.max()] if len(far) > 1 else None
        if want:
            assert np.allclose(row[1:], want)
        else:
            assert row["count"] == len(far) and row["std"] is None


def test_segments_and_scatter_hold_their_means(spark, tiny):
    people = shoppers.assign_segments(spark, tiny).toPandas()
    means = people[people.split == "train"].groupby("cluster")[shoppers.SEGMENT_FEATURES].mean()
    got = shoppers.segment_means(spark, tiny).toPandas().set_index("cluster")
    assert np.allclose(got[shoppers.SEGMENT_FEATURES], means)
    chart = points.cluster_scatter(spark, tiny).toPandas()  # fewer points than the sample would hold
    assert len(chart) == duck(tiny).execute("SELECT count(*) FROM xy_points").fetchone()[0]
    assert np.allclose(chart.groupby("cluster")[["x", "y"]].transform("mean"), chart[["centroid_x", "centroid_y"]])


def test_sweeps_are_fixed_points(spark, tiny):
    xy = duck(tiny).execute("SELECT x, y FROM xy_points").df().to_numpy(float)
    units = {"raw": xy, "scaled": (xy - xy.min(0)) / (xy.max(0) - xy.min(0))}
    sweep = points.kmeans_scaled_vs_raw(spark, tiny).toPandas()
    assert len(sweep) == 2 * sum(range(2, 11))
    for (variant, _), fit in sweep.groupby(["variant", "n_clusters"]):
        centers = fit.sort_values("cluster")[["x", "y"]].to_numpy()
        away = ((units[variant][:, None] - centers) ** 2).sum(axis=2)
        own = away.argmin(axis=1)
        assert np.allclose(centers, pd.DataFrame(units[variant]).groupby(own).mean())
        assert np.allclose(fit.inertia, away.min(axis=1).sum()) and list(fit.sort_values("cluster").n_rows) == np.bincount(own).tolist()


def test_profile_of_the_acquired_table(spark, tiny):
    report = parcels.profile_acquired(spark, tiny).toPandas()
    acquired = properties.acquire_latest_enriched(spark, tiny).toPandas()
    value = report[(report.section == "describe") & (report.item == "taxvaluedollarcnt")].set_index("field").value
    v = acquired.taxvaluedollarcnt.dropna()
    assert int(value["count"]) == len(v) and float(value["mean"]) == pytest.approx(v.mean()) and float(value["q50"]) == pytest.approx(v.median())
    head = report[report.section == "head"]
    first = sorted(acquired.parcelid)[: head.item.nunique()]
    assert sorted(map(int, head.item.unique())) == sorted(set(first))

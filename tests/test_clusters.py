import numpy as np
import pandas as pd
import pytest

from tabflow.operators import cluster
from tabflow.operators.cluster import draw_start, kmeans, kmeans_sweep


def at_rest(fit, x):
    """Each row's nearest centroid is the mean of the rows that share it."""
    dist = ((x[:, None] - fit.centers) ** 2).sum(axis=2)
    own = dist.argmin(axis=1)
    means = np.array([x[own == j].mean(axis=0) for j in range(fit.k)])
    return np.allclose(means, fit.centers) and np.bincount(own, minlength=fit.k).tolist() == fit.sizes.tolist() and np.isclose(dist.min(axis=1).sum(), fit.inertia)


def test_any_number_of_clusters_up_to_the_distinct_positions(spark):
    rng = np.random.default_rng(3)
    places = np.unique(rng.integers(0, 60, (400, 2)), axis=0).astype(float)
    x = places[np.append(np.arange(len(places)), np.zeros(2000, int))]  # one position holds most rows
    df = spark.createDataFrame(x.tolist(), "a double, b double")
    fits = kmeans_sweep(df, ["a", "b"], [1, 7, 250, len(places), len(places) + 1])
    assert [f.k for f in fits] == [1, 7, 250, len(places)]
    assert all(at_rest(f, x) for f in fits) and fits[-1].inertia == 0
    with pytest.raises(ValueError):
        kmeans(df, ["a", "b"], len(places) + 1)


def test_small_far_groups_are_found(spark):
    rng = np.random.default_rng(4)
    groups = [(0, 0, 20_000), (1e3, 0, 5), (0, 1e3, 5), (-1e3, 5e2, 5)]  # a plain sample of rows would hardly hold the last three
    x = np.vstack([rng.normal((a, b), 1, (n, 2)) for a, b, n in groups])
    fit = kmeans(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"], 4)
    assert sorted(fit.sizes) == [5, 5, 5, 20_000] and at_rest(fit, x)


def test_the_start_does_not_depend_on_partitions(spark):
    x = np.random.default_rng(5).normal(size=(5000, 2))
    one = spark.createDataFrame(x.tolist(), "a double, b double").selectExpr("a", "b", "1L AS n")
    (drawn, rows), (again, same) = (draw_start(one.repartition(n), 5, seed=1) for n in (1, 7))
    assert len(drawn) == 4000 and rows.sum() == 5000
    assert (drawn == again).all() and (rows == same).all()


def test_tables_without_positions(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, float("nan"))], "a double, b double")
    assert kmeans_sweep(df, ["a", "b"], [1, 2]) == []


def test_few_scans_until_rest(spark, monkeypatch):
    x = np.random.default_rng(6).uniform(size=(60_000, 2))  # without groups, centroids creep for hundreds of steps
    scans, step = [], cluster._step
    monkeypatch.setattr(cluster, "_step", lambda *a: scans.append(1) or step(*a))
    fits = kmeans_sweep(spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"])), ["a", "b"], [5, 9])
    assert all(at_rest(fit, x) for fit in fits) and len(scans) < 15


def test_scans_do_not_grow_with_the_rows(spark, monkeypatch):
    x = np.random.default_rng(7).uniform(size=(60_000, 2))
    scans, step = [], cluster._step
    monkeypatch.setattr(cluster, "LOOSE", 300)  # as small a share of these rows as the usual number is of 4,000,000
    monkeypatch.setattr(cluster, "_step", lambda *a: scans.append(1) or step(*a))
    fits = kmeans_sweep(spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"])), ["a", "b"], [5, 9])
    assert all(at_rest(fit, x) for fit in fits) and len(scans) < 15


def test_nearest_of_many_centres(monkeypatch):
    rng = np.random.default_rng(8)
    x, centers = rng.integers(0, 40, (3000, 2)).astype(float), rng.integers(0, 40, (900, 2)).astype(float)  # with many ties
    dist, compared, two = ((x[:, None] - centers) ** 2).sum(axis=2), [], cluster._two_closest
    monkeypatch.setattr(cluster, "_two_closest", lambda x, c: compared.append(len(x) * len(c)) or two(x, c))
    label, near = cluster._closest(x, centers)
    assert (label == dist.argmin(axis=1)).all() and (near == dist.min(axis=1)).all()
    assert sum(compared) < dist.size / 5

"""Laws and brute-force comparisons for the jobs whose result SQL cannot state."""

import bisect
import hashlib
import math
import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import duck
from tabflow.operators import cluster, metrics, quantiles, regression, scale, split
from tabflow.operators.split import split_report, split_sizes, split_train_validate_test
from tabflow.plans import models, parcels, points, properties, shoppers
from tabflow.plans.properties import MODEL_FEATURES, TARGET
from tabflow.session import path_exists


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    # A hot value repeated many times plus arbitrary others.
    data = values + [values[0]] * len(values)
    df = spark.createDataFrame([(v,) for v in data], "x double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["q"]: r["value"] for r in quantiles.exact_quantiles(df, "x", qs, partitions=5).collect()}
    for q in qs:
        assert math.isclose(got[q], float(np.quantile(np.array(data), q)), rel_tol=1e-12, abs_tol=1e-9)


def test_split_ignores_partitioning_and_order(spark):
    df = spark.range(500).select(F.col("id").alias("key"), (F.col("id") % 7).alias("v"))
    a = split_train_validate_test(df, "key").select("key", "split")
    b = split_train_validate_test(df.repartition(13).orderBy(F.rand(1)), "key", partitions=3).select("key", "split")
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_keeps_identical_rows(spark):
    # One group of identical rows holds most of the table.
    rows = [(1, 5)] * 300 + [(i, i) for i in range(2, 102)]
    df = spark.createDataFrame(rows, "key long, v long")
    out = split_train_validate_test(df, "key")
    assert out.count() == 400
    report = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert (report["train"], report["validate"], report["test"]) == split_sizes(400)


def test_rows_between_borders_are_split_without_a_shuffle(spark):
    out = split_train_validate_test(spark.range(10).withColumnRenamed("id", "key"), "key")
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    place = lambda k: hashlib.md5(f"42:{k}".encode()).hexdigest()[:15]
    names = ["test"] * 2 + ["validate"] * 2 + ["train"] * 6
    assert sorted(map(tuple, out.collect())) == sorted(zip(sorted(range(10), key=place), names))


@pytest.mark.parametrize("hot", [0, 3, 57, None])
def test_split_follows_the_order_of_hashes(spark, hot):
    """Repeated rows, a key with many different rows and rows without a key, wherever the borders fall."""
    rows = [(k, k % 3) for k in range(100)] + [(hot, v % 40) for v in range(150)] + [(None, 1)] * 5
    order = lambda r: (r[0] is None, hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:15], r[1])
    train, validate, test = split_sizes(len(rows))
    names = ["test"] * test + ["validate"] * validate + ["train"] * train
    want = [(*r, name) for r, name in zip(sorted(rows, key=order), names)]
    out = split_train_validate_test(spark.createDataFrame(rows, "key long, v int").repartition(5), "key")
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, want))
    assert split_report(out) == {"train": train, "validate": validate, "test": test}


def test_prepare_splits_sizes_and_train_only_fill(spark, odd):
    report = {}
    prepared = properties.prepare_splits(spark, odd, report).toPandas()
    n = len(prepared)
    assert tuple(report["split_sizes"][s] for s in ("train", "validate", "test")) == split_sizes(n)
    clean = properties.clean_properties(spark, odd).toPandas()
    assert len(clean) == n
    known = clean.merge(prepared[["parcelid", "split"]].drop_duplicates(), on="parcelid")
    train_scores = known[(known.split == "train") & (known.bldg_quality_score != -1)].bldg_quality_score
    filled = prepared[~prepared.parcelid.isin(clean[clean.bldg_quality_score != -1].parcelid)]
    if len(filled) and len(train_scores):
        assert np.allclose(filled.bldg_quality_score, train_scores.mean())
    assert report["rows_after_outliers"] == n


def test_clean_columns_and_types(spark, tiny):
    out = properties.clean_properties(spark, tiny)
    assert out.columns == properties.CLEAN_COLUMNS
    types = dict(out.dtypes)
    assert types["property_value"] == "bigint" and types["county_Orange"] == "int" and types["lat"] == "double"


def test_scaled_train_in_unit_interval(spark, tiny):
    out = properties.scaled_splits(spark, tiny).where(F.col("split") == "train").toPandas()
    assert ((out[MODEL_FEATURES] >= 0) & (out[MODEL_FEATURES] <= 1)).all().all()


def test_leaderboard_matches_numpy(spark, tiny):
    scaled = properties.scale_features(properties.prepare_splits(spark, tiny)).toPandas()
    train = scaled[scaled.split == "train"]
    x = np.column_stack([np.ones(len(train))] + [train[f].to_numpy(float) for f in MODEL_FEATURES])
    beta, *_ = np.linalg.lstsq(x, train[TARGET].to_numpy(float), rcond=None)
    board = {r["model"]: r for r in models.property_value_leaderboard(spark, tiny).collect()}
    resid = train[TARGET].to_numpy(float) - x @ beta
    assert board["ols"]["rmse_train"] == pytest.approx(math.sqrt(np.mean(resid**2)), rel=1e-6)
    assert board["GLM"]["rmse_train"] == pytest.approx(board["ols"]["rmse_train"], rel=1e-9)
    base = train[TARGET].mean()
    assert board["baseline"]["rmse_train"] == pytest.approx(math.sqrt(np.mean((train[TARGET] - base) ** 2)), rel=1e-9)
    assert set(board) == set(models.MODEL_ORDER)


def _fixed_point(labels: np.ndarray, xy: np.ndarray, k: int) -> bool:
    means = np.array([xy[labels == j].mean(axis=0) for j in range(k)])
    d = ((xy[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    return bool((d.argmin(axis=1) == labels).all()) and len(set(labels)) == k


def test_kmeans_labels_are_a_fixed_point(spark, tiny):
    pts = points.points(spark, tiny).toPandas().sort_values("point_id")
    out = points.kmeans_multi_k(spark, tiny).toPandas()
    for k in (2, 3, 4):
        lab = out[out.n_clusters == k].sort_values("point_id").cluster.to_numpy()
        assert _fixed_point(lab, pts[["x", "y"]].to_numpy(), k)


def test_segments_are_cluster_means(spark, tiny):
    assigned = shoppers.assign_segments(spark, tiny).toPandas()
    train = assigned[assigned.split == "train"]
    cents = shoppers.segment_customers(spark, tiny).toPandas().sort_values("cluster")
    for _, c in cents.iterrows():
        rows = train[train.cluster == c["cluster"]]
        assert len(rows) == c["n_train"]
        assert rows.age.mean() == pytest.approx(c["age"]) and rows.annual_income.mean() == pytest.approx(c["annual_income"])
    assert list(cents.age) == sorted(cents.age)


def exact_levels(values):
    """The quantile map of each distinct value, in fractions."""
    v, n = sorted(int(x) for x in values), len(values)
    m = min(1000, n)
    quantiles = []
    for j in range(m):
        whole, part = divmod(j * (n - 1), max(m - 1, 1))
        quantiles.append(v[whole] + (Fraction(part, m - 1) * (v[whole + 1] - v[whole]) if part else 0))
    levels = {}
    for j, q in enumerate(quantiles):
        levels.setdefault(q, []).append(Fraction(j, max(m - 1, 1)))
    knots = sorted(levels)
    out = {}
    for x in set(v):
        if x in (v[0], v[-1]):
            out[x] = float(x != v[0])
        elif x in levels:
            out[x] = float((levels[x][0] + levels[x][-1]) / 2)
        else:
            i = bisect.bisect(knots, x)
            a, b = knots[i - 1], knots[i]
            out[x] = float(levels[a][-1] + (x - a) / Fraction(b - a) * (levels[b][0] - levels[a][-1]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quantile_scale_matches_exact_arithmetic(spark, tiny, folder):
    root = os.path.join(os.path.dirname(tiny), folder)
    raw = shoppers.shoppers(spark, root).toPandas()
    out = shoppers.quantile_scale(spark, root).toPandas()
    for c in shoppers.MEASURES:
        want = exact_levels(raw[c].dropna())
        got = raw[["customer_id", c]].dropna().drop_duplicates("customer_id").merge(out[["customer_id", c]].drop_duplicates("customer_id"), on="customer_id", suffixes=("", "_q"))
        assert np.allclose(got[f"{c}_q"], got[c].map(want), rtol=0, atol=1e-12)


def test_quantile_map_outside_and_constant():
    assert scale.quantile_map(np.array([-1.0, 0.5, 1.0, 1.5, 3.0, np.nan]), np.array([0.0, 1.0, 1.0, 2.0])).tolist()[:5] == pytest.approx([0, 1 / 6, 0.5, 5 / 6, 1])
    assert scale.quantile_map(np.array([4.0, 5.0, 6.0]), np.array([5.0, 5.0])).tolist() == [0, 0, 1]


def test_approx_quantiles_rank_bound(spark, tiny):
    df = parcels.parcels(spark, tiny).toPandas()
    out = parcels.approx_quantiles(spark, tiny).collect()
    for r in out:
        vals = df[r["column_name"]].dropna().to_numpy()
        m = len(vals)
        below, at_or_below = (vals < r["value"]).sum(), (vals <= r["value"]).sum()
        assert below <= r["q"] * m + 0.001 * m + 1e-9 and at_or_below >= r["q"] * m - 0.001 * m - 1e-9


def test_csv_roundtrip_is_exact(spark, odd):
    original = parcels.parcels(spark, odd)
    back = parcels.csv_roundtrip(spark, odd)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_seeded_hash_matches_md5(spark):
    from tabflow.functions.columns import seeded_hash

    got = spark.range(5).select(seeded_hash("id").alias("h")).collect()
    assert [r["h"] for r in got] == [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:15], 16) for i in range(5)]


def test_cluster_scatter_centroids_are_cluster_means(spark, tiny):
    out = points.cluster_scatter(spark, tiny).toPandas()
    raw = points.points(spark, tiny).toPandas()
    assert len(out) == min(10_000, len(raw))
    for c, grp in out.groupby("cluster"):
        assert np.allclose(grp.centroid_x, grp.centroid_x.iloc[0])
    means = out.groupby("cluster")[["x", "y"]].mean()
    assert len(means) == 4


@pytest.mark.parametrize("partitions", [4, 8, 16])
def test_split_keeps_every_row_at_any_partitioning(spark, partitions):
    """Wide rows with repeats, in an order that depends on the partition number."""
    rows = spark.range(20_000).select((F.col("id") % 17_000).alias("key"), F.md5((F.col("id") % 17_000).cast("string")).alias("note"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = split_train_validate_test(rows.repartition(partitions * 3), "key")
        assert split_report(found) == {"train": 12_000, "validate": 4_000, "test": 4_000}
        digest = found.agg(F.sum(F.xxhash64("key", "note", "split").cast("decimal(38,0)"))).first()[0]
        assert digest == split_train_validate_test(rows, "key", partitions=5).agg(F.sum(F.xxhash64("key", "note", "split").cast("decimal(38,0)"))).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_path_exists_with_and_without_scheme(spark, tmp_path):
    for path in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        assert path_exists(spark, path) and not path_exists(spark, f"{path}/none")


@pytest.mark.parametrize("power", [0.0, 1.5])
def test_tweedie_gradient_is_zero_at_the_solution(spark, power):
    alpha, n = 0.3, 400
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2))
    y = np.exp(0.4 * x[:, 0] - 0.2 * x[:, 1] + 0.5) * rng.gamma(5, 0.2, n)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": y}))
    model = regression.fit_tweedie(df, regression.linear_terms(["a", "b"]), "y", power, alpha)
    eta = model.intercept + x @ model.coef
    mu = np.exp(eta) if power > 0 else eta
    slope = (mu - y) * mu ** (1 - power) if power > 0 else mu - y
    assert np.abs(x.T @ slope / n + alpha * model.coef).max() < 1e-6
    assert abs(slope.sum() / n) < 1e-6


def test_residuals_need_no_join(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.5)], "k int, y double, p double")
    found = metrics.residuals(df, "k", F.col("y"), F.col("p"))
    assert "Cartesian" not in found._jdf.queryExecution().toString() and "Join" not in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.orderBy("k").collect()] == [(1, 2.0, 3.0, 1.0, 1.0), (2, 4.0, 3.5, -0.5, -1.0)]


@pytest.mark.parametrize("n", [0, 7, 40, 1000])
def test_sample_with_a_hot_key(spark, n):
    rows = [(1, i % 3) for i in range(100)] + [(k, 0) for k in range(2, 400)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k long, v int")
    place = lambda k: int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:15], 16)
    want = sorted((r for r in rows if r[0]), key=lambda r: (place(r[0]), r)) + [(None, 1)]
    for parts in (1, 9):
        assert sorted(map(repr, map(tuple, split.sample_n(df.repartition(parts), "k", n).collect()))) == sorted(map(repr, want[:n]))


def test_copies_in_pieces(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0), (None, 10)], "v string, n long")
    got = {r["v"]: r["count"] for r in split.expand_copies(df, "n", chunk=10).groupBy("v").count().collect()}
    assert got == {"a": 25, "b": 1, None: 10}

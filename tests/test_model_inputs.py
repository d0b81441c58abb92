"""Cleaning, imputation, feature selection and chart data against plain pandas and numpy versions."""

import math

import numpy as np
import pandas as pd
import pytest

from helpers import duck
from tabflow.plans import models, parcels, properties, shoppers
from tabflow.plans.properties import CLEAN_COLUMNS, LATEST_SALES_SQL, MODEL_FEATURES, TARGET

LOOKUPS = [
    ("airconditioningtype", "airconditioning"), ("architecturalstyletype", "architecturalstyle"), ("buildingclasstype", "buildingclass"),
    ("heatingorsystemtype", "heatingorsystem"), ("propertylandusetype", "propertylanduse"), ("storytype", "story"), ("typeconstructiontype", "typeconstruction"),
]


@pytest.fixture(scope="module")
def acquired(odd):
    joins = " ".join(f"LEFT JOIN {table} USING ({stem}typeid)" for table, stem in LOOKUPS)
    return duck(odd).execute(f"SELECT * FROM ({LATEST_SALES_SQL}) JOIN parcels USING (parcelid) {joins}").df()


@pytest.fixture(scope="module")
def prepared(spark, odd):
    """The split and imputed table, stored once for all tests."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/prepared"
    properties.prepare_splits(spark, odd).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def stored(monkeypatch, prepared):
    monkeypatch.setattr(models, "stored_splits", lambda *_: prepared)


@pytest.fixture(scope="module")
def by_split(prepared):
    return {s: g.reset_index(drop=True) for s, g in prepared.toPandas().groupby("split")}


def rows_as_text(pdf):
    """Rows with numbers to ten digits and one form of missing, in order."""
    one = lambda v: "-" if pd.isna(v) else f"{float(v):.9e}" if isinstance(v, (int, float, np.number)) else str(v)
    return sorted(tuple(map(one, r)) for r in pdf.itertuples(index=False))


def test_acquired_rows(spark, odd, acquired):
    got = properties.acquire_latest_enriched(spark, odd).toPandas()
    assert sorted(got.columns) == sorted(acquired.columns)
    assert rows_as_text(got[sorted(got)]) == rows_as_text(acquired[sorted(acquired)])


def test_cleaned_rows(spark, odd, acquired):
    a = acquired[acquired.latitude.notna() & acquired.longitude.notna() & (acquired.propertylandusedesc == "Single Family Residential")]
    a = a.fillna({"taxdelinquencyyear": 0, "poolcnt": 0, "hashottuborspa": 0, "airconditioningdesc": "None", "heatingorsystemdesc": "Other"})
    a["airconditioningdesc"] = a.airconditioningdesc.replace("Wall Unit", "Yes").where(lambda v: v.isin(["None", "Central", "Yes"]))
    a["month_sold"] = a.transactiondate.str[5:7].astype(int)
    a = a.loc[:, a.notna().sum() >= round(0.6 * len(a))]
    a = a[a.notna().sum(axis=1) >= round(0.75 * a.shape[1])]
    a = a.dropna(subset=[c for c in properties.SOURCE_NAMES if c != "buildingqualitytypeid"])
    a = a[(a.bathroomcnt >= 1) & (a.bedroomcnt >= 1) & (a.regionidzip <= 99999) & (a.taxdelinquencyyear < 20)]
    a["has_halfbath"] = (a.bathroomcnt % 1 == 0.5).astype(int)
    a = a.rename(columns=properties.SOURCE_NAMES)
    a[properties.TRUNCATED] = np.trunc(a[properties.TRUNCATED].astype(float))
    a["county"] = a.county.map({6037: "LA", 6059: "Orange", 6111: "Ventura"})
    a["lat"], a["long"] = a.lat / 1e6, a.long / 1e6
    a["bldg_quality_score"] = a.bldg_quality_score.fillna(-1)
    inside = pd.Series(True, a.index)
    for c in properties.OUTLIER_COLUMNS:
        q1, q3 = np.quantile(a[c], [0.25, 0.75])
        inside &= a[c].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    a = a[inside]
    a["county_Orange"], a["county_Ventura"] = (a.county == "Orange").astype(int), (a.county == "Ventura").astype(int)
    assert len(a) > 100 and rows_as_text(properties.clean_properties(spark, odd).toPandas()) == rows_as_text(a[CLEAN_COLUMNS])


@pytest.mark.parametrize("strategy", ["mean", "median", "most_frequent", "constant"])
def test_quality_fill(spark, strategy):
    scores = [("train", 4.0), ("train", 4.0), ("train", 7.0), ("train", 7.0), ("train", 12.0), ("train", 5.0), ("train", -1.0), ("test", -1.0), ("test", 100.0), ("validate", -1.0)]
    got = properties.impute_quality(spark.createDataFrame(scores, "split string, bldg_quality_score double"), strategy).toPandas()
    fill = {"mean": 6.5, "median": 6.0, "most_frequent": 4.0, "constant": 0.0}[strategy]
    assert rows_as_text(got[["split", "bldg_quality_score"]]) == rows_as_text(pd.DataFrame([(s, fill if v == -1 else v) for s, v in scores]))


def boxes(y):
    q1, median, q3 = np.quantile(y, [0.25, 0.5, 0.75])
    return q1, median, q3, y[y >= q1 - 1.5 * (q3 - q1)].min(), y[y <= q3 + 1.5 * (q3 - q1)].max()


def test_box_stats(spark, odd, stored, by_split):
    rows = models.box_stats(spark, odd).collect()
    groups = dict(list(by_split["train"].groupby("has_pool")[TARGET]))
    assert [r["has_pool"] for r in rows] == sorted(groups)
    for r in rows:
        y = groups[r["has_pool"]].to_numpy(float)
        want = boxes(y)
        assert [r[c] for c in ("q1", "median", "q3", "whisker_low", "whisker_high")] == pytest.approx(want)
        assert (r["n"], r["n_outliers"]) == (len(y), ((y < want[3]) | (y > want[4])).sum())


def test_target_distribution(spark, odd, stored, by_split):
    y = by_split["train"][TARGET].to_numpy(float)
    rows = models.target_distribution(spark, odd).orderBy("bin").collect()
    counts, edges = np.histogram(y, bins="auto")
    assert [r["count"] for r in rows] == counts.tolist() and np.allclose([r["lower"] for r in rows], edges[:-1])
    assert all([r[c] for c in ("mean", "q1", "median", "q3", "whisker_low", "whisker_high")] == pytest.approx([y.mean(), *boxes(y)]) for r in rows)


def test_letter_values_and_density(spark, odd, stored, by_split):
    groups = [(None if c == "none" else c, g) for c, g in by_split["train"].fillna({"county": "none"}).groupby("county")]
    letters = models.letter_values(spark, odd).toPandas()
    density = models.grouped_density(spark, odd).toPandas()
    n_rows = 0
    for county, g in groups:
        for measure in (TARGET, "square_feet"):
            v = g[measure].to_numpy(float)
            levels = max(1, int(math.log2(len(v))) - 3)
            own = letters[(letters.county.isna() if pd.isna(county) else letters.county == county) & (letters.measure == measure)].sort_values("level")
            p = [2.0 ** -(i + 1) for i in range(1, levels + 1)]
            assert np.allclose(own[["p", "lower_value", "upper_value", "median"]], [(t, *np.quantile(v, [t, 1 - t, 0.5])) for t in p])
            n_rows += levels
        y = g[TARGET].to_numpy(float)
        h = y.std(ddof=1) * len(y) ** -0.2
        own = density[density.county.isna() if pd.isna(county) else density.county == county].sort_values("point")
        x = np.linspace(y.min() - 2 * h, y.max() + 2 * h, 100)
        assert np.allclose(own.x, x)
        assert np.allclose(own.density, np.exp(-(((x[:, None] - y) / h) ** 2) / 2).sum(axis=1) / (len(y) * h * math.sqrt(2 * math.pi)), rtol=1e-6)
    assert len(letters) == n_rows


def scaled_features(by_split):
    train = by_split["train"][MODEL_FEATURES].astype(float)
    low, span = train.min(), (train.max() - train.min()).replace(0, 1)
    return {s: ((g[MODEL_FEATURES] - low) / span).to_numpy(float) for s, g in by_split.items()}


def test_feature_ranks(spark, odd, stored, by_split):
    x, y = scaled_features(by_split)["train"], by_split["train"][TARGET].to_numpy(float)
    r = [np.corrcoef(c, y)[0, 1] if c.std() else 0 for c in x.T]
    scores = [v * v * (len(y) - 2) / (1 - v * v) for v in r]
    best = sorted(range(8), key=lambda i: -scores[i])
    found = models.kbest_rank(spark, odd).orderBy("rank").collect()
    assert [f["feature"] for f in found] == [MODEL_FEATURES[i] for i in best] and np.allclose([f["score"] for f in found], sorted(scores, reverse=True))
    assert [r[0] for r in models.kbest_select(spark, odd).select("feature").collect()] == [MODEL_FEATURES[i] for i in sorted(best[:3])]
    left, removed = list(range(8)), []
    while left:
        beta = np.linalg.lstsq(x[:, left] - x[:, left].mean(axis=0), y - y.mean(), rcond=None)[0]
        removed.append(left.pop(int(np.abs(beta).argmin())))
    found = models.rfe_rank(spark, odd).orderBy("rank").collect()
    assert [f["feature"] for f in found] == [MODEL_FEATURES[i] for i in reversed(removed)]
    assert [r[0] for r in models.rfe_select(spark, odd).select("feature").collect()] == [MODEL_FEATURES[i] for i in sorted(removed[-3:])]


def test_polynomial_on_held_out_rows(spark, odd, stored, by_split):
    x = scaled_features(by_split)
    terms = [(i,) for i in range(8)] + [(i, j) for i in range(8) for j in range(i, 8)]
    design = {s: np.column_stack([v[:, list(t)].prod(axis=1) for t in terms]) for s, v in x.items()}
    y = {s: g[TARGET].to_numpy(float) for s, g in by_split.items()}
    middle = design["train"].mean(axis=0)
    beta = np.linalg.lstsq(design["train"] - middle, y["train"] - y["train"].mean(), rcond=None)[0]
    predicted = {s: y["train"].mean() + (d - middle) @ beta for s, d in design.items()}
    report = models.holdout_report(spark, odd).collect()
    for s in ("train", "test"):
        sse = ((y[s] - predicted[s]) ** 2).sum()
        assert report[0][f"rmse_{s}"] == pytest.approx(math.sqrt(sse / len(y[s])), rel=1e-6)
        assert report[0][f"r2_{s}"] == pytest.approx(1 - sse / ((y[s] - y[s].mean()) ** 2).sum(), rel=1e-6)
    got = models.polynomial_residuals(spark, odd).toPandas().sort_values(["parcelid", "y", "yhat"])
    want = pd.DataFrame({"parcelid": by_split["test"].parcelid, "y": y["test"], "yhat": predicted["test"]}).sort_values(["parcelid", "y", "yhat"])
    assert len(report) == 1 and np.allclose(got[["parcelid", "y", "yhat"]], want, rtol=1e-6)
    assert np.allclose(got.residual, got.yhat - got.y) and np.allclose(got.baseline_residual, y["test"].mean() - got.y)


def test_shopper_charts(spark, odd):
    raw = shoppers.shoppers(spark, odd).toPandas()
    bins = {}
    compared = shoppers.scaler_comparison(spark, odd).toPandas().sort_values("bin")
    for c in shoppers.MEASURES:
        v = raw[c].dropna().to_numpy(float)
        counts, edges = np.histogram(v, bins=10)
        bins[c] = np.minimum(np.searchsorted(edges, raw[c], side="right") - 1, 9)
        for stage, lower in (("original", edges[:-1]), ("scaled", np.arange(10) / 10)):
            own = compared[(compared.stage == stage) & (compared.column_name == c)]
            assert own["count"].tolist() == counts.tolist() and np.allclose(own.lower, lower)
    want = {}
    for i, a in enumerate(shoppers.MEASURES):
        for b in shoppers.MEASURES[i + 1 :]:
            for cell in zip(raw.gender, bins[a], bins[b]):
                want[a, b, *cell] = want.get((a, b, *cell), 0) + 1
    assert {tuple(r)[:5]: r["count"] for r in shoppers.pair_grid(spark, odd).collect()} == want


def test_dense_parcels(spark, odd):
    raw = duck(odd).execute("SELECT * EXCLUDE (id) FROM parcels").df()
    kept = raw.loc[:, raw.notna().sum() >= round(0.5 * len(raw))]
    present = kept.notna().sum(axis=1)
    dense = present >= round(0.75 * kept.shape[1])
    got = parcels.data_prep(spark, odd).toPandas()
    assert {tuple(c) for c in got.kept_columns} == {tuple(kept.columns)}
    assert sorted(zip(got.parcelid, got.n_present)) == sorted(zip(kept.parcelid[dense], present[dense]))


def test_order_of_profiles(spark, odd):
    by_row = parcels.nulls_by_row(spark, odd).toPandas()
    counts = next(c for c in by_row.columns if by_row[c].dtype.kind == "i" and c not in ("id", "parcelid"))
    assert by_row[counts].is_monotonic_decreasing
    for _, g in parcels.value_counts(spark, odd).toPandas().groupby("column_name"):
        assert g["count"].is_monotonic_decreasing

"""Plan shape checks and source round trips."""

import os
import subprocess
import sys
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators import regression
from tabflow.operators.relational import inner_join_using
from tabflow.plans import parcels, properties
from tabflow.sources.files import cached_query
from tabflow.sources.tables import LOOKUPS


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, tiny):
    plan = executed(properties.acquire_latest_enriched(spark, tiny))
    assert plan.count("BroadcastHashJoin") >= 7


def test_wide_rows_are_not_sorted_for_a_join(spark):
    sales = spark.createDataFrame([(1, 0.1), (1, 0.2), (3, 0.3), (None, 0.4)], "parcelid long, logerror double")
    homes = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, 7.0), (None, 8.0)], "parcelid long, rooms double")
    joined = inner_join_using(sales, homes, "parcelid")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildLeft" in plan and "Sort" not in plan
    assert sorted(map(tuple, joined.collect())) == [(1, 0.1, 5.0), (1, 0.1, 6.0), (1, 0.2, 5.0), (1, 0.2, 6.0)]


def test_parcels_stream_past_their_sales(spark, tmp_path):
    tables = {name: ([(1, "one")], f"{key} long, {text} string") for name, key, text in LOOKUPS}
    tables["parcels"] = [(7, *[1] * len(LOOKUPS)), (8, *[None] * len(LOOKUPS))], ", ".join(f"{c} long" for c in ("parcelid", *[key for _, key, _ in LOOKUPS]))
    sales = [(7, 0.1, "2017-03-01", None), (7, 0.2, "2017-05-01", None), (8, 0.3, "2017-02-01", None), (9, 0.4, "2017-02-01", None)]
    tables["parcel_transactions"] = sales, "parcelid long, logerror double, transactiondate string, recorded_at timestamp_ntz"
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    acquired = properties.acquire_latest_enriched(spark, str(tmp_path))
    plan = acquired._jdf.queryExecution().executedPlan().toString()
    assert any("ShuffledHashJoin" in line and "BuildLeft" in line for line in plan.splitlines())
    found = sorted(tuple(r) for r in acquired.select("parcelid", "logerror", "storydesc").collect())
    assert found == [(7, 0.2, "one"), (8, 0.3, None)]


def test_no_python_udf_in_profile_and_quantiles(spark, tiny):
    for df in (parcels.quantiles(spark, tiny), parcels.describe_numeric(spark, tiny), properties.latest_sale_per_parcel(spark, tiny)):
        plan = executed(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_unpartitioned_window_over_rows(spark, tiny):
    plan = executed(properties.latest_sale_per_parcel(spark, tiny))
    assert "SinglePartition" not in plan


def test_sale_year_reaches_the_scan(spark, tiny):
    df = properties.latest_sales(spark, tiny)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transactiondate,2017-01-01)" in text


def test_repeated_sales_are_dropped_where_the_join_puts_them(spark, tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = properties.latest_sales(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The sales once, and the latest days to be found and to be joined.
    assert plan.count("Exchange hashpartitioning") == 3


def test_cached_query_reads_through(spark):
    root = tempfile.mkdtemp(prefix="cache-", dir=spark.conf.get("spark.checkpoint.dir"))
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "k")

    first = cached_query(spark, "select k", compute, root)
    again = cached_query(spark, "select k", compute, root)
    other = cached_query(spark, "select k + 1", compute, root)
    assert sorted(r.k for r in first.collect()) == sorted(r.k for r in again.collect()) == list(range(5))
    assert other.count() == 5 and len(calls) == 2
    assert len([p for p in os.listdir(root) if p.endswith(".parquet")]) == 2


def test_tweedie_log_link_recovers_coefficients(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, 2000)
    mu = np.exp(0.5 + 1.2 * x)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, mu)], "x double, y double")
    m = regression.fit_tweedie(df, regression.linear_terms(["x"]), "y", power=1.0)
    assert m.intercept == pytest.approx(0.5, abs=1e-6) and m.coef[0] == pytest.approx(1.2, abs=1e-6)
    pred = df.select(regression.glm_prediction(m).alias("p"), "y").toPandas()
    assert np.allclose(pred.p, pred.y, rtol=1e-6)


def test_cache_notices_changed_sources(spark, tmp_path):
    table, calls = f"{tmp_path}/table", []
    spark.range(3).write.parquet(table)

    def read():
        calls.append(1)
        return spark.read.parquet(table)

    rows = lambda **more: cached_query(spark, "all", read, f"{tmp_path}/cache", sources=[table], **more).count()
    assert (rows(), rows(), len(calls)) == (3, 3, 1)
    spark.range(2).write.mode("append").parquet(table)
    assert (rows(), rows(), len(calls)) == (5, 5, 2)
    assert (rows(refresh=True), len(calls)) == (5, 3)


def test_half_written_cache_entries_are_passed_over(spark, tmp_path):
    cached = lambda: cached_query(spark, "q", lambda: spark.range(4), str(tmp_path)).count()
    assert cached() == 4
    entry = next(tmp_path.iterdir())
    (entry / "stopped").mkdir()
    assert cached() == 4 and len([p for p in entry.iterdir() if p.is_dir()]) == 2


def test_local_session_needs_no_work_folder():
    """A session of its own, without any Spark defaults."""
    code = "from tabflow.session import *; s = local_session(2, 2); assert shared_dir(s) == shared_dir(s); print(checkpoint(s.range(3)).count())"
    with tempfile.TemporaryDirectory() as empty:
        env = {**os.environ, "SPARK_CONF_DIR": empty, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
        done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip() == "3", done.stderr


def test_lasso_path_meets_the_optimality_conditions():
    """At every step and halfway to the next one; with constant and collinear features too."""
    r = np.random.default_rng(2)
    for trial in range(100):
        n, p = r.integers(12, 60), r.integers(4, 9)
        x = r.normal(size=(n, p)) @ r.normal(size=(p, p))
        x[:, 1] = 5 if trial % 3 == 0 else x[:, 1]
        x[:, 2] = 2 * x[:, 0] + 1 if trial % 4 == 0 else x[:, 2]
        y = x @ r.normal(size=p) + r.normal(size=n)
        xc, yc = x - x.mean(0), y - y.mean()
        path = regression.lasso_path(regression.Moments(float(n), x.mean(0), y.mean(), xc.T @ xc, xc.T @ yc, yc @ yc))
        assert path[-1][0] == 0 and not path[0][1].any() and all(a > b for (a, _), (b, _) in zip(path, path[1:]))
        for a, w in path + [((a + b) / 2, (u + v) / 2) for (a, u), (b, v) in zip(path, path[1:])]:
            product = xc.T @ (yc - xc @ w) / n
            assert np.abs(product[w != 0] - a * np.sign(w[w != 0])).max(initial=0) < 1e-7 * path[0][0]
            assert np.abs(product).max() < a + 1e-7 * path[0][0]

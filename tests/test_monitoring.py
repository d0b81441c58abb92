"""The running profile of the log error: exact columns against SQL, quantiles by their ranks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, duck
from tabflow.plans import monitoring

EXACT = ["month", "n_new", "n_total", "mean", "std", "min", "max"]


def in_order(df):
    return df.orderBy("month").toPandas()


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_profile(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = in_order(monitoring.sale_error_history(spark, root))
    con = duck(root)
    assert_frames_match(got[EXACT], con.execute(monitoring.SALE_ERROR_HISTORY_SQL).df())
    sql = "SELECT DISTINCT * FROM parcel_transactions WHERE isfinite(logerror)"
    sales = con.execute(sql).df()
    for _, row in got.iterrows():
        seen = np.sort(sales.logerror[sales.recorded_at.dt.to_period("M") <= row.month.strftime("%Y-%m")])
        found = [row[p] for p in monitoring.LEVELS]
        assert found == sorted(found) and len(seen) == row.n_total
        for v, q in zip(found, monitoring.LEVELS.values()):
            assert v in seen
            assert np.searchsorted(seen, v) <= (q + 0.01) * len(seen) and np.searchsorted(seen, v, "right") >= (q - 0.01) * len(seen)


def test_months_singly_and_twice(spark, tiny, tmp_path):
    sales = spark.read.parquet(f"{tiny}/parcel_transactions.parquet")
    until = lambda day: sales.where(F.col("recorded_at") < F.lit(day).cast("timestamp_ntz"))
    path = f"{tmp_path}/history"
    for day in ("2016-02-01", "2016-03-01", "2017-05-01"):
        first = in_order(monitoring.add_months(spark, until(day), path))
    whole = in_order(monitoring.add_months(spark, sales, path))
    assert whole[: len(first)].equals(first)  # later months change nothing
    assert in_order(monitoring.add_months(spark, sales, path)).equals(whole)
    together = in_order(monitoring.add_months(spark, sales, f"{tmp_path}/together"))
    assert_frames_match(whole[EXACT], together[EXACT], rel=1e-14)


def test_no_records(spark, tiny, tmp_path):
    none = spark.read.parquet(f"{tiny}/parcel_transactions.parquet").limit(0)
    assert monitoring.add_months(spark, none, f"{tmp_path}/none").count() == 0

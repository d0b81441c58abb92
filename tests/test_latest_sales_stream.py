"""The stream of sale records: equal to the batch result, whatever arrives again or stops in between."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import duck
from tabflow.plans.properties import LATEST_SALES_SQL
from tabflow.streaming.latest_sales import SALE_SCHEMA, not_older, read_latest_sales, run_latest_sales


def as_text(df):
    return sorted(map(tuple, df.toPandas().astype(str).values))


@pytest.fixture(scope="module")
def tx(spark, odd):
    return spark.read.parquet(f"{odd}/parcel_transactions.parquet")


@pytest.fixture(scope="module")
def want(odd):
    return sorted(map(tuple, duck(odd).execute(LATEST_SALES_SQL).df().astype(str).values))


def test_stream_equals_batch_after_restarts_and_replays(spark, tx, want, tmp_path):
    landing, table, progress = (f"{tmp_path}/{name}" for name in ("landing", "table", "progress"))
    run = lambda: run_latest_sales(spark, f"file:{landing}", f"file:{table}", f"file:{progress}", tx.schema, max_files_per_trigger=2)
    edges = [F.lit(d).cast("timestamp_ntz") for d in ("1900-01-01", "2017-07-01", "2018-01-01", "2100-01-01")]
    parts = [tx.where((F.col("recorded_at") >= lo) & (F.col("recorded_at") < hi)) for lo, hi in zip(edges, edges[1:])]
    for part in (parts[2], parts[0], parts[1]):  # the newest first, so that the others come late
        part.repartition(3).write.mode("append").parquet(landing)
        got = run()
    assert as_text(got) == want

    # A stop after the output was written, but before the batch was marked as done: it runs again.
    commits = os.path.join(progress, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    written = spark.read.parquet(table).count()
    assert as_text(run()) == want and spark.read.parquet(table).count() == written

    # Records that are delivered twice change nothing.
    parts[1].write.mode("append").parquet(landing)
    assert as_text(run()) == want


def test_nothing_arrived(spark, tmp_path):
    assert read_latest_sales(spark, f"{tmp_path}/none").count() == 0
    spark.createDataFrame([], SALE_SCHEMA).write.parquet(f"{tmp_path}/landing")
    paths = [f"file:{tmp_path}/{name}" for name in ("landing", "table", "progress")]
    assert run_latest_sales(spark, *paths, SALE_SCHEMA).count() == 0


class OneEntry:
    """Stands in for Spark's state of one group."""

    get = None
    exists = property(lambda self: self.get is not None)

    def update(self, value):
        self.get = value


def test_parcels_that_share_an_entry_keep_days_of_their_own():
    state, seen = OneEntry(), []
    for batch in ([(1, "2017-05-01"), (2, "2017-02-01")], [(1, "2017-04-30"), (2, "2017-02-01"), (3, "2017-01-01")], [(2, "2017-02-02"), (2, "2017-02-01")]):
        rows = pd.DataFrame([(p, 0.0, d, None, d) for p, d in batch], columns=["parcelid", "logerror", "transactiondate", "recorded_at", "day"])
        seen.append([tuple(r) for part in not_older((0,), iter([rows]), state) for r in part[["parcelid", "transactiondate"]].to_numpy()])
    assert seen == [[(1, "2017-05-01"), (2, "2017-02-01")], [(2, "2017-02-01"), (3, "2017-01-01")], [(2, "2017-02-02")]]
    assert dict(zip(*state.get)) == {1: "2017-05-01", 2: "2017-02-02", 3: "2017-01-01"}

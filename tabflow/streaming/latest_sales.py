"""Streaming job: keep each parcel's latest 2017 sale rows current as sale records arrive.

Spark's keyed state holds each parcel's latest sale day so far. Parcels share entries by a hash,
since every entry that a batch touches costs a call of its own. A record with an older
day changes nothing, however late it arrives. One with an equal or a later day is added to the output
table. The table's current rows are those at each parcel's latest day, exact repeats once, by the
same rule as in the batch acquisition.

Progress, state and output are Spark's own: the stream's checkpoint holds the first two, and the
file sink commits each batch once. So a restart goes on where the last run stopped, and a batch
that is replayed adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tabflow.plans.properties import SALE_COLUMNS, SALE_DAY, sale_candidates, sales_in_year
from tabflow.session import path_exists

SALE_SCHEMA = "parcelid bigint, logerror double, transactiondate string, recorded_at timestamp_ntz"
GROUPS = 512  # of parcels; each has one entry of state, which is read and written as a whole
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _latest_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's rows at their parcel's latest day there, so that a parcel with very many sales sends few."""
    for rows in batches:
        yield rows[rows["day"] == rows.groupby("parcelid")["day"].transform("max")]


def not_older(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lets through the rows of a group of parcels that are not older than any of the same parcel seen before."""
    latest = dict(zip(*state.get)) if state.exists else {}
    for rows in batches:
        newest = rows.groupby("parcelid")["day"].max()
        latest.update({p: d for p, d in zip(newest.index.tolist(), newest.tolist()) if d > latest.get(p, "")})
        yield rows.loc[rows["day"] >= rows["parcelid"].map(latest), SALE_COLUMNS]
    state.update((list(latest), list(latest.values())))


def latest_sales_changes(transactions: DataFrame) -> DataFrame:
    """The records of a stream that are at their parcel's latest 2017 sale day when they arrive."""
    dated = sales_in_year(transactions).withColumnRenamed(SALE_DAY, "day").where("parcelid IS NOT NULL")
    few = dated.mapInPandas(_latest_in_batches, dated.schema)
    grouped = few.withColumn("parcels", F.pmod(F.xxhash64("parcelid"), F.lit(GROUPS))).groupBy("parcels")
    return grouped.applyInPandasWithState(not_older, SALE_SCHEMA, "parcels array<bigint>, days array<string>", "append", "NoTimeout")


def start_latest_sales_stream(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    schema,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source_path``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
    writer = latest_sales_changes(stream).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", table_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # keeps state on disk, not in memory; a query keeps what it started with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, store)


def read_latest_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of the output table; none before the first batch."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], SALE_SCHEMA)
    return sale_candidates(spark.read.schema(SALE_SCHEMA).parquet(table_path))


def run_latest_sales(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, schema, max_files_per_trigger: int = 1000) -> DataFrame:
    """Process everything that has arrived, then return the table's current rows."""
    query = start_latest_sales_stream(spark, source_path, table_path, checkpoint_path, schema, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_latest_sales(spark, table_path)

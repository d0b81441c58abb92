"""Projections, filters and joins of the acquisition step.

``latest_per_key`` keeps every row of a key at the key's latest date. It is written as
an aggregate plus an equi-join on (key, date) rather than as a window over the key: the
aggregate is combined map-side, and the join key includes the date, so a key that holds
a large share of all rows (spread over many dates) is spread over many join partitions
instead of landing in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted

BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def group_mean(df: DataFrame, key: str | Sequence[str] | None, cols: Sequence[str]) -> DataFrame:
    """Mean per group (a NULL group key is left out, as pandas does), or overall."""
    aggs = [F.avg(quoted(c)).alias(c) for c in cols]
    if key is None:
        return df.agg(*aggs)
    keys = [key] if isinstance(key, str) else list(key)
    return df.na.drop(subset=keys).groupBy(*keys).agg(*aggs)


def latest_per_key(df: DataFrame, key: str, date: str | Column, date_alias: str = "_latest") -> DataFrame:
    """Rows at their key's latest date; ties all survive; NULL keys and dates never match."""
    d = quoted(date) if isinstance(date, str) else date
    dated = df.withColumn(date_alias, d).where(quoted(key).isNotNull() & F.col(date_alias).isNotNull())
    latest = dated.groupBy(key).agg(F.max(date_alias).alias(date_alias))
    return dated.join(latest, [key, date_alias], "inner")


def inner_join_using(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner join with one copy of the key columns.

    Give the side with the narrower rows as ``left``. Each task keeps its part of it in a hash
    table, and the rows of ``right`` stream past, so wide rows are neither sorted nor spilled.
    """
    return left.hint("shuffle_hash").join(right, key, "inner")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan), without a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Broadcast hint only when the estimated size is under ``max_bytes``; a larger side
    is left to a shuffle join."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def lookup_left_joins(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]], max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Decode ids through code lookups with left joins; NULL or unmatched ids keep their row.

    Each lookup is broadcast when its checked size is small, so the large side is never
    shuffled for the decode.
    """
    out = df
    for lookup, key in lookups:
        out = out.join(broadcast_if_small(lookup, max_bytes), key, "left")
    return out

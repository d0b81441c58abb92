"""Joins with a small row per key, for tables where few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 1_000


def join_dealt(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], counts: DataFrame, spread: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per key.

    ``counts`` has the keys with their number of rows, ``n``. A key with more than a SHARE-th of
    all rows is dealt over several tasks by the hash ``spread``, and its row of ``lookup`` is
    copied to each of them. Fewer than SHARE keys can be that frequent, so their table is
    broadcast. The keys must not be null.
    """
    keys = list(keys)
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("n") * SHARE > total).select(*keys, F.ceil(F.col("n") * SHARE / F.lit(total)).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.withColumn("_hash", spread).join(frequent, keys, "left").withColumn("_part", F.pmod("_hash", parts)).drop("_hash", "_parts")
    copied = lookup.join(frequent, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")

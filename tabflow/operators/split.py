"""Reproducible train / validate / test splits and seeded samples.

A row's place in the split comes from an exact global rank under the order
``(seeded hash of the key, remaining columns)``. A split of the whole table has only two
borders in that order. So rows are counted per slice of the hash, and a row's slice tells its
split without a shuffle; only the rows of the slices that hold a border are ranked. A stratified
split ranks all rows. The rank is computed without a single-partition window:

* identical rows are first collapsed to one row with a copy count, so a group of copies
  that holds a third of the table is one row;
* the leading bits of the hash, which is uniform, name a slice of the order. Distinct rows are
  counted per slice, and the slice totals (one row per slice) become offsets. The slice
  depends on the row alone, so every reader of the table sees the same slices;
* a running count inside each slice gives every distinct row its first position.

Copies are then handed to the splits by interval arithmetic and expanded back in bounded
chunks, so no single task has to generate a hot group's rows on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted, seeded_hash
from tabflow.operators.quantiles import null_safe_join, slice_count

HASH_COL = "_h"
HASH_BITS = 60
SLICE_BITS = 12  # a split's borders are looked for in so many leading bits of the hash
SPLITS = ("test", "validate", "train")
EXPAND_CHUNK = 100_000


def split_sizes(n: int, test_size: float = 0.2, validate_size: float = 0.25) -> tuple[int, int, int]:
    """(train, validate, test) sizes of the two-step 60/20/20 split."""
    test = math.ceil(test_size * n)
    validate = math.ceil(validate_size * (n - test))
    return n - test - validate, validate, test


def _order_columns(df: DataFrame, first: Sequence[str]) -> list[str]:
    return list(first) + [c for c in df.columns if c not in first]


def _slice(hash_col: str, bits: int) -> Column:
    """The leading bits of a seeded hash; rows without a hash come last."""
    return F.coalesce(F.shiftright(quoted(hash_col), HASH_BITS - bits), F.lit(1 << bits))


def positions(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies``, ``_first`` and ``_n``.

    ``_first`` is the 0-based position of the first copy in the total order given by
    ``order`` followed by every other column (ascending, NULLs last), counted within the
    group of ``by``; ``_n`` is the group's row count. The first column of ``order`` must be a
    ``seeded_hash``.
    """
    by = list(by)
    cols = df.columns
    distinct = df.groupBy(*[quoted(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    sort_cols = by + _order_columns(df.select(*[c for c in cols if c not in by]), order)
    sort_exprs = [quoted(c).asc_nulls_last() for c in sort_cols]
    bits = slice_count(df, partitions).bit_length()
    ranged = distinct.withColumn("_part", _slice(order[0], bits))
    slice_totals = ranged.groupBy(*by, "_part").agg(F.sum("_copies").alias("_ptot"))
    group_w = Window.partitionBy(*by) if by else Window.partitionBy()
    running = group_w.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = slice_totals.select(
        *by,
        "_part",
        (F.sum("_ptot").over(running) - F.col("_ptot")).alias("_off"),
        F.sum("_ptot").over(group_w).alias("_n"),
    )
    within = Window.partitionBy(*by, "_part").orderBy(*sort_exprs).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = null_safe_join(ranged, offsets, [*by, "_part"]) if by else ranged.join(offsets, ["_part"])
    out = joined.withColumn("_first", F.col("_off") + F.sum("_copies").over(within) - F.col("_copies"))
    return out.drop("_part", "_off")


def expand_copies(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per copy: each row is repeated ``count_col`` times.

    Counts are cut into pieces of at most ``chunk`` copies. The pieces are dealt out to all
    tasks before they are expanded, so a huge count is the work of many tasks.
    """
    cols = [quoted(c) for c in df.columns if c != count_col]
    starts = F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(chunk).cast("long"))
    pieces = df.where(F.col(count_col) > 0).select(*cols, F.col(count_col).alias("_k"), F.explode(starts).alias("_start"))
    size = F.least(F.lit(chunk), F.col("_k") - F.col("_start")).cast("int")
    dealt = pieces.repartition("_start", *cols)
    return dealt.select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_x")).drop("_x")


def _split_counts(first: Column, copies: Column, n: Column, test_size: float, validate_size: float) -> list[Column]:
    test = F.ceil(F.lit(test_size) * n)
    validate = F.ceil(F.lit(validate_size) * (n - test))
    bounds = [(F.lit(0), test), (test, test + validate), (test + validate, n)]
    out = []
    end = first + copies
    for lo, hi in bounds:
        out.append(F.greatest(F.least(end, hi) - F.greatest(first, lo), F.lit(0)))
    return out


def split_train_validate_test(
    df: DataFrame,
    key: str,
    seed: int = 42,
    test_size: float = 0.2,
    validate_size: float = 0.25,
    by: Sequence[str] = (),
    split_col: str = "split",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``split`` ('train', 'validate', 'test') to every row.

    Rows are ordered by ``seeded_hash(key, seed)``, ties by the remaining columns; the
    first ceil(test_size n) rows are test, the next ceil(validate_size (n - test)) are
    validate, the rest train. With ``by`` the rule applies within each class (stratified).
    Sizes are exact and the assignment does not depend on partitioning or row order.
    """
    cols = [quoted(c) for c in df.columns]
    hashed = df.withColumn(HASH_COL, seeded_hash(quoted(key), seed))

    def dealt(pos: DataFrame) -> DataFrame:
        counts = _split_counts(F.col("_first"), F.col("_copies"), F.col("_n"), test_size, validate_size)
        parts = F.array(*[F.struct(F.lit(name).alias("s"), c.alias("k")) for name, c in zip(SPLITS, counts)])
        per_split = pos.select(*cols, F.explode(F.filter(parts, lambda p: p["k"] > 0)).alias("_p"))
        return expand_copies(per_split.select(*cols, F.col("_p.s").alias(split_col), F.col("_p.k").alias("_k")), "_k")

    if by:
        return dealt(positions(hashed, [HASH_COL], by, partitions))

    place = _slice(HASH_COL, SLICE_BITS)
    slices = sorted(tuple(r) for r in hashed.groupBy(place.alias("_slice")).count().collect())
    ends = list(accumulate(k for _, k in slices))
    n = ends[-1] if ends else 0
    _, validate, test = split_sizes(n, test_size, validate_size)
    borders = (test, test + validate)
    # The first slice that reaches past each border: all slices before it lie below the border.
    past = [next((s for (s, _), end in zip(slices, ends) if end > border), (1 << SLICE_BITS) + 1) for border in borders]
    name = F.when(place < past[0], SPLITS[0]).when(place < past[1], SPLITS[1]).otherwise(SPLITS[2])
    cut = {s: (end - k, k) for (s, k), end in zip(slices, ends) if any(end - k < border < end for border in borders)}
    if not cut:
        return hashed.select(*cols, name.alias(split_col))
    ranked = positions(hashed.where(place.isin(list(cut))), [HASH_COL], partitions=partitions)
    skipped, before = F.lit(0), 0  # rows of other slices that come before a ranked row
    for s, (start, k) in cut.items():
        skipped = F.when(place == s, F.lit(start - before)).otherwise(skipped)
        before += k
    at_border = dealt(ranked.withColumns({"_first": F.col("_first") + skipped, "_n": F.lit(n)}))
    return hashed.where(~place.isin(list(cut))).select(*cols, name.alias(split_col)).union(at_border)


def split_report(df: DataFrame, split_col: str = "split") -> dict[str, int]:
    """Row counts per split (an action)."""
    counts = {r[split_col]: r["count"] for r in df.groupBy(split_col).count().collect()}
    return {s: int(counts.get(s, 0)) for s in ("train", "validate", "test")}


def sample_n(df: DataFrame, key: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """The min(n, rows) rows with the smallest seeded hash of ``key``, ties by the key, then the other columns.

    The hash is uniform, so a threshold that keeps about twice the wanted share is found
    from the row count. Each task passes on its own first n rows below it, and these are
    merged. The result does not depend on partitioning or row order.
    """
    hashed = df.withColumn(HASH_COL, seeded_hash(quoted(key), seed))
    total = df.count()
    share = (2 * n + 64) / max(total, 1)
    below = hashed
    while share < 1.0:
        below = hashed.where(F.col(HASH_COL) < F.lit(int(2**HASH_BITS * share)))
        if below.count() >= n:
            break
        share *= 4
    else:
        below = hashed
    order = [HASH_COL, *_order_columns(df, [key])]
    return below.orderBy(*[quoted(c).asc_nulls_last() for c in order]).limit(n).drop(HASH_COL)

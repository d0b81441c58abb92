"""Exact and approximate quantiles that scale past one task's memory.

``F.percentile`` keeps every distinct value of a group in one aggregation buffer, and
the final merge of a whole column happens in a single task. ``exact_quantiles`` instead:

1. counts each distinct value per group (map-side combined, so a value that holds a
   third of all rows is a single row after the partial aggregate);
2. range-partitions those (group, value, count) rows, so each task sorts one contiguous
   slice of the value order;
3. turns per-slice totals (a table of at most partitions + groups rows) into rank offsets
   with a window, and adds a running count inside each slice;
4. keeps the rows whose rank interval holds a wanted order statistic and interpolates.

The result is the pandas / numpy "linear" quantile: position q (m - 1) between the two
neighbouring order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.session import checkpoint


def slice_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; one copy of each key is kept."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[quoted(c).alias(f"__r_{c}") if c in keys else quoted(c) for c in right.columns])
    cond = None
    for k in keys:
        part = quoted(k).eqNullSafe(F.col(f"`__r_{k}`"))
        cond = part if cond is None else cond & part
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.withColumns({k: F.coalesce(quoted(k), F.col(f"`__r_{k}`")) for k in keys})
    return joined.drop(*[f"__r_{k}" for k in keys])


def range_slices(df: DataFrame, order: Sequence, partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and tag each row with its slice number ``_part``.

    Two consumers of the slices (per-slice totals and per-row running counts) must see the
    same range bounds, and Spark samples new bounds whenever it plans the exchange again. So
    the slices are written once, and both read them from there.
    """
    ranged = df.repartitionByRange(slice_count(df, partitions), *order).withColumn("_part", F.spark_partition_id())
    return checkpoint(ranged, "slices")


def _slice_ranks(df: DataFrame, value: str, by: list[str], partitions: int | None):
    """Distinct values with their rank interval, plus the slice table they came from.

    Returns ``(ranked, slices)``: ranked holds (by..., _part, _v, _cnt, _start, _end, _n);
    slices holds (by..., _part, _off, _ptot, _n), at most partitions + groups rows.
    """
    v = quoted(value).cast("double")
    base = df.select(*[quoted(b) for b in by], v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    freq = base.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = range_slices(freq, [*by, "_v"], partitions)
    slice_totals = ranged.groupBy(*by, "_part").agg(F.sum("_cnt").alias("_ptot"))
    group_w = Window.partitionBy(*by) if by else Window.partitionBy()
    running = group_w.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slice_totals.select(
        *by,
        "_part",
        (F.sum("_ptot").over(running) - F.col("_ptot")).alias("_off"),
        "_ptot",
        F.sum("_ptot").over(group_w).alias("_n"),
    )
    within = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = [*by, "_part"]
    joined = null_safe_join(ranged, slices.drop("_ptot"), keys)
    ranked = joined.withColumn("_end", F.col("_off") + F.sum("_cnt").over(within))
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_cnt")).drop("_off")
    return ranked, slices


def position(q: Column, n: Column) -> Column:
    """q (n - 1); whole where only the rounding of q keeps it from being so, as with q = j / (n - 1)."""
    exact = q * (n - 1)
    return F.when(F.abs(exact - F.rint(exact)) < 1e-9, F.rint(exact)).otherwise(exact)


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], most: int = 100_000) -> DataFrame:
    """Join ``rows`` with a table of one row per group.

    The group table is computed once and counted. Up to ``most`` groups are broadcast, so that
    a few large groups don't shuffle all rows to a few tasks; more groups are joined by key.
    """
    groups = checkpoint(groups, "groups")
    return null_safe_join(rows, F.broadcast(groups) if groups.count() <= most else groups, keys)


def value_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Distinct (by..., _v) with ``_cnt`` copies, ``_start`` / ``_end`` (0-based rank
    interval [start, end) of the value within its group) and ``_n`` (group size).

    NULL and NaN values are left out; NULL group keys form their own group.
    """
    ranked, _ = _slice_ranks(df, value, list(by), partitions)
    return ranked.drop("_part")


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Returns ``(by..., q, value)`` with one row per group that has values and per q.
    The wanted ranks (two per level) are first placed in their range slice using the
    small slice table; the value rows are then matched on (group, slice), an equi-join
    whose work is spread evenly over the slices.
    """
    by = list(by)
    qs = [float(q) for q in qs]
    ranked, slices = _slice_ranks(df, value, by, partitions)
    groups = slices.groupBy(*by).agg(F.max("_n").alias("_n")) if by else slices.agg(F.max("_n").alias("_n"))
    levels = F.array(*[F.lit(q) for q in qs])
    targets = groups.select(*by, "_n", F.posexplode(levels).alias("_qi", "_q"))
    pos = position(F.col("_q"), F.col("_n"))
    targets = targets.select(
        *by,
        "_qi",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("role"), F.floor(pos).alias("r")),
                F.struct(F.lit(1).alias("role"), F.ceil(pos).alias("r")),
            )
        ).alias("_t"),
    ).select(*by, "_qi", F.col("_t.role").alias("_role"), F.col("_t.r").alias("_r"))
    s = slices.select(*[quoted(b).alias(f"__s_{b}") for b in by], F.col("_part").alias("_spart"), F.col("_off").alias("_soff"), F.col("_ptot").alias("_sptot"))
    cond = (F.col("_r") >= F.col("_soff")) & (F.col("_r") < F.col("_soff") + F.col("_sptot"))
    for b in by:
        cond = cond & quoted(b).eqNullSafe(F.col(f"`__s_{b}`"))
    placed = targets.join(s, cond).select(*by, "_qi", "_role", "_r", F.col("_spart").alias("_part"))
    hits = null_safe_join(ranked, placed, [*by, "_part"]).where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end")))
    agg = hits.groupBy(*by, "_qi").agg(
        F.max(F.when(F.col("_role") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_role") == 1, F.col("_v"))).alias("_hi"),
        F.max("_n").alias("_n"),
    )
    q_col = F.element_at(levels, F.col("_qi") + 1)
    frac = position(q_col, F.col("_n")) - F.floor(position(q_col, F.col("_n")))
    value_col = F.when(frac == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac)
    return agg.select(*by, q_col.alias("q"), value_col.alias("value"))


def quantiles_long(
    df: DataFrame,
    columns: Sequence[str],
    qs: Sequence[float],
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of several columns: ``(by..., column_name, q, value)``."""
    long = to_long(df, columns, by)
    return exact_quantiles(long, "value", qs, [*by, "column_name"], partitions)


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``columns`` to ``(by..., column_name, value double)``; NaN becomes NULL."""
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.nanvl(quoted(c).cast("double"), F.lit(None).cast("double")).alias("value"))
        for c in columns
    ]
    return df.select(*[quoted(b) for b in by], F.explode(F.array(*pairs)).alias("_kv")).select(
        *[quoted(b) for b in by], "_kv.column_name", "_kv.value"
    )


def approx_quantiles_long(
    df: DataFrame,
    columns: Sequence[str],
    qs: Sequence[float],
    rank_error: float = 0.001,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate quantiles from Spark's Greenwald-Khanna sketch.

    ``percentile_approx`` with accuracy A keeps the rank error within m / A; A is set to
    ten times 1 / ``rank_error`` for margin. Each value returned is one of the column's
    values, and the sketch state is bounded by A, not by the rows.
    """
    accuracy = int(round(10.0 / rank_error))
    long = to_long(df, columns, by).where(F.col("value").isNotNull())
    agg = long.groupBy(*by, "column_name").agg(
        F.percentile_approx("value", [float(q) for q in qs], accuracy).alias("_vals")
    )
    return agg.select(
        *by,
        "column_name",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_vals").alias("value"))).alias(
            "_i", "_z"
        ),
    ).select(*by, "column_name", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))

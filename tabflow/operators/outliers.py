"""Tukey fences and the operators built on them.

Fences are fitted with one exact-quantile job over all listed columns and collected as
a small table (two numbers per column); applying them is a projection or a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.operators.quantiles import approx_quantiles_long, quantiles_long

FENCE_COLUMNS = ["column_name", "q1", "q3", "iqr", "upper", "lower"]


def iqr_bounds(df: DataFrame, cols: Sequence[str], multiplier: float = 1.5) -> DataFrame:
    """One row per column: q1, q3 (interpolated), iqr, upper = q3 + m iqr, lower = q1 - m iqr."""
    q = quantiles_long(df, cols, [0.25, 0.75])
    wide = q.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    out = names.join(wide, "column_name", "left").orderBy("_ord")
    iqr = F.col("q3") - F.col("q1")
    return out.select(
        "column_name",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q3") + F.lit(multiplier) * iqr).alias("upper"),
        (F.col("q1") - F.lit(multiplier) * iqr).alias("lower"),
    )


def approx_iqr_bounds(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001, multiplier: float = 1.5) -> DataFrame:
    """Fences from approximate quartiles (bounded sketch state), for screening at scale."""
    q = approx_quantiles_long(df, cols, [0.25, 0.75], rank_error)
    wide = q.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    out = names.join(wide, "column_name", "left").orderBy("_ord")
    iqr = F.col("q3") - F.col("q1")
    return out.select(
        "column_name",
        "q1",
        "q3",
        (F.col("q3") + F.lit(multiplier) * iqr).alias("upper"),
        (F.col("q1") - F.lit(multiplier) * iqr).alias("lower"),
    )


def fit_fences(df: DataFrame, cols: Sequence[str], multiplier: float = 1.5) -> dict[str, tuple[float | None, float | None]]:
    """``{column: (lower, upper)}`` collected to the driver (fitted state)."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in iqr_bounds(df, cols, multiplier).collect()}


def remove_outliers(
    df: DataFrame,
    cols: Sequence[str],
    multiplier: float = 1.5,
    counts: Observation | None = None,
) -> DataFrame:
    """Drop a row if any listed column is strictly outside its fences.

    All fences come from the input, once. NULLs and values on a fence stay. ``counts`` receives
    the rows ``before`` and ``after`` when the result is first computed, without a scan of its own.
    """
    fences = fit_fences(df, cols, multiplier)
    outside = F.lit(False)
    for c in cols:
        lower, upper = fences[c]
        if lower is None:
            continue
        v = quoted(c)
        outside = outside | F.coalesce((v < F.lit(lower)) | (v > F.lit(upper)), F.lit(False))
    if counts is not None:
        df = df.observe(counts, F.count(F.lit(1)).alias("before"), F.count_if(~outside).alias("after"))
    return df.where(~outside)


def upper_outlier_distance(df: DataFrame, cols: Sequence[str], multiplier: float = 1.5, suffix: str = "_outliers_upper") -> DataFrame:
    """Adds ``<col><suffix> = max(x - upper, 0)``; NULL stays NULL."""
    fences = fit_fences(df, cols, multiplier)
    exprs = {}
    for c in cols:
        upper = fences[c][1]
        v = quoted(c).cast("double")
        exprs[f"{c}{suffix}"] = F.when(v.isNotNull(), F.greatest(v - F.lit(upper), F.lit(0.0))) if upper is not None else F.lit(None).cast("double")
    return df.withColumns(exprs)


def classify_against_fences(df: DataFrame, key: str, cols: Sequence[str], multiplier: float = 1.5) -> DataFrame:
    """One row per (key, column): value and side ('above', 'below', 'on_fence', 'inside')."""
    fences = fit_fences(df, cols, multiplier)
    pairs = []
    for c in cols:
        lower, upper = fences[c]
        v = quoted(c).cast("double")
        side = (
            F.when(v.isNull(), F.lit(None))
            .when(v > F.lit(upper), F.lit("above"))
            .when(v < F.lit(lower), F.lit("below"))
            .when((v == F.lit(upper)) | (v == F.lit(lower)), F.lit("on_fence"))
            .otherwise(F.lit("inside"))
        )
        pairs.append(F.struct(F.lit(c).alias("column_name"), v.alias("value"), side.cast("string").alias("side")))
    return df.select(quoted(key), F.explode(F.array(*pairs)).alias("_p")).select(
        quoted(key), "_p.column_name", "_p.value", "_p.side"
    )


def cap_upper(df: DataFrame, cols: Sequence[str], multiplier: float = 1.5, suffix: str = "_capped") -> DataFrame:
    """Adds ``<col><suffix>``: the upper fence where the value is above it, else the value."""
    fences = fit_fences(df, cols, multiplier)
    exprs = {}
    for c in cols:
        upper = fences[c][1]
        v = quoted(c).cast("double")
        exprs[f"{c}{suffix}"] = F.when(v > F.lit(upper), F.lit(upper)).otherwise(v) if upper is not None else v
    return df.withColumns(exprs)

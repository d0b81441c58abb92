"""Sparse-column and sparse-row removal, and imputation fitted on train only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import present, quoted
from tabflow.operators.quantiles import exact_quantiles


@dataclass
class SparseDrop:
    """Fitted state of ``drop_sparse``: the thresholds and the surviving columns."""

    rows: int
    column_threshold: int
    kept_columns: list[str]
    row_threshold: int


def present_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column count of values that are neither NULL nor NaN (one pass)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(present(df, c)).alias(f"__c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs).first()
    return int(row["__rows"]), {c: int(row[f"__c{i}"]) for i, c in enumerate(df.columns)}


def fit_drop_sparse(df: DataFrame, prop_required_columns: float = 0.5, prop_required_rows: float = 0.75) -> SparseDrop:
    """Thresholds are shares present; Python's half-to-even ``round`` sets them."""
    rows, counts = present_counts(df)
    col_threshold = int(round(prop_required_columns * rows, 0))
    kept = [c for c in df.columns if counts[c] >= col_threshold]
    row_threshold = int(round(prop_required_rows * len(kept), 0))
    return SparseDrop(rows, col_threshold, kept, row_threshold)


def n_present(df: DataFrame, cols: Sequence[str]):
    total = F.lit(0)
    for c in cols:
        total = total + present(df, c).cast("int")
    return total


def apply_drop_sparse(df: DataFrame, state: SparseDrop) -> DataFrame:
    kept = df.select(*[quoted(c) for c in state.kept_columns])
    if not state.kept_columns:
        return kept
    return kept.where(n_present(kept, state.kept_columns) >= F.lit(state.row_threshold))


def drop_sparse(df: DataFrame, prop_required_columns: float = 0.5, prop_required_rows: float = 0.75) -> tuple[DataFrame, SparseDrop]:
    """Keep columns with at least round(p_col rows) values, then rows with at least
    round(p_row kept columns) values among the kept columns."""
    state = fit_drop_sparse(df, prop_required_columns, prop_required_rows)
    return apply_drop_sparse(df, state), state


def data_prep(
    df: DataFrame,
    cols_to_remove: Sequence[str] = (),
    prop_required_columns: float = 0.5,
    prop_required_rows: float = 0.75,
) -> tuple[DataFrame, SparseDrop]:
    """Drop named columns, then sparse columns and rows."""
    missing = [c for c in cols_to_remove if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop unknown columns: {missing}")
    return drop_sparse(df.drop(*cols_to_remove), prop_required_columns, prop_required_rows)


IMPUTE_STRATEGIES = ("mean", "median", "most_frequent", "constant")


def fit_impute(
    df: DataFrame,
    cols: Sequence[str],
    strategy: str = "mean",
    missing_value: float | None = -1,
    fill_value: float = 0.0,
    train_filter=None,
) -> dict[str, float | None]:
    """Per-column fill value fitted on the rows of ``train_filter`` (all rows when None).

    ``missing_value`` marks the cells to fill (NULL when None); those cells are left out
    of the statistic. Strategies: mean, median (interpolated), most frequent (smallest on
    ties), constant. A column with nothing to learn from maps to None (left as is).
    """
    if strategy not in IMPUTE_STRATEGIES:
        raise ValueError(strategy)
    if strategy == "constant":
        return {c: float(fill_value) for c in cols}
    fit_rows = df if train_filter is None else df.where(train_filter)
    out: dict[str, float | None] = {}
    for c in cols:
        v = quoted(c).cast("double")
        known = v.isNotNull() & ~F.isnan(v)
        if missing_value is not None:
            known = known & (v != F.lit(float(missing_value)))
        vals = fit_rows.select(v.alias("_v")).where(known)
        if strategy == "mean":
            out[c] = vals.agg(F.avg("_v")).first()[0]
        elif strategy == "median":
            rows = exact_quantiles(vals, "_v", [0.5]).collect()
            out[c] = rows[0]["value"] if rows else None
        else:
            top = vals.groupBy("_v").count().orderBy(F.desc("count"), F.asc("_v")).limit(1).collect()
            out[c] = top[0]["_v"] if top else None
    return out


def apply_impute(df: DataFrame, fills: dict[str, float | None], missing_value: float | None = -1) -> DataFrame:
    exprs = {}
    for c, value in fills.items():
        if value is None:
            continue
        cur = quoted(c)
        is_gap = cur.isNull() if missing_value is None else (cur == F.lit(missing_value))
        exprs[c] = F.when(is_gap, F.lit(value).cast(df.schema[c].dataType)).otherwise(cur)
    return df.withColumns(exprs) if exprs else df

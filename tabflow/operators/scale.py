"""Scalers fitted on one set of rows (train) and applied to all, as literal expressions.

Fitted state is a few numbers per column. A zero divisor (constant column) is replaced
by 1, so a constant column scales to 0 rather than failing or becoming NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import quoted
from tabflow.operators.quantiles import quantiles_long


@dataclass
class AffineScaler:
    """x -> (x - shift) / divisor per column."""

    shift: dict[str, float | None]
    divisor: dict[str, float | None]


def _safe(d):
    return 1.0 if d is None or d == 0 else d


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> AffineScaler:
    aggs = []
    for i, c in enumerate(cols):
        v = F.nanvl(quoted(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    row = df.agg(*aggs).first()
    shift, div = {}, {}
    for i, c in enumerate(cols):
        mn, mx = row[f"mn{i}"], row[f"mx{i}"]
        shift[c] = mn
        div[c] = _safe(None if mn is None else mx - mn)
    return AffineScaler(shift, div)


def fit_standard(df: DataFrame, cols: Sequence[str]) -> AffineScaler:
    aggs = []
    for i, c in enumerate(cols):
        v = F.nanvl(quoted(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return AffineScaler({c: row[f"m{i}"] for i, c in enumerate(cols)}, {c: _safe(row[f"s{i}"]) for i, c in enumerate(cols)})


def fit_robust(df: DataFrame, cols: Sequence[str]) -> AffineScaler:
    q = {(r["column_name"], r["q"]): r["value"] for r in quantiles_long(df, cols, [0.25, 0.5, 0.75]).collect()}
    shift, div = {}, {}
    for c in cols:
        q1, med, q3 = q.get((c, 0.25)), q.get((c, 0.5)), q.get((c, 0.75))
        shift[c] = med
        div[c] = _safe(None if q1 is None else q3 - q1)
    return AffineScaler(shift, div)


def apply_affine(df: DataFrame, state: AffineScaler, suffix: str = "") -> DataFrame:
    exprs = {}
    for c, shift in state.shift.items():
        v = quoted(c).cast("double")
        exprs[f"{c}{suffix}"] = F.lit(None).cast("double") if shift is None else (v - F.lit(shift)) / F.lit(state.divisor[c])
    return df.withColumns(exprs)


def apply_minmax(df: DataFrame, state: AffineScaler, suffix: str = "") -> DataFrame:
    return apply_affine(df, state, suffix)


QUANTILE_LEVELS = 1000


def fit_quantile(df: DataFrame, cols: Sequence[str], n_levels: int = QUANTILE_LEVELS) -> dict[str, np.ndarray]:
    """Fitted quantiles per column: m = min(n_levels, n) levels j / (m - 1)."""
    counts = df.agg(*[F.count(F.nanvl(quoted(c).cast("double"), F.lit(None).cast("double"))).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    number = {c: min(n_levels, int(counts[f"n{i}"])) for i, c in enumerate(cols)}
    out = {c: np.array([]) for c in cols}
    for m in sorted(set(number.values()) - {0}):  # one job for all columns with as many levels
        levels = [j / (m - 1) for j in range(m)] if m > 1 else [0.0]
        rows = quantiles_long(df, [c for c in cols if number[c] == m], levels).collect()
        values = {(r["column_name"], float(r["q"])): r["value"] for r in rows}
        for c in [c for c in cols if number[c] == m]:
            out[c] = np.array([values[c, q] for q in levels], dtype="float64")
    return out


def quantile_map(x: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Map x to [0, 1] through fitted quantiles.

    A value equal to a run of quantiles gets the middle of the run's levels; the smallest
    quantile maps to 0 and the largest to 1, a constant column to 0. Between two distinct
    quantiles the level rises from the highest of the one to the lowest of the next.
    """
    m = len(quantiles)
    if m == 0:
        return np.full(len(x), np.nan)
    distinct, first = np.unique(quantiles, return_index=True)
    last = np.append(first[1:], m) - 1
    low, high = first / max(m - 1, 1), last / max(m - 1, 1)
    middle = (low + high) / 2
    middle[-1], middle[0] = 1.0, 0.0
    known = np.clip(x, distinct[0], distinct[-1])
    at = np.minimum(np.searchsorted(distinct, known), len(distinct) - 1)
    under = np.maximum(at - 1, 0)
    share = (known - distinct[under]) / np.where(at > under, distinct[at] - distinct[under], 1.0)
    between = high[under] + share * (low[at] - high[under])
    out = np.where(distinct[at] == known, middle[at], between)
    return np.where(x > distinct[-1], 1.0, np.where(np.isnan(x), np.nan, out))


def _quantile_udf(qs: list[float]):
    fitted = np.asarray(qs, dtype="float64")

    def mapper(s: pd.Series) -> pd.Series:
        return pd.Series(quantile_map(s.astype("float64").to_numpy(), fitted))

    return F.pandas_udf(mapper, T.DoubleType())


def apply_quantile(df: DataFrame, fitted: dict[str, np.ndarray]) -> DataFrame:
    """Apply fitted quantiles with an Arrow-batched pandas UDF (vectorised interpolation)."""
    return df.withColumns({c: _quantile_udf(qs.tolist())(quoted(c).cast("double")) for c, qs in fitted.items()})

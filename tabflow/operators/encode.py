"""Categorical indicators and polynomial terms as named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.operators.regression import polynomial_terms

MAX_LEVELS = 1000


def fit_levels(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-NULL levels of ``col``; raises past ``max_levels`` levels, so the
    fitted state (and the width of the encoded frame) stays bounded."""
    levels = [r[0] for r in df.select(quoted(col)).where(quoted(col).isNotNull()).distinct().limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return sorted(levels)


def one_hot(df: DataFrame, col: str, levels: Sequence | None = None, drop_first: bool = True, prefix: str | None = None) -> DataFrame:
    """0/1 column per level (all but the first in sort order with ``drop_first``); NULL
    gives all zeros; the source column is kept. Columns are named ``<prefix>_<level>``."""
    levels = list(levels) if levels is not None else fit_levels(df, col)
    keep = levels[1:] if drop_first else levels
    name = col if prefix is None else prefix
    return df.withColumns({f"{name}_{lv}": F.coalesce((quoted(col) == F.lit(lv)).cast("int"), F.lit(0)) for lv in keep})


def polynomial_features(df: DataFrame, features: Sequence[str], degree: int = 2, bias: bool = True) -> DataFrame:
    """Adds the bias, square and pairwise-product terms of ``features`` as named columns
    (``1``, ``a^2``, ``a b``); the linear terms are the features themselves."""
    terms = polynomial_terms(list(features), degree)
    exprs = {}
    if bias:
        exprs["1"] = F.lit(1.0)
    for name, col in zip(terms.names, terms.columns()):
        if name not in features:
            exprs[name] = col
    return df.withColumns(exprs)

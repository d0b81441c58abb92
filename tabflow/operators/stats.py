"""Hypothesis tests and univariate / recursive feature selection.

All statistics come from one aggregate of co-moments over the rows; p-values are
evaluated on the driver from the resulting handful of numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.functions.distributions import f_upper_p, t_two_sided_p
from tabflow.operators.regression import linear_terms, min_norm_solve, moments


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of x and y with its two-sided p-value (n - 2 degrees of freedom)."""
    xv, yv = quoted(x).cast("double"), quoted(y).cast("double")
    row = df.agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
    ).first()
    n = int(row["n"] or 0)
    r = p = None
    if n >= 2 and row["sxx"] and row["syy"] and row["sxx"] > 0 and row["syy"] > 0:
        r = max(-1.0, min(1.0, row["sxy"] / math.sqrt(row["sxx"] * row["syy"])))
        if abs(r) >= 1.0:
            p = 0.0
        elif n > 2:
            t = r * math.sqrt((n - 2) / (1.0 - r * r))
            p = t_two_sided_p(t, n - 2)
    return df.sparkSession.createDataFrame(
        [(x, y, n, r, p)], "x_column string, y_column string, n bigint, r double, p_value double"
    )


def anova_oneway(df: DataFrame, flag: str, value: str, levels: tuple = (1, 0)) -> DataFrame:
    """One-way ANOVA of ``value`` between the rows with ``flag`` = levels[0] and levels[1]."""
    v = quoted(value).cast("double")
    g = df.where(quoted(flag).isin(list(levels)) & v.isNotNull()).groupBy(quoted(flag).alias("_g")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("m"), F.var_pop(v).alias("vp")
    )
    stats = {r["_g"]: r for r in g.collect()}
    a, b = stats.get(levels[0]), stats.get(levels[1])
    n1 = int(a["n"]) if a else 0
    n0 = int(b["n"]) if b else 0
    f = p = None
    if n1 > 0 and n0 > 0:
        n = n1 + n0
        grand = (a["m"] * n1 + b["m"] * n0) / n
        between = n1 * (a["m"] - grand) ** 2 + n0 * (b["m"] - grand) ** 2
        within = n1 * a["vp"] + n0 * b["vp"]
        if within > 0 and n > 2:
            f = (between / 1.0) / (within / (n - 2))
            p = f_upper_p(f, 1.0, n - 2.0)
    return df.sparkSession.createDataFrame(
        [(n1, n0, f, p)], "n_pool bigint, n_no_pool bigint, f_statistic double, p_value double"
    )


def f_scores(df: DataFrame, features: Sequence[str], target: str) -> list[tuple[str, float]]:
    """Univariate F = r^2 (n - 2) / (1 - r^2) per feature; a constant feature scores 0."""
    m = moments(df, linear_terms(features), target)
    out = []
    for j, f in enumerate(features):
        sxx, syy, sxy = m.sxx[j, j], m.syy, m.sxy[j]
        if sxx <= 1e-12 * max(1.0, abs(sxx)) or syy <= 0:
            out.append((f, 0.0))
            continue
        r = sxy / math.sqrt(sxx * syy)
        r2 = min(r * r, 1.0)
        score = math.inf if r2 >= 1.0 else r2 * (m.n - 2) / (1.0 - r2)
        out.append((f, score))
    return out


def kbest_rank(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    scores = f_scores(df, features, target)
    order = sorted(range(len(scores)), key=lambda i: (-scores[i][1], i))
    rank = {scores[i][0]: r + 1 for r, i in enumerate(order)}
    rows = [(f, rank[f], float(s)) for f, s in scores]
    return df.sparkSession.createDataFrame(rows, "feature string, rank int, score double")


def kbest_select(df: DataFrame, features: Sequence[str], target: str, k: int) -> DataFrame:
    ranked = {r["feature"]: r["rank"] for r in kbest_rank(df, features, target).collect()}
    chosen = [f for f in features if ranked[f] <= k]
    return df.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(chosen)], "feature string, position int")


def rfe_ranks(df: DataFrame, features: Sequence[str], target: str) -> dict[str, int]:
    """Recursive elimination by smallest absolute least-squares coefficient.

    One cross-product aggregate on Spark; every round solves a sub-matrix of it.
    """
    m = moments(df, linear_terms(features), target)
    remaining = list(range(len(features)))
    ranks = {}
    while len(remaining) > 1:
        sub = np.ix_(remaining, remaining)
        beta = min_norm_solve(m.sxx[sub], m.sxy[remaining])
        mags = np.abs(beta)
        drop = min(range(len(remaining)), key=lambda i: (mags[i], remaining[i]))
        ranks[features[remaining[drop]]] = len(remaining)
        remaining.pop(drop)
    ranks[features[remaining[0]]] = 1
    return ranks


def rfe_rank(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    ranks = rfe_ranks(df, features, target)
    return df.sparkSession.createDataFrame([(f, ranks[f]) for f in features], "feature string, rank int")


def rfe_select(df: DataFrame, features: Sequence[str], target: str, k: int) -> DataFrame:
    ranks = rfe_ranks(df, features, target)
    chosen = [f for f in features if ranks[f] <= k]
    return df.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(chosen)], "feature string, position int")

"""Linear models fitted from sufficient statistics computed in one Spark aggregate.

Least squares, lasso and the Tweedie GLM all need only the cross-product sums of the
design (n, sums, X'X, X'y, y'y), whose size depends on the number of terms, never on
the rows. Spark computes them in a single aggregate with a map-side partial step; the
driver then solves a p x p system. Predictions are one projection with the fitted
coefficients as literals, and metrics are one grouped aggregate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted


@dataclass
class Terms:
    """Named design terms: each is a product of raw feature columns (empty = constant)."""

    names: list[str]
    factors: list[tuple[str, ...]]

    def columns(self) -> list[Column]:
        out = []
        for fac in self.factors:
            expr = F.lit(1.0)
            for f in fac:
                expr = expr * quoted(f).cast("double")
            out.append(expr)
        return out


def linear_terms(features: Sequence[str]) -> Terms:
    return Terms(list(features), [(f,) for f in features])


def polynomial_terms(features: Sequence[str], degree: int = 2) -> Terms:
    """Every distinct product of 1 to ``degree`` features, named like ``a``, ``a^2`` and ``a b``."""
    factors = [f for d in range(1, degree + 1) for f in combinations_with_replacement(features, d)]
    return Terms([" ".join(f if n == 1 else f"{f}^{n}" for f, n in Counter(fac).items()) for fac in factors], factors)


@dataclass
class Moments:
    """Sufficient statistics of a (weighted) least-squares problem."""

    n: float
    mean_x: np.ndarray
    mean_y: float
    sxx: np.ndarray  # centred cross products
    sxy: np.ndarray
    syy: float

    def part(self, keep: Sequence[int]) -> Moments:
        """The same sums for some of the terms."""
        return Moments(self.n, self.mean_x[keep], self.mean_y, self.sxx[np.ix_(keep, keep)], self.sxy[keep], self.syy)


def _partial_cross_products(p: int):
    """Per-partition sums [w, w y, w y^2, w x (p), w x y (p), w x x' (p*p)] as one row."""
    import pandas as pd

    width = 3 + 2 * p + p * p

    def run(batches):
        acc = np.zeros(width)
        for pdf in batches:
            arr = pdf.to_numpy(dtype="float64")
            if arr.size == 0:
                continue
            x, y, w = arr[:, :p], arr[:, p], arr[:, p + 1]
            wx = x * w[:, None]
            acc[0] += w.sum()
            acc[1] += (w * y).sum()
            acc[2] += (w * y * y).sum()
            acc[3 : 3 + p] += wx.sum(axis=0)
            acc[3 + p : 3 + 2 * p] += wx.T @ y
            acc[3 + 2 * p :] += (wx.T @ x).ravel()
        yield pd.DataFrame({"_i": np.arange(width, dtype="int32"), "_s": acc})

    return run


def moments(df: DataFrame, terms: Terms, target: str, weight: Column | None = None) -> Moments:
    """One pass over the rows with a target and every term present.

    Each task sums its rows' cross products with numpy (Arrow batches in, one small
    vector out); Spark adds the per-task vectors by position. The result has
    (p + 2)^2 numbers whatever the row count.
    """
    xs = terms.columns()
    y = quoted(target).cast("double")
    w = weight if weight is not None else F.lit(1.0)
    p = len(xs)
    cols = [x.alias(f"x{i}") for i, x in enumerate(xs)] + [y.alias("y"), w.alias("w")]
    base = df.select(*cols).na.drop()
    partial = base.mapInPandas(_partial_cross_products(p), "_i int, _s double")
    total = np.zeros(3 + 2 * p + p * p)
    for r in partial.groupBy("_i").agg(F.sum("_s").alias("_s")).collect():
        total[r["_i"]] = r["_s"]
    n = float(total[0])
    if n == 0:
        return Moments(0.0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0)
    mx = total[3 : 3 + p] / n
    my = total[1] / n
    xy = total[3 + p : 3 + 2 * p]
    xx = total[3 + 2 * p :].reshape(p, p)
    xx = 0.5 * (xx + xx.T)
    sxx = xx - n * np.outer(mx, mx)
    sxy = xy - n * mx * my
    syy = total[2] - n * my * my
    return Moments(n, mx, my, sxx, sxy, syy)


def min_norm_solve(sxx: np.ndarray, sxy: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of the centred normal equations, columns equilibrated first.

    A constant term (zero variance) gets coefficient 0; exactly collinear terms share
    their effect, so predictions are the unique least-squares fit.
    """
    p = len(sxy)
    if p == 0:
        return np.zeros(0)
    d = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    live = d > 1e-12 * max(1.0, float(d.max()) if d.size else 1.0)
    beta = np.zeros(p)
    if not live.any():
        return beta
    dl = d[live]
    a = sxx[np.ix_(live, live)] / np.outer(dl, dl)
    b = sxy[live] / dl
    sol, *_ = np.linalg.lstsq(a, b, rcond=rcond)
    beta[live] = sol / dl
    return beta


@dataclass
class LinearModel:
    name: str
    terms: Terms
    coef: np.ndarray
    intercept: float
    info: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, x in zip(self.coef, self.terms.columns()):
            if c != 0.0:
                expr = expr + F.lit(float(c)) * x
        return expr

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())


def fit_ols(df: DataFrame, terms: Terms, target: str, name: str = "ols", sums: Moments | None = None) -> LinearModel:
    """Least squares with intercept; ``sums`` spares the pass over the rows."""
    m = sums or moments(df, terms, target)
    beta = min_norm_solve(m.sxx, m.sxy)
    return LinearModel(name, terms, beta, float(m.mean_y - m.mean_x @ beta), {"n": m.n})


def fit_lasso(df: DataFrame, terms: Terms, target: str, alpha: float = 1.0, tol: float = 1e-13, max_sweeps: int = 200_000, name: str = "lasso", sums: Moments | None = None) -> LinearModel:
    """Minimises SSE / (2n) + alpha sum |w| with an unpenalised intercept, by cyclic
    coordinate descent on the centred Gram matrix (exact for the lasso objective).
    ``sums`` spares the pass over the rows."""
    m = sums or moments(df, terms, target)
    p = len(terms.names)
    w = np.zeros(p)
    if m.n == 0:
        return LinearModel(name, terms, w, 0.0)
    g = m.sxx / m.n
    c = m.sxy / m.n
    scale = max(1e-300, float(np.max(np.abs(c))) if p else 1.0)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - w[j]) * g[j, j])
            w[j] = new
        if biggest <= tol * scale:
            break
    else:
        raise RuntimeError(f"the lasso has not converged after {max_sweeps} sweeps")
    return LinearModel(name, terms, w, float(m.mean_y - m.mean_x @ w), {"n": m.n, "alpha": alpha})


def lasso_path(m: Moments, tol: float = 1e-10) -> list[tuple[float, np.ndarray]]:
    """``(penalty, coefficients)`` wherever a coefficient of the lasso turns from or to zero, then at 0.

    Least-angle regression on the cross products. As the penalty falls, the coefficients in the
    model move on a line that keeps the features' products with the residuals at the penalty.
    The next step is where another feature's product reaches it, or a coefficient reaches zero.
    Penalties are those of ``fit_lasso``. A constant feature stays out, and so does one that
    others in the model determine.
    """
    p = len(m.sxy)
    if not m.n:
        return []
    gram, product = m.sxx / m.n, m.sxy / m.n
    live = np.diag(m.sxx) > tol * max(1.0, float(np.diag(m.sxx).max(initial=0.0)))
    w, signs, inside = np.zeros(p), np.zeros(p), np.zeros(p, bool)
    alpha = top = float(np.abs(product[live]).max(initial=0.0))
    path = []
    for _ in range(3**p):
        if alpha <= tol * top:
            break
        left = product - gram @ w
        new = live & ~inside & (np.abs(left) >= alpha - tol * top)
        if path and path[-1][2].any():
            new &= ~path[-1][2]  # a coefficient that has just reached zero leaves
        for j in np.flatnonzero(new):
            both = np.flatnonzero(inside | (np.arange(p) == j))
            if np.linalg.matrix_rank(gram[np.ix_(both, both)], tol=tol * np.diag(gram).max(), hermitian=True) == len(both):
                inside[j], signs[j] = True, np.sign(left[j])
            else:
                live[j] = False
        path.append((alpha, w.copy(), np.zeros(p, bool)))
        at = np.flatnonzero(inside)
        move = np.zeros(p)
        move[at] = np.linalg.solve(gram[np.ix_(at, at)], signs[at])
        pull = gram @ move
        steps = np.full((3, p), np.inf)
        out = live & ~inside
        for row, sign in enumerate((1.0, -1.0)):  # the gap to the penalty, and how fast it closes
            gap, speed = np.maximum(alpha - sign * left, 0.0), 1.0 - sign * pull
            ok = out & (speed > tol)
            steps[row, ok] = gap[ok] / speed[ok]
        back = inside & (w * move < 0)
        steps[2, back] = -w[back] / move[back]
        step = min(alpha, float(steps.min()))
        w = w + step * move
        gone = steps[2] <= step * (1 + tol)
        w[gone], inside[gone] = 0.0, False
        path[-1] = (*path[-1][:2], gone)
        alpha -= step
    else:
        raise RuntimeError("the lasso path has not reached its end")
    return [(a, v) for a, v, _ in path] + [(0.0, w)]


def rmse_of(m: Moments, w: np.ndarray, intercept: float) -> float | None:
    """Root mean squared error of a linear model over the rows behind ``m``."""
    if not m.n:
        return None
    shift = m.mean_y - m.mean_x @ w - intercept
    return float(np.sqrt(max((m.syy - 2 * w @ m.sxy + w @ m.sxx @ w) / m.n + shift**2, 0.0)))


def poisson_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each key is drawn in each resample: Poisson numbers of mean 1, fixed by key and resample."""
    h = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(multiplier)
    uniform = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    up_to = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])
    return np.searchsorted(up_to, uniform.ravel(), side="right").reshape(uniform.shape).astype(float)


def bootstrap_coefficients(df: DataFrame, terms: Terms, target: str, key: str, m: Moments, replicates: int = 1000) -> np.ndarray:
    """Least-squares coefficients of resamples of the keys, one row per resample; ``m`` are the moments of ``df``.

    All resamples share one scan: a key's rows count as often as the key is drawn, so each task
    adds the rows' cross products under every resample's weights. What a task returns has a fixed
    size; sixteen tasks add these up before the driver solves the small systems.
    """
    p = len(terms.names)
    first, second = np.triu_indices(p + 2)
    centre = np.append(m.mean_x, m.mean_y)

    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((replicates, len(first)))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for lo in range(0, batch.num_rows, 1024):
                z = np.column_stack([c[lo : lo + 1024] for c in columns[1:]]) - centre
                z = np.column_stack([np.ones(len(z)), z])
                total += poisson_weights(columns[0][lo : lo + 1024], replicates).T @ (z[:, first] * z[:, second])
        yield packed(total)

    def merged(values: Iterator[bytes]) -> np.ndarray:
        return sum((np.frombuffer(v).reshape(replicates, -1) for v in values), np.zeros((replicates, len(first))))

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(merged(v.as_py() for b in batches for v in b.column(0)))

    columns = [*terms.columns(), quoted(target).cast("double")]
    rows = df.select(F.xxhash64(quoted(key)).alias("key"), *[c.alias(f"x{i}") for i, c in enumerate(columns)]).na.drop()
    parts = rows.mapInArrow(add_rows, "sums binary").repartition(16).mapInArrow(add_sums, "sums binary")
    out = np.zeros((replicates, p))
    for i, row in enumerate(merged(bytes(r["sums"]) for r in parts.toLocalIterator())):
        s = np.zeros((p + 2, p + 2))
        s[first, second] = s[second, first] = row
        if s[0, 0] > 0:
            cross = s[1:, 1:] - np.outer(s[0, 1:], s[0, 1:]) / s[0, 0]
            out[i] = min_norm_solve(cross[:p, :p], cross[:p, p])
    return out


def triangular_factor(df: DataFrame, terms: Terms, target: str) -> np.ndarray:
    """R of the QR decomposition of [1, terms, target], over the rows that have all of them.

    Cross products square the condition number, which many polynomial terms can't afford; R
    keeps it. Each task reduces its rows to one triangle, sixteen tasks merge the triangles,
    and the driver merges what these return.
    """
    features = list(dict.fromkeys(f for fac in terms.factors for f in fac))
    places = [[features.index(f) for f in fac] for fac in terms.factors]
    width = len(places) + 2

    def merged(blocks: Iterator[np.ndarray]) -> np.ndarray:
        r = np.zeros((0, width))
        for block in blocks:
            if len(block):
                r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return r

    def design(batch: pa.RecordBatch) -> np.ndarray:
        raw = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        return np.column_stack([np.ones(len(raw)), *[raw[:, at].prod(axis=1) for at in places], raw[:, -1]])

    def triangle(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([merged(blocks).tobytes()], pa.binary())], ["r"])

    def unpack(values: list[bytes]) -> Iterator[np.ndarray]:
        return (np.frombuffer(v).reshape(-1, width) for v in values)

    rows = df.select(*[quoted(c).cast("double").alias(f"x{i}") for i, c in enumerate([*features, target])]).na.drop()
    parts = rows.mapInArrow(lambda batches: triangle(map(design, batches)), "r binary").repartition(16)
    few = parts.mapInArrow(lambda batches: triangle(r for b in batches for r in unpack(b.column(0).to_pylist())), "r binary")
    return merged(unpack([bytes(row["r"]) for row in few.collect()]))


def fit_from_factor(r: np.ndarray, terms: Terms, keep: Sequence[int], name: str = "ols") -> LinearModel:
    """Least squares on the terms ``keep`` from the R of all ``terms``.

    Of several solutions it is the one with the smallest sum of squared coefficients, the
    intercept not counted.
    """
    keep = list(keep)
    own = Terms([terms.names[i] for i in keep], [terms.factors[i] for i in keep])
    if not len(r):
        return LinearModel(name, own, np.zeros(len(keep)), 0.0)
    x = r[:, 1:-1][:, keep]
    # Below its first row R belongs to the centred columns.
    rcond = np.finfo(float).eps * max(r[0, 0] ** 2, len(keep))
    beta = np.linalg.lstsq(x[1:], r[1:, -1], rcond=rcond)[0] if len(r) > 1 else np.zeros(len(keep))
    return LinearModel(name, own, beta, float((r[0, -1] - x[0] @ beta) / r[0, 0]))


def fit_tweedie(df: DataFrame, terms: Terms, target: str, power: float = 0.0, alpha: float = 0.0, max_iter: int = 100, tol: float = 1e-10, name: str = "GLM") -> LinearModel:
    """Tweedie GLM minimising mean deviance / 2 + alpha / 2 |w|^2 (intercept unpenalised).

    The link is identity for power <= 0 and log otherwise. With the identity link each
    iteratively reweighted least-squares step is one weighted cross-product aggregate; with
    power 0 the single step is the ridge or least-squares fit.
    """
    if power > 0:
        return fit_log_tweedie(df, terms, target, [(power, alpha)], max_iter, name)[0]
    p = len(terms.names)
    y = quoted(target).cast("double")
    n_rows = df.where(y.isNotNull()).count()
    if n_rows == 0:
        return LinearModel(name, terms, np.zeros(p), 0.0)
    beta, b0 = np.zeros(p), None
    for _ in range(max_iter):
        weight = None
        if b0 is not None:
            weight = F.pow(F.greatest(LinearModel(name, terms, beta, b0).prediction(), F.lit(1e-300)), F.lit(-power))
        m = moments(df, terms, target, weight)
        new = min_norm_solve(m.sxx + alpha * n_rows * np.eye(p), m.sxy)
        new_b0 = float(m.mean_y - m.mean_x @ new)
        converged = b0 is not None and np.allclose(new, beta, rtol=tol, atol=tol) and abs(new_b0 - b0) <= tol * (1 + abs(new_b0))
        beta, b0 = new, new_b0
        if converged or power == 0:
            return LinearModel(name, terms, beta, b0, {"power": power, "alpha": alpha})
    raise RuntimeError(f"the GLM has not converged after {max_iter} steps")


def _tweedie_sums(power: float, theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Half the deviance (up to a constant), its gradient and its curvature in theta, summed over rows."""
    eta = x @ theta
    a, b = np.exp((2 - power) * eta), y * np.exp((1 - power) * eta)
    loss = (eta if power == 2 else a / (2 - power)) - (y * eta if power == 1 else b / (1 - power))
    curve = (2 - power) * a + (power - 1) * b if power <= 2 else a
    return np.concatenate([[loss.sum()], x.T @ (a - b), ((x * curve[:, None]).T @ x).ravel()])


def fit_log_tweedie(df: DataFrame, terms: Terms, target: str, grid: Sequence[tuple[float, float]], max_iter: int = 100, name: str = "GLM") -> list[LinearModel]:
    """Tweedie models with log link for each (power, alpha) of ``grid``, powers of 1 and more.

    Newton's method, with one scan per step for the whole grid: tasks sum each model's
    gradient and curvature, the driver solves for the next step and halves one that has gone
    too far. Of several solutions it finds the one with the smallest coefficients. Raises
    when the target has values that a power doesn't allow, or a fit doesn't converge.
    """
    p = len(terms.names) + 1
    rows = df.select(*[c.alias(f"x{i}") for i, c in enumerate(terms.columns())], quoted(target).cast("double").alias("y")).na.drop()
    n, low, mean = rows.agg(F.count("*"), F.min("y"), F.avg("y")).first()
    if n == 0:
        return [LinearModel(name, terms, np.zeros(p - 1), 0.0, {"power": q, "alpha": a, "log_link": True}) for q, a in grid]
    if low < 0 or mean == 0 or low == 0 and any(q >= 2 for q, _ in grid):
        raise ValueError(f"the target has values that the model doesn't allow, down to {low}")
    start = np.concatenate([[np.log(mean)], np.zeros(p - 1)])
    at = [start] * len(grid)  # the last good point of each model
    step, loss, done = [np.zeros(p)] * len(grid), [np.inf] * len(grid), [False] * len(grid)
    for _ in range(max_iter):
        tried = {i: (grid[i][0], at[i] + step[i]) for i in range(len(grid)) if not done[i]}

        def sums(batches: Iterator[pa.RecordBatch], tried=tried) -> Iterator[pa.RecordBatch]:
            total = {i: np.zeros(1 + p + p * p) for i in tried}
            for batch in batches:
                raw = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                x = np.column_stack([np.ones(len(raw)), raw[:, :-1]])
                with np.errstate(over="ignore", invalid="ignore"):
                    for i, (power, theta) in tried.items():
                        total[i] += _tweedie_sums(power, theta, x, raw[:, -1])
            for i, t in total.items():
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(t), pa.int32()), pa.array(range(len(t)), pa.int32()), pa.array(t)], ["model", "place", "s"])

        found = {i: np.zeros(1 + p + p * p) for i in tried}
        for r in rows.mapInArrow(sums, "model int, place int, s double").groupBy("model", "place").agg(F.sum("s").alias("s")).collect():
            found[r["model"]][r["place"]] = r["s"] / n
        for i, t in found.items():
            theta, penalty = tried[i][1], grid[i][1] * np.r_[0.0, np.ones(p - 1)]
            now = t[0] + 0.5 * penalty @ theta**2
            if not (np.isfinite(t).all() and now <= loss[i] + 1e-12 * abs(loss[i] if np.isfinite(loss[i]) else 0.0)):
                step[i] = step[i] / 2
                continue
            g, h = t[1 : p + 1] + penalty * theta, t[p + 1 :].reshape(p, p) + np.diag(penalty)
            # The intercept is solved for apart, so that only coefficients are kept small.
            inner = h[1:, 1:] - np.outer(h[1:, 0], h[0, 1:]) / h[0, 0]
            w = -np.linalg.pinv(inner, rcond=1e-12, hermitian=True) @ (g[1:] - h[1:, 0] * g[0] / h[0, 0])
            step[i] = np.concatenate([[-(g[0] + h[0, 1:] @ w) / h[0, 0]], w])
            at[i], loss[i] = theta, now
            if np.abs(step[i]).max() <= 1e-8 * (1 + np.abs(theta).max()):
                at[i], done[i] = theta + step[i], True
        if all(done):
            return [LinearModel(name, terms, t[1:], float(t[0]), {"power": q, "alpha": a, "log_link": True}) for t, (q, a) in zip(at, grid)]
    raise RuntimeError(f"the GLM has not converged after {max_iter} steps")


def glm_prediction(model: LinearModel) -> Column:
    eta = model.prediction()
    return F.exp(eta) if model.info.get("log_link") else eta


@dataclass
class MeanModel:
    name: str
    mean: float

    def prediction(self) -> Column:
        return F.lit(float(self.mean))


def fit_baseline(df: DataFrame, target: str, name: str = "baseline") -> MeanModel:
    return MeanModel(name, float(df.select(F.avg(quoted(target).cast("double"))).first()[0]))


def split_metrics(df: DataFrame, target: str, predictions: dict[str, Column], by: str = "split") -> DataFrame:
    """RMSE and R^2 per (model, split) in one aggregate.

    R^2 = 1 - SSE / sum (y - mean y)^2 with the mean of that split; for a constant y it
    is 1 when SSE is 0, else 0.
    """
    y = quoted(target).cast("double")
    aggs = [F.count(y).alias("_n"), (F.var_pop(y) * F.count(y)).alias("_sst")]
    names = list(predictions)
    for i, name in enumerate(names):
        aggs.append(F.sum(F.pow(y - predictions[name], 2)).alias(f"_sse{i}"))
    g = df.groupBy(by).agg(*aggs)
    rows = []
    for i, name in enumerate(names):
        sse = F.col(f"_sse{i}")
        r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - sse / F.col("_sst")).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(name).alias("model"), F.sqrt(sse / F.col("_n")).alias("rmse"), r2.alias("r2")))
    return g.select(quoted(by), F.explode(F.array(*rows)).alias("_m")).select(quoted(by), "_m.model", "_m.rmse", "_m.r2")


def metrics_wide(long: DataFrame, splits: Sequence[str], order: Sequence[str], by: str = "split") -> DataFrame:
    """Pivot ``(split, model, rmse, r2)`` to one row per model with rmse_<split>, r2_<split>."""
    aggs = []
    for s in splits:
        aggs.append(F.max(F.when(F.col(by) == s, F.col("rmse"))).alias(f"rmse_{s}"))
        aggs.append(F.max(F.when(F.col(by) == s, F.col("r2"))).alias(f"r2_{s}"))
    wide = long.groupBy("model").agg(*aggs)
    rank = F.lit(len(order))
    for i, name in enumerate(reversed(order)):
        rank = F.when(F.col("model") == name, F.lit(len(order) - 1 - i)).otherwise(rank)
    return wide.orderBy(rank).select("model", *[c for s in splits for c in (f"rmse_{s}", f"r2_{s}")])

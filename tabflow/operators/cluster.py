"""k-means on Spark: a start drawn from all rows, then exact Lloyd steps over all rows.

The start oversamples, as k-means|| does: one scan draws many rows evenly, and a second as many
again, those far from the first with the greatest chance, so that small groups far off are seen.
The draws are weighed by the rows nearest to them, and each k starts from that weighted table.

Each Lloyd step assigns every row to its nearest centroid (ties to the lower number) and averages
per cluster, until no row changes cluster. The result is then a Lloyd fixed point with no
empty cluster, and clusters are numbered by their centroid coordinates. Fits for several k
share their steps: a step scans the rows once, tasks add up their rows per k and cluster, and
only as many sums as there are centroids travel to the driver. Rows at the same position are
held as one with their number.

Most steps need no scan. A row can change cluster only if the centroids move by more than half of
what its second nearest one is farther off than its nearest. One scan adds up rows in pieces that are
the smaller, the less the centroids may move before they change cluster, and keeps the least free rows
single. Steps over these pieces come close to rest, however many rows there are, and the next scan
makes finer pieces around the new borders. Within the reach of the single rows the steps are exact. A
step over all rows has the last word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted

DRAWN = 2_000  # positions that each of the two scans draws for the start, or k if that is more
CELLS = 1 << 22  # distances that a task holds at once
FEW = 64  # centres up to which all are compared with every row
LOOSE = 20_000  # positions fetched per k that may change cluster within the reach
BLOCK = 1 << 18  # positions that a task sums up at once
COARSE = 20  # rounds in which steps may go beyond the reach


@dataclass
class KMeansResult:
    features: list[str]
    centers: np.ndarray  # k x d, numbered by their coordinates
    sizes: np.ndarray
    inertia: float

    @property
    def k(self) -> int:
        return len(self.centers)

    def centroid_table(self, spark, label: str = "cluster") -> DataFrame:
        rows = [(i, *[float(v) for v in c], int(s)) for i, (c, s) in enumerate(zip(self.centers, self.sizes))]
        schema = f"{label} int, " + ", ".join(f"`{f}` double" for f in self.features) + ", n_rows bigint"
        return spark.createDataFrame(rows, schema)


def _sq_dist(features: Sequence[str], center: np.ndarray) -> Column:
    total = F.lit(0.0)
    for f, c in zip(features, center):
        d = quoted(f).cast("double") - F.lit(float(c))
        total = total + d * d
    return total


def nearest(features: Sequence[str], centers: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    cand = [F.struct(_sq_dist(features, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)]
    return F.array_min(F.array(*cand))["j"]


def _two_closest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of ``x`` the number of its nearest centre, ties to the lower one, and the two smallest squared distances."""
    label, near, second = np.zeros(len(x), np.int64), np.full(len(x), np.inf), np.full(len(x), np.inf)
    if len(centers) <= FEW:
        columns = [np.ascontiguousarray(c) for c in x.T]
        for j, center in enumerate(centers):
            dist = sum((c - v) ** 2 for c, v in zip(columns, center))
            closer = dist < near
            second = np.minimum(second, np.maximum(dist, near))
            label[closer], near = j, np.minimum(near, dist)
        return label, near, second
    rows = max(1, CELLS // len(centers))
    for lo in range(0, len(x), rows):
        part = x[lo : lo + rows]
        dist = np.zeros((len(part), len(centers)))
        for j in range(x.shape[1]):
            dist += (part[:, j, None] - centers[:, j]) ** 2
        label[lo : lo + rows] = dist.argmin(axis=1)
        near[lo : lo + rows], second[lo : lo + rows] = np.partition(dist, 1, axis=1)[:, :2].T
    return label, near, second


def _closest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``x`` the number of its nearest centre, ties to the lower one, and the squared distance.

    With many centres the rows are halved again and again, and each part keeps only the centres that
    may be nearest to one of its rows.
    """
    if len(centers) <= FEW:
        return _two_closest(x, centers)[:2]
    label, near = np.empty(len(x), np.int64), np.empty(len(x))
    parts = [(np.arange(len(x)), np.arange(len(centers)))] if len(x) else []
    while parts:
        rows, left = parts.pop()
        part, own = x[rows], centers[left]
        low, high = part.min(axis=0), part.max(axis=0)
        least = (np.maximum(np.maximum(low - own, own - high), 0) ** 2).sum(axis=1)
        most = (np.maximum(high - own, own - low) ** 2).sum(axis=1)
        left = left[least <= most.min() * (1 + 1e-9)]
        if len(rows) <= FEW or len(left) <= FEW:
            found, near[rows], _ = _two_closest(part, centers[left])
            label[rows] = left[found]
            continue
        halves = np.argpartition(part[:, (high - low).argmax()], len(rows) // 2)
        parts += [(rows[half], left) for half in np.split(halves, [len(rows) // 2])]
    return label, near


def _freedom(near: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How far the centres may move before a row can change cluster, as the next power of two's exponent.

    It follows from the row's squared distances to its two nearest centres.
    """
    free = (np.sqrt(second) - np.sqrt(near)) / 2
    return np.where(free == 0, -2000, np.where(np.isinf(free), 2000, np.frexp(free)[1])).astype(np.int32)


def _arrays(batch: pa.RecordBatch, d: int) -> tuple[np.ndarray, ...]:
    """The coordinates of a batch as one matrix, and its other columns."""
    columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
    return np.column_stack(columns[:d]), *columns[d:]


def _draw(positions: DataFrame, drawn: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Up to ``n`` further positions, each row with its squared distance to those ``drawn`` as weight.

    Every position waits for a time that is exponential in its weight, and the first n are taken.
    This is a weighted draw without replacement in one scan. The times come from a hash of the
    position, so reruns agree. Fewer than n come back only when no other position is left.
    """
    own = positions.columns[:-1]
    names = ["wait", *own]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows, draw = _arrays(batch, len(own))
            weight = rows * (_closest(x, drawn)[1] if len(drawn) else 1.0)
            chance = ((draw.view(np.uint64) >> np.uint64(11)) + 0.5) / 2.0**53
            new = np.flatnonzero(weight > 0)
            wait = -np.log(chance[new]) / weight[new]
            first = np.argsort(wait, kind="stable")[:n]
            yield pa.RecordBatch.from_arrays([pa.array(wait[first]), *[pa.array(c) for c in x[new[first]].T]], names)

    hashed = positions.select("*", F.xxhash64(*own, F.lit(seed)).alias("draw"))
    first = hashed.mapInArrow(work, ", ".join(f"{c} double" for c in names)).orderBy(*names).limit(n)
    return np.array([tuple(r)[1:] for r in first.collect()], dtype="float64").reshape(-1, len(own))


def _rows_near(positions: DataFrame, drawn: np.ndarray) -> np.ndarray:
    """How many rows are nearest to each of the positions ``drawn``."""
    d = len(positions.columns) - 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _arrays(batch, d)
            n = np.bincount(_closest(x, drawn)[0], rows, len(drawn)).astype(np.int64)
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], ["j", "n"])

    out = np.zeros(len(drawn))
    for j, n in positions.mapInArrow(work, "j long, n long").groupBy("j").agg(F.sum("n")).collect():
        out[j] = n
    return out


def draw_start(positions: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions to start up to ``k`` clusters from, with the number of rows nearest to each.

    There are fewer than k only if the table has no more distinct positions.
    """
    each = max(k, DRAWN)
    drawn = _draw(positions, np.zeros((0, len(positions.columns) - 1)), each, seed)
    if len(drawn) == each:
        drawn = np.vstack([drawn, _draw(positions, drawn, each, seed + 1)])
    return drawn, _rows_near(positions, drawn) if len(drawn) else np.zeros(0)


def spread_start(drawn: np.ndarray, rows: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k of the positions ``drawn``, far apart from each other, moved towards rest on the weighted table."""
    rng = np.random.default_rng(seed)
    centers, away = np.empty((k, drawn.shape[1])), np.ones(len(drawn))
    for i in range(k):
        weight = rows * away
        centers[i] = drawn[rng.choice(len(drawn), p=weight / weight.sum())]
        near = _closest(drawn, centers[i : i + 1])[1]
        away = np.minimum(away, near) if i else near
    for _ in range(100):
        label = _closest(drawn, centers)[0]
        size = np.bincount(label, rows, k)
        sums = np.column_stack([np.bincount(label, rows * c, k) for c in drawn.T])
        means = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centers)
        if (means == centers).all():
            break
        centers = means
    return centers


def _step(positions: DataFrame, tried: dict[int, tuple[np.ndarray, np.ndarray | None]]) -> tuple[dict[int, list], dict[int, dict[int, int]]]:
    """Per k the non-empty clusters: number, rows, rows that moved, inertia, coordinate sums, farthest row.

    Also per k the number of positions of each freedom.
    """
    d = len(positions.columns) - 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, copies = _arrays(batch, d)
            rows = []
            for k, (centers, before) in tried.items():
                label, near, second = _two_closest(x, centers)
                moved = copies if before is None else copies * (_closest(x, before)[0] != label)
                order = np.argsort(label, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
                    far, n = own[near[own].argmax()], copies[own]
                    rows.append((k, int(label[far]), int(n.sum()), int(moved[own].sum()), float(n @ near[own]), (n @ x[own]).tolist(), [float(near[far]), *x[far].tolist()], None))
                rows += [(k, None, int(n), 0, 0.0, None, None, int(f)) for f, n in zip(*np.unique(_freedom(near, second), return_counts=True))]
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), kinds)], ["k", "j", "n", "moved", "inertia", "total", "far", "freedom"])

    found = positions.mapInArrow(work, "k int, j int, n long, moved long, inertia double, total array<double>, far array<double>, freedom int")
    sums = [F.sum(c).alias(c) for c in ("n", "moved", "inertia")] + [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(d)]
    out: dict[int, list] = {k: [] for k in tried}
    free: dict[int, dict[int, int]] = {k: {} for k in tried}
    for r in found.groupBy("k", "j", "freedom").agg(*sums, F.max("far").alias("far")).collect():
        if r["j"] is None:
            free[r["k"]][r["freedom"]] = r["n"]
            continue
        out[r["k"]].append((r["j"], r["n"], r["moved"], r["inertia"], np.array([r[f"t{i}"] for i in range(d)]), r["far"]))
    return out, free


def _reach(free: dict[int, int]) -> int:
    """The greatest freedom up to which at most LOOSE positions lie."""
    n = 0
    for freedom in sorted(free):
        n += free[freedom]
        if n > LOOSE:
            return freedom - 1
    return 2000


def _blocks(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Coordinates and copies of the positions of many batches at once."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append(_arrays(batch, d))
        if sum(len(x) for x, _ in held) >= BLOCK:
            yield np.vstack([x for x, _ in held]), np.concatenate([n for _, n in held])
            held = []
    if held:
        yield np.vstack([x for x, _ in held]), np.concatenate([n for _, n in held])


def _summary(positions: DataFrame, tried: dict[int, tuple[np.ndarray, np.ndarray, int]], coarse: bool) -> pd.DataFrame:
    """Rows and coordinate sums per k, cluster and freedom, in pieces that can change cluster as one.

    Positions within the reach stay single. The others are added up per cluster, or with ``coarse``
    per square of a grid whose width is an eighth to a quarter of their freedom.
    """
    d = len(positions.columns) - 1
    cells, totals = [f"c{i}" for i in range(d)], ["n", *[f"t{i}" for i in range(d)]]
    keys = ["k", "j", "freedom", *cells]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, copies in _blocks(batches, d):
            for k, (centers, _, reach) in tried.items():
                label, near, second = _two_closest(x, centers)
                free = _freedom(near, second)
                loose = free <= reach
                width = np.ldexp(1.0, np.clip(free, -1000, 1000) - 3)[:, None]
                cell = np.where(loose[:, None], x, np.floor(x / width) if coarse else 0.0)
                free = free if coarse else np.where(loose, free, 2000)
                table = pd.DataFrame(dict(zip([*keys, *totals], [np.full(len(x), k), label, free, *cell.T, copies.astype(float), *(x * copies[:, None]).T])))
                yield pa.RecordBatch.from_pandas(table.groupby(keys, sort=False, as_index=False).sum(), preserve_index=False)

    kinds = "k long, j long, freedom int, " + ", ".join(f"{c} double" for c in [*cells, *totals])
    return positions.mapInArrow(work, kinds).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals]).drop(*cells).toPandas()


def _steps_between_scans(positions: DataFrame, tried: dict[int, tuple[np.ndarray, np.ndarray, int]], coarse: bool) -> dict[int, tuple[np.ndarray, np.ndarray | None]]:
    """Lloyd steps from the means that follow the given centres, up to rest or the end of the reach.

    ``tried`` has centres, means and reach per k. Returns the last two states of each fit. With
    ``coarse``, steps go on beyond the reach. There a piece changes cluster as a whole, so the
    state comes close to rest but is not exact, and it comes back without the one before.
    """
    coarse = coarse and len(positions.columns) <= 3  # with more features, most pieces would be single positions
    table = _summary(positions, tried, coarse)
    out = {}
    for k, (around, centers, reach) in tried.items():
        own = table[table["k"] == k].sort_values(["freedom", *table.columns[3:]])
        sums, label = own.iloc[:, 3:].to_numpy("float64"), own["j"].to_numpy()
        means = sums[:, 1:] / sums[:, :1]
        levels, start = np.unique(own["freedom"].to_numpy(), return_index=True)
        # What the pieces of each level and all freer ones add to the clusters, while the centres stay within their freedom.
        per_level = [np.column_stack([np.bincount(label[a:b], c, k) for c in sums[a:b].T]) for a, b in zip(start, [*start[1:], len(own)])]
        safe = np.cumsum([np.zeros((k, sums.shape[1])), *per_level[::-1]], axis=0)[::-1]
        start = np.append(start, len(own))
        limit = 2.0**reach if reach < 1000 else np.inf
        for _ in range(10_000):
            order = np.lexsort(centers.T[::-1])  # ties go to the lower number
            if (order != np.arange(k)).any():
                centers, around, safe = centers[order], around[order], safe[:, order]
            moved = np.sqrt(((centers - around) ** 2).sum(axis=1)).max()
            exact = moved < limit
            if not exact and not coarse:
                out[k] = centers, None
                break
            level = np.searchsorted(levels, np.frexp(moved)[1] + 1, side="right")
            loose = slice(0, start[level])
            near = _closest(means[loose], centers)[0]
            total = safe[level] + np.column_stack([np.bincount(near, c, k) for c in sums[loose].T])
            if not total[:, 0].all():
                out[k] = centers, None
                break
            after = total[:, 1:] / total[:, :1]
            out[k] = after, centers if exact else None
            if (after == centers).all():
                break
            centers = after
    return out


def kmeans_sweep(
    df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 42, max_iter: int = 1000, init: np.ndarray | None = None
) -> list[KMeansResult]:
    """One k-means fit per k, each a Lloyd fixed point; a k above the number of distinct positions is left out.

    The fits start from positions drawn from all rows, or from ``init``. Rows with a
    missing feature take no part. Raises when a fit has not come to rest after ``max_iter`` steps.
    """
    features = list(features)
    own = [f"x{i}" for i in range(len(features))]
    points = df.select(*[quoted(f).cast("double").alias(x) for f, x in zip(features, own)]).na.drop()
    positions = points.groupBy(*own).agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if init is not None:
            tried = {len(init): (np.asarray(init, dtype="float64"), None)}
        else:
            drawn, rows = draw_start(positions, max(ks, default=1), seed)
            tried = {k: (spread_start(drawn, rows, k, seed), None) for k in ks if k <= len(drawn)}
        done: dict[int, KMeansResult] = {}
        for scans in range(max_iter):
            if not tried:
                return [done[k] for k in sorted(done)]
            steps, free = _step(positions, dict(tried))
            going = {}
            for k, clusters in steps.items():
                centers = tried[k][0]
                means, sizes = centers.copy(), np.zeros(k, dtype="int64")
                for j, n, _, _, total, _ in clusters:
                    means[j], sizes[j] = total / n, n
                if len(clusters) < k:  # empty clusters restart at the rows farthest from their centroids
                    far = sorted((c[5] for c in clusters if c[5][0] > 0), reverse=True)
                    for j, row in zip(np.flatnonzero(sizes == 0), far):
                        means[j] = row[1:]
                    tried[k] = means, None
                    continue
                order = sorted(range(k), key=lambda j: tuple(means[j]))
                if sum(c[2] for c in clusters):
                    reach = _reach(free[k])
                    if scans < COARSE or np.sqrt(((means - centers) ** 2).sum(axis=1)).max() < 2.0 ** min(reach, 1000):
                        going[k] = centers, means, reach
                    tried[k] = means, centers
                elif order != list(range(k)):  # ties go to the lower number, so numbers must be final before the last check
                    tried[k] = means[order], None
                else:
                    done[k] = KMeansResult(features, means, sizes, float(sum(c[3] for c in clusters)))
                    del tried[k]
            if going:
                tried |= _steps_between_scans(positions, going, scans < COARSE)
        raise RuntimeError(f"k-means has not come to rest after {max_iter} steps")
    finally:
        positions.unpersist()


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 42, init: np.ndarray | None = None) -> KMeansResult:
    """The fit for one k; raises when there are fewer distinct positions."""
    found = kmeans_sweep(df, features, [k], seed, init=init)
    if not found:
        raise ValueError(f"there are fewer than {k} distinct positions")
    return found[0]

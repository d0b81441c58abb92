"""Exact top-k inner products in three phases under one uniform threshold.

The components of all vectors are cut into two parts. Each part is a node with its own list
of partial scores, and a pair's score is the sum of its partial scores.

1. Every node gives each query's k best partial scores. Their pairs are scored in full; the
   k-th best score is a cutoff that no result can be below.
2. The cutoff goes to all nodes. A pair that reaches it has at least half of it on one node,
   so each node gives the pairs whose partial score reaches half.
3. The scores of these pairs are resolved in full and ranked.

Of equal vectors only those with the k + 1 smallest ids can be among a query's results; the
others are left out before anything is compared. Queries and candidates meet in blocks, as
matrix products: candidates are dealt evenly, every deal gets each block of queries, and only
pairs that reach the cutoff leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.session import checkpoint

BLOCK = 2048
NODES = 2
NONE = np.iinfo(np.int64).min
PACKED = "width int, bytes int, keys binary, ids binary, vectors binary, cutoffs binary"


def whole_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, v)`` with ``v`` = floor(scale * component).

    Rows without an id or vector, or with a null or non-finite component, are left out.
    """
    x = F.transform(quoted(vector_col), lambda c: c.cast("double"))
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = vectors.select(quoted(id_col).cast("long").alias("vec_id"), x.alias("x")).where("vec_id IS NOT NULL AND x IS NOT NULL")
    return rows.where(~F.exists("x", odd)).select("vec_id", F.transform("x", lambda c: F.floor(c * float(scale))).alias("v"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK rows ``(key, vec_id, v, cutoff)`` of equal width, in as few bytes as the values need."""
    for batch in batches:
        keys, ids, cutoffs = (batch.column(i).to_numpy() for i in (0, 1, 3))
        starts, flat = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy(zero_copy_only=False)
        widths = np.diff(starts)
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            for lo in range(0, len(same), BLOCK):
                at = same[lo : lo + BLOCK]
                v = flat[starts[at][:, None] + np.arange(width)]
                top = max(abs(int(v.min(initial=0))), abs(int(v.max(initial=0))))
                size = 2 if top < 1 << 15 else 4 if top < 1 << 31 else 8
                row = int(width), size, keys[at].tobytes(), ids[at].tobytes(), v.astype(f"<i{size}").tobytes(), cutoffs[at].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.int32() if isinstance(x, int) else pa.binary()) for x in row], [c.split()[0] for c in PACKED.split(", ")])


def _unpack(block: dict) -> tuple[np.ndarray, ...]:
    keys, ids, cutoffs = (np.frombuffer(block[c], np.int64) for c in ("keys", "ids", "cutoffs"))
    v = np.frombuffer(block["vectors"], f"<i{block['bytes']}").reshape(len(keys), block["width"])
    return keys, ids, v.astype(np.int64), cutoffs


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: as doubles when no sum can leave their 53 bits."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2.0**53 else a @ b.T


def _partial_scores(q: np.ndarray, c: np.ndarray, same: np.ndarray) -> Iterator[np.ndarray]:
    """One matrix per node; pairs of a vector with itself have no score."""
    edges = [q.shape[1] * i // NODES for i in range(NODES + 1)]
    for lo, hi in zip(edges, edges[1:]):
        scores = _product(q[:, lo:hi], c[:, lo:hi])
        scores[same] = NONE
        yield scores


def _local_lists(k: int):
    """Phase 1: each node's k best partial scores per query."""

    def choose(scores: np.ndarray, _: np.ndarray) -> np.ndarray:
        best = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
        out = np.zeros(scores.shape, bool)
        np.put_along_axis(out, best, True, axis=1)
        return out & (scores > NONE)

    return choose


def _reach_half(scores: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 2: partial scores of at least an equal share of the cutoff."""
    share = np.where(cutoffs == NONE, NONE + 1, -(-cutoffs // NODES))
    return scores >= share[:, None]


def _meet(candidates: DataFrame, queries: DataFrame, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(query, query_id, candidate, vec_id, score)`` of the pairs that any node chooses and that reach the cutoff."""
    deals = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c = candidates.select("key", "vec_id", "v", F.lit(int(NONE)).alias("cutoff")).mapInArrow(_pack, PACKED)
    c = c.select("width", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(deals)).cast("int").alias("deal"), F.struct("*").alias("c"))
    q = queries.select("key", "vec_id", "v", "cutoff").mapInArrow(_pack, PACKED)
    q = q.select("width", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"), F.struct("*").alias("q"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                qk, qi, qv, cutoffs = _unpack(batch.column(0)[i].as_py())
                ck, ci, cv, _ = _unpack(batch.column(1)[i].as_py())
                chosen = np.zeros((len(qk), len(ck)), bool)
                for scores in _partial_scores(qv, cv, qi[:, None] == ci):
                    chosen |= choose(scores, cutoffs)
                a, b = np.nonzero(chosen)
                full = _full_scores(qv, cv, a, b)
                ok = full >= cutoffs[a]
                a, b = a[ok], b[ok]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (qk[a], qi[a], ck[b], ci[b], full[ok])], ["query", "query_id", "candidate", "vec_id", "score"])

    # Every deal has its own copy of the queries, which the size estimate leaves out: a broadcast would bring all copies to the driver.
    return c.join(q.hint("merge"), ["width", "deal"]).select("q", "c").mapInArrow(score, "query long, query_id long, candidate long, vec_id long, score long")


def _full_scores(q: np.ndarray, c: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), np.int64)
    for lo in range(0, len(a), 1 << 15):
        at = slice(lo, lo + (1 << 15))
        out[at] = np.einsum("ij,ij->i", q[a[at]], c[b[at]])
    return out


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k best candidates other than itself.

    Both tables have ``vec_id`` and the integer array ``v``. Ties go to the smaller id, and a
    query with fewer than k candidates gets them all. Only vectors of equal width are compared.
    A repeated row counts as often as it occurs, as a candidate and as a query; rows that share
    the query's id are the query itself. Empty tables give an empty result.
    """
    same = Window.partitionBy("v").orderBy("vec_id")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "candidate")
    ranked = lambda pairs: pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    keyed = lambda rows: rows.select(F.monotonically_increasing_id().alias("key"), "vec_id", "v")

    asked = checkpoint(keyed(queries), "queries")
    # The query's own rows are no candidates, so as many more are kept as an id has rows.
    repeats = candidates.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0
    few = candidates.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + repeats)
    few = checkpoint(keyed(few), "candidates")
    blocks = max(1, math.ceil(asked.count() / BLOCK))

    lists = _meet(few, asked.withColumn("cutoff", F.lit(int(NONE))).repartition(blocks), _local_lists(k))
    cutoffs = ranked(lists.distinct()).where(F.col("rank") == k).select(F.col("query").alias("key"), F.col("score").alias("cutoff"))
    limited = asked.join(cutoffs, "key", "left").select("key", "vec_id", "v", F.coalesce("cutoff", F.lit(int(NONE))).alias("cutoff"))
    return ranked(_meet(few, limited.repartition(blocks), _reach_half)).select("query_id", "rank", "vec_id", "score")

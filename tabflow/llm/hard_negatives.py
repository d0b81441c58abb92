"""Hard negatives for contrastive training: near misses that score just below a true match.

Vectors are whole numbers, so scores are exact. Anchors and candidates are cut into tiles, and a
pair of tiles is multiplied by Strassen's method: seven products of half the size in place of
eight, on int64 matrices that are padded with zeros to even sizes.

1. Anchors meet the candidates of their own label. Each task keeps a heap of the best matches
   per anchor; heaps merge, and what is left are the anchor's positives.
2. Anchors meet all candidates. Per positive, a heap keeps the best rows of other labels whose
   score lies in the window below the positive's.

A tile holds a bounded number of rows of one label, however common the label is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.session import checkpoint

TILE = 2048
LEAF = 32
HELD = 64
NONE = np.iinfo(np.int64).min
TILES = "part long, width int, tile long, keys binary, ids binary, labels binary, vectors binary, wanted binary"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        # Doubles are exact, and faster, as long as no sum can leave their 53 bits.
        top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if top < 2.0**53 else a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = (n + 1) // 2, (k + 1) // 2, (m + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def best(heap: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The first k entries ``(slot, id, score)`` of each slot: highest score first, then smallest id."""
    slot, ids, scores = heap
    order = np.lexsort((ids, -scores, slot))
    ordered = slot[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    kept = order[rank < k]
    return slot[kept], ids[kept], scores[kept]


def _pack(rows: pa.Table) -> pa.Table:
    """One tile as a row; all its rows are of one part and width."""
    rows = rows.combine_chunks()
    column = lambda c: pa.concat_arrays(rows[c].chunks) if rows[c].num_chunks else rows[c]
    flat = lambda c: column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
    packed = [column(c).to_numpy().astype(np.int64).tobytes() for c in ("key", "vec_id", "label")] + [flat("v"), flat("wanted")]
    first = [pa.array([rows[c][0].as_py()], t) for c, t in (("part", pa.int64()), ("width", pa.int32()), ("tile", pa.int64()))]
    return pa.table([*first, *[pa.array([p], pa.binary()) for p in packed]], [f.split()[0] for f in TILES.split(", ")])


def _tiles(rows: DataFrame, part, counts: DataFrame) -> DataFrame:
    """``rows(key, vec_id, label, v, wanted)`` in tiles of about TILE rows; ``counts`` has the rows of each part and width."""
    rows = rows.select(part.alias("part"), F.size("v").alias("width"), "*").join(counts, ["part", "width"])
    return rows.withColumn("tile", F.pmod(F.xxhash64("key"), F.col("tiles"))).groupBy("part", "width", "tile").applyInArrow(_pack, TILES)


def _counts(rows: DataFrame, part) -> DataFrame:
    return rows.groupBy(part.alias("part"), F.size("v").alias("width")).agg(F.ceil(F.count("*") / TILE).alias("tiles"))


def _meet(candidates: DataFrame, anchors: DataFrame, part, choose: Callable, k: int) -> DataFrame:
    """``(key, slot, vec_id, score)``: per anchor and slot the k best pairs that ``choose`` lets in.

    Only rows of the same part meet. ``choose`` takes scores, anchor ids and labels, candidate
    ids and labels and the anchors' wanted scores, and yields one matrix of pairs per slot.
    """
    sizes = checkpoint(_counts(candidates, part), "tile-counts")
    c = _tiles(candidates, part, sizes)
    own = _tiles(anchors, part, _counts(anchors, part)).drop("tile").join(sizes, ["part", "width"])
    q = own.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    packed = ["keys", "ids", "labels", "vectors", "wanted"]
    pairs = c.select("part", "width", "tile", F.struct("width", *packed).alias("c")).join(
        # The size estimate leaves out the anchors' copies, and a broadcast would bring them all to the driver.
        q.select("part", "width", "tile", F.struct("width", *packed).alias("q")).hint("merge"), ["part", "width", "tile"]
    )

    def unpack(tile: dict) -> tuple[np.ndarray, ...]:
        keys, ids, labels, v, wanted = (np.frombuffer(tile[p], np.int64) for p in packed)
        return keys, ids, labels, v.reshape(len(keys), tile["width"]), wanted.reshape(len(keys), -1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, tuple[np.ndarray, tuple[np.ndarray, ...]]] = {}  # by the first key of an anchor tile

        def give() -> Iterator[pa.RecordBatch]:
            for keys, (slot, ids, scores) in heaps.values():
                columns = keys[slot % len(keys)], slot // len(keys), ids, scores
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "slot", "vec_id", "score"])
            heaps.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                keys, ids, labels, v, wanted = unpack(batch.column(0)[i].as_py())
                _, other_ids, other_labels, w, _ = unpack(batch.column(1)[i].as_py())
                scores = strassen(v, np.ascontiguousarray(w.T))
                found = [heaps[int(keys[0])][1]] if int(keys[0]) in heaps else []
                for slot, ok in enumerate(choose(scores, ids, labels, other_ids, other_labels, wanted)):
                    if len(other_ids) > k:  # only what reaches the k-th best score can stay
                        kth = np.partition(np.where(ok, scores, NONE), -k, axis=1)[:, -k]
                        ok = ok & (scores >= kth[:, None])
                    a, b = np.nonzero(ok)
                    found.append((a + slot * len(keys), other_ids[b], scores[a, b]))
                heaps[int(keys[0])] = keys, best(tuple(np.concatenate(x) for x in zip(*found)), k)
                if len(heaps) > HELD:
                    yield from give()
        yield from give()

    merged = pairs.select("q", "c").mapInArrow(work, "key long, slot long, vec_id long, score long")
    order = Window.partitionBy("key", "slot").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def labelled_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, label, v)`` with ``v`` = floor(scale * component).

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """
    x = F.transform(quoted(vector_col), lambda c: c.cast("double"))
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = vectors.select(quoted(id_col).cast("long").alias("vec_id"), quoted(label_col).alias("label"), x.alias("x")).dropna()
    return rows.where(~F.exists("x", odd)).select("vec_id", "label", F.transform("x", lambda c: F.floor(c * float(scale))).alias("v"))


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``vec_id``, ``label`` and the integer array ``v``; ``is_anchor`` is a condition
    on them. An anchor's positives are its best-scoring other rows of the same label. For each,
    the negatives are the best rows of other labels that score at least ``low`` / ``high`` of it
    and no more than it. Ties go to the smaller id; where there are fewer, all are given.

    A repeated row counts as often as it occurs; rows with the anchor's id are the anchor itself.
    Only vectors of equal width are compared. Labels may be of any type. An empty table, or one
    with a single label, gives an empty result.
    """
    keyed = rows.select(F.monotonically_increasing_id().alias("key"), "vec_id", F.xxhash64("label").alias("label"), "v", is_anchor.alias("asked"))
    keyed = checkpoint(keyed.withColumn("wanted", F.array().cast("array<bigint>")), "labelled-vectors")
    candidates, anchors = keyed.drop("asked"), keyed.where("asked").drop("asked")

    others = lambda scores, ids, labels, other_ids, other_labels, wanted: [ids[:, None] != other_ids]
    matches = checkpoint(_meet(candidates, anchors, F.col("label"), others, positives), "positives")

    def window(scores, ids, labels, other_ids, other_labels, wanted):
        foreign = (labels[:, None] != other_labels) & (ids[:, None] != other_ids)
        for p in wanted.T[:, :, None]:
            yield foreign & (p != NONE) & (low * p <= high * scores) & (scores <= p)

    # The scores of an anchor's positives by rank; NONE where it has fewer.
    scores = F.map_from_entries(F.collect_list(F.struct("rank", "score")))
    ranks = F.sequence(F.lit(1), F.lit(positives))
    wanted = matches.groupBy("key").agg(scores.alias("scores")).select("key", F.transform(ranks, lambda r: F.coalesce(F.col("scores")[r], F.lit(int(NONE)))).alias("wanted"))
    found = _meet(candidates, anchors.drop("wanted").join(wanted, "key"), F.lit(0).cast("long"), window, negatives)

    ids = anchors.select("key", F.col("vec_id").alias("anchor_id"))
    matches = matches.select("key", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(matches, ["key", "slot"]).join(ids, "key")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

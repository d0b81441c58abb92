"""Near-duplicate documents by the overlap of their word shingles, found through bottom-k sketches.

One hash function puts all shingles in a random order. A document's sketch is the k smallest
hashes of its set; a set of up to k is kept whole.

* Candidates come from inverted lists of sketch values. Two similar documents share at least c
  sketch values, so they still meet when each leaves out its c - 1 most common ones. This keeps
  phrases that many documents share out of the lists.
* Lists of near copies have mostly the same members. Each list is led by the member with the
  most common values, and lists with the same leader are put together as one pool.
* Within a pool, the overlap of two sketches estimates how similar their sets are. Documents
  without a partner near the threshold drop out.
* The others are settled on their full sets. These are taken from the texts again, for such
  documents alone: they are larger than the texts.

Tables that grow with the documents are joined by sorting at every size, never broadcast.

Equal sets are one node. Large pools are compared in pairs of blocks by separate tasks, as
matrix products. A task gives no pairs, only one link per member that it could connect.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.llm.components import connected_components
from tabflow.session import checkpoint

K = 64
BLOCK = 512
COLUMNS = 8192
DEVIATIONS = 6  # a similar pair misses a bound on its sketch with a chance of about one in a billion


def shingle_set(text: str | None, shingle: int = 4) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words is one
    shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    k = min(shingle, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - k + 1 + i]
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):  # spread nearby values over all bits
        out = (out ^ (out >> np.uint64(33))) * np.uint64(multiplier)
    return np.unique(out ^ (out >> np.uint64(33)))


def _set_column(text, shingle: int):
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle).tobytes() for t in texts], pa.binary())

    return of(text)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of values that each two of some sets share."""
    n = len(sets)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(values)) > 1
    kept = shared[column]
    row, column = row[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((n, n), np.float64)
    total = int(shared.sum())
    for lo in range(0, total, COLUMNS):
        at = slice(*np.searchsorted(column, [lo, lo + COLUMNS]))
        has = np.zeros((n, min(COLUMNS, total - lo)), np.float32)
        has[row[at], column[at] - lo] = 1
        out += has @ has.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def may_be_similar(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs may reach the threshold, as estimated on the unions of their sketches.

    Up to the smaller of their last values both sketches are complete, so their union there is a
    random sample of the union of the sets. For two whole sets the answer is exact.
    """
    ends = np.array([s[-1] if size > K else 2**64 - 1 for s, size in zip(sketches, sizes)], np.uint64)
    reach = np.array([np.searchsorted(s, ends, side="right") for s in sketches])  # values up to the other's end
    shared = overlaps(sketches)
    union = reach + reach.T - shared
    whole = (sizes[:, None] <= K) & (sizes <= K)
    p = percent / 100
    slack = np.where(whole, 0, DEVIATIONS * np.sqrt(p * (1 - p) * union))
    return 100 * shared >= percent * union - 100 * slack


def _least_shared(size, percent: int):
    """Number of sketch values that a document of this size shares with any similar one, at least."""
    p = percent / 100
    sampled = max(1, math.floor(p * K - DEVIATIONS * math.sqrt(p * (1 - p) * K)))
    return F.when(size * 100 <= K * percent, F.ceil(size * percent / 100)).otherwise(sampled)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, size, sketch = batch.columns
        counts = np.minimum(size.to_numpy(), K)
        values = np.frombuffer(b"".join(sketch.to_pylist()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.repeat(node.to_numpy(), counts)), pa.array(np.repeat(size.to_numpy(), counts))], ["value", "node", "size"])


def inverted_lists(sketches: DataFrame, percent: int) -> DataFrame:
    """``(value, node, weight)``: similar documents meet under a value; weight is how common the node's values are."""
    postings = sketches.select("node", "size", "values").mapInArrow(_postings, "value long, node long, size long")
    common = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("node")
    rank = F.row_number().over(own.orderBy(F.desc("n"), F.desc("value")))
    ranked = postings.join(common.hint("merge"), "value").select("value", "node", "size", F.sum("n").over(own).alias("weight"), rank.alias("rank"))
    return ranked.where(F.col("rank") >= _least_shared(F.col("size"), percent)).select("value", "node", "weight")


def pools(lists: DataFrame) -> DataFrame:
    """``(pool, node)``: the members of all lists with the same leader; each two members of a list are in one pool."""
    leaders = lists.groupBy("value").agg(F.max(F.struct("weight", "node")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    return lists.join(leaders, "value").select(F.col("leader.node").alias("pool"), "node").distinct()


def _in_cells(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(pool, cell, node, size, values)`` in order; each two blocks of a pool are together in one cell."""
    counts = checkpoint(members.groupBy("pool").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1"), "pool-sizes")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = members.join(counts, "pool").select("pool", F.explode(cells).alias("cell"), "node").join(sets, "node")
    return dealt.repartition("pool", "cell").sortWithinPartitions("pool", "cell").select("pool", "cell", "node", "size", "values")


def _by_cell(work: Callable, schema: str):
    """Apply ``work(pool, nodes, sizes, sets) -> columns`` to every cell of sorted rows."""
    names = [f.split()[0] for f in schema.split(", ")]

    def give(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows = None, []
        cell = lambda: work(at[0], *(np.array(c, np.int64) for c in list(zip(*rows))[:2]), [np.frombuffer(r[2], np.uint64) for r in rows])
        for batch in batches:
            found = []
            for pool, number, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (pool, number) != at:
                    if rows:
                        found.append(cell())
                    at, rows = (pool, number), []
                rows.append(row)
            if found:
                yield give(found)
        if rows:
            yield give([cell()])

    return run


def _candidates(percent: int):
    def work(pool: int, nodes: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        partners = may_be_similar(sketches, sizes, percent).sum(axis=1) - 1  # each is its own partner
        kept = nodes[partners > 0]
        return np.full(len(kept), pool), kept

    return work


def _similar(percent: int):
    def work(pool: int, nodes: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        shared = overlaps(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        group = np.arange(len(nodes))
        while True:  # the smallest member that each one reaches
            least = np.where(linked, group, len(nodes)).min(axis=1)
            least = np.minimum(group, least[least])
            if (least == group).all():
                break
            group = least
        tied = group != np.arange(len(nodes))
        return nodes[tied], nodes[group[tied]]

    return work


def similar_links(sketches: DataFrame, full_sets: Callable[[DataFrame], DataFrame], percent: int = 80) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct sets whose overlap is ``percent`` of their union.

    ``sketches`` has ``(node, size, values)`` of each set; ``full_sets`` gives the same of whole
    sets for a table of nodes. Linked sets are similar, or connected through others that are.
    """
    members = checkpoint(pools(checkpoint(inverted_lists(sketches, percent), "inverted-lists")), "pools")
    near = _in_cells(members, sketches).mapInArrow(_by_cell(_candidates(percent), "pool long, node long"), "pool long, node long")
    near = checkpoint(near.distinct(), "candidates")
    sets = checkpoint(full_sets(near.select("node").distinct()), "full-sets")
    return _in_cells(near, sets).mapInArrow(_by_cell(_similar(percent), "a long, b long"), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when the shingles that both have are at least ``percent`` of those
    that either has. ``component_id`` is the smallest id reachable over such links, the row's own
    included. Texts without words, null ones too, are linked with nothing. Whole texts count,
    whatever their length. A null id names a group only if it has no other. Repeated rows stay,
    each with the same result; other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(quoted(id_col).cast("long").alias("doc_id"), quoted(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    own = texts.withColumn("hashes", _set_column(F.col("text"), shingle)).select(
        "doc_id",
        "text_hash",
        F.monotonically_increasing_id().alias("node"),
        F.unhex(F.md5("hashes")).alias("digest"),
        (F.octet_length("hashes") / 8).cast("long").alias("size"),
        F.substring("hashes", 1, 8 * K).alias("values"),
    )
    own = checkpoint(own, "document-sketches")
    nodes = own.where("size > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    nodes = checkpoint(nodes, "distinct-sets")
    one_each = own.join(nodes.select("node").hint("merge"), "node", "left_semi")
    sketches = checkpoint(one_each.select("node", "size", "values"), "sketches")

    def full_sets(wanted: DataFrame) -> DataFrame:
        sources = checkpoint(own.select("node", "size", "doc_id", "text_hash").join(wanted, "node"), "wanted-sets").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
        found = texts.join(sources.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_hash").eqNullSafe(F.col("hash")))
        return found.select("node", "size", "text").dropDuplicates(["node"]).select("node", "size", _set_column(F.col("text"), shingle).alias("values"))

    roots = connected_components(similar_links(sketches, full_sets, percent))
    rooted = nodes.join(roots, "node", "left").select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    rooted = checkpoint(rooted, "similar-groups")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("digest", "component_id")
    found = own.select("doc_id", "digest", F.col("size").alias("n_shingles")).join(named, "digest", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

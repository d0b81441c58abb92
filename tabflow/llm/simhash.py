"""Near-duplicate documents by SimHash fingerprints, linked through covering anchors.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of one
of their halves. Each half is covered by a code: the perfect Hamming code of length 31
beside one free bit. Every 32-bit value has a code word, its home anchor, within the covering
radius of 1. A value one bit away from it is then within radius + threshold = 2 of that
anchor. So each fingerprint is copied to the 17 anchors within distance 2 of either half,
and members of an anchor are compared with those at home there. No pair is missed, and no
pair is compared unless both sides are near the same anchor.

Equal fingerprints are one node, whatever the number of copies. Anchors with many members
are compared in pairs of blocks, by separate tasks, and report only the links of a spanning
forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import free_name, quoted
from tabflow.llm.components import connected_components
from tabflow.session import checkpoint

HASH_SEED = 42
BLOCK = 4096
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a text's word shingles; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when more than half
    of all shingles, repeats included, have it set in their XXH64.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    first, last = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    of = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for lo in range(0, len(first), CHUNK):
        spans = zip(first[lo : lo + CHUNK], last[lo : lo + CHUNK])
        h = np.array([of(line[s:e], HASH_SEED) for s, e in spans], "<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle: int = 3):
    """The fingerprint of a text column, as a signed 64-bit column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return of(text)


def _error_masks() -> np.ndarray:
    """For each Hamming syndrome, the flips that lead to every code word within distance 2.

    Column 0 is the home anchor. Bits 0 to 30 are the code's, bit 31 is free.
    """
    bit = lambda i: 1 << (i - 1) if i else 0
    rows = []
    for s in range(32):
        pairs = [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s] if s else []
        rows.append([bit(s), bit(s) | 1 << 31, *pairs])
    return np.array([r + [r[0]] * (17 - len(r)) for r in rows], np.uint32)


ERRORS = _error_masks()
CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> b & 1) for b in range(5)]


def anchors(values: np.ndarray) -> np.ndarray:
    """Code words within distance 2 of 32-bit values, one row per value, home first.

    A code word itself has only two; its row repeats the first.
    """
    v = values.astype(np.uint32)
    syndrome = sum((np.bitwise_count(v & np.uint32(m)) & 1).astype(np.int64) << b for b, m in enumerate(CHECKS))
    return v[:, None] ^ ERRORS[syndrome]


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = batch.column(0).to_numpy()
        f = signed.view(np.uint64)
        for half in (0, 1):
            at = anchors(f >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.ones(at.shape, bool)
            new[:, 2:] = at[:, 2:] != at[:, :1]
            home = np.zeros(at.shape, bool)
            home[:, 0] = True
            fp = np.broadcast_to(signed[:, None], at.shape)
            yield pa.RecordBatch.from_arrays([pa.array((at | half << 32)[new]), pa.array(home[new]), pa.array(fp[new])], ["anchor", "home", "fp"])


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node it reaches over the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _links(run: np.ndarray, home: np.ndarray, fp: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest between near members of the same run of rows."""
    n = len(fp)
    after = np.searchsorted(run, run, side="right") - np.arange(n) - 1  # members that follow in the run
    at = np.flatnonzero(after > 0)
    found, held, lag, root = [], 0, 1, np.arange(n)
    while len(at):
        near = (home[at] | home[at + lag]) & (np.bitwise_count(fp[at] ^ fp[at + lag]) <= distance)
        hit = at[near]
        if len(hit):
            found.append((hit, hit + lag))
            held += len(hit)
        lag += 1
        at = at[after[at] >= lag]
        if held > 1 << 20 or not len(at):
            mine = np.flatnonzero(root != np.arange(n))
            found.append((mine, root[mine]))
            root = _forest(*(np.concatenate(x) for x in zip(*found)), n)
            found, held = [], 0
    mine = np.flatnonzero(root != np.arange(n))
    return mine, root[mine]


def _compare(distance: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last run of a batch may go on in the next
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if kept is not None:
                rows = [np.concatenate(x) for x in zip(kept, rows)]
            if not len(rows[0]):
                continue
            new = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            cut = new[-1] if len(new) else 0
            kept = [x[cut:] for x in rows]
            if cut:
                yield _edges(*[x[:cut] for x in rows], distance)
        if kept is not None:
            yield _edges(*kept, distance)

    return work


def _edges(anchor, cell, home, fp, distance) -> pa.RecordBatch:
    new = np.concatenate([[0], (np.diff(anchor) != 0) | (np.diff(cell) != 0)])
    a, b = _links(np.cumsum(new), home.astype(bool), fp.view(np.uint64), distance)
    return pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect distinct fingerprints within ``distance`` (at most 3) bits.

    ``fingerprints`` has one long column of distinct values. Each pair within the distance is
    connected, directly or through other such pairs.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    near = fingerprints.select(F.col(fingerprints.columns[0]).alias("fp")).mapInArrow(_to_anchors, "anchor long, home boolean, fp long")
    here = Window.partitionBy("anchor")
    near = near.select("*", F.count("*").over(here).alias("n"), F.max("home").over(here).alias("lived_in")).where("n > 1 AND lived_in")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fp"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    dealt = near.select("anchor", F.explode(cells).alias("cell"), "home", "fp").repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
    return dealt.mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``(doc_id, row_hash, fingerprint, group_id, component_id)`` for every row of ``docs``.

    Documents are in one group when their fingerprints are reachable over steps of at most
    ``distance`` bits. ``component_id`` is the smallest id of the group, ``group_id`` its
    smallest fingerprint. ``row_hash`` is the XXH64 of the whole row, which tells apart
    documents that share an id.

    Null and empty texts have fingerprint 0 and are linked like any other; a null id names a
    group only if it has no other; repeated rows stay, each with the same result.
    """
    own = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(*[quoted(c) for c in docs.columns]).alias("row_hash"),
        fingerprint_column(F.col(text_col), shingle).alias("fingerprint"),
    )
    own = checkpoint(own, "fingerprints")
    nodes = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_id"))
    rooted = checkpoint(rooted, "fingerprint-groups")
    first = rooted.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "group_id").select("fingerprint", "group_id", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "row_hash", "fingerprint", "group_id", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, the one with the smallest id.

    Columns stay as they are. A row without an id is kept only for a group without any id.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    key, first_id, first_hash, copy = (free_name(docs, name) for name in ("_row_hash", "_first_id", "_first_hash", "_copy"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_hash")).alias("first")
    firsts = found.groupBy("group_id").agg(first).select(F.col("first.doc_id").alias(first_id), F.col("first.row_hash").alias(first_hash)).distinct()
    hashed = docs.withColumn(key, F.xxhash64(*[quoted(c) for c in docs.columns]))
    same = F.col(key).eqNullSafe(F.col(first_hash)) & quoted(id_col).cast("long").eqNullSafe(F.col(first_id))
    copies = Window.partitionBy(key).orderBy(F.lit(0))
    kept = hashed.join(firsts, same).withColumn(copy, F.row_number().over(copies)).where(F.col(copy) == 1)
    return kept.select(*[quoted(c) for c in docs.columns])

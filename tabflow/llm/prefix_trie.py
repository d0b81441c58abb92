"""The trie of all conversation openings, from sorted conversations and range minima.

Each conversation is a path of digests, one per turn; a digest stands for all turns up to its
own. Distinct paths are sorted and cut into blocks. Within a block:

* ``shared[i]`` is the number of turns that path i shares with the path before it, and a
  sparse table holds the minima of ``shared`` over all ranges whose length is a power of two.
* Every path offers its prefixes, from the one that it shares with the path before it on. Each
  of them looks up, by binary search in the table, how far to the left and to the right the
  paths start with it. Its members are that interval; what it counts are differences of running
  sums and range minima over the interval.

A prefix whose interval reaches the edge of a block and goes on beyond it leaves one part per
block; the parts are added up. There are at most two such parts per block and depth, so an
opening that a third of all conversations share costs no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.session import checkpoint

BLOCK_TURNS = 1 << 16
WIDTH = 16
PATHS = "conv_id long, path binary, sizes binary"
BLOCKS = "part int, seq int, first binary, last binary, paths binary, depths binary, sizes binary, copies binary, ids binary"
NODES = (
    "prefix binary, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, parted boolean, parent_parted boolean"
)


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One path per conversation from rows ``(conv_id, turn digest, size)`` in order; a null digest is no turn."""
    at, path, sizes = None, [], []
    row = lambda: (at, b"".join(path), np.array(sizes, np.int64).tobytes())
    for batch in batches:
        done = []
        for conv, digest, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conv != at:
                if at is not None:
                    done.append(row())
                at, path, sizes = conv, [], []
            if digest is not None:
                path.append(hashlib.md5((path[-1] if path else b"") + digest, usedforsecurity=False).digest())
                sizes.append(size)
        if done:
            yield _batch(list(zip(*done)), PATHS)
    if at is not None:
        yield _batch([[x] for x in row()], PATHS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(conv_id, path, sizes)``: digests of each conversation's openings, and the bytes of each turn's text."""
    role, text = (F.coalesce(quoted(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(quoted(conv_col).cast("long").alias("conv_id"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"), quoted(turn_col).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(quoted(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return rows.select("conv_id", "digest", "size").mapInArrow(_walk, PATHS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about BLOCK_TURNS turns from sorted rows ``(path, sizes, copies, conv_id)``."""
    part, seq, rows, held = TaskContext.get().partitionId(), 0, [], 0

    def block() -> pa.RecordBatch:
        paths, sizes, copies, ids = zip(*rows)
        depths = np.array([len(p) // WIDTH for p in paths], np.int64)
        packed = depths, np.array(copies, np.int64), np.array(ids, np.int64)
        row = part, seq, paths[0], paths[-1], b"".join(paths), packed[0].tobytes(), b"".join(sizes), packed[1].tobytes(), packed[2].tobytes()
        return _batch([[x] for x in row], BLOCKS)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            held += 1 + len(row[0]) // WIDTH
            if held >= BLOCK_TURNS:
                yield block()
                seq, rows, held = seq + 1, [], 0
    if rows:
        yield block()


def _shared(a: bytes | None, b: bytes | None) -> int:
    """Number of leading turns that two paths share; -1 beside nothing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // WIDTH
    x, y = (np.frombuffer(p, np.int64, n * 2).reshape(n, 2) for p in (a, b))
    return int((x == y).all(axis=1).sum())  # a digest stands for all turns before it too


def _shared_with_previous(digests: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    n = np.minimum(depths[1:], depths[:-1])
    pair = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
    same = (digests[starts[1:][pair] + step] == digests[starts[:-1][pair] + step]).all(axis=1)
    return np.bincount(pair[same], minlength=len(n))


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the minimum of the 2**k values from each position on."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return levels


def range_minima(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum over each range, both ends included."""
    power = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), levels[0].dtype)
    for k in np.unique(power):
        at = power == k
        out[at] = np.minimum(levels[k][first[at]], levels[k][last[at] + 1 - (1 << int(k))])
    return out


def extents(levels: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last path that share at least ``depth`` turns with path ``at``, each by its own binary search."""
    left, right, n = at.copy(), at.copy(), len(levels[0])
    for k in reversed(range(len(levels))):
        step = 1 << k
        lo = np.maximum(left - step + 1, 0)
        left = np.where((left >= step) & (levels[k][np.minimum(lo, len(levels[k]) - 1)] >= depth), left - step, left)
        hi = np.minimum(right + 1, len(levels[k]) - 1)
        right = np.where((right + step < n) & (levels[k][hi] >= depth), right + step, right)
    return left, right


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of each block, or their parts, from rows ``(before, after, paths, depths, sizes, copies, ids)``."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield _block_nodes(*(c[row].as_py() for c in batch.columns))


def _block_nodes(before: bytes | None, after: bytes | None, paths: bytes, *packed: bytes) -> pa.RecordBatch:
    depths, sizes, copies, ids = (np.frombuffer(x, np.int64) for x in packed)
    digests = np.frombuffer(paths, np.int64).reshape(-1, WIDTH // 8)
    n, starts = len(depths), np.cumsum(depths) - depths
    end = int(depths[-1])
    ahead = _shared(before, paths[: int(depths[0]) * WIDTH])
    beyond = _shared(paths[len(paths) - end * WIDTH :], after)
    shared = np.concatenate([[ahead], _shared_with_previous(digests, starts, depths)])
    levels, least = sparse_table(shared), sparse_table(ids)

    # Prefixes that each path offers: those it doesn't share with the path before it. The
    # first path offers all of its own, as parts of prefixes that began in earlier blocks.
    new = shared + 1
    new[0] = 0
    count = depths - new + 1
    first = np.cumsum(count) - count
    path = np.repeat(np.arange(n), count)
    depth = np.arange(len(path)) - first[path] + new[path]
    left, right = extents(levels, path, depth)

    # The prefix one turn shorter is the parent; its interval may begin at an earlier path.
    up = np.maximum(depth - 1, 0)
    up_left, up_right = extents(levels, path, up)
    began_here = (path > 0) | (depth > ahead)
    parent = first[up_left] + up - new[up_left]
    children = np.bincount(parent[began_here & (depth > 0)], minlength=len(path))

    total = lambda x: np.concatenate([[0], np.cumsum(x)])
    between = lambda sums: sums[right + 1] - sums[left]
    below = total(sizes)
    bytes_to = lambda i, d: below[starts[i] + np.maximum(d, 0)] - below[starts[i]]  # of path i's first d turns
    every = np.arange(n)
    whole = bytes_to(every, depths)
    members = between(total(copies))
    # Sum over the subtree of (members - 1) * bytes: all members' bytes less each node's once.
    once = whole - bytes_to(every, shared)
    nodes_once = between(total(once)) - once[left] + whole[left] - bytes_to(left, np.maximum(depth - 1, shared[left]))
    saved = between(total(copies * whole)) - members * bytes_to(left, depth - 1) - nodes_once
    leaf = depths > np.concatenate([shared[1:], [beyond]])

    reaches_out = lambda lo, hi, d: ((lo == 0) & (d <= ahead)) | ((hi == n - 1) & (d <= beyond))
    key = lambda i, d: [paths[(s + k - 1) * WIDTH : (s + k) * WIDTH] if k else b"" for s, k in zip(starts[i].tolist(), d.tolist())]
    parents = pa.array(key(path, up), pa.binary(), mask=depth == 0)
    parent_ids = pa.array(range_minima(least, up_left, up_right), mask=depth == 0)
    columns = key(path, depth), depth, parents, range_minima(least, left, right), parent_ids, members, children, between(total(leaf)), saved
    return _batch([*columns, reaches_out(left, right, depth), reaches_out(up_left, up_right, up) & (depth > 0)], NODES)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The trie of conversation openings, and where each conversation ends in it.

    The first table has one row per distinct sequence of first turns (role and text), from the
    one without turns on: ``prefix`` (its digest), ``depth``, ``parent`` (the digest one turn
    shorter), ``conv_id`` and ``parent_conv_id`` (smallest member of either), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children at or below it) and
    ``saved_bytes`` (text bytes at or below it that are stored once, not once per member).
    The second has ``(conv_id, prefix)`` per conversation.

    ``conversations`` may name conversations that have no turns. A null role or text counts as
    empty; null turn numbers come first; equal ones, repeated rows too, in an order fixed by
    their content. Rows without a conversation id are left out, other columns are ignored, and
    empty tables give empty tables. Texts may be of any length. A conversation's digests, 24
    bytes a turn, are held in one row.
    """
    paths = checkpoint(conversation_paths(turns, conversations, conv_col, turn_col, role_col, text_col), "conversation-paths")
    distinct = paths.groupBy("path", "sizes").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    blocks = checkpoint(ordered.select("path", "sizes", "copies", "conv_id").mapInArrow(_cut, BLOCKS), "conversation-blocks")

    # One narrow row per block: the paths on either side of it.
    beside = Window.orderBy("part", "seq")
    edges = blocks.select("part", "seq", F.lag("last").over(beside).alias("before"), F.lead("first").over(beside).alias("after"))
    parts = blocks.join(edges, ["part", "seq"]).select("before", "after", "paths", "depths", "sizes", "copies", "ids")
    parts = checkpoint(parts.mapInArrow(_nodes, NODES), "trie-parts")

    add = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = parts.where("parted").groupBy("prefix", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *add)
    merged = checkpoint(merged, "trie-joints")
    columns = ["prefix", "depth", "parent", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    above = merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = parts.where("NOT parted AND NOT parent_parted").select(*columns)
    open_above = parts.where("NOT parted AND parent_parted").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    nodes = inner.unionByName(open_above.join(above, "parent", "left").select(*columns))
    depth = F.octet_length("path")
    return nodes, paths.select("conv_id", F.substring("path", depth - WIDTH + 1, F.lit(WIDTH)).alias("prefix"))

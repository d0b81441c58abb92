"""Repeated passages: every byte that a string of ``length`` bytes covers which starts elsewhere too.

A suffix array of a whole corpus can't be split over machines, so its suffixes are sampled
where it matters. Every ``length``-byte string picks one of its 32-byte grams, the leftmost of
the smallest hash, as its anchor. Equal strings pick the same anchor at the same place, so
each repeat shows as two anchors with the same gram, and only the text around anchors of the
same gram has to be compared:

* anchors whose surroundings are equal, as in copies, are one row each, whatever their number;
* what is left is matched by backward extension on a Burrows-Wheeler transform. The suffixes
  at a group's anchors are sorted, with the common prefix of neighbours. The column of the
  bytes before them splits each interval of suffixes into intervals one byte longer, breadth
  first, with the common prefixes following from those of the level before. Level by level it
  shows which strings of the minimum length an interval shares; intervals of one suffix end.

Removed bytes are those covered by any repeated string; matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.llm.hot_keys import join_dealt
from tabflow.session import checkpoint

GRAM = 32
SEGMENT = 1 << 19
PLACE_BITS = np.uint64(20)
GROUP = 8_000  # contexts of one anchor that a task compares


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes that start at each position, by doubling the length."""
    h, length = _mixed(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    while length < GRAM:
        h = _mixed(h[:-length] * np.uint64(0xA0761D6478BD642F) + h[length:])
        length *= 2
    return h


def anchor_places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and gram hashes of the anchors of all ``length``-byte strings of ``data``."""
    grams = length - GRAM + 1  # of each string
    places, hashes = [], []
    for lo in range(0, len(data) - length + 1, SEGMENT):
        h = gram_hashes(data[lo : lo + SEGMENT + length - 1])
        key = h >> PLACE_BITS << PLACE_BITS | np.arange(len(h), dtype=np.uint64)
        blocks = np.full(-(-len(h) // grams) * grams, np.iinfo(np.uint64).max)
        blocks[: len(h)] = key
        blocks = blocks.reshape(-1, grams)
        to_left = np.minimum.accumulate(blocks, axis=1).ravel()
        to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(h) - grams + 1
        least = np.minimum(to_right[:n], to_left[grams - 1 : grams - 1 + n])
        at = least & np.uint64((1 << int(PLACE_BITS)) - 1)
        at = at[np.concatenate([[True], at[1:] != at[:-1]])].astype(np.int64)
        places.append(at + lo)
        hashes.append(h[at])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def repeated_strings(group: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> np.ndarray:
    """Which strings around anchors occur at another anchor of the same group.

    ``before`` and ``after`` are the bytes up to and from each anchor. Row i, column l of the
    result tells of the string that starts l bytes before anchor i.
    """
    n, levels = len(group), length - GRAM + 1
    out = np.zeros((n, levels), bool)
    order = np.array(sorted(range(n), key=lambda i: (group[i], after[i])), np.int64)
    text = np.zeros((n, length), np.uint8)
    previous = np.full((n, levels), -1, np.int16)  # the Burrows-Wheeler column of each level
    for row, i in enumerate(order):
        text[row, : len(after[i])] = np.frombuffer(after[i], np.uint8)
        b = before[i]
        previous[i, 1 : len(b) + 1] = np.frombuffer(b, np.uint8)[::-1]
    sizes = np.array([len(after[i]) for i in order])
    common = np.full(n, -1)
    for lo in range(1, n, 4096):
        hi = min(n, lo + 4096)
        differ = text[lo:hi] != text[lo - 1 : hi - 1]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        common[lo:hi] = np.minimum(first, np.minimum(sizes[lo:hi], sizes[lo - 1 : hi - 1]))
    common[1:][group[order[1:]] != group[order[:-1]]] = -1  # -1 begins an interval
    for level in range(levels):
        if level:
            order, common = _extend(order, common, previous[order, level].astype(np.int64))
        following = np.append(common[1:], -1)
        out[order[np.maximum(common, following) + level >= length], level] = True
        more = (common >= 0) | (following >= 0)
        order, common = order[more], common[more]
        if not len(order):
            break
    return out


def _extend(order: np.ndarray, common: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split intervals by the byte before their suffixes; suffixes without one are on their own."""
    missing = byte < 0
    byte[missing] = -1 - np.flatnonzero(missing)
    inside = common >= 0
    split = np.zeros(len(order), bool)
    split[1:] = inside[1:] & (byte[1:] != byte[:-1])
    if not split.any():
        return order, common
    interval = np.cumsum(~inside)
    touched = np.zeros(interval[-1] + 1, bool)
    touched[interval[split]] = True
    at = np.flatnonzero(touched[interval])
    old, byte, interval = common[at], byte[at], interval[at]
    new = np.lexsort((byte, interval))
    a, b = new[:-1], new[1:]
    joined = np.flatnonzero((interval[a] == interval[b]) & (byte[a] == byte[b]))
    least = np.full(len(at), -1)
    if len(joined):  # what two suffixes share is the least of what the neighbours between them share
        ranges = np.stack([a[joined] + 1, b[joined] + 1], axis=1).ravel()
        least[joined + 1] = np.minimum.reduceat(np.append(old, 0), ranges)[::2]
    order, common = order.copy(), common.copy()
    order[at], common[at] = order[at][new], least
    return order, common


def _runs(found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``found`` with the bytes covered, relative to the anchor."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1
    return row, -last, length - first


def _match(length: int) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if len(held) >= GROUP and held[0][0] != held[-1][0]:  # rows come sorted; the last group may go on
                cut = next(i for i in range(len(held) - 1, -1, -1) if held[i][0] != held[-1][0]) + 1
                yield match(held[:cut])
                held = held[cut:]
        if held:
            yield match(held)

    def match(rows: list[tuple]) -> pa.RecordBatch:
        rows = list({r[:4]: r for r in rows}.values())  # repeated documents bring a context twice
        group, gram, context, shift, before, after = zip(*rows)
        row, lo, hi = _runs(repeated_strings(np.array(group), before, after, length), length)
        gram, context, shift = (np.array(x, np.int64)[row] for x in (gram, context, shift))
        columns = gram, context, (lo - shift).astype(np.int32), (hi - shift).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "context", "lo", "hi"])

    return work


def _longer_anchors(contexts: DataFrame, length: int, reach: int) -> DataFrame:
    """Deal contexts into smaller groups, by an anchor that is ``reach`` bytes longer.

    Strings that start up to ``reach`` bytes before the anchor all hold its first
    length - reach bytes. Those that start earlier do so up to ``reach`` bytes before a second
    anchor, which lies ``reach`` bytes before the first.
    """
    before, after = F.col("before"), F.col("after")
    near = before.substr(F.greatest(F.length(before) - reach, F.lit(0)) + 1, F.lit(reach))
    far = before.substr(F.lit(1), F.length(before) - reach)
    moved = F.concat(near, after.substr(F.lit(1), F.lit(length - reach)))
    rows = contexts.select("gram", "context", "shift", near.alias("before"), "after").unionByName(
        contexts.where(F.length(before) >= reach).select("gram", "context", (F.col("shift") + reach).alias("shift"), far.alias("before"), moved.alias("after"))
    )
    core = after.substr(F.lit(1), F.lit(length - reach))
    rows = rows.where(F.length("after") >= length - reach).select(F.xxhash64("gram", "shift", core).alias("group"), F.xxhash64("before", "after").alias("same"), "*")
    alike = Window.partitionBy("group", "same")
    return rows.select("*", F.count("*").over(alike).alias("n"), F.row_number().over(alike.orderBy("context")).alias("place"))


def _match_by_hash(contexts: DataFrame, length: int) -> DataFrame:
    """Matches of very large groups: every string is a row, counted by its hash."""
    level = F.explode(F.sequence(F.lit(0), F.length("before"))).alias("level")
    rows = contexts.select("group", "gram", "context", "shift", "before", "after", level)
    whole = rows.where(F.length("after") + F.col("level") >= length)
    left = F.col("before").substr(F.length("before") - F.col("level") + 1, F.col("level"))
    text = F.concat(left, F.col("after").substr(F.lit(1), length - F.col("level")))
    strings = whole.select("group", "gram", "context", "shift", "level", F.xxhash64(text).alias("string"))
    several = strings.groupBy("group", "level", "string").agg(F.min("context").alias("a"), F.max("context").alias("b")).where("a <> b")
    lo = (-F.col("level") - F.col("shift")).cast("int")
    return strings.join(several, ["group", "level", "string"]).select("gram", "context", lo.alias("lo"), (lo + length).alias("hi"))


def _matches(contexts: DataFrame, length: int) -> DataFrame:
    """``(gram, context, lo, hi)``: what each context repeats of others with its gram, relative to the anchor.

    A gram that is very common, like one of a frequent phrase, gives way to anchors of about
    half a string's length and more, until one task can compare a group.
    """
    found, reach = None, length - GRAM
    contexts = contexts.select(F.col("gram").alias("group"), "gram", "context", F.lit(0).cast("long").alias("shift"), "before", "after", "kinds")
    while True:
        few = contexts.where(F.col("kinds") <= GROUP).drop("kinds").repartition("group").sortWithinPartitions("group")
        matched = few.mapInArrow(_match(length), "gram long, context long, lo int, hi int")
        found = found.unionByName(matched) if found else matched
        many = contexts.where(F.col("kinds") > GROUP).drop("group", "kinds").dropDuplicates(["gram", "context", "shift"])
        if many.isEmpty():
            return found
        reach = (reach + 1) // 2
        nearer = checkpoint(_longer_anchors(many, length, reach), "longer-anchors")
        # What is now alike repeats in full; one of each kind stays to be compared with the others.
        lo, hi = -F.length("before") - F.col("shift"), F.length("after") - F.col("shift")
        found = found.unionByName(nearer.where("n > 1").select("gram", "context", lo.cast("int").alias("lo"), hi.cast("int").alias("hi")))
        contexts = nearer.where("place = 1").drop("same", "n", "place").withColumn("kinds", F.count("*").over(Window.partitionBy("group"))).where("kinds > 1")
        if reach < GRAM:
            return found.unionByName(_match_by_hash(contexts, length))
        contexts = checkpoint(contexts, "longer-anchors")


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row_hash, spans)``: per document with repeats, the covered byte ranges ``[lo, hi)``.

    ``row_hash`` is the XXH64 of the document's id and text; the ranges may overlap and are in
    no order. ``length`` must be over 32 bytes.
    """
    rows = docs.select(F.xxhash64(quoted(id_col), quoted(text_col)).alias("row_hash"), quoted(text_col).cast("binary").alias("data")).where(F.length("data") >= length)
    reach = length - GRAM

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                places, hashes = anchor_places(np.frombuffer(data, np.uint8), length)
                around = xxhash.xxh3_64_intdigest
                contexts = [around(data[max(0, p - reach) : p + length], min(p, reach)) for p in places.tolist()]
                found.append((np.full(len(places), key), places, hashes.view(np.int64), np.array(contexts, np.uint64).view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["row_hash", "place", "gram", "context"])

    anchors = checkpoint(rows.mapInArrow(find, "row_hash long, place long, gram long, context long"), "anchors")
    kinds = anchors.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("row_hash", "place")).alias("at"))
    kinds = checkpoint(kinds.withColumn("kinds", F.count("*").over(Window.partitionBy("gram"))).where("n > 1 OR kinds > 1"), "contexts")
    wanted = kinds.where("kinds > 1").groupBy("at.row_hash").agg(F.collect_list(F.struct("gram", "context", "at.place", "kinds")).alias("wanted"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, places in zip(batch.column(0), batch.column(1)):
                data, places = data.as_py(), places.as_py()
                for lo in range(0, len(places), 10_000):
                    part = places[lo : lo + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(pa.array([p[c] for p in part], pa.int64()) for c in ("gram", "context", "kinds")),
                            pa.array([data[max(0, p["place"] - reach) : p["place"]] for p in part], pa.binary()),
                            pa.array([data[p["place"] : p["place"] + length] for p in part], pa.binary()),
                        ],
                        ["gram", "context", "kinds", "before", "after"],
                    )

    schema = "gram long, context long, kinds long, before binary, after binary"
    contexts = checkpoint(rows.join(wanted, "row_hash").select("data", "wanted").mapInArrow(cut_out, schema), "surroundings")
    matched = _matches(contexts, length)
    whole = kinds.where("n > 1").select("gram", "context", F.lit(-reach).alias("lo"), F.lit(length).alias("hi"))
    spans = matched.unionByName(whole).groupBy("gram", "context").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    dealt = join_dealt(anchors, spans, ["gram", "context"], kinds, F.xxhash64("row_hash", "place"))
    found = dealt.select("row_hash", F.explode(F.transform("spans", lambda s: F.struct((s["lo"] + F.col("place")).alias("lo"), (s["hi"] + F.col("place")).alias("hi")))).alias("s"))
    return found.groupBy("row_hash").agg(F.collect_set("s").alias("spans"))


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Maximal ranges of the bytes covered, inside a text of ``size`` bytes."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted((max(0, s["lo"]), min(size, s["hi"])) for s in spans or ()):
        if out and lo <= out[-1][1]:
            out[-1] = out[-1][0], max(hi, out[-1][1])
        else:
            out.append((lo, hi))
    return out


def remove_repeats(docs: DataFrame, value: Callable[[bytes, list[tuple[int, int]]], dict], value_type: str, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, value...)`` for every row of ``docs``.

    ``value`` gets a document's bytes and its removed ranges, and returns the columns of
    ``value_type``. Null texts are empty and have no ranges; texts shorter than ``length``
    bytes keep all; repeated rows repeat each other and lose everything from ``length`` bytes on.
    """
    keyed = docs.select(quoted(id_col).alias("doc_id"), F.xxhash64(quoted(id_col), quoted(text_col)).alias("row_hash"), F.coalesce(quoted(text_col), F.lit("")).cast("binary").alias("data"))

    @F.arrow_udf(value_type)
    def of(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for d, s in zip(data, spans):
            d = d.as_py()
            rows.append(value(d, merged(s.as_py(), len(d))))
        return pa.array(rows)

    found = keyed.join(repeated_spans(docs, length, id_col, text_col), "row_hash", "left")
    return found.select("doc_id", of("data", "spans").alias("value")).select("doc_id", "value.*")


def kept_bytes(data: bytes, removed: list[tuple[int, int]]) -> bytes:
    ends = [0, *[hi for _, hi in removed]], [*[lo for lo, _ in removed], len(data)]
    return b"".join(data[a:b] for a, b in zip(*ends))

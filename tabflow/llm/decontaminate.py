"""Benchmark items inside long documents: MinHash containment search with an exact check.

Similarity by Jaccard hides a short item in a long document, so the search is for
containment: the part of the item's word shingles that the document has. Items are
partitioned by size. The items of a partition with at most u shingles get a bottom-k MinHash
sketch of k = u - ceil(t u) + 1 values. A document that contains the part t of an item lacks
fewer than k of its shingles, so it always has one of the sketch; nothing is missed.

Documents look their shingles up in a bitmap of all sketch values. Its size is fixed,
whatever the number of items, so it can be sent to every task. What passes is joined with
the sketches by value, and each candidate pair is checked with the item's full shingle set.
For that a document takes along only shingles that some item has, by a second bitmap.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import free_name, quoted

WORD = re.compile(r"[^\W_]+")
BITMAP_BITS = 1 << 26


def shingles(text: str | None, n: int = 5) -> list[str]:
    """Distinct n-word shingles: lower-cased runs of letters and digits, joined by a space.

    A text of fewer words is one shingle, a text without words has none.
    """
    words = WORD.findall((text or "").lower())
    if len(words) < n:
        return [" ".join(words)] if words else []
    return list(dict.fromkeys(map(" ".join, zip(*[words[i:] for i in range(n)]))))


def _hashes(parts: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))


def sketch_length(size: int, threshold: float) -> int:
    """MinHash values for an item of ``size`` shingles; its partition ends at a power of two."""
    upper = 1 << max(0, size - 1).bit_length()
    return min(size, upper - math.ceil(threshold * upper - 1e-9) + 1)


def item_sketches(items: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, parts, hashes, sketch)``: the items' shingles, their hashes and the bottom-k MinHash values."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shingles(t, n) for t in batch.column(1).to_pylist()]
            hashes = [np.sort(_hashes(p)) for p in parts]
            sketches = [h[: sketch_length(len(h), threshold)].view(np.int64) for h in hashes]
            longs = [pa.array(x, pa.list_(pa.int64())) for x in ([h.view(np.int64) for h in hashes], sketches)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.list_(pa.string())), *longs], ["item_id", "parts", "hashes", "sketch"])

    rows = items.select(quoted(id_col).cast("long").alias("item_id"), quoted(text_col).cast("string").alias("text"))
    return rows.mapInArrow(work, "item_id long, parts array<string>, hashes array<long>, sketch array<long>").where("size(sketch) > 0")


def value_bitmap(values: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of the hash values in the first column, by unsigned value modulo ``bits`` (a power of two): at most bits / 8 bytes."""
    at = F.pmod(F.col(values.columns[0]), F.lit(bits)) + 1  # bitmap functions count from 1
    rows = values.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("map")).collect()
    out = np.zeros(bits // 8, np.uint8)
    for r in rows:
        lo = (r["bucket"] - 1) * len(r["map"])
        out[lo : lo + len(r["map"])] = np.frombuffer(r["map"], np.uint8)[: len(out) - lo]
    return out


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = BITMAP_BITS,
) -> DataFrame:
    """``(doc_id, row_hash, item_id, n_shared, n_item, containment)`` for each pair at or above ``threshold``.

    ``items`` has ``item_id`` and ``text``. ``row_hash`` is the XXH64 of the document's id and
    text. Null and empty texts on either side match nothing. A text shorter than ``n`` words
    only matches one with exactly these words. Repeated documents each give their pairs; items
    that share an id count as one, with the best of their results.
    """
    sketches = item_sketches(items, n, threshold)
    values = sketches.select("item_id", "parts", F.explode("sketch").alias("value"))
    every_part = sketches.select(F.explode("hashes"))
    send = docs.sparkSession.sparkContext.broadcast
    bitmap, all_parts = send(value_bitmap(values.select("value"), bits)), send(value_bitmap(every_part, bits))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lambda bitmap, at: (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        for batch in batches:
            found: list[tuple] = []
            for row, text in enumerate(batch.column(2).to_pylist()):
                parts = shingles(text, n)
                h = _hashes(parts)
                at = h % np.uint64(bits)
                hit = h[known(bitmap.value, at)]
                if len(hit):
                    found.append((row, hit.view(np.int64), [parts[i] for i in np.flatnonzero(known(all_parts.value, at))]))
            if found:
                rows, hits, parts = zip(*found)
                own = batch.select([0, 1]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(hits, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.string()))], ["doc_id", "row_hash", "hits", "parts"]
                )

    rows = docs.select(quoted(id_col).cast("long").alias("doc_id"), F.xxhash64(quoted(id_col), quoted(text_col)).alias("row_hash"), quoted(text_col).cast("string").alias("text"))
    near = rows.mapInArrow(look_up, "doc_id long, row_hash long, hits array<long>, parts array<string>")
    pairs = near.select("doc_id", "row_hash", F.col("parts").alias("doc_parts"), F.explode("hits").alias("value")).join(values, "value")
    # A pair may meet at several values; it counts where the first of them is.
    shared = F.size(F.array_intersect("parts", "doc_parts"))
    checked = pairs.select("doc_id", "row_hash", "item_id", shared.cast("long").alias("n_shared"), F.size("parts").cast("long").alias("n_item"))
    enough = checked.where(F.col("n_shared") >= F.ceil(F.lit(threshold) * F.col("n_item") - 1e-9))
    best = enough.groupBy("doc_id", "row_hash", "item_id").agg(F.max(F.struct(F.col("n_shared") / F.col("n_item"), "n_shared", "n_item")).alias("b"))
    return best.select("doc_id", "row_hash", "item_id", "b.n_shared", "b.n_item", F.col("b.col1").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; columns unchanged."""
    key = free_name(docs, "_row_hash")
    found = contained_items(docs, items, id_col=id_col, text_col=text_col, **options).select(F.col("row_hash").alias(key)).distinct()
    hashed = docs.withColumn(key, F.xxhash64(quoted(id_col), quoted(text_col)))
    return hashed.join(found, key, "left_anti").select(*[quoted(c) for c in docs.columns])

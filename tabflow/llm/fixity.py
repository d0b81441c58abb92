"""WARC archives of crawled pages, and a Merkle audit that finds damage between replicas.

An archive is a folder of ``.warc.gz`` files, one compressed member per record, with an index
of file, offset, length and SHA-256 per record. The audit hashes every record of a replica.
Records are the leaves; above them a node hashes all that starts in an aligned range of
offsets, and each level's ranges are FANOUT times as wide, up to one root per file. Two
replicas agree where their roots do. Elsewhere the audit descends, level by level, only into
ranges whose hashes differ, down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.session import checkpoint

RANGE = 1 << 18  # bytes of a file under one node of the first level
FANOUT = 16
INDEX = "file string, offset long, length long, sha256 string, record_id string, page_id long, url string"


def warc_record(url: str, body: bytes, record_id: str, captured: str) -> bytes:
    """One WARC/1.1 resource record, uncompressed."""
    head = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <urn:uuid:{record_id}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {url}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Type: text/html",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, captured: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` as WARC files to ``folder``, on storage all executors reach; returns the index.

    Null pages become empty records, null addresses ``about:blank``; line ends in an address
    are dropped. Every row is a record of its own, so repeated rows are archived again. An
    empty table gives an empty index. ``captured`` is the capture time, as in the WARC standard.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz"
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        out, offset = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                record_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{offset}"))
                address = "".join((url or "about:blank").splitlines())
                member = gzip.compress(warc_record(address, (html or "").encode(), record_id, captured), 5, mtime=0)
                out.write(member)
                rows.append((name, offset, len(member), hashlib.sha256(member).hexdigest(), record_id, page_id, url))
                offset += len(member)
            if rows:
                kinds = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    rows = pages.select(quoted(id_col).cast("long"), quoted(url_col).cast("string"), quoted(html_col).cast("string"))
    return checkpoint(rows.mapInArrow(write, INDEX), "warc-index")


def record_hashes(index: DataFrame, folder: str) -> DataFrame:
    """``(file, offset, digest)`` of the records as they are in ``folder``; what is missing has no row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source, size = None, None, 0
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    if source:
                        source.close()
                    store, path = fs.FileSystem.from_uri(f"{folder}/{file}")
                    there = store.get_file_info(path).type == fs.FileType.File
                    name, source = file, store.open_input_file(path) if there else None
                    size = source.size() if there else 0
                if offset < size:
                    rows.append((file, offset, hashlib.sha256(source.read_at(min(length, size - offset), offset)).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "offset", "digest"])
        if source:
            source.close()

    places = index.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / (RANGE * FANOUT)))
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, "file string, offset long, digest string")


def merkle_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """``(level, file, node, digest)``: records at level 0, numbered by offset, up to one root per file."""
    level = hashes.select(F.lit(0).alias("level"), "file", F.col("offset").alias("node"), "digest")
    tree = level
    for k in range(1, levels + 1):
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))  # those of one range
        joined = F.concat_ws("\n", F.transform(children, lambda c: F.concat_ws(" ", c["node"], c["digest"])))
        parent = F.floor(F.col("node") / (RANGE if k == 1 else FANOUT))
        level = level.groupBy("file", parent.alias("node")).agg(F.sha2(joined, 256).alias("digest")).select(F.lit(k).alias("level"), "file", "node", "digest")
        tree = tree.unionByName(level)
    return tree


def audit_replicas(index: DataFrame, first: str, second: str) -> DataFrame:
    """The records that differ between two replicas, with what is wrong in each.

    Returns the index columns and ``first_state`` and ``second_state``: ``intact``, ``altered``
    or ``missing``, by the hash the index has. Records damaged in the same way in both
    replicas agree and are not found. An empty index gives no rows.
    """
    largest = index.agg(F.max("offset")).first()[0]
    levels = 1 + max(0, math.ceil(math.log((largest or 0) // RANGE + 1, FANOUT)))
    a, b = (checkpoint(merkle_tree(record_hashes(index, f), levels), "merkle") for f in (first, second))
    open_ranges = None
    for k in range(levels, -1, -1):
        x, y = (t.where(F.col("level") == k).select("file", "node", F.col("digest").alias(c)) for t, c in ((a, "x"), (b, "y")))
        if open_ranges is not None:
            within = F.floor(F.col("node") / (RANGE if k == 0 else FANOUT)).alias("above")
            x, y = (t.withColumn("above", within).join(open_ranges, ["file", "above"], "left_semi").drop("above") for t in (x, y))
        differ = x.join(y, ["file", "node"], "full").where(~F.col("x").eqNullSafe(F.col("y")))
        open_ranges = differ.select("file", F.col("node").alias("above"))
    state = lambda c: F.when(F.col(c).isNull(), "missing").when(F.col(c) == F.col("sha256"), "intact").otherwise("altered")
    found = differ.select("file", F.col("node").alias("offset"), "x", "y")
    return index.join(found, ["file", "offset"]).select(*index.columns, state("x").alias("first_state"), state("y").alias("second_state"))

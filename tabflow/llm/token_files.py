"""Token ids of documents as flat binary files, ready for memory mapping.

One shard per partition holds two files:

* ``*.ids``: the token ids of the shard's documents end to end, as little-endian unsigned
  integers (16 bits when every id fits, else 32);
* ``*.idx``: per document its id and its 64-bit token offset inside the shard, followed by
  the end offset of the last document.

The manifest lists the shards in document order. A shard's base, the number of tokens
before it, is a prefix sum over the manifest, so a document starts at base + offset.

Tasks only ever create files under names of their own, and the manifest is what decides
which files count. A task that is run again after an executor was lost leaves an unused
file behind and nothing else.

Defined cases: a null text is an empty document (only the end id); rows with a null id come
first; repeated rows are kept, each as a document of its own; an empty table gives an
empty manifest.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import checkpoint, new_work_path

MANIFEST_SCHEMA = "shard int, ids_file string, idx_file string, id_bytes int, n_docs long, n_tokens long"
CACHED_WORDS = 1_000_000
WORDS_A_CALL = 50


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer never merges across a space or a line feed, so the ids of a text are
    the ids of its space-separated pieces end to end. Each piece goes through the tokenizer
    once and is then looked up. The cache is emptied when it is full, so memory is bounded.
    """

    def __init__(self, tokenizer_file: str, dtype: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype(dtype)
        self.cached_words = cached_words
        self.known: dict[str, bytes] = {}
        marks = [i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
        self.mark_id = marks[0] if marks else None
        self.mark = self.tokenizer.id_to_token(marks[0]) if marks else None

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = [w for w in set(words) if w not in self.known]
            if new:
                if len(self.known) > self.cached_words:
                    self.known.clear()
                    new = list(set(words))
                self.known.update(zip(new, self._encode_words(new)))
            yield b"".join(map(self.known.__getitem__, words))


    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Each word on its own. Words share a call, kept apart by a special token, since calls cost more than words."""
        size = self.dtype.itemsize
        together = WORDS_A_CALL if self.mark and not any(self.mark in w for w in words) else 1
        texts = [(self.mark or "").join(words[i : i + together]) for i in range(0, len(words), together)]
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(e.ids, self.dtype)
            data, start = ids.tobytes(), 0
            if together > 1:
                for end in (np.flatnonzero(ids == self.mark_id) * size).tolist():
                    yield data[start:end]
                    start = end + size
            yield data[start:]


class TextEncoder:
    """Encodes each text in one piece; right for every tokenizer, and slower."""

    def __init__(self, tokenizer_file: str, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype(dtype)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str, dtype: str, by_word: bool) -> WordEncoder | TextEncoder:
    """One encoder for all tasks of a Python worker, so that known words stay known."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark deals out the cores
    return (WordEncoder if by_word else TextEncoder)(tokenizer_file, dtype)


def drops_white_space(tokenizer_file: str) -> bool:
    """True for a tokenizer whose only splitter keeps matches that hold no white space,
    whose normaliser works character by character, and that adds nothing at the front."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [spec.get("pre_tokenizer") or {}])
    split = [p for p in parts if p.get("type") == "Split"]
    regex = split[0]["pattern"].get("Regex", "") if split else ""
    normal = spec.get("normalizer") or {}
    steps = normal.get("normalizers", [normal] if normal else [])
    return (
        bool(split)
        and parts[0] is split[0]
        and split[0].get("behavior") == "Removed"
        and split[0].get("invert") is True
        and "\\s" in regex
        and regex.replace("[^\\s", "").count("\\s") == 0
        and " " not in regex
        and all(s.get("type") in ("NFC", "NFKC", "NFD", "NFKD", "Lowercase", "Replace") for s in steps)
        and not any(p.get("add_prefix_space") for p in parts)
    )


def vocabulary_size(tokenizer_file: str) -> int:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    added = [t["id"] for t in spec.get("added_tokens", [])]
    return max([len(spec["model"]["vocab"]), *[i + 1 for i in added]])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    partitions: int | None = None,
) -> DataFrame:
    """Write the token files of ``docs`` in ascending order of ``id_col`` to ``folder``.

    Returns the manifest with ``base``, the number of tokens in all earlier shards.
    ``folder`` must be on storage that every executor reaches. ``tokenizer_file`` is read on
    the executors, where the tokenizer is installed. Every document ends with ``end_id``.
    """
    spark = docs.sparkSession
    id_type = "<u2" if max(vocabulary_size(tokenizer_file), end_id + 1) <= 1 << 16 else "<u4"
    by_word = drops_white_space(tokenizer_file)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Repeated ids are dealt by text and row, so that no key is too large for one shard.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("_row")]
    ordered = (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    end = np.array([end_id], id_type).tobytes()
    size = np.dtype(id_type).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file, id_type, by_word)
        context = TaskContext.get()
        name = f"{folder}/shard-{context.partitionId():06d}-{context.taskAttemptId()}"
        store, path = fs.FileSystem.from_uri(name)
        ids_out, doc_ids, ends = None, [], [0]
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids_out is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                ids_out = store.open_output_stream(f"{path}.ids")
            doc_ids.append(batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
            for ids in encoder.encode(batch.column(1).to_pylist()):
                ids_out.write(ids + end)
                ends.append(ends[-1] + len(ids) // size + 1)
        if ids_out is None:
            return
        ids_out.close()
        with store.open_output_stream(f"{path}.idx") as idx:
            idx.write(np.concatenate([*doc_ids, np.array(ends, np.int64)]).astype("<i8").tobytes())
        row = [context.partitionId()], [f"{name}.ids"], [f"{name}.idx"], [size], [len(ends) - 1], [ends[-1]]
        kinds = pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], [c.split()[0] for c in MANIFEST_SCHEMA.split(", ")])

    manifest = checkpoint(ordered.mapInArrow(write, MANIFEST_SCHEMA), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def document_ids(ids: np.ndarray) -> list[int]:
    return ids.tolist()


def read_token_files(
    manifest: DataFrame,
    value: Callable[[np.ndarray], object] = document_ids,
    value_type: str = "array<long>",
) -> DataFrame:
    """Read token files back: ``(doc_id, start, n_tokens, value)`` per document.

    ``start`` counts the ids of all documents before it. ``value`` gets the document's ids as
    an array over the mapped file; by default it returns them all.
    """
    spark = manifest.sparkSession
    shards = manifest.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                idx = np.frombuffer(_mapped(s["idx_file"]), "<i8")
                ids = np.frombuffer(_mapped(s["ids_file"]), f"<u{s['id_bytes']}")
                n = s["n_docs"]
                names, ends = idx[:n], idx[n:]
                for lo in range(0, n, 5_000):
                    hi = min(n, lo + 5_000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[lo:hi], mask=names[lo:hi] == np.iinfo(np.int64).min),
                            pa.array(s["base"] + ends[lo:hi]),
                            pa.array(np.diff(ends[lo : hi + 1])),
                            pa.array([value(ids[ends[i] : ends[i + 1]]) for i in range(lo, hi)], arrow_type),
                        ],
                        ["doc_id", "start", "n_tokens", "value"],
                    )

    schema = f"doc_id long, start long, n_tokens long, value {value_type}"
    arrow_type = {"array<long>": pa.list_(pa.int64()), "long": pa.int64()}[value_type]
    return manifest.repartition(max(1, shards)).mapInArrow(read, schema)


def _mapped(uri: str):
    """The file's bytes: mapped when it lies on a mounted folder, else read."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with store.open_input_file(path) as f:
        return f.read()


def new_token_folder(spark: SparkSession) -> str:
    return new_work_path(spark, "token-files")

"""Jobs over the text tables: each takes ``(spark, data folder)`` and returns one result table.

They apply the operators of this package with their production settings to whole tables, and
reduce texts, spans and files to ids, counts and digests.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import decontaminate, language, licenses, main_text, minhash, mixing, repeats, simhash, token_files, top_k
from tabflow.sources.tables import read_table

END_ID = 2


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the token files, with a checksum of its ids read back from them."""
    manifest = token_files.write_token_files(read_table(spark, root, "documents"), token_files.new_token_folder(spark), tokenizer_file(), END_ID)
    return token_files.read_token_files(manifest, ids_crc32, "long").withColumnRenamed("value", "ids_crc32")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's target."""
    plan = mixing.plan_mix(read_table(spark, root, "documents"), keep=["doc_id"])
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the part of it that they have."""
    found = decontaminate.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.drop("row_hash")


def in_test_fold(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out of training."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(~in_test_fold(F.col("doc_id"))))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of each document, from fixed phrases and from notices found by similarity."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    starts, base = F.col("places.start"), F.array_distinct("places.label")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.col("notice_labels"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def removal_digest(data: bytes, removed: list[tuple[int, int]]) -> dict:
    kept = hashlib.sha256(repeats.kept_bytes(data, removed)).hexdigest()
    return {"n_bytes": len(data), "n_removed": sum(b - a for a, b in removed), "n_spans": len(removed), "kept_sha256": kept}


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is passages of 400 bytes or more that occur elsewhere, and a digest of the rest."""
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return repeats.remove_repeats(read_table(spark, root, "documents"), removal_digest, columns)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over all other vectors."""
    vectors = top_k.whole_vectors(read_table(spark, root, "embeddings"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents by shared 4-word shingles; one document of each group is kept."""
    found = minhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

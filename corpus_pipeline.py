"""A training corpus from raw documents, in five stages.

Each stage is a function ``(spark, docs, data folder) -> DataFrame``. Its result is written as
Parquet and read again for the next one. All stages but the last return the columns of
``documents``; the last writes the corpus as token files and returns where each document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm import decontaminate, language, mixing, queries, simhash, token_files
from tabflow.session import checkpoint
from tabflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    return language.drop_unidentified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; returns each document's place in them."""
    manifest = token_files.write_token_files(docs, token_files.new_token_folder(spark), queries.tokenizer_file(), queries.END_ID)
    return token_files.read_token_files(manifest, queries.ids_crc32, "long").withColumnRenamed("value", "ids_crc32")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

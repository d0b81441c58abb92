"""CSV scans and sinks, JDBC scans and a read-through cache for query results."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import quoted
from tabflow.session import checkpoint, newest_first, path_exists

# CSV options that keep every value intact on a write / read round trip: RFC 4180 quoting
# with doubled quotes, no trimming of white space, NULL as an unquoted empty field and the
# empty string as a quoted one, and records that may span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A headed CSV file or folder; with a declared schema when one is given, else inferred types."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a headed CSV folder (no index column); returns the path."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def csv_scan_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``csv_sink`` with a declared schema, keeping '' apart from NULL.

    The CSV parser reports a quoted empty field with the same text as an unquoted one, so
    the quoted form is read as a unique marker and turned back into the empty string.
    """
    marker = "\u0000empty-" + uuid.uuid4().hex
    df = spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", marker).schema(schema).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(marker), F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def csv_scan_with_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of a headed CSV delivery, either typed or rejected.

    Adds ``reason`` and ``rejected_text`` to the columns of ``schema``. Both are null for a good
    record. A record with too few or too many fields has the reason ``fields``, one with a value
    that its column's type can't hold has ``value``; either keeps its text as delivered, and
    nulls in the other columns. A quoted empty text is not null, and text may span lines.
    """
    raw = "_rejected_text"
    options = {**CSV_READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": raw}
    marker = "\u0000empty-" + uuid.uuid4().hex
    reader = spark.read.options(**options).option("emptyValue", marker).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    rows = reader.schema(T.StructType([*schema.fields, T.StructField(raw, T.StringType())])).csv(path)

    # The number of fields is right where the text can be read with all columns as text.
    as_text = ", ".join([f"c{i} string" for i in range(len(schema.fields))] + [f"{raw} string"])
    fields = F.from_csv(raw, as_text, {k: v for k, v in options.items() if k != "header"})
    reason = F.when(F.col(raw).isNull(), None).when(fields[raw].isNotNull(), "fields").otherwise("value")
    good = {}
    for f in schema.fields:
        value = quoted(f.name)
        if isinstance(f.dataType, T.StringType):
            value = F.when(value == F.lit(marker), F.lit("")).otherwise(value)
        good[f.name] = F.when(F.col(raw).isNull(), value)
    return rows.select(*[v.alias(c) for c, v in good.items()], reason.alias("reason"), F.col(raw).alias("rejected_text"))


def load_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str, quarantine_path: str) -> None:
    """Append the good records of a CSV delivery to one table, and the rejected ones to another.

    The delivery is read once; the quarantine table has ``reason`` and ``rejected_text``.
    """
    records = checkpoint(csv_scan_with_rejects(spark, path, schema), "delivery")
    records.where("reason IS NULL").drop("reason", "rejected_text").write.mode("append").parquet(table_path)
    records.where("reason IS NOT NULL").select("reason", "rejected_text").write.mode("append").parquet(quarantine_path)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV under ``path`` and read it back with ``df``'s own schema."""
    csv_sink(df, path)
    return csv_scan_exact(df.sparkSession, path, df.schema)


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Result of a SQL query (or a whole table) on a JDBC database, as a DataFrame.

    A query string is read in one task. For parallel reads name a ``table`` with a
    numeric ``partition_column`` and its bounds, and Spark splits the key range.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    elif table is not None:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
    else:
        raise ValueError("give a query or a table")
    return reader.load()


def source_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and modification times of all files under ``paths``.

    It changes when a file is added, replaced or removed. No file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(one)).first()
    return f"{count}-{total}"


def cached_query(
    spark: SparkSession,
    query_text: str,
    compute: Callable[[], DataFrame],
    cache_root: str,
    refresh: bool = False,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Read-through cache of a query result, keyed by the query text and the state of its sources.

    ``compute()`` returns the DataFrame to cache on a miss. ``sources`` are the paths that it
    reads: when a file under them changes, the result is computed again. The result is always
    read back from the cache, so later steps do not repeat the query.

    Each result gets a folder of its own, and the newest complete one counts. So a half-written
    one is passed over, and two jobs that fill the cache at once do not disturb each other.
    """
    text = "\n".join([query_text, *sources, source_fingerprint(spark, sources) if sources else ""])
    entry = f"{cache_root.rstrip('/')}/{hashlib.sha256(text.encode()).hexdigest()[:16]}.parquet"
    done = [] if refresh else [p for p in newest_first(spark, entry) if path_exists(spark, f"{p}/_SUCCESS")]
    path = done[0] if done else f"{entry}/{uuid.uuid4().hex}"
    if not done:
        compute().write.parquet(path)
    return spark.read.parquet(path)

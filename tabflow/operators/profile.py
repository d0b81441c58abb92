"""Profiling: shape and types, missing values, numeric summaries, value counts.

Per-column statistics share one pass: either one ``agg`` with an expression per column,
or an unpivot to ``(column_name, value)`` followed by a grouped aggregate whose partial
step runs map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import is_missing, is_whitespace, numeric_columns, quoted, string_columns
from tabflow.operators.quantiles import exact_quantiles, null_safe_join, to_long


def _ordered_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, position int")


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type name, non-missing count, and the row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~is_missing(df, c)).alias(f"__c{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    stack = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"__c{i}").alias("non_null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.explode(stack).alias("_s"), F.col("__rows").alias("row_count")).select(
        "_s.column_name", "_s.position", "_s.data_type", "_s.non_null_count", "row_count"
    )


def nulls_by_col(df: DataFrame) -> DataFrame:
    """Per column: rows missing (NULL or NaN) and their percentage of all rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"__c{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    stack = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("n")) for i, c in enumerate(df.columns)]
    )
    return counts.select(F.explode(stack).alias("_s"), "__rows").select(
        F.col("_s.column_name").alias("column_name"),
        F.col("_s.n").alias("num_rows_missing"),
        (F.lit(100.0) * F.col("_s.n") / F.col("__rows")).alias("percent_rows_missing"),
    )


def missing_per_row(df: DataFrame, key: str | None = None):
    """Column expression: how many columns (other than ``key``) are missing in the row."""
    total = F.lit(0)
    for c in df.columns:
        if c != key:
            total = total + is_missing(df, c).cast("int")
    return total


def nulls_by_row(df: DataFrame, key: str) -> DataFrame:
    """Per row: columns missing among the non-key columns, most incomplete first."""
    width = len([c for c in df.columns if c != key])
    n = missing_per_row(df, key)
    return df.select(
        quoted(key),
        n.alias("num_cols_missing"),
        (F.lit(100.0) * n / F.lit(width)).alias("percent_cols_missing"),
    ).orderBy(F.desc("num_cols_missing"), F.asc(key))


def null_count_distribution(df: DataFrame, key: str) -> DataFrame:
    """How many rows miss each number of non-key columns."""
    width = len([c for c in df.columns if c != key])
    return (
        df.select(missing_per_row(df, key).alias("num_cols_missing"))
        .groupBy("num_cols_missing")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .select(
            "num_cols_missing",
            (F.lit(100.0) * F.col("num_cols_missing") / F.lit(width)).alias("pct_cols_missing"),
            "num_rows",
        )
        .orderBy("num_cols_missing")
    )


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Frequencies of every non-NULL value of each text column, most frequent first."""
    cols = list(cols) if cols is not None else string_columns(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value").where(F.col("value").isNotNull())
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("column_name", F.desc("count"), "value")
    )


def duplicate_rows_report(df: DataFrame) -> DataFrame:
    """n_rows, n_duplicates (rows beyond the first of each identical group; NULLs equal),
    n_distinct."""
    groups = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(
        F.sum("_k").cast("bigint").alias("n_rows"),
        F.sum(F.col("_k") - 1).cast("bigint").alias("n_duplicates"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).select(
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        F.coalesce("n_duplicates", F.lit(0).cast("bigint")).alias("n_duplicates"),
        F.col("n_distinct"),
    )


def assert_no_duplicate_rows(df: DataFrame) -> None:
    """Raise when any two rows are identical in every column.

    Rows are first grouped on a 64-bit hash of all columns (identical rows always share
    it), which shuffles one number per row; only rows whose hash repeats are compared
    column by column.
    """
    cols = [quoted(c) for c in df.columns]
    hashed = df.withColumn("__h", F.xxhash64(*cols))
    repeated = hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select("__h")
    if repeated.limit(1).count() == 0:
        return
    suspects = hashed.join(repeated, "__h", "left_semi")
    dup = suspects.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).limit(1).count()
    if dup:
        raise ValueError("the table holds whole-row duplicates; check the acquisition query")


def whitespace_cells(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per text column: white-space-only cells, empty cells and non-NULL cells."""
    cols = list(cols) if cols is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = quoted(c)
        aggs += [
            F.count_if(is_whitespace(v)).alias(f"__w{i}"),
            F.count_if(v == F.lit("")).alias(f"__e{i}"),
            F.count(v).alias(f"__n{i}"),
        ]
    counts = df.agg(*aggs)
    stack = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__w{i}").alias("n_whitespace"),
                F.col(f"__e{i}").alias("n_empty"),
                F.col(f"__n{i}").alias("n_non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.explode(stack).alias("_s")).select("_s.*")


def describe_long(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``value`` per group.

    NULL and NaN values are left out; all but count are NULL for a group without values.
    """
    by = list(by)
    v = F.nanvl(quoted(value).cast("double"), F.lit(None).cast("double"))
    clean = long.select(*[quoted(b) for b in by], v.alias("_v"))
    basic = clean.groupBy(*by).agg(
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    q = exact_quantiles(clean, "_v", [0.25, 0.5, 0.75], by)
    qw = q.groupBy(*by).agg(
        *[F.max(F.when(F.col("q") == lvl, F.col("value"))).alias(name) for lvl, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    joined = null_safe_join(basic, qw, by, "left")
    return joined.select(*by, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Numeric summary of every numeric column, one row per column in table order."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = to_long(df, cols)
    desc = describe_long(long, ["column_name"])
    names = _ordered_names(df, cols)
    return (
        names.join(desc, "column_name", "left")
        .orderBy("position")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def head_rows(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """First n rows by key (a deterministic head)."""
    return df.orderBy(quoted(key)).limit(n)


def summarize(df: DataFrame, key: str, bins: int = 10) -> dict[str, DataFrame]:
    """The whole profile as named DataFrames: head, info, describe, nulls by column and
    by row, value counts and a histogram per numeric column."""
    from tabflow.operators.chartdata import histogram

    return {
        "head": head_rows(df, key, 3),
        "info": table_info(df),
        "describe": describe_numeric(df),
        "nulls_by_col": nulls_by_col(df),
        "nulls_by_row": nulls_by_row(df, key),
        "value_counts": value_counts(df),
        "histograms": histogram(df, numeric_columns(df), bins),
    }

"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Column by exact name, even when the name contains dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for float columns: the pandas notion of a missing value."""
    dtype = df.schema[name].dataType
    c = quoted(name)
    if isinstance(dtype, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in float columns, so that NaN counts as missing everywhere."""
    targets = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, FLOAT_TYPES) and (cols is None or f.name in set(cols))
    ]
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(quoted(c), F.lit(None).cast(df.schema[c].dataType)) for c in targets})


def numeric_columns(df: DataFrame, include_bool: bool = False) -> list[str]:
    """Columns of a numeric Spark type, in table order (bigint and double in practice)."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES) or (include_bool and isinstance(f.dataType, T.BooleanType)):
            out.append(f.name)
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def non_string_columns(df: DataFrame) -> list[str]:
    """The complement of the categorical (string) columns, so booleans and dates count too."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]


def map_values(c: str | Column, mapping: Mapping[Any, Any]) -> Column:
    """Recode through a dictionary; values that are not keys become NULL."""
    c = col_of(c)
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(None)


def month_of_date(c: str | Column) -> Column:
    """Month 1-12 from an ISO date string (characters 6-7)."""
    return F.substring(col_of(c), 6, 2).cast("bigint")


def is_half_unit(c: str | Column) -> Column:
    """1 where the fractional part is exactly .5, else 0 (sign-safe through pmod)."""
    return (F.pmod(col_of(c), F.lit(1.0)) == F.lit(0.5)).cast("bigint")


WHITESPACE_ONLY = r"(?U)\A\s+\z"


def is_whitespace(c: str | Column) -> Column:
    """Non-empty and every character has the Unicode White_Space property."""
    return col_of(c).rlike(WHITESPACE_ONLY)


def seeded_hash(key: str | Column, seed: int = 42) -> Column:
    """Integer value of the first 15 hex digits of md5('<seed>:<key>').

    A reproducible, partitioning-independent pseudo-random order for splits and samples.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")

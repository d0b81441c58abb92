"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven code lookups of the property table, with their id and description columns.
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_lookups(spark: SparkSession, root: str) -> list[tuple[DataFrame, str]]:
    """The code lookups as ``(DataFrame, id column)`` pairs, in join order."""
    return [(read_table(spark, root, t), key) for t, key, _ in LOOKUPS]

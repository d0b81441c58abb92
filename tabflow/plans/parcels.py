"""Jobs over the raw parcel and sale tables: profiling, quantiles, assessed-value errors.

Each job takes a SparkSession and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import numeric_columns, quoted
from tabflow.operators import chartdata, metrics, profile
from tabflow.operators.missing import data_prep as data_prep_op
from tabflow.operators.missing import n_present
from tabflow.operators.outliers import approx_iqr_bounds as approx_iqr_bounds_op
from tabflow.operators.quantiles import approx_quantiles_long, quantiles_long
from tabflow.operators.split import sample_n as sample_n_op
from tabflow.plans.properties import acquire_latest_enriched
from tabflow.session import checkpoint, new_work_path
from tabflow.sources.files import csv_roundtrip as csv_roundtrip_op
from tabflow.sources.tables import read_table

SKEWED_COLUMNS = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet"]
QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def parcels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parcels")


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Shape, type and non-missing count per column of the raw parcel table."""
    return profile.table_info(parcels(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric parcel column."""
    return profile.describe_numeric(parcels(spark, root))


def nulls_by_col(spark: SparkSession, root: str) -> DataFrame:
    return profile.nulls_by_col(parcels(spark, root))


def nulls_by_row(spark: SparkSession, root: str) -> DataFrame:
    return profile.nulls_by_row(parcels(spark, root), "parcelid")


def null_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_count_distribution(parcels(spark, root), "parcelid")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(parcels(spark, root))


def whitespace_cells(spark: SparkSession, root: str) -> DataFrame:
    return profile.whitespace_cells(parcels(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row duplicates of the raw sale records."""
    return profile.duplicate_rows_report(read_table(spark, root, "parcel_transactions"))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins for every numeric parcel column."""
    df = parcels(spark, root)
    return chartdata.histogram(df, numeric_columns(df), 10)


def quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quantiles of the skewed size and value columns."""
    df = parcels(spark, root)
    q = quantiles_long(df, SKEWED_COLUMNS, QUANTILE_LEVELS)
    return _complete_grid(spark, q, SKEWED_COLUMNS, QUANTILE_LEVELS)


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles (rank error at most 0.001 m) of the skewed columns."""
    df = parcels(spark, root)
    q = approx_quantiles_long(df, SKEWED_COLUMNS, QUANTILE_LEVELS, 0.001)
    return _complete_grid(spark, q, SKEWED_COLUMNS, QUANTILE_LEVELS)


def _complete_grid(spark, q: DataFrame, cols, levels) -> DataFrame:
    grid = spark.createDataFrame([(c, float(lv)) for c in cols for lv in levels], "column_name string, q double")
    return grid.join(q, ["column_name", "q"], "left").select("column_name", "q", "value").orderBy("column_name", "q")


def approx_iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    return approx_iqr_bounds_op(parcels(spark, root), SKEWED_COLUMNS, 0.001)


def sample_n(spark: SparkSession, root: str) -> DataFrame:
    """Ten thousand parcels (or all) with the smallest seeded hash of parcelid."""
    df = parcels(spark, root)
    return sample_n_op(df, "parcelid", 10_000, 42).select(*df.columns)


def data_prep(spark: SparkSession, root: str) -> DataFrame:
    """Drop ``id``, then sparse columns and rows with the default thresholds."""
    df = parcels(spark, root)
    kept, state = data_prep_op(df, ["id"], 0.5, 0.75)
    names = F.array(*[F.lit(c) for c in state.kept_columns])
    return kept.select(
        quoted("parcelid") if "parcelid" in state.kept_columns else F.lit(None).cast("bigint").alias("parcelid"),
        names.alias("kept_columns"),
        n_present(kept, state.kept_columns).cast("int").alias("n_present"),
    )


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the parcel table as headed CSV in the shared work folder and read it back."""
    return csv_roundtrip_op(parcels(spark, root), new_work_path(spark, "parcels-csv"))


def assessed(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose total, structure and land assessments are all present."""
    df = parcels(spark, root)
    cols = ["taxvaluedollarcnt", "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(ok)


def _y():
    return F.col("taxvaluedollarcnt")


def _yhat():
    return F.col("structuretaxvaluedollarcnt") + F.col("landtaxvaluedollarcnt")


def rmse_r2(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rmse_r2(assessed(spark, root), _y(), _yhat())


def regression_errors(spark: SparkSession, root: str) -> DataFrame:
    return metrics.regression_errors(assessed(spark, root), _y(), _yhat())


def baseline_errors(spark: SparkSession, root: str) -> DataFrame:
    return metrics.baseline_errors(assessed(spark, root), _y())


def better_than_baseline(spark: SparkSession, root: str) -> DataFrame:
    return metrics.better_than_baseline(assessed(spark, root), _y(), _yhat())


def model_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_vs_baseline(assessed(spark, root), _y(), _yhat())


def residuals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.residuals(assessed(spark, root), "parcelid", _y(), _yhat())


def profile_acquired(spark: SparkSession, root: str) -> DataFrame:
    """The whole summary report of the acquired table as one long table.

    Sections: head, info, describe, nulls_by_col, nulls_by_row, value_counts, histogram.
    Each row holds the section, an item (column or row key), a field name and the value
    as text, so the report is one bounded DataFrame rather than printed output.
    """
    df = checkpoint(acquire_latest_enriched(spark, root), "acquired")  # every section reads it
    parts = profile.summarize(df, "parcelid")

    def longify(section: str, frame: DataFrame, item_cols: list[str]) -> DataFrame:
        item = F.concat_ws("|", *[quoted(c).cast("string") for c in item_cols]) if item_cols else F.lit("")
        fields = [c for c in frame.columns if c not in item_cols]
        kv = F.array(*[F.struct(F.lit(c).alias("field"), quoted(c).cast("string").alias("value")) for c in fields])
        return frame.select(F.lit(section).alias("section"), item.alias("item"), F.explode(kv).alias("_kv")).select(
            "section", "item", "_kv.field", "_kv.value"
        )

    head = parts["head"]
    return (
        longify("head", head, ["parcelid"])
        .unionByName(longify("info", parts["info"], ["column_name"]))
        .unionByName(longify("describe", parts["describe"], ["column_name"]))
        .unionByName(longify("nulls_by_col", parts["nulls_by_col"], ["column_name"]))
        .unionByName(longify("nulls_by_row", parts["nulls_by_row"], ["parcelid"]))
        .unionByName(longify("value_counts", parts["value_counts"], ["column_name", "value"]))
        .unionByName(longify("histogram", parts["histograms"], ["column_name", "bin"]))
    )


# Reference SQL (DuckDB) for the queries above, over views named after the tables.
# Missing means NULL or NaN for the double columns of parcels.
PARCEL_COLUMNS = [
    "parcelid", "id", "airconditioningtypeid", "architecturalstyletypeid", "basementsqft", "bathroomcnt", "bedroomcnt",
    "buildingclasstypeid", "buildingqualitytypeid", "calculatedbathnbr", "decktypeid", "finishedfloor1squarefeet",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "finishedsquarefeet13", "finishedsquarefeet15",
    "finishedsquarefeet50", "finishedsquarefeet6", "fips", "fireplacecnt", "fullbathcnt", "garagecarcnt",
    "garagetotalsqft", "hashottuborspa", "heatingorsystemtypeid", "latitude", "longitude", "lotsizesquarefeet",
    "poolcnt", "poolsizesum", "pooltypeid10", "pooltypeid2", "pooltypeid7", "propertycountylandusecode",
    "propertylandusetypeid", "propertyzoningdesc", "rawcensustractandblock", "regionidcity", "regionidcounty",
    "regionidneighborhood", "regionidzip", "roomcnt", "storytypeid", "threequarterbathnbr", "typeconstructiontypeid",
    "unitcnt", "yardbuildingsqft17", "yardbuildingsqft26", "yearbuilt", "numberofstories", "fireplaceflag",
    "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear", "landtaxvaluedollarcnt", "taxamount",
    "taxdelinquencyflag", "taxdelinquencyyear", "censustractandblock",
]
PARCEL_TEXT_COLUMNS = ["propertycountylandusecode", "propertyzoningdesc", "taxdelinquencyflag"]
PARCEL_ID_COLUMNS = [
    "parcelid", "id", "airconditioningtypeid", "architecturalstyletypeid", "buildingclasstypeid", "decktypeid",
    "heatingorsystemtypeid", "propertylandusetypeid", "storytypeid", "typeconstructiontypeid",
]


def _missing_sql(c: str) -> str:
    if c in PARCEL_TEXT_COLUMNS or c in PARCEL_ID_COLUMNS:
        return f"({c} IS NULL)"
    return f"({c} IS NULL OR isnan({c}))"


def _value_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


NUMERIC_PARCEL_COLUMNS = [c for c in PARCEL_COLUMNS if c not in PARCEL_TEXT_COLUMNS]

NULLS_BY_COL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS num_rows_missing, "
    f"100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS percent_rows_missing FROM parcels"
    for c in PARCEL_COLUMNS
)

_ROW_MISSING = " + ".join(f"CAST({_missing_sql(c)} AS INTEGER)" for c in PARCEL_COLUMNS if c != "parcelid")

NULLS_BY_ROW_SQL = (
    f"SELECT parcelid, {_ROW_MISSING} AS num_cols_missing, 100.0 * ({_ROW_MISSING}) / 58 AS percent_cols_missing "
    "FROM parcels ORDER BY num_cols_missing DESC, parcelid"
)

NULL_COUNT_DISTRIBUTION_SQL = (
    f"SELECT num_cols_missing, 100.0 * num_cols_missing / 58 AS pct_cols_missing, count(*) AS num_rows "
    f"FROM (SELECT {_ROW_MISSING} AS num_cols_missing FROM parcels) GROUP BY num_cols_missing"
)

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM parcels WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in PARCEL_TEXT_COLUMNS
)

WHITESPACE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+')) AS n_whitespace, "
    f"count(*) FILTER (WHERE {c} = '') AS n_empty, count({c}) AS n_non_null FROM parcels"
    for c in PARCEL_TEXT_COLUMNS
)

DUPLICATE_ROWS_REPORT_SQL = (
    "SELECT sum(k) AS n_rows, sum(k - 1) AS n_duplicates, count(*) AS n_distinct FROM ("
    "SELECT count(*) AS k FROM parcel_transactions GROUP BY parcelid, logerror, transactiondate, recorded_at)"
)

QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({q} AS DOUBLE) AS q, quantile_cont({_value_sql(c)}, {q}) AS value FROM parcels"
    for c in SKEWED_COLUMNS
    for q in QUANTILE_LEVELS
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CAST({_value_sql(c) if c not in PARCEL_ID_COLUMNS else c} AS DOUBLE) AS v FROM parcels)"
    for c in NUMERIC_PARCEL_COLUMNS
)

SAMPLE_N_SQL = (
    "SELECT * EXCLUDE (h) FROM (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(parcelid AS VARCHAR)), 1, 15)) AS BIGINT) AS h "
    "FROM parcels) ORDER BY h, parcelid LIMIT 10000"
)

_ASSESSED = (
    "FROM parcels WHERE NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt) OR structuretaxvaluedollarcnt IS NULL "
    "OR isnan(structuretaxvaluedollarcnt) OR landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))"
)
_ASSESSED_ROWS = f"(SELECT parcelid, taxvaluedollarcnt AS y, structuretaxvaluedollarcnt + landtaxvaluedollarcnt AS yhat {_ASSESSED})"

RMSE_R2_SQL = (
    "SELECT count(*) AS n, sqrt(avg((y - yhat) * (y - yhat))) AS rmse, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - yhat) * (y - yhat)) / (count(*) * var_pop(y)) "
    "WHEN sum((y - yhat) * (y - yhat)) = 0 THEN 1.0 ELSE 0.0 END AS r2 "
    f"FROM {_ASSESSED_ROWS}"
)

REGRESSION_ERRORS_SQL = (
    "SELECT sse, ess, ess + sse AS tss, sse / n AS mse, sqrt(sse / n) AS rmse FROM ("
    "SELECT sum((y - yhat) * (y - yhat)) AS sse, sum((yhat - my) * (yhat - my)) AS ess, count(*) AS n "
    f"FROM (SELECT *, avg(y) OVER () AS my FROM {_ASSESSED_ROWS}))"
)

BASELINE_ERRORS_SQL = (
    "SELECT sum((y - my) * (y - my)) AS sse, avg((y - my) * (y - my)) AS mse, sqrt(avg((y - my) * (y - my))) AS rmse "
    f"FROM (SELECT *, avg(y) OVER () AS my FROM {_ASSESSED_ROWS})"
)

BETTER_THAN_BASELINE_SQL = (
    "SELECT m AS model_rmse, b AS baseline_rmse, m < b AS better FROM ("
    "SELECT sqrt(avg((y - yhat) * (y - yhat))) AS m, sqrt(avg((y - my) * (y - my))) AS b "
    f"FROM (SELECT *, avg(y) OVER () AS my FROM {_ASSESSED_ROWS}))"
)

MODEL_VS_BASELINE_SQL = (
    "WITH r AS (SELECT *, avg(y) OVER () AS my FROM " + _ASSESSED_ROWS + "), "
    "s AS (SELECT sum((y - yhat) * (y - yhat)) AS sse, sum((y - my) * (y - my)) AS bsse, "
    "sum((yhat - my) * (yhat - my)) AS ess, count(*) AS n FROM r) "
    "SELECT 'SSE' AS metric, sse AS model_error, bsse AS baseline_error FROM s UNION ALL "
    "SELECT 'MSE', sse / n, bsse / n FROM s UNION ALL "
    "SELECT 'RMSE', sqrt(sse / n), sqrt(bsse / n) FROM s UNION ALL "
    "SELECT 'ESS', ess, NULL FROM s UNION ALL "
    "SELECT 'TSS', ess + sse, NULL FROM s UNION ALL "
    "SELECT 'R2', CASE WHEN ess + sse = 0 THEN NULL ELSE ess / (ess + sse) END, NULL FROM s"
)

RESIDUALS_SQL = (
    "SELECT parcelid, y, yhat, yhat - y AS residual, avg(y) OVER () - y AS baseline_residual " f"FROM {_ASSESSED_ROWS}"
)


def _spark_type(c: str) -> str:
    if c in PARCEL_TEXT_COLUMNS:
        return "string"
    return "bigint" if c in PARCEL_ID_COLUMNS else "double"


TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{_spark_type(c)}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS non_null_count, count(*) AS row_count FROM parcels"
    for i, c in enumerate(PARCEL_COLUMNS)
)

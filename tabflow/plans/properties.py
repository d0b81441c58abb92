"""The home-value workflow: acquire sales, clean them into a modelling table, split.

``acquire_latest_enriched`` reproduces the acquisition query: each parcel's 2017 sales
at its latest sale day, joined to the parcel attributes and decoded through the seven
code lookups. ``clean_properties`` turns that into the 24-column single-family table;
``prepare_splits`` adds a reproducible 60/20/20 split and fills the building-quality
score from train only.

Tables are read from a data folder laid out as ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabflow import __version__
from tabflow.functions.columns import is_half_unit, map_values, month_of_date, nan_to_null, quoted
from tabflow.operators.encode import one_hot
from tabflow.operators.missing import SparseDrop, apply_impute, fit_drop_sparse, fit_impute, n_present
from tabflow.operators.outliers import remove_outliers
from tabflow.operators.profile import assert_no_duplicate_rows
from tabflow.operators.relational import inner_join_using, latest_per_key, lookup_left_joins
from tabflow.operators.scale import apply_minmax, fit_minmax
from tabflow.operators.split import split_report, split_train_validate_test
from tabflow.session import checkpoint, shared_dir
from tabflow.sources.files import cached_query
from tabflow.sources.tables import LOOKUPS, read_lookups, read_table, table_path

log = logging.getLogger("tabflow")

SALE_COLUMNS = ["parcelid", "logerror", "transactiondate", "recorded_at"]
SALE_DAY = "_sale_day"
YEAR_START, YEAR_END = "2017-01-01", "2018-01-01"

# Raw column -> cleaned name, for the columns the modelling table keeps.
SOURCE_NAMES = {
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    "logerror": "logerror",
    "parcelid": "parcelid",
    "buildingqualitytypeid": "bldg_quality_score",
    "calculatedfinishedsquarefeet": "square_feet",
    "fips": "county",
    "hashottuborspa": "has_hottub",
    "latitude": "lat",
    "longitude": "long",
    "lotsizesquarefeet": "lot_size_sqft",
    "poolcnt": "has_pool",
    "regionidcity": "city_id",
    "regionidzip": "zip_code",
    "roomcnt": "rooms",
    "yearbuilt": "year_built",
    "taxvaluedollarcnt": "property_value",
    "taxdelinquencyyear": "years_tax_delinquent",
    "airconditioningdesc": "ac_type",
    "heatingorsystemdesc": "heating_type",
}
# County codes of the fips column.
COUNTY_NAMES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}
# Air-conditioning descriptions kept by the recode; 'Wall Unit' counts as 'Yes'.
AC_RECODE = {"None": "None", "Central": "Central", "Yes": "Yes", "Wall Unit": "Yes"}
TRUNCATED = [
    "bathrooms", "bedrooms", "square_feet", "has_hottub", "lot_size_sqft", "has_pool", "city_id", "zip_code",
    "rooms", "year_built", "property_value", "years_tax_delinquent",
]
OUTLIER_COLUMNS = ["bathrooms", "bedrooms", "square_feet", "lot_size_sqft", "property_value"]
CLEAN_COLUMNS = [
    "parcelid", "property_value", "logerror", "square_feet", "lot_size_sqft", "bathrooms", "has_halfbath",
    "bedrooms", "rooms", "has_hottub", "has_pool", "ac_type", "heating_type", "month_sold", "year_built",
    "years_tax_delinquent", "bldg_quality_score", "lat", "long", "county", "city_id", "zip_code",
    "county_Orange", "county_Ventura",
]
MODEL_FEATURES = [
    "bathrooms", "bedrooms", "has_pool", "square_feet", "lot_size_sqft", "year_built", "county_Orange", "county_Ventura",
]
TARGET = "property_value"


def sales_in_year(transactions: DataFrame) -> DataFrame:
    """The 2017 sales with their sale day, the first ten characters of ``transactiondate`` compared as text."""
    day = F.substring("transactiondate", 1, 10)
    # For ISO-like text, d >= lo and d < hi hold exactly when the whole text does, and
    # the whole-text range can be pushed to the Parquet scan to skip row groups.
    raw = F.col("transactiondate")
    dated = transactions.select(*SALE_COLUMNS).where((raw >= YEAR_START) & (raw < YEAR_END)).withColumn(SALE_DAY, day)
    return dated.where((F.col(SALE_DAY) >= YEAR_START) & (F.col(SALE_DAY) < YEAR_END))


def sale_candidates(transactions: DataFrame) -> DataFrame:
    """Each parcel's 2017 sales at its latest sale day (ties kept), exact repeats once."""
    latest = latest_per_key(sales_in_year(transactions), "parcelid", SALE_DAY, SALE_DAY)
    # With the day among the columns, repeats are found where the join has put them, without a shuffle.
    return latest.dropDuplicates().select(*SALE_COLUMNS)


def latest_sales(spark: SparkSession, root: str) -> DataFrame:
    return sale_candidates(read_table(spark, root, "parcel_transactions"))


def latest_sale_per_parcel(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one latest 2017 sale per parcel: among same-day candidates the latest
    ``recorded_at``, then the largest ``logerror``, then the greatest date text."""
    sales = sales_in_year(read_table(spark, root, "parcel_transactions"))
    best = sales.groupBy("parcelid").agg(F.max(F.struct(SALE_DAY, "recorded_at", "logerror", "transactiondate")).alias("_b"))
    return best.select("parcelid", "_b.logerror", "_b.transactiondate", "_b.recorded_at")


def acquire_latest_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Latest 2017 sales joined to their parcels and decoded through the code lookups."""
    sales = latest_sales(spark, root)
    parcels = read_table(spark, root, "parcels")
    return lookup_left_joins(inner_join_using(sales, parcels, "parcelid"), read_lookups(spark, root))


def located() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def single_family() -> Column:
    return F.coalesce(F.col("propertylandusedesc") == F.lit("Single Family Residential"), F.lit(False))


def fill_acquired(acquired: DataFrame) -> DataFrame:
    """Fills and recodes of the columns where a missing value has a meaning."""
    return acquired.withColumns(
        {
            "taxdelinquencyyear": F.coalesce("taxdelinquencyyear", F.lit(0.0)),
            "poolcnt": F.coalesce("poolcnt", F.lit(0.0)),
            "hashottuborspa": F.coalesce("hashottuborspa", F.lit(0.0)),
            "airconditioningdesc": map_values(F.coalesce("airconditioningdesc", F.lit("None")), AC_RECODE),
            "heatingorsystemdesc": F.coalesce("heatingorsystemdesc", F.lit("Other")),
            "month_sold": month_of_date("transactiondate"),
        }
    )


def row_rules(filled: DataFrame, sparse: SparseDrop) -> dict[str, Column]:
    """The conditions that a filled single-family row must meet, in the order they are applied."""
    complete = F.lit(True)
    for c in SOURCE_NAMES:
        if c != "buildingqualitytypeid":
            complete = complete & F.col(c).isNotNull()
    return {
        "dense": n_present(filled, sparse.kept_columns) >= F.lit(sparse.row_threshold),
        "complete": complete,
        "has rooms": (F.col("bathroomcnt") >= 1) & (F.col("bedroomcnt") >= 1),
        "plausible": (F.col("regionidzip") <= 99_999) & (F.col("taxdelinquencyyear") < 20),
    }


def clean_acquired(acquired: DataFrame, report: dict | None = None) -> DataFrame:
    """The cleaning recipe, applied to an acquired table.

    Stops with an error when the acquired table holds a whole-row duplicate, and when the
    sparse-column rule removes a column the output needs. ``report`` receives the stored
    acquired table, the sparse-column state and the row counts around outlier removal.
    """
    report = {} if report is None else report
    a = checkpoint(nan_to_null(acquired), "acquired")
    assert_no_duplicate_rows(a)
    df = fill_acquired(a.where(located() & single_family()))
    sparse = fit_drop_sparse(df, 0.6, 0.75)
    lost = [c for c in SOURCE_NAMES if c not in sparse.kept_columns]
    if lost:
        raise ValueError(f"the sparse-column rule removed columns the output needs: {lost}")
    report["acquired"], report["sparse"] = a, sparse
    for rule in row_rules(df, sparse).values():
        df = df.where(rule)
    renamed = df.select(
        is_half_unit("bathroomcnt").alias("has_halfbath"),
        "month_sold",
        *[quoted(raw).alias(clean) for raw, clean in SOURCE_NAMES.items()],
    )
    typed = renamed.withColumns(
        {
            **{c: F.col(c).cast("bigint") for c in TRUNCATED},
            "county": map_values(F.col("county"), COUNTY_NAMES),
            "lat": F.col("lat") / F.lit(1_000_000.0),
            "long": F.col("long") / F.lit(1_000_000.0),
            "bldg_quality_score": F.coalesce("bldg_quality_score", F.lit(-1.0)),
        }
    )
    counts = Observation("outlier removal")
    kept = remove_outliers(typed, OUTLIER_COLUMNS, 1.5, counts)
    out = one_hot(kept, "county", levels=sorted(COUNTY_NAMES.values()), drop_first=True)
    out = checkpoint(out.select(*CLEAN_COLUMNS), "clean")
    for when in ("before", "after"):
        report[f"rows_{when}_outliers"] = counts.get.get(when, 0)  # an empty table reports nothing
    log.info("outlier removal: %s rows in, %s rows out", report["rows_before_outliers"], report["rows_after_outliers"])
    return out


def clean_properties(spark: SparkSession, root: str, report: dict | None = None) -> DataFrame:
    """The 24-column single-family modelling table."""
    return clean_acquired(acquire_latest_enriched(spark, root), report)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many sale rows are left after each step from the raw records to the modelling table."""
    day = F.substring("transactiondate", 1, 10)
    kinds = read_table(spark, root, "parcel_transactions").groupBy(*SALE_COLUMNS).agg(F.count("*").alias("n"))
    counts = kinds.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if((day >= YEAR_START) & (day < YEAR_END))).first()
    rows = dict(zip(("recorded", "distinct", "sold in 2017"), counts))
    rows["latest"] = latest_sales(spark, root).count()
    report: dict = {}
    clean_properties(spark, root, report)
    filled = fill_acquired(report["acquired"])
    rules = {"known parcel": F.lit(True), "located": located(), "single family": single_family(), **row_rules(filled, report["sparse"])}
    met, aggs = F.lit(True), []
    for name, rule in rules.items():
        met = met & rule
        aggs.append(F.count_if(met).alias(name))
    rows |= filled.agg(*aggs).first().asDict()
    rows["no outliers"] = report["rows_after_outliers"]
    left = list(rows.items())
    table = [(i + 1, name, n, left[i - 1][1] - n if i else 0) for i, (name, n) in enumerate(left)]
    return spark.createDataFrame(table, "stage int, name string, rows bigint, removed bigint")


def _stored(spark: SparkSession, root: str, name: str, compute: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
    """A result over the sale, parcel and lookup tables, kept in the shared work folder until one of them changes."""
    sources = [table_path(root, t) for t in ("parcel_transactions", "parcels", *[t for t, _, _ in LOOKUPS])]
    return cached_query(spark, f"{name} {__version__}", compute, f"{shared_dir(spark)}/query-cache", refresh, sources)


def acquire_cached(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The acquired table, stored: later jobs read it instead of repeating the scans and joins.

    It is acquired again when a source file has changed, or with ``refresh``.
    """
    return _stored(spark, root, "acquire_latest_enriched", lambda: acquire_latest_enriched(spark, root), refresh)


def write_clean_properties(spark: SparkSession, root: str, out_path: str, report: dict | None = None) -> str:
    """Cleaning job with a sink: nothing is written when a guard stops the job."""
    clean_properties(spark, root, report).write.mode("errorifexists").parquet(out_path)
    return out_path


def split_clean(clean: DataFrame, report: dict | None = None) -> DataFrame:
    """60/20/20 split keyed on the seeded hash of parcelid; checkpointed for reuse."""
    split = checkpoint(split_train_validate_test(clean, "parcelid"), "splits")
    sizes = split_report(split)
    log.info("split sizes: %s", sizes)
    if report is not None:
        report["split_sizes"] = sizes
    return split


def impute_quality(split: DataFrame, strategy: str = "mean") -> DataFrame:
    """Fill bldg_quality_score = -1 in all splits with a statistic of train only."""
    fills = fit_impute(split, ["bldg_quality_score"], strategy, -1, 0.0, F.col("split") == "train")
    return apply_impute(split, fills, -1)


def prepare_splits_with(spark: SparkSession, root: str, strategy: str, report: dict | None = None) -> DataFrame:
    split = split_clean(clean_properties(spark, root, report), report)
    return impute_quality(split, strategy).select(*CLEAN_COLUMNS, "split")


def prepare_splits(spark: SparkSession, root: str, report: dict | None = None) -> DataFrame:
    """Cleaned table with its split and the building-quality score filled by the train mean."""
    return prepare_splits_with(spark, root, "mean", report)


def stored_clean(spark: SparkSession, root: str) -> DataFrame:
    """The result of ``clean_properties``, stored until a source table changes."""
    return _stored(spark, root, "clean_properties", lambda: clean_properties(spark, root))


def stored_splits(spark: SparkSession, root: str) -> DataFrame:
    """The result of ``prepare_splits``, stored: modelling jobs share it until a source table changes."""
    return _stored(spark, root, "prepare_splits", lambda: prepare_splits(spark, root))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return prepare_splits_with(spark, root, "median")


def impute_most_frequent(spark: SparkSession, root: str) -> DataFrame:
    return prepare_splits_with(spark, root, "most_frequent")


def impute_constant(spark: SparkSession, root: str) -> DataFrame:
    return prepare_splits_with(spark, root, "constant")


def scale_features(prepared: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Min-max scale ``features`` with train's min and max (not clipped)."""
    state = fit_minmax(prepared.where(F.col("split") == "train"), features)
    return apply_minmax(prepared, state)


def scaled_splits(spark: SparkSession, root: str) -> DataFrame:
    """parcelid, split, the eight model features scaled by train, and the raw target."""
    scaled = scale_features(prepare_splits(spark, root))
    return scaled.select("parcelid", "split", *MODEL_FEATURES, TARGET)


# Reference SQL (DuckDB): one latest 2017 sale per parcel, over a view of the sale records.
LATEST_SALE_PER_PARCEL_SQL = """
WITH c AS (
    SELECT DISTINCT parcelid, logerror, transactiondate, recorded_at, substr(transactiondate, 1, 10) AS d
    FROM parcel_transactions
    WHERE substr(transactiondate, 1, 10) >= '2017-01-01' AND substr(transactiondate, 1, 10) < '2018-01-01'
), latest AS (
    SELECT c.* FROM c JOIN (SELECT parcelid, max(d) AS d FROM c GROUP BY parcelid) m USING (parcelid, d)
)
SELECT parcelid, logerror, transactiondate, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY recorded_at DESC, logerror DESC, transactiondate DESC) AS rn
    FROM latest
) WHERE rn = 1
"""

# Reference SQL (DuckDB): every row of each parcel's latest 2017 sale day, exact repeats once.
LATEST_SALES_SQL = """
WITH c AS (
    SELECT DISTINCT parcelid, logerror, transactiondate, recorded_at, substr(transactiondate, 1, 10) AS d
    FROM parcel_transactions
    WHERE substr(transactiondate, 1, 10) >= '2017-01-01' AND substr(transactiondate, 1, 10) < '2018-01-01'
)
SELECT parcelid, logerror, transactiondate, recorded_at
FROM c JOIN (SELECT parcelid, max(d) AS d FROM c GROUP BY parcelid) m USING (parcelid, d)
"""

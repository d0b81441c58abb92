"""Jobs over the shopper table: outlier screening, scalers, charts and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import chartdata, outliers, scale
from tabflow.operators.cluster import kmeans, kmeans_sweep, nearest
from tabflow.operators.profile import describe_long
from tabflow.operators.quantiles import to_long
from tabflow.operators.relational import group_mean
from tabflow.operators.split import split_train_validate_test
from tabflow.sources.tables import read_table

MEASURES = ["age", "annual_income", "spending_score"]
SEGMENT_FEATURES = ["age", "annual_income"]


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mall_customers")


def iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    return outliers.iqr_bounds(shoppers(spark, root), MEASURES)


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    return outliers.classify_against_fences(shoppers(spark, root), "customer_id", MEASURES)


def cap_upper(spark: SparkSession, root: str) -> DataFrame:
    df = shoppers(spark, root).select("customer_id", *MEASURES)
    return outliers.cap_upper(df, MEASURES)


def mall_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Distances above the upper fence per column, summarised over the positive ones."""
    df = shoppers(spark, root)
    dist = outliers.upper_outlier_distance(df, MEASURES).select(
        "customer_id", *[f"{c}_outliers_upper" for c in MEASURES]
    )
    long = to_long(dist, [f"{c}_outliers_upper" for c in MEASURES]).where(F.col("value") > 0)
    desc = describe_long(long, ["column_name"])
    names = spark.createDataFrame([(f"{c}_outliers_upper", i) for i, c in enumerate(MEASURES)], "column_name string, _ord int")
    return (
        names.join(desc, "column_name", "left")
        .orderBy("_ord")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
            "mean", "std", "min", "q25", "q50", "q75", "max",
        )
    )


def upper_outlier_distances(spark: SparkSession, root: str) -> DataFrame:
    """Per shopper: the distance of each measure above its upper fence."""
    df = shoppers(spark, root)
    return outliers.upper_outlier_distance(df, MEASURES).select("customer_id", *[f"{c}_outliers_upper" for c in MEASURES])


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    """60/20/20 split within each gender."""
    df = shoppers(spark, root)
    return split_train_validate_test(df, "customer_id", by=["gender"]).select("customer_id", "gender", "split")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    df = shoppers(spark, root)
    return scale.apply_affine(df, scale.fit_standard(df, MEASURES)).select("customer_id", *MEASURES)


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    df = shoppers(spark, root)
    return scale.apply_affine(df, scale.fit_robust(df, MEASURES)).select("customer_id", *MEASURES)


def quantile_scale(spark: SparkSession, root: str) -> DataFrame:
    df = shoppers(spark, root)
    return scale.apply_quantile(df, scale.fit_quantile(df, MEASURES)).select("customer_id", *MEASURES)


def scaler_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histograms of each measure as stored and after min-max scaling."""
    df = shoppers(spark, root)
    scaled = scale.apply_minmax(df, scale.fit_minmax(df, MEASURES))
    stacked = df.select(F.lit("original").alias("stage"), *MEASURES).unionByName(
        scaled.select(F.lit("scaled").alias("stage"), *MEASURES)
    )
    return chartdata.histogram(stacked, MEASURES, 10, ["stage"])


def pair_grid(spark: SparkSession, root: str) -> DataFrame:
    return chartdata.pair_grid(shoppers(spark, root), MEASURES, ["gender"], 10)


def encoded_splits(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers with the gender indicator, their split and train-scaled age and income."""
    df = shoppers(spark, root).select(
        "customer_id", (F.col("gender") == F.lit("Male")).cast("int").alias("Male"), "age", "annual_income", "spending_score"
    )
    split = split_train_validate_test(df, "customer_id")
    state = scale.fit_minmax(split.where(F.col("split") == "train"), SEGMENT_FEATURES)
    return scale.apply_minmax(split, state)


def _segments(spark: SparkSession, root: str, k: int = 3):
    data = encoded_splits(spark, root)
    model = kmeans(data.where(F.col("split") == "train"), SEGMENT_FEATURES, k, seed=42)
    return data, model


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """Three k-means segments of train shoppers on scaled age and income: the centroids."""
    _, model = _segments(spark, root, 3)
    return model.centroid_table(spark).select("cluster", "age", "annual_income", F.col("n_rows").alias("n_train"))


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper, in any split, labelled with the nearest segment centroid."""
    data, model = _segments(spark, root, 3)
    return data.select("customer_id", "split", "age", "annual_income", nearest(SEGMENT_FEATURES, model.centers).alias("cluster"))


def segment_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean scaled age and income of the train shoppers per assigned segment, the check
    that each centroid is its segment's mean."""
    assigned = assign_segments(spark, root).where(F.col("split") == "train")
    return group_mean(assigned, "cluster", SEGMENT_FEATURES).orderBy("cluster")


def customer_elbow(spark: SparkSession, root: str) -> DataFrame:
    """k = 2..10 on scaled train age and income: centroids, sizes and inertia per k."""
    train = encoded_splits(spark, root).where(F.col("split") == "train")
    rows = [
        (m.k, j, *map(float, center), int(size), m.inertia)
        for m in kmeans_sweep(train, SEGMENT_FEATURES, range(2, 11))
        for j, (center, size) in enumerate(zip(m.centers, m.sizes))
    ]
    return spark.createDataFrame(
        rows, "n_clusters int, cluster int, age double, annual_income double, n_train bigint, inertia double"
    )


# Reference SQL (DuckDB) over a view of the shopper table.
_FENCES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM mall_customers"
    for c in MEASURES
)

IQR_BOUNDS_SQL = (
    "SELECT column_name, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper, q1 - 1.5 * (q3 - q1) AS lower "
    f"FROM ({_FENCES})"
)

CAP_UPPER_SQL = (
    "WITH f AS (" + IQR_BOUNDS_SQL + ") SELECT customer_id, age, annual_income, spending_score, "
    + ", ".join(
        f"CASE WHEN {c} > (SELECT upper FROM f WHERE column_name = '{c}') THEN (SELECT upper FROM f WHERE column_name = '{c}') "
        f"ELSE CAST({c} AS DOUBLE) END AS {c}_capped"
        for c in MEASURES
    )
    + " FROM mall_customers"
)

OUTLIER_ROWS_SQL = (
    "WITH f AS (" + IQR_BOUNDS_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT customer_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, "
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} > f.upper THEN 'above' WHEN {c} < f.lower THEN 'below' "
        f"WHEN {c} = f.upper OR {c} = f.lower THEN 'on_fence' ELSE 'inside' END AS side "
        f"FROM mall_customers, f WHERE f.column_name = '{c}'"
        for c in MEASURES
    )
)

STANDARD_SCALE_SQL = (
    "SELECT customer_id, "
    + ", ".join(
        f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 ELSE stddev_pop({c}) OVER () END AS {c}"
        for c in MEASURES
    )
    + " FROM mall_customers"
)

ROBUST_SCALE_SQL = (
    "WITH f AS (SELECT "
    + ", ".join(
        f"quantile_cont({c}, 0.5) AS m_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS r_{c}" for c in MEASURES
    )
    + " FROM mall_customers) SELECT customer_id, "
    + ", ".join(f"({c} - m_{c}) / CASE WHEN r_{c} = 0 THEN 1 ELSE r_{c} END AS {c}" for c in MEASURES)
    + " FROM mall_customers, f"
)

SPLIT_STRATIFIED_SQL = """
WITH h AS (
    SELECT *, CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h FROM mall_customers
), r AS (
    SELECT *, row_number() OVER (PARTITION BY gender ORDER BY h, customer_id, age, annual_income, spending_score) - 1 AS pos,
           count(*) OVER (PARTITION BY gender) AS n
    FROM h
), s AS (SELECT *, CAST(ceil(0.2 * n) AS BIGINT) AS t FROM r)
SELECT customer_id, gender,
       CASE WHEN pos < t THEN 'test' WHEN pos < t + CAST(ceil(0.25 * (n - t)) AS BIGINT) THEN 'validate' ELSE 'train' END AS split
FROM s
"""

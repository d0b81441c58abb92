"""Monitoring of the value estimate: a running profile of its log error, month by month.

Each month's row holds counts, moments and a quantile sketch of all records so far. A new month
is the last row merged with a summary of that month's own records, so the history is never read
again, however long it gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.plans.properties import SALE_COLUMNS
from tabflow.session import checkpoint, new_work_path, path_exists
from tabflow.sources.tables import read_table

# Size of the sketches: rank errors stay near 0.1 %, a tenth of what the profile allows.
SKETCH_K = 2000
LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
PROFILE = ["month", "n_new", "n_total", "mean", "std", "min", "max", *LEVELS]


def summarise_months(sales: DataFrame) -> DataFrame:
    """One summary per month in which sale records arrived; exact repeats and non-finite errors don't count."""
    finite = ~F.isnan("logerror") & (F.abs("logerror") != float("inf"))
    rows = sales.select(*SALE_COLUMNS).where(finite).dropDuplicates()
    return rows.groupBy(F.trunc("recorded_at", "month").alias("month")).agg(
        F.count("*").alias("n"),
        F.avg("logerror").alias("mean"),
        (F.var_pop("logerror") * F.count("*")).alias("squares"),
        F.min("logerror").alias("min"),
        F.max("logerror").alias("max"),
        F.kll_sketch_agg_double("logerror", SKETCH_K).alias("sketch"),
    )


def _merged_moments(parts: Column) -> Column:
    """Count, mean and sum of squared deviations over several parts, added one after the other."""

    def add(a: Column, b: Column) -> Column:
        n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
        squares = a["squares"] + b["squares"] + gap * gap * a["n"] * b["n"] / n
        return F.struct(n.alias("n"), (a["mean"] + gap * (b["n"] / n)).alias("mean"), squares.alias("squares"))

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(parts, none, add)


def add_months(spark: SparkSession, sales: DataFrame, history_path: str) -> DataFrame:
    """Add the months after the last one in the history, and return the whole profile.

    Only records of new months are read. Months that the history has stay as they are, so
    loading one again changes nothing. A month should be loaded once it is over.
    """
    last = None
    if path_exists(spark, history_path):
        last = spark.read.parquet(history_path).agg(F.max("month")).first()[0]
    if last is not None:
        sales = sales.where(F.col("recorded_at") >= F.add_months(F.lit(last), 1).cast("timestamp_ntz"))
    parts = summarise_months(sales).withColumn("n_new", F.col("n"))
    if last is not None:
        so_far = spark.read.parquet(history_path).where(F.col("month") == F.lit(last))
        parts = parts.unionByName(so_far.select("month", F.col("n_total").alias("n"), "mean", "squares", "min", "max", "sketch", "n_new"))
    parts = checkpoint(parts, "month-summaries")

    up_to = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    moments = _merged_moments(F.collect_list(F.struct("n", "mean", "squares")).over(up_to))
    running = parts.select(
        "month", "n_new", moments.alias("all"), F.min("min").over(up_to).alias("min"), F.max("max").over(up_to).alias("max"),
        F.kll_merge_agg_double("sketch").over(up_to).alias("sketch"),
    )
    new = running if last is None else running.where(F.col("month") > F.lit(last))
    rows = new.select(
        "month", "n_new", F.col("all.n").alias("n_total"), "all.mean", "all.squares",
        F.when(F.col("all.n") > 1, F.sqrt(F.col("all.squares") / (F.col("all.n") - 1))).alias("std"), "min", "max",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in LEVELS.items()], "sketch",
    )
    rows.coalesce(1).write.mode("append").parquet(history_path)  # one file, so it appears whole or not at all
    return spark.read.parquet(history_path).select(*PROFILE)


def sale_error_history(spark: SparkSession, root: str) -> DataFrame:
    """The log error's running profile after each month of arriving sale records, in a new history."""
    return add_months(spark, read_table(spark, root, "parcel_transactions"), new_work_path(spark, "error-history"))


# Reference SQL (DuckDB): the exact columns of the profile.
SALE_ERROR_HISTORY_SQL = """
WITH s AS (
    SELECT DISTINCT parcelid, logerror, transactiondate, recorded_at, CAST(date_trunc('month', recorded_at) AS DATE) AS month
    FROM parcel_transactions WHERE isfinite(logerror)
), m AS (SELECT month, count(*) AS n_new FROM s GROUP BY month)
SELECT m.month, n_new, count(*) AS n_total, avg(logerror) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(logerror) END AS std, min(logerror) AS min, max(logerror) AS max
FROM m JOIN s ON s.month <= m.month
GROUP BY m.month, n_new
"""

"""Error decompositions of a prediction against a target, each one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sums(df: DataFrame, y: Column, yhat: Column) -> DataFrame:
    e = y - yhat
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.avg(y).alias("my"),
        F.avg(yhat).alias("myhat"),
        F.var_pop(y).alias("vy"),
        F.var_pop(yhat).alias("vyhat"),
    )


def _ess(s: DataFrame) -> Column:
    # sum (yhat - mean y)^2 = n (var_pop(yhat) + (mean yhat - mean y)^2)
    return F.col("n") * (F.col("vyhat") + F.pow(F.col("myhat") - F.col("my"), 2))


def rmse_r2(df: DataFrame, y: Column, yhat: Column) -> DataFrame:
    """n, RMSE and R^2 = 1 - SSE / SST (1 for a constant y when SSE is 0, else 0)."""
    s = _sums(df, y, yhat)
    sst = F.col("n") * F.col("vy")
    r2 = F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return s.select(F.col("n").cast("bigint").alias("n"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), r2.alias("r2"))


def regression_errors(df: DataFrame, y: Column, yhat: Column) -> DataFrame:
    """SSE, ESS, TSS = ESS + SSE, MSE and RMSE."""
    s = _sums(df, y, yhat)
    ess = _ess(s)
    return s.select(
        F.col("sse").cast("double").alias("sse"),
        ess.alias("ess"),
        (ess + F.col("sse")).alias("tss"),
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
    )


def baseline_errors(df: DataFrame, y: Column) -> DataFrame:
    """SSE, MSE and RMSE of predicting y by its own mean."""
    s = df.agg(F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("vy"))
    sse = F.col("n") * F.col("vy")
    return s.select(sse.alias("sse"), F.col("vy").alias("mse"), F.sqrt("vy").alias("rmse"))


def better_than_baseline(df: DataFrame, y: Column, yhat: Column) -> DataFrame:
    s = _sums(df, y, yhat)
    model = F.sqrt(F.col("sse") / F.col("n"))
    base = F.sqrt(F.col("vy"))
    return s.select(model.alias("model_rmse"), base.alias("baseline_rmse"), (model < base).alias("better"))


def model_vs_baseline(df: DataFrame, y: Column, yhat: Column) -> DataFrame:
    """Rows SSE, MSE, RMSE (model and baseline), ESS, TSS and R2 = ESS / TSS."""
    s = _sums(df, y, yhat)
    ess = _ess(s)
    tss = ess + F.col("sse")
    base_sse = F.col("n") * F.col("vy")
    none = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("SSE").alias("metric"), F.col("sse").alias("model_error"), base_sse.alias("baseline_error")),
        F.struct(F.lit("MSE").alias("metric"), (F.col("sse") / F.col("n")).alias("model_error"), F.col("vy").alias("baseline_error")),
        F.struct(F.lit("RMSE").alias("metric"), F.sqrt(F.col("sse") / F.col("n")).alias("model_error"), F.sqrt("vy").alias("baseline_error")),
        F.struct(F.lit("ESS").alias("metric"), ess.alias("model_error"), none.alias("baseline_error")),
        F.struct(F.lit("TSS").alias("metric"), tss.alias("model_error"), none.alias("baseline_error")),
        F.struct(F.lit("R2").alias("metric"), F.try_divide(ess, F.when(tss != 0, tss)).alias("model_error"), none.alias("baseline_error")),
    )
    return s.select(F.explode(rows).alias("_r")).select("_r.*")


def residuals(df: DataFrame, key: str, y: Column, yhat: Column) -> DataFrame:
    """Per row: y, yhat, residual = yhat - y and baseline_residual = mean y - y.

    The mean is a scalar subquery, so the plan stays lazy and needs no join.
    """
    base = df.select(F.col(key), y.alias("y"), yhat.alias("yhat"))
    mean = df.agg(F.avg(y)).scalar()
    return base.select(
        key, "y", "yhat", (F.col("yhat") - F.col("y")).alias("residual"), (mean - F.col("y")).alias("baseline_residual")
    )

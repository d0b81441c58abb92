"""Appraisal of homes by what sold nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.nearest import nearest_items
from tabflow.operators.relational import lookup_left_joins
from tabflow.plans.properties import sales_in_year, single_family
from tabflow.session import checkpoint
from tabflow.sources.tables import read_table


def positive(name: str) -> Column:
    """Above 0 and finite; NaN counts as greater than any number, so it fails too."""
    return (F.col(name) > 0) & (F.col(name) < float("inf"))


def located_homes(spark: SparkSession, root: str) -> DataFrame:
    """Single-family parcels with a place on the globe, in degrees, and what a comparison needs."""
    land_use = read_table(spark, root, "propertylandusetype")
    parcels = lookup_left_joins(read_table(spark, root, "parcels"), [(land_use, "propertylandusetypeid")])
    homes = parcels.where(single_family()).select(
        "parcelid", "taxvaluedollarcnt", "calculatedfinishedsquarefeet",
        *[(F.col(c) / 1_000_000.0).alias(c) for c in ("latitude", "longitude")],
    )
    return homes.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """For every single-family home the five nearest others sold in 2017, with their value per square foot."""
    homes = checkpoint(located_homes(spark, root), "homes")
    sold = sales_in_year(read_table(spark, root, "parcel_transactions")).select("parcelid").distinct()
    value = F.col("taxvaluedollarcnt") / F.col("calculatedfinishedsquarefeet")
    sold = homes.where(positive("taxvaluedollarcnt") & positive("calculatedfinishedsquarefeet")).join(sold, "parcelid", "left_semi")
    sold = checkpoint(sold.select("parcelid", "latitude", "longitude", value.alias("value_per_sqft")), "sold-homes")
    near = nearest_items(homes, sold, 5, "parcelid").withColumnRenamed("near_id", "comparable_parcelid")
    values = sold.select(F.col("parcelid").alias("comparable_parcelid"), "value_per_sqft")
    return near.join(values, "comparable_parcelid").select("parcelid", "rank", "comparable_parcelid", "distance_m", "value_per_sqft")


# Reference SQL (DuckDB): every home against every sold home, by the haversine formula.
COMPARABLE_SALES_SQL = """
WITH home AS (
    SELECT parcelid, taxvaluedollarcnt AS value, calculatedfinishedsquarefeet AS area,
           radians(latitude / 1e6) AS lat, radians(longitude / 1e6) AS long
    FROM parcels JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE propertylandusedesc = 'Single Family Residential'
      AND latitude / 1e6 BETWEEN -90 AND 90 AND longitude / 1e6 BETWEEN -180 AND 180
), sold AS (
    SELECT * FROM home
    WHERE value > 0 AND isfinite(value) AND area > 0 AND isfinite(area) AND parcelid IN (
        SELECT parcelid FROM parcel_transactions
        WHERE substr(transactiondate, 1, 10) >= '2017-01-01' AND substr(transactiondate, 1, 10) < '2018-01-01'
    )
), pair AS (
    SELECT h.parcelid, s.parcelid AS comparable_parcelid, s.value / s.area AS value_per_sqft,
           CAST(round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin((s.lat - h.lat) / 2), 2) + cos(h.lat) * cos(s.lat) * pow(sin((s.long - h.long) / 2), 2)
           )))) AS BIGINT) AS distance_m
    FROM home h JOIN sold s ON h.parcelid <> s.parcelid
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY parcelid ORDER BY distance_m, comparable_parcelid) AS INTEGER) AS rank FROM pair
)
SELECT parcelid, rank, comparable_parcelid, distance_m, value_per_sqft FROM ranked WHERE rank <= 5
"""

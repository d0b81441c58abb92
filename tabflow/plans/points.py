"""k-means sweeps on the 2-D point set, raw and min-max scaled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import scale
from tabflow.operators.cluster import kmeans, kmeans_sweep, nearest
from tabflow.operators.split import sample_n
from tabflow.sources.tables import read_table

XY = ["x", "y"]


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "xy_points")


def scaled_points(df: DataFrame) -> DataFrame:
    return scale.apply_minmax(df, scale.fit_minmax(df, XY))


def kmeans_multi_k(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every raw point for k = 2, 3 and 4, one fit per k."""
    df = points(spark, root)
    labels = [F.struct(F.lit(m.k).alias("n_clusters"), nearest(XY, m.centers).cast("int").alias("cluster")) for m in kmeans_sweep(df, XY, (2, 3, 4))]
    return df.select("point_id", F.inline(F.array(*labels)))


def kmeans_scaled_vs_raw(spark: SparkSession, root: str) -> DataFrame:
    """Centroids, sizes and inertia for k = 2..10 on raw and on min-max-scaled points."""
    raw = points(spark, root)
    rows = [
        (variant, m.k, j, *map(float, center), int(size), m.inertia)
        for variant, df in (("raw", raw), ("scaled", scaled_points(raw)))
        for m in kmeans_sweep(df, XY, range(2, 11))
        for j, (center, size) in enumerate(zip(m.centers, m.sizes))
    ]
    return spark.createDataFrame(
        rows, "variant string, n_clusters int, cluster int, x double, y double, n_rows bigint, inertia double"
    )


def kmeans_elbow_points(spark: SparkSession, root: str) -> DataFrame:
    """Inertia and centroids of the raw points for k = 2..10, to choose the number of clusters."""
    rows = [(m.k, m.inertia, *m.centers.T.tolist()) for m in kmeans_sweep(points(spark, root), XY, range(2, 11))]
    return spark.createDataFrame(rows, "n_clusters int, inertia double, centroid_x array<double>, centroid_y array<double>")


def cluster_scatter(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of points with their k = 4 cluster (fitted on scaled x, y) and
    the mean raw position of that cluster's points."""
    raw = points(spark, root)
    state = scale.fit_minmax(raw, XY)
    model = kmeans(scale.apply_minmax(raw, state), XY, 4, seed=42)
    scaled_cols = scale.apply_minmax(raw, state, suffix="_scaled")
    labelled = scaled_cols.select("point_id", "x", "y", nearest([f"{c}_scaled" for c in XY], model.centers).cast("int").alias("cluster"))
    centroids = labelled.groupBy("cluster").agg(F.avg("x").alias("centroid_x"), F.avg("y").alias("centroid_y"))
    picked = sample_n(labelled, "point_id", 10_000, 42)
    return picked.join(centroids, "cluster").select("point_id", "x", "y", "cluster", "centroid_x", "centroid_y")

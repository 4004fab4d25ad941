"""Cluster municipalities by their distribution of business activities."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.plans.market import read_local_activities
from firmario.register import division
from firmario.workspace import materialize_and_count, materialize_if_large

MAX_ITERATIONS = 1_000
MAX_STARTS = 20


def build_activity_profiles(establishments: DataFrame) -> DataFrame:
    """Return each municipality's ``n_establishments`` and ``profile``, the fraction of them in each division."""
    counts = establishments.groupBy(
        "municipio", F.xxhash64(division()).alias("division")
    ).count()
    pivoted = (
        materialize_if_large(counts)
        .groupBy("municipio")
        .pivot("division")
        .sum("count")
        .fillna(0)
    )
    count_arrays = pivoted.select(
        "municipio", F.array(*pivoted.columns[1:]).cast("array<bigint>").alias("cells")
    )
    total = F.aggregate("cells", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    profile = F.transform("cells", lambda n: n / F.col("n_establishments"))
    return (
        count_arrays.withColumn("n_establishments", total)
        .withColumn("profile", profile)
        .drop("cells")
    )


def _fit_segments(points: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if it leaves an avoidable empty cluster."""
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, initSteps=2 + seed, maxIter=MAX_ITERATIONS, tol=1e-12
        ).fit(points)
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_non_empty == k
            or n_non_empty == points.select("profile").distinct().count()
        ):
            return model
    raise RuntimeError(f"No start of k-means filled all {k} segments")


def segment_municipalities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster municipalities by the divisions of their active establishments, and add the distance to the centroid."""
    profiles, n_profiles = materialize_and_count(
        build_activity_profiles(read_local_activities(spark, data_dir))
    )
    if n_profiles == 0:
        return profiles.selectExpr(
            "municipio", "n_establishments", "1 AS segment", "0D AS distance"
        )
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = _fit_segments(points, k)
    centroid = F.array(*map(F.lit, model.clusterCenters()))[F.col("prediction")]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda fraction, mean: (fraction - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    segment = F.col("prediction") + 1
    segmented = model.transform(points).withColumns(
        {"segment": segment, "distance": distance}
    )
    return segmented.select("municipio", "n_establishments", "segment", "distance")


JOBS = [segment_municipalities]

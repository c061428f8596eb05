"""Build an intraday volume profile for each series and cluster similar profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import money_sum
from tillwatch.functions.times import BUCKET_HOURS, BUCKETS_PER_DAY
from tillwatch.operators.joins import join_dimension
from tillwatch.session import materialize, run_concurrently

# Fixed, because k-means initialization depends on the partitioning.
N_PARTITIONS = 16
MAX_ITERATIONS = 10_000


def build_daily_profiles(series: DataFrame, key: str) -> DataFrame:
    """Return each series' ``shares`` of positive volume by time-of-day bucket and its peak hour."""
    in_cents = series.where(F.col("tpv") > 0).select(
        key, F.hour("txn_date").alias("hour"), (F.col("tpv") * 100).alias("cents")
    )
    # Whole cents are exact as doubles, so proportional series get exactly the same shares.
    hours = range(0, 24, BUCKET_HOURS)
    bucket_sums = [
        money_sum(F.when(F.col("hour") == hour, F.col("cents"))) for hour in hours
    ]
    totals = in_cents.groupBy(key).agg(
        F.array(*bucket_sums).alias("sums"), F.sum("cents").alias("total")
    )
    peak_hour = (F.array_position("sums", F.array_max("sums")) - 1) * BUCKET_HOURS
    shares = F.transform(
        "sums",
        lambda bucket_sum: bucket_sum.cast("double") / F.col("total").cast("double"),
    )
    return totals.select(
        key, peak_hour.cast("int").alias("peak_hour"), shares.alias("shares")
    )


def with_cluster(
    profiles: DataFrame, n_clusters: int = 4, n_starts: int = 8
) -> DataFrame:
    """Add a ``cluster`` column using the best of several seeded k-means runs.

    Identical profiles are collapsed into one weighted point. The points are partitioned and sorted
    deterministically, so the result does not depend on the input partitioning. ``profiles`` is
    evaluated more than once.
    """
    distinct_profiles = profiles.groupBy("shares").agg(
        F.count("*").cast("double").alias("weight")
    )
    if distinct_profiles.count() <= n_clusters:
        sorted_shares = sorted(row.shares for row in distinct_profiles.collect())
        position = F.array_position(
            F.lit(sorted_shares).cast("array<array<double>>"), F.col("shares")
        )
        return profiles.withColumn("cluster", position.cast("int") - 1)

    features = array_to_vector(F.col("shares"))
    partitioned = distinct_profiles.repartition(N_PARTITIONS, "shares")
    points = materialize(
        partitioned.sortWithinPartitions("shares").withColumn("features", features)
    )

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        kmeans = KMeans(k=n_clusters, seed=seed, tol=1e-12, maxIter=MAX_ITERATIONS)
        model = kmeans.setWeightCol("weight").setPredictionCol("cluster").fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The clusters did not settle in {MAX_ITERATIONS} iterations."
            )
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty, round(model.summary.trainingCost, 9), seed, model

    fit_jobs = [partial(fit, seed) for seed in range(n_starts)]
    *_, best_model = min(run_concurrently(profiles.sparkSession, *fit_jobs))
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def compute_centroids(clustered: DataFrame) -> DataFrame:
    mean_shares = F.array(
        *[F.avg(F.col("shares")[bucket]) for bucket in range(BUCKETS_PER_DAY)]
    )
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("n_members"), mean_shares.alias("mean_shares")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` to the centroid. ``centroids`` has one row per cluster."""
    squared_diffs = F.zip_with(
        "shares", "mean_shares", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_dimension(clustered, centroids, "cluster").withColumn(
        "distance", distance
    )

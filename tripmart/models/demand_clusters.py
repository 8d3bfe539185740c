"""Cluster zones by their hourly pickup patterns."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analytics.measures import trip_count
from tripmart.functions.wall_clock import is_weekend
from tripmart.session import cached, run_concurrently
from tripmart.sources.scratch import materialize
from tripmart.warehouse.star import PICKUP_ZONE, Source, Star

# 24 weekday hours followed by 24 weekend hours.
PROFILE_DIMENSIONS = 48

# k-means only finds a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 8

# Spark requires an iteration limit. A run that reaches it has not converged and fails the job.
MAX_STEPS = 1_000

# Initial centroids are sampled per partition, so deterministic partitioning makes each run reproducible.
ZONES_PER_PARTITION = 10_000


def zone_demand_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster pickup zones into types, such as office, residential and nightlife, by k-means on their demand profiles.

    A profile is the share of the zone's trips in each weekday and weekend hour. A cluster is identified by its
    lowest zone id, and ``distance`` is the Euclidean distance from a zone's profile to the cluster centroid.
    """
    profiles_df = materialize(_build_demand_profiles(Star.of(spark, source), min_trips))
    if profiles_df.select("profile").distinct().count() <= clusters:
        clustered_df = profiles_df.withColumn("cluster", F.col("profile"))
    else:
        clustered_df = _fit_k_means(profiles_df, clusters)
    mean_profile = vector_to_array(Summarizer.mean(array_to_vector(F.col("profile"))))
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.min(PICKUP_ZONE).alias("cluster_id"), mean_profile.alias("centre")
    )
    squared_diffs_expr = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    distance_expr = f"sqrt(aggregate({squared_diffs_expr}, 0D, (total, part) -> total + part)) AS distance"
    return clustered_df.join(centroids_df, "cluster").selectExpr(
        PICKUP_ZONE, "trip_count", "cluster_id", distance_expr
    )


def _build_demand_profiles(star: Star, min_trips: int) -> DataFrame:
    shares_expr = f"transform(sequence(0, {PROFILE_DIMENSIONS - 1}), cell -> coalesce(counts[cell], 0) / trip_count)"
    return (
        star.with_column("cell", f"hour + IF({is_weekend('pickup_date')}, 24, 0)")
        .totals(PICKUP_ZONE, "cell")
        .groupBy(PICKUP_ZONE)
        .agg(
            trip_count(),
            F.expr(
                "map_from_entries(collect_list(struct(cell, trip_count))) AS counts"
            ),
        )
        .where(f"trip_count >= {min_trips}")
        .selectExpr(PICKUP_ZONE, "trip_count", f"{shares_expr} AS profile")
    )


def _fit_k_means(profiles_df: DataFrame, clusters: int) -> DataFrame:
    """Add each zone's ``cluster`` using the model with the most non-empty clusters, breaking ties by training cost."""
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    num_partitions = 1 + profiles_df.count() // ZONES_PER_PARTITION
    estimators = [
        KMeans(
            k=clusters,
            seed=seed,
            initSteps=clusters,
            tol=0,
            maxIter=MAX_STEPS,
            predictionCol="cluster",
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    with cached(
        features_df.repartition(num_partitions, PICKUP_ZONE).sortWithinPartitions(
            PICKUP_ZONE
        )
    ) as training_df:
        models = run_concurrently(
            profiles_df.sparkSession,
            [partial(estimator.fit, training_df) for estimator in estimators],
        )
        if any(model.summary.numIter >= MAX_STEPS for model in models):
            raise RuntimeError(f"k-means has not converged after {MAX_STEPS} steps")
        best_model = min(
            models,
            key=lambda model: (
                -sum(map(bool, model.summary.clusterSizes)),
                model.summary.trainingCost,
            ),
        )
    return best_model.transform(features_df)

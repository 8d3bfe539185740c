"""Approximate aggregations that may trade accuracy for compact or mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analytics.measures import trip_count
from tripmart.functions.exact import hundredths_to_decimal
from tripmart.operators.rollups import rollup_level_name, rollup_without_total
from tripmart.sources.files import join
from tripmart.sources.scratch import materialize, resolve_output_folder, write_table
from tripmart.warehouse.facts import HUNDREDTHS_COLUMNS
from tripmart.warehouse.star import PICKUP_ZONE, ROUTE, Source, Star

# 2 ** 14 HyperLogLog registers take at most 16 kB and give a standard error below 1%.
HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

QUANTILE_MEASURES = ("fare_amount", "total_amount", "trip_distance", "trip_duration")

PERCENTILES = (50, 90, 99)


def approx_distinct_routes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct routes from each pickup borough per day, per month and overall.

    Distinct counts are not additive, but HLL sketches are mergeable. One sketch per borough and day is written
    to ``route_sketches``.
    """
    star = Star.of(spark, source)
    sketches = (
        star.named(star.totals("pickup_date", *ROUTE), PICKUP_ZONE)
        .groupBy("borough", "month", "pickup_date")
        .agg(
            trip_count(),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), HLL_LG_CONFIG_K).alias("routes"),
        )
    )
    return estimate_routes_from_sketches(
        write_table(
            sketches, join(resolve_output_folder(spark, output_dir), "route_sketches")
        )
    )


def estimate_routes_from_sketches(sketches: DataFrame) -> DataFrame:
    """Compute the ``approx_distinct_routes`` result from stored sketches, without reading the fact table."""
    keys = ["borough", "month", "pickup_date"]
    rollup_df = rollup_without_total(sketches, keys).agg(
        trip_count(),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate"),
    )
    level = rollup_level_name(keys[1:], ["total", "month", "day"]).alias("rollup_level")
    return rollup_df.select(*keys, level, "trip_count", "route_estimate")


def approx_measure_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of fare, total amount, distance and duration per pickup borough and month."""
    star = Star.of(spark, source)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantile_aggs = [
        F.percentile_approx(
            HUNDREDTHS_COLUMNS[name], probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in QUANTILE_MEASURES
    ]
    return (
        star.named(star.trips, PICKUP_ZONE)
        .groupBy("borough", "month")
        .agg(trip_count(), *quantile_aggs)
        .unpivot(
            ["borough", "month", "trip_count"],
            QUANTILE_MEASURES,
            "measure",
            "estimates",
        )
        .select("*", F.posexplode("estimates").alias("place", "in_hundredths"))
        .select(
            "borough",
            "month",
            "measure",
            F.get(F.lit(list(PERCENTILES)), "place").alias("percentile"),
            "trip_count",
            hundredths_to_decimal("in_hundredths", 10).alias("estimate"),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source: Source, min_share: float = 0.0025
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    The counts are exact: route cardinality is bounded by the zone lookup, so counting costs no more than a sketch.
    """
    route_counts = materialize(
        Star.of(spark, source)
        .totals(*ROUTE)
        .selectExpr(*ROUTE, "trip_count AS trip_estimate")
    )
    total_trips = route_counts.select(F.sum("trip_estimate")).scalar()
    return route_counts.withColumn("all_trips", total_trips).where(
        F.col("trip_estimate") >= F.col("all_trips") * min_share
    )

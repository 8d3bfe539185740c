"""Distribution reports: percentiles, histograms and outliers.

Cleaned data has at most 50,000 distinct fares and 30,000 distinct durations. Computing on value counts
therefore gives exact results and bounds the work per route regardless of its trip count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import trip_count
from tripmart.functions.exact import hundredths_to_decimal, mean, percent
from tripmart.operators.quantiles import compute_quantiles
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize
from tripmart.warehouse.star import ROUTE, Source, Star

# Buckets for positive tips in ascending order: label -> lower bound as a percentage of the fare.
TIP_BANDS = {"0-10": 0, "10-15": 10, "15-20": 15, "20-25": 20, "25-30": 25, "30+": 30}


def route_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the p50, p90 and p95 trip duration per route. Percentiles are observed values, not interpolated."""
    percentiles = {"p50_minutes": 50, "p90_minutes": 90, "p95_minutes": 95}
    return compute_quantiles(
        Star.of(spark, source).trips, ROUTE, "centiminutes", percentiles
    ).select(
        *ROUTE,
        F.col("row_count").alias("trip_count"),
        *(hundredths_to_decimal(name, 8).alias(name) for name in percentiles),
    )


def tip_percentage_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips by payment type and tip bucket, with the tip measured as a percentage of the fare."""
    thresholds_met_sql = " + ".join(
        f"IF(100 * tip_cents >= {lower_bound} * fare_cents, 1, 0)"
        for lower_bound in TIP_BANDS.values()
    )
    band_index_sql = f"CASE WHEN tip_cents < 0 THEN 0 WHEN tip_cents = 0 THEN 1 ELSE 1 + {thresholds_met_sql} END"
    return (
        Star.of(spark, source)
        .with_column("band", band_index_sql)
        .named_totals("payment_id", "band")
        .groupBy(
            "payment_type",
            F.get(F.lit(["negative", "none", *TIP_BANDS]), "band").alias("tip_band"),
        )
        .agg(trip_count())
        .withColumn(
            "all_trips", F.sum("trip_count").over(Window.partitionBy("payment_type"))
        )
        .select(
            "payment_type",
            "tip_band",
            "trip_count",
            percent("trip_count", "all_trips").alias("share_pct"),
        )
    )


def fare_outliers(
    spark: SparkSession, source: Source, spreads: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return trips whose fare is more than ``spreads`` interquartile ranges below their route's Q1 or above its Q3.

    Fixed cleaning thresholds cannot catch these outliers. Routes with fewer than ``min_trips`` trips are skipped.
    """
    trips = Star.of(spark, source).trips
    quartiles = compute_quantiles(trips, ROUTE, "fare_cents", {"q1": 25, "q3": 75})
    eligible_routes = materialize(quartiles.where(f"row_count >= {min_trips}"))
    return (
        trips.join(broadcast_if_small(eligible_routes), list(ROUTE))
        .where(f"greatest(fare_cents - q3, q1 - fare_cents) > {spreads} * (q3 - q1)")
        .select(
            F.col("pickup_at").alias("tpep_pickup_datetime"),
            *ROUTE,
            "service_id",
            hundredths_to_decimal("fare_cents", 10).alias("fare_amount"),
            hundredths_to_decimal("centimiles", 10).alias("trip_distance"),
            hundredths_to_decimal("q1", 10).alias("q1_fare"),
            hundredths_to_decimal("q3", 10).alias("q3_fare"),
            F.expr("IF(fare_cents > q3, 'high', 'low') AS direction"),
        )
    )


def route_trimmed_duration(
    spark: SparkSession, source: Source, deviations: int = 3
) -> DataFrame:
    """Return the sigma-clipped mean duration per route, which excludes outliers such as meters left running.

    Durations more than ``deviations`` standard deviations from the mean are removed iteratively until
    convergence. ``rounds`` is the number of iterations that removed at least one value.
    """
    return (
        Star.of(spark, source)
        .totals(*ROUTE, "centiminutes")
        .groupBy(*ROUTE)
        .agg(
            trip_count(),
            F.expr(
                "collect_list(struct(centiminutes AS value, trip_count AS copies)) AS counts"
            ),
        )
        .withColumn("trimmed", _trim_outliers(F.col("counts"), deviations))
        .withColumn("sums", _with_moment_sums(F.col("trimmed.kept"), lambda sums: sums))
        .select(
            *ROUTE,
            "trip_count",
            F.col("sums.size").cast("long").alias("kept_count"),
            F.col("trimmed.passes").alias("rounds"),
            mean("sums.total", "sums.size", precision=8).alias("avg_minutes"),
        )
    )


def _trim_outliers(value_counts: Column, deviations: int) -> Column:
    """Sigma-clip value counts, returning the remaining entries (``kept``) and the iterations that removed any (``passes``).

    Each such iteration removes at least one distinct value, so one iteration per value guarantees convergence.
    """

    def make_state(inliers: Column, iterations: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"),
            iterations.alias("passes"),
            converged.alias("settled"),
        )

    def run_iteration(state: Column) -> Column:
        def trim(sums: Column) -> Column:
            def is_inlier(entry: Column) -> Column:
                """Check the threshold in integer arithmetic by scaling both sides by the count and squaring them."""
                distance = sums["size"] * entry.value - sums.total
                return distance * distance <= deviations**2 * (
                    sums["size"] * sums.squares - sums.total * sums.total
                )

            return F.when(
                F.forall(state.kept, is_inlier),
                make_state(state.kept, state.passes, F.lit(True)),
            ).otherwise(
                make_state(
                    F.filter(state.kept, is_inlier), state.passes + 1, F.lit(False)
                )
            )

        return F.when(state.settled, state).otherwise(
            _with_moment_sums(state.kept, trim)
        )

    return F.aggregate(
        value_counts,
        make_state(value_counts, F.lit(0), F.lit(False)),
        lambda state, _: run_iteration(state),
    )


def _with_moment_sums(
    value_counts: Column, finish: Callable[[Column], Column]
) -> Column:
    """Apply ``finish`` to the exact count (``size``), sum (``total``) and sum of squares (``squares``) of the values."""
    zero = F.lit(0).cast("decimal(38, 0)")

    def make_sums(count: Column, total: Column, sum_of_squares: Column) -> Column:
        return F.struct(
            count.alias("size"), total.alias("total"), sum_of_squares.alias("squares")
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        weighted_value = (zero + entry.copies) * entry.value
        return make_sums(
            acc["size"] + entry.copies,
            acc.total + weighted_value,
            acc.squares + weighted_value * entry.value,
        )

    return F.aggregate(value_counts, make_sums(zero, zero, zero), accumulate, finish)

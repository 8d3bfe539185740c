"""Detect month-over-month distribution drift in the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.exact import hundredths_to_decimal
from tripmart.operators.running_totals import cumulative_sum
from tripmart.warehouse.star import Source, Star

# Measures bounded by the cleaning rules, in hundredths. Each comparison therefore has at most 50,000 distinct values.
BOUNDED_MEASURES = {
    "fare_amount": "fare_cents",
    "trip_distance": "centimiles",
    "trip_duration": "centiminutes",
    "passenger_count": "100L * passenger_count",
}

COMPARISON_KEYS = ("service_id", "month_start", "measure")


def vendor_measure_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure month-over-month drift in each vendor's fares, distances, durations and passenger counts.

    This detects a new tariff or a faulty meter update even if the averages are unchanged. ``largest_gap`` is the exact
    Kolmogorov-Smirnov statistic: the maximum difference between the two months' empirical CDFs, which occurs at
    ``at_value``. A month is reported only if the vendor has facts in both that month and the previous one.
    """
    value_counts = (
        Star.of(spark, source)
        .trips.selectExpr(
            "service_id",
            "trunc(pickup_date, 'month') AS month_start",
            f"posexplode(array({', '.join(BOUNDED_MEASURES.values())})) AS (measure, value)",
        )
        .groupBy(*COMPARISON_KEYS, "value")
        .count()
    )
    # Emit each count twice: once for its own month and once as the baseline for the next month.
    stack_expr = "stack(2, month_start, count, 0L, add_months(month_start, 1), 0L, count) AS (month_start, now, before)"
    return (
        value_counts.selectExpr("service_id", "measure", "value", stack_expr)
        .withColumn("measure", F.get(F.lit(list(BOUNDED_MEASURES)), "measure"))
        .groupBy(*COMPARISON_KEYS, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn(
            "gap", F.abs(_cumulative_share("now") - _cumulative_share("before"))
        )
        .where("gap IS NOT NULL")
        .groupBy(*COMPARISON_KEYS)
        .agg(
            F.sum("now").alias("trip_count"),
            F.sum("before").alias("previous_trip_count"),
            F.max("gap").alias("largest_gap"),
            hundredths_to_decimal("min_by(value, (-gap, value))", 10).alias("at_value"),
        )
    )


def _cumulative_share(count_col: str) -> Column:
    return F.try_divide(
        cumulative_sum(count_col, COMPARISON_KEYS, ["value"]),
        F.sum(count_col).over(Window.partitionBy(*COMPARISON_KEYS)),
    )

"""Rollups over the calendar and drop-off location hierarchies, and a four-dimensional revenue cube."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import average, revenue, total, trip_count
from tripmart.functions.exact import hundredths_to_decimal, percent
from tripmart.functions.wall_clock import calendar_columns
from tripmart.operators.rollups import rollup_level_name, rollup_without_total
from tripmart.sources.files import join
from tripmart.sources.scratch import resolve_output_folder, write_table
from tripmart.warehouse.star import ROUTE, Source, Star

CALENDAR_LEVELS = ("year", "quarter", "month", "day")


def calendar_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue by day, month, quarter and year, with distinct route counts and the share of the parent period."""
    daily_route_totals = (
        Star.of(spark, source)
        .totals("pickup_date", *ROUTE)
        .withColumns(calendar_columns("pickup_date"))
    )
    rollup_df = rollup_without_total(daily_route_totals, CALENDAR_LEVELS).agg(
        trip_count(),
        F.sum("total_cents").alias("cents"),
        F.count_distinct(*ROUTE).alias("route_count"),
    )
    # Sibling periods sum to their parent's total. They share a rollup level and all higher-level keys.
    parent_keys = [
        F.when(F.isnotnull(child_level), F.col(parent_level))
        for parent_level, child_level in pairwise(CALENDAR_LEVELS)
    ]
    return rollup_df.withColumn(
        "parent_cents", F.sum("cents").over(Window.partitionBy(*parent_keys))
    ).select(
        *CALENDAR_LEVELS,
        rollup_level_name(CALENDAR_LEVELS[1:], CALENDAR_LEVELS).alias("rollup_level"),
        "trip_count",
        hundredths_to_decimal("cents").alias("total_revenue"),
        "route_count",
        F.when(F.isnotnull("quarter"), percent("cents", "parent_cents")).alias(
            "parent_share_pct"
        ),
    )


def dropoff_location_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate trips by drop-off zone, with borough and city subtotals. IDs with the same names are grouped together."""
    keys = ["city", "borough", "zone"]
    zone_totals = Star.of(spark, source).named_totals("dropoff_location_id")
    rollup_df = rollup_without_total(
        zone_totals.withColumnsRenamed({f"dropoff_{key}": key for key in keys}), keys
    ).agg(
        trip_count(),
        F.sum("passenger_count").alias("passengers"),
        revenue(),
        average("trip_distance"),
    )
    level = rollup_level_name(keys[1:], ["city_total", "borough_total", "zone"]).alias(
        "rollup_level"
    )
    return rollup_df.select(
        *keys, level, "trip_count", "passengers", "total_revenue", "avg_trip_distance"
    )


def revenue_cube(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a revenue cube over month, pickup borough, payment category and vendor. A null dimension means all values."""
    cube = (
        Star.of(spark, source)
        .with_month()
        .named_totals("month", "pickup_location_id", "payment_id", "service_id")
        .cube("month", "borough", "payment_category", "vendor_name")
        .agg(
            trip_count(),
            revenue(),
            total("tip_amount", "total_tips"),
            average("fare_amount"),
        )
    )
    return write_table(
        cube, join(resolve_output_folder(spark, output_dir), "revenue_cube")
    )

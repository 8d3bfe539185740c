"""Demand reports: hourly and weekly patterns, demand spikes and peak concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import trip_count
from tripmart.functions.exact import exact_ratio
from tripmart.functions.wall_clock import time_bucket
from tripmart.operators.running_totals import cumulative_sum
from tripmart.operators.sizing import broadcast_if_small, prefilter_by_keys
from tripmart.sources.scratch import materialize
from tripmart.warehouse.star import Source, Star

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

MINUTES_PER_DAY = 24 * 60


def demand_by_hour_and_day_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekday and weekend trips by hour, in total and averaged per day since a week has more weekdays."""
    day_count = F.size(
        F.collect_set("pickup_date").over(Window.partitionBy("day_type"))
    ).cast("long")
    return (
        Star.of(spark, source)
        .named_totals("pickup_date", "hour")
        .withColumn("day_count", day_count)
        .groupBy("hour", "day_type")
        .agg(trip_count(), F.max("day_count").alias("day_count"))
        .withColumn("avg_trips_per_day", exact_ratio("trip_count", "day_count"))
    )


def hour_weekday_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot trip counts to one row per hour and one column per day of the week, for a heat map."""
    pivot_cols = [
        F.expr(f"sum(IF(day_of_week = {day_number}, trip_count, 0)) AS {name}")
        for day_number, name in enumerate(WEEKDAYS, 1)
    ]
    return (
        Star.of(spark, source)
        .named_totals("pickup_date", "hour")
        .groupBy("hour")
        .agg(*pivot_cols)
        .orderBy("hour")
    )


def demand_spikes(
    spark: SparkSession, source: Source, factor: int = 4, min_trips: int = 3
) -> DataFrame:
    """Find hours in which a zone had at least ``factor`` times its baseline pickups for that hour of the week.

    The baseline is the mean over all other weeks in the period, counting hours without trips as zero.
    """
    star = Star.of(spark, source)
    keys = ["pickup_location_id", "pickup_date", "hour"]
    start_date = star.period.start
    end_date = star.period.last_day
    hour_of_week_window = Window.partitionBy(
        "pickup_location_id", F.weekday("pickup_date"), "hour"
    )
    other_weeks_sql = f"datediff(pickup_date, DATE'{start_date}') DIV 7 + datediff(DATE'{end_date}', pickup_date) DIV 7"
    return (
        star.totals(*keys)
        .withColumn(
            "other_trips",
            F.sum("trip_count").over(hour_of_week_window) - F.col("trip_count"),
        )
        .withColumn("other_weeks", F.expr(other_weeks_sql))
        .where(
            f"trip_count >= {min_trips} AND other_weeks > 0 AND trip_count * other_weeks >= {factor} * other_trips"
        )
        .select(
            *keys,
            "trip_count",
            exact_ratio("other_trips", "other_weeks").alias("baseline_trips"),
        )
    )


def trips_in_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent trips at any pickup time, per pickup borough and day, and when the peak first occurred.

    Sorting every pickup and dropoff event would shuffle twice as many rows as the fact table has. Instead, per-minute
    counts prune nearly all minutes, and only the remaining candidates are evaluated at microsecond precision.
    """
    star = Star.of(spark, source)
    keys = ["borough", "minute"]
    events = (
        star.named(star.trips, "pickup_location_id")
        .selectExpr(
            "borough",
            "inline(array((pickup_at AS moment, 1 AS step), (dropoff_at AS moment, -1 AS step)))",
        )
        .withColumn("minute", time_bucket("moment", minutes=1))
    )
    candidate_minutes = materialize(
        _filter_peak_candidates(_aggregate_events(events, *keys))
    )
    timestamp_counts = _aggregate_events(
        prefilter_by_keys(events, candidate_minutes, keys), *keys, "moment"
    )
    return (
        timestamp_counts.join(broadcast_if_small(candidate_minutes), keys)
        .withColumn(
            "under_way", F.col("at_start") + cumulative_sum("change", keys, ["moment"])
        )
        .where("pickups > 0")
        .groupBy("borough", F.to_date("moment").alias("pickup_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.expr("min_by(moment, (-under_way, moment)) AS peak_at"),
        )
    )


def _aggregate_events(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.expr("count_if(step = 1) AS pickups"), F.sum("step").alias("change")
    )


def _filter_peak_candidates(minute_counts: DataFrame) -> DataFrame:
    """Keep minutes that could hold the daily peak, given upper bound ``at_start + pickups`` and lower bound ``at_end``.

    The lower bound applies only to minutes with at least one pickup.
    """
    day_window = Window.partitionBy("borough", F.expr(f"minute DIV {MINUTES_PER_DAY}"))
    return (
        minute_counts.withColumn(
            "at_end", cumulative_sum("change", ["borough"], ["minute"])
        )
        .where("pickups > 0")
        .withColumns(
            {
                "at_start": F.expr("at_end - change"),
                "surely_reached": F.max("at_end").over(day_window),
            }
        )
        .where("at_start + pickups >= surely_reached")
        .select("borough", "minute", "at_start")
    )

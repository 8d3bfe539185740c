"""Forecast pickups per zone and hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import trip_count
from tripmart.functions.wall_clock import calendar_columns
from tripmart.period import Period
from tripmart.sources.scratch import materialize
from tripmart.warehouse.star import PICKUP_ZONE, Source, Star

# Smoothing prior: a zone's own hourly factor gets 50% weight when the citywide pattern predicts this many trips.
PRIOR_TRIPS = 5


def zone_demand_forecast(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Forecast each zone's hourly pickups for the week starting at ``cutoff``, alongside the actual counts.

    Defaults to the period's last week, and trains only on trips before the cutoff. The forecast is the product of
    citywide demand at that hour of the week, the zone's share, and the zone's weekday or weekend hourly factor.
    """
    star = Star.of(spark, source)
    cutoff = cutoff or star.period.end - timedelta(days=7)
    training_period = Period(star.period.start, cutoff)
    forecast_period = Period(cutoff, cutoff + timedelta(days=7))
    key_columns = [PICKUP_ZONE, "pickup_date", "hour"]
    counts_df = materialize(
        star.totals(*key_columns).select(*key_columns, "trip_count")
    )
    history_df = counts_df.where(training_period.holds_date("pickup_date")).withColumns(
        calendar_columns("pickup_date")
    )

    zone_hourly_df = history_df.groupBy(PICKUP_ZONE, "is_weekend", "hour").agg(
        F.sum("trip_count").alias("zone_trips")
    )
    hourly_factor_expr = f"(zone_trips + {PRIOR_TRIPS}) / (zone_share * city_trips_of_day_type + {PRIOR_TRIPS})"
    training_weeks_expr = (
        f"greatest(datediff(pickup_date, DATE'{training_period.start}') DIV 7, 1)"
    )
    return (
        _explode_period_hours(_compute_zone_shares(history_df), forecast_period)
        .join(_compute_city_hourly_demand(history_df), ["day_of_week", "hour"], "left")
        .join(zone_hourly_df, [PICKUP_ZONE, "is_weekend", "hour"], "left")
        .join(
            counts_df.where(forecast_period.holds_date("pickup_date")),
            key_columns,
            "left",
        )
        .fillna(0, ["city_trips", "city_trips_of_day_type", "zone_trips", "trip_count"])
        .selectExpr(
            *key_columns,
            "trip_count AS actual_trips",
            f"city_trips / {training_weeks_expr} * zone_share * {hourly_factor_expr} AS forecast_trips",
        )
    )


def _compute_zone_shares(history_df: DataFrame) -> DataFrame:
    share = F.col("trip_count") / history_df.select(F.sum("trip_count")).scalar()
    return (
        history_df.groupBy(PICKUP_ZONE)
        .agg(trip_count())
        .select(PICKUP_ZONE, share.alias("zone_share"))
    )


def _compute_city_hourly_demand(history_df: DataFrame) -> DataFrame:
    """Aggregate citywide trips by day of week and hour, with hourly totals per day type (weekday or weekend)."""
    return (
        history_df.groupBy("day_of_week", "is_weekend", "hour")
        .agg(F.sum("trip_count").alias("city_trips"))
        .withColumn(
            "city_trips_of_day_type",
            F.sum("city_trips").over(Window.partitionBy("is_weekend", "hour")),
        )
        .drop("is_weekend")
    )


def _explode_period_hours(zones_df: DataFrame, period: Period) -> DataFrame:
    return (
        zones_df.withColumn(
            "hour_number", F.explode(F.sequence(F.lit(0), F.lit(24 * period.days - 1)))
        )
        .withColumn(
            "pickup_date",
            F.expr(f"DATE'{period.start}' + CAST(hour_number DIV 24 AS INT)"),
        )
        .withColumns(
            {
                "hour": F.expr("CAST(hour_number % 24 AS SMALLINT)"),
                **calendar_columns("pickup_date"),
            }
        )
    )

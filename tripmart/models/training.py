"""Shared feature engineering and training helpers for trip-level models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.warehouse.star import ROUTE, Star

DISTANCE_FEATURES = ("log_miles", "log_miles_squared")


def split_by_date(star: Star, cutoff: date | None) -> tuple[Star, Star]:
    """Split the facts into those before ``cutoff`` and the rest. By default the period's last month is held out."""
    cutoff = cutoff or star.period.months()[-1].start
    return star.where(f"pickup_at < TIMESTAMP_NTZ'{cutoff}'"), star.where(
        f"pickup_at >= TIMESTAMP_NTZ'{cutoff}'"
    )


def build_trip_features(star: Star) -> DataFrame:
    """Add route, time-of-week and distance features to the facts. None are derived from amounts or duration."""
    return star.named(star.trips, *ROUTE).withColumns(
        {
            "boroughs": F.concat_ws(" to ", "borough", "dropoff_borough"),
            "hour_and_day_type": F.expr("hour + IF(is_weekend, 24, 0)"),
            "log_miles": F.expr("ln(centimiles / 100)"),
            "log_miles_squared": F.expr("pow(ln(centimiles / 100), 2)"),
        }
    )


def aggregate_training_cells(
    trips: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Aggregate trips into one weighted row per key and distance bucket, with the mean ``label``."""
    return trips.groupBy(*keys, F.expr("floor(3 * log_miles) AS distance_band")).agg(
        F.count("*").alias("weight"),
        F.expr(f"avg({label}) AS label"),
        *(F.avg(feature).alias(feature) for feature in DISTANCE_FEATURES),
    )

"""Data quality rules for raw trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import Rules, all_rules_pass
from tripmart.functions.wall_clock import follows_within, microseconds_between
from tripmart.period import DEFAULT_PERIOD, Period

PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"

# Validation bounds: distance and fare are exclusive, passenger count and duration are inclusive.
MAX_MILES = 200
MAX_FARE = 500
MIN_RIDERS, MAX_RIDERS = 1, 6
MIN_MINUTES, MAX_MINUTES = 1, 300

FILLED_TIP_SQL = "nanvl(coalesce(tip_amount, 0D), 0D)"


def cleaning_rules(period: Period = DEFAULT_PERIOD) -> Rules:
    """Return the validation rules in priority order. The first failed rule is reported as the rejection reason.

    Spark orders NaN above every number, so an upper bound rejects it. ``total_amount`` has no upper bound and
    needs an explicit ``isnan`` check.
    """
    return {
        "missing_key": " AND ".join(
            f"{key} IS NOT NULL"
            for key in (PICKUP_COLUMN, DROPOFF_COLUMN, "pulocationid", "dolocationid")
        ),
        "pickup_period": period.holds_time(PICKUP_COLUMN),
        "trip_distance": f"trip_distance > 0 AND trip_distance < {MAX_MILES}",
        "fare_amount": f"fare_amount > 0 AND fare_amount < {MAX_FARE}",
        "total_amount": "total_amount > 0 AND NOT isnan(total_amount)",
        "passenger_count": f"passenger_count >= {MIN_RIDERS} AND passenger_count <= {MAX_RIDERS}",
        "trip_duration": follows_within(
            PICKUP_COLUMN, DROPOFF_COLUMN, MIN_MINUTES, MAX_MINUTES
        ),
    }


def is_clean(period: Period = DEFAULT_PERIOD) -> str:
    """Return a null-safe SQL predicate that is true for valid trips and false for all other rows."""
    return f"(({all_rules_pass(cleaning_rules(period))}) IS TRUE)"


def fill_tip_and_add_duration(trips_df: DataFrame) -> DataFrame:
    """Fill missing tips with zero and add ``trip_duration`` in unrounded minutes."""
    duration_minutes = microseconds_between(PICKUP_COLUMN, DROPOFF_COLUMN) / 60e6
    return trips_df.withColumns(
        {"tip_amount": F.expr(FILLED_TIP_SQL), "trip_duration": duration_minutes}
    )


def clean_trips(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid trips. Does not deduplicate rows or look up codes."""
    return fill_tip_and_add_duration(raw.where(all_rules_pass(cleaning_rules(period))))

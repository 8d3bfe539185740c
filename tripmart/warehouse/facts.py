"""Transform clean trips into facts: validate them against the warehouse rules and compute exact measures.

All transformations are row-level or lookup joins, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.cleaning.rules import DROPOFF_COLUMN, PICKUP_COLUMN
from tripmart.functions.exact import hundredths_to_decimal, to_hundredths
from tripmart.functions.rules import Rules, all_rules_pass, first_failed_rule
from tripmart.operators.foreign_keys import build_foreign_key_rules
from tripmart.operators.sizing import broadcast_if_small
from tripmart.warehouse.constraints import FACT_RULES
from tripmart.warehouse.dimensions import CodeDimensions, pickup_hour_columns
from tripmart.warehouse.tables import FACT_TRIP

# Maps each code column in the fact table to its source column in the meter data.
CODE_COLUMNS = {
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "payment_id": "payment_type",
    "service_id": "vendorid",
}

# Maps each two-decimal measure to the column that holds it as integer hundredths.
HUNDREDTHS_COLUMNS = {
    "fare_amount": "fare_cents",
    "tip_amount": "tip_cents",
    "total_amount": "total_cents",
    "trip_distance": "centimiles",
    "trip_duration": "centiminutes",
}

MEASURES = (
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "passenger_count",
    "trip_duration",
)


def with_codes(trips: DataFrame) -> DataFrame:
    """Add a copy of each source code column under its fact table name."""
    return trips.selectExpr(
        "*",
        *(
            f"{source_col} AS {fact_col}"
            for fact_col, source_col in CODE_COLUMNS.items()
        ),
    )


def filter_valid_trips(clean_trips: DataFrame, dimensions: CodeDimensions) -> DataFrame:
    """Return the clean trips that pass every warehouse rule, with code columns added under their fact table names."""
    flagged_trips, fk_rules = build_foreign_key_rules(
        with_codes(clean_trips), FACT_RULES.codes, dimensions
    )
    return flagged_trips.where(all_rules_pass({**fk_rules, **FACT_RULES.limits}))


def with_rejection_reason(
    trips: DataFrame, dimensions: CodeDimensions, first: Rules | None = None
) -> DataFrame:
    """Add a ``reason`` column with the first rule each trip violates, or null if the trip is valid.

    The rules in ``first`` are evaluated before the warehouse rules.
    """
    flagged_trips, fk_rules = build_foreign_key_rules(
        with_codes(trips), FACT_RULES.codes, dimensions
    )
    return flagged_trips.withColumn(
        "reason", first_failed_rule({**(first or {}), **fk_rules, **FACT_RULES.limits})
    )


def select_trip_measures(valid_trips: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the columns used by reports: timestamps, codes, and measures as integer hundredths."""
    return valid_trips.selectExpr(
        "source_file",
        f"{PICKUP_COLUMN} AS pickup_at",
        f"{DROPOFF_COLUMN} AS dropoff_at",
        *pickup_hour_columns(),
        *CODE_COLUMNS,
        *(
            f"{to_hundredths(measure)} AS {name}"
            for measure, name in HUNDREDTHS_COLUMNS.items()
        ),
        "try_cast(passenger_count AS SMALLINT) AS passenger_count",
        *extra_exprs,
    )


def decimal_measures() -> dict[str, Column]:
    """Return expressions that convert the measures from ``select_trip_measures`` to their fact table names and types."""
    return {
        measure: hundredths_to_decimal(
            name, FACT_TRIP.schema[measure].dataType.precision
        )
        for measure, name in HUNDREDTHS_COLUMNS.items()
    }


def build_fact_rows(
    numbered_trips: DataFrame, last_trip_id: int, dim_time: DataFrame
) -> DataFrame:
    """Build fact rows from valid trips with a ``position`` column. Trip ids continue from ``last_trip_id``."""
    trip_measures = select_trip_measures(
        numbered_trips,
        f"position + {last_trip_id} AS trip_id",
        "source_file AS segment",
    )
    return with_time_id(trip_measures.withColumns(decimal_measures()), dim_time)


def with_time_id(trips: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Look up each trip's ``time_id``. A missing hour fails the job, since an inner join would silently drop trips."""
    missing_hour_error = (
        "raise_error(concat('dim_time has no row for ', pickup_date, ', hour ', hour))"
    )
    time_lookup = broadcast_if_small(dim_time).select("pickup_date", "hour", "time_id")
    joined = trips.join(time_lookup, ["pickup_date", "hour"], "left")
    return joined.withColumn(
        "time_id", F.expr(f"coalesce(time_id, {missing_hour_error})")
    )

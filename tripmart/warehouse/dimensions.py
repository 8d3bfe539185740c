"""Build the five dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.cleaning.rules import PICKUP_COLUMN
from tripmart.functions.text import name_or_unknown
from tripmart.functions.wall_clock import calendar_columns
from tripmart.sources.inputs import Inputs
from tripmart.warehouse.tables import (
    DIM_DROPOFF_LOCATION,
    DIM_PAYMENT,
    DIM_PICKUP_LOCATION,
    DIM_SERVICE,
    DIM_TIME,
    Warehouse,
)

CITY = "New York City"

LOCATION_ROLES = {"pickup": DIM_PICKUP_LOCATION, "dropoff": DIM_DROPOFF_LOCATION}

CODE_TABLES = (DIM_PICKUP_LOCATION, DIM_DROPOFF_LOCATION, DIM_PAYMENT, DIM_SERVICE)

# The four dimensions built from lookup tables rather than from trips, keyed by table name.
CodeDimensions = dict[str, DataFrame]


def location_columns() -> list[Column]:
    """Return the column expressions that map a zone lookup row or a zone revision to a location."""
    return [
        F.expr("locationid AS location_id"),
        name_or_unknown("zone_name").alias("zone"),
        name_or_unknown("borough").alias("borough"),
        F.lit(CITY).alias("city"),
    ]


def build_location_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Build one location per zone lookup row, for use in both the pickup and drop-off dimensions."""
    return zone_lookup.select(
        *location_columns(),
        F.expr("CAST(NULL AS TIMESTAMP_NTZ) AS valid_from"),
        F.expr("CAST(NULL AS BIGINT) AS revision_id"),
    )


def build_code_dimensions(inputs: Inputs) -> CodeDimensions:
    """Build the location, payment and service dimensions from the input lookup tables."""
    locations = build_location_dimension(inputs.table("zone_lookup"))
    services = inputs.table("vendor_codes").selectExpr("vendor_id AS service_id", "*")
    return {
        DIM_PICKUP_LOCATION.name: locations,
        DIM_DROPOFF_LOCATION.name: locations,
        DIM_PAYMENT.name: inputs.table("payment_codes"),
        DIM_SERVICE.name: services,
    }


def read_code_dimensions(warehouse: Warehouse) -> CodeDimensions:
    """Read the location, payment and service dimensions from the warehouse, including any revisions."""
    return {table.name: warehouse.read(table) for table in CODE_TABLES}


def pickup_hour_columns() -> list[str]:
    """Return SQL expressions for the two join keys between a trip and ``dim_time``."""
    return [
        f"CAST({PICKUP_COLUMN} AS DATE) AS pickup_date",
        f"CAST(hour({PICKUP_COLUMN}) AS SMALLINT) AS hour",
    ]


def build_time_dimension(
    clean_trips: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Build one row per distinct pickup date and hour, with ids assigned chronologically from 1.

    If an existing dimension is passed as ``known``, return only the new hours, with ids continuing from its maximum.
    """
    # With a plain min() over the file names, Spark would optimize away the distinct and sort all trips.
    hours = (
        clean_trips.selectExpr(*pickup_hour_columns(), "source_file")
        .distinct()
        .groupBy("pickup_date", "hour")
        .agg(F.array_min(F.collect_list("source_file")).alias("first_file"))
    )
    max_time_id = F.lit(0)
    if known is not None:
        hours = hours.join(known, ["pickup_date", "hour"], "left_anti")
        max_time_id = known.selectExpr("coalesce(max(time_id), 0)").scalar()
    # The unpartitioned window is safe because it holds at most 24 rows per day of the period.
    row_number = F.row_number().over(Window.orderBy("pickup_date", "hour"))
    return DIM_TIME.conform(
        hours.withColumns(
            {"time_id": max_time_id + row_number, **calendar_columns("pickup_date")}
        )
    )

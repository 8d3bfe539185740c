"""Trip-level exports for downstream tools: a denormalized table of all trips, or a weighted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.sampling import stratified_sample
from tripmart.sources.files import join
from tripmart.sources.schemas import DATE, SMALLINT, TEXT, struct
from tripmart.sources.scratch import resolve_output_folder, write_table
from tripmart.sources.table_folder import Table, TableFolder
from tripmart.warehouse.facts import (
    CODE_COLUMNS,
    HUNDREDTHS_COLUMNS,
    MEASURES,
    decimal_measures,
)
from tripmart.warehouse.star import PICKUP_ZONE, Source, Star
from tripmart.warehouse.tables import FACT_TRIP

_DIMENSION_FIELDS = struct(
    month=SMALLINT,
    pickup_date=DATE,
    hour=SMALLINT,
    day_of_week=SMALLINT,
    pickup_borough=TEXT,
    pickup_zone=TEXT,
    dropoff_borough=TEXT,
    dropoff_zone=TEXT,
    payment_type=TEXT,
    payment_category=TEXT,
    vendor_name=TEXT,
    service_type=TEXT,
)

FLAT_TRIPS = Table(
    "flat_trips",
    struct(*_DIMENSION_FIELDS, *(FACT_TRIP.schema[name] for name in MEASURES)),
    ("month",),
)


def export_flat_trips(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the facts and all five dimensions as one denormalized table, partitioned by month."""
    star = Star.of(spark, source)
    denormalized_df = star.named(star.trips, *CODE_COLUMNS).withColumnsRenamed(
        {"borough": "pickup_borough", "zone": "pickup_zone"}
    )
    table_folder = TableFolder(spark, resolve_output_folder(spark, output_dir))
    table_folder.replace(FLAT_TRIPS, denormalized_df.withColumns(decimal_measures()))
    return table_folder.read(FLAT_TRIPS)


def stratified_trip_sample(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = 0,
    one_in: int = 100,
) -> DataFrame:
    """Write a dashboard-sized sample of one in ``one_in`` trips, stratified by pickup borough and month.

    Each row's ``weight`` is the number of trips it represents. The sample is deterministic for a given input and seed.
    """
    star = Star.of(spark, source)
    strata_columns = ["borough", "month"]
    dimension_columns = [*strata_columns, "pickup_date", "hour", *CODE_COLUMNS]
    trips_df = star.named(star.trips, PICKUP_ZONE).select(
        *dimension_columns, *HUNDREDTHS_COLUMNS.values(), "passenger_count"
    )
    sample_df = stratified_sample(trips_df, strata_columns, one_in, seed).withColumns(
        decimal_measures()
    )
    output_df = sample_df.select(
        *dimension_columns, *MEASURES, "stratum_size", "weight"
    )
    return write_table(
        output_df, join(resolve_output_folder(spark, output_dir), "trip_sample")
    )

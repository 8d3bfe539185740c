"""Jobs that build the full warehouse, or individual tables, from the input data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.clean_files import CleanFiles, clean_inputs
from tripmart.session import run_concurrently
from tripmart.sources.files import join
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs, MissingInputsError
from tripmart.sources.scratch import resolve_output_folder, write_table
from tripmart.warehouse.constraints import check_tables
from tripmart.warehouse.dimensions import (
    LOCATION_ROLES,
    build_code_dimensions,
    build_location_dimension,
    build_time_dimension,
)
from tripmart.warehouse.loader import resume_interrupted_load, rebuild
from tripmart.warehouse.tables import DIM_TIME, FACT_TRIP, Warehouse, star_columns


def load_warehouse(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the whole star schema from the input data, and return the row count of each written table.

    Clean trips that violate an integrity rule are quarantined in ``rejected_trips``; if ``strict``, they abort the load.
    """
    return build_warehouse(
        Inputs.of(spark, source), resolve_output_folder(spark, output_dir), strict
    ).row_counts()


def load_fact_trip(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the fact table and the dimensions it references, and return the fact table."""
    return build_warehouse(
        Inputs.of(spark, source), resolve_output_folder(spark, output_dir), strict
    ).table(FACT_TRIP.name)


def load_dim_time(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Build only the time dimension, write it to ``<output_dir>/dim_time``, then validate and return it."""
    output_dir = resolve_output_folder(spark, output_dir)
    clean_files = clean_inputs(Inputs.of(spark, source), output_dir)
    dim_time = build_time_dimension(clean_files.trips()).select(*star_columns(DIM_TIME))
    written_df = write_table(dim_time, join(output_dir, DIM_TIME.name))
    check_tables({DIM_TIME.name: written_df}, [DIM_TIME.name], strict=True)
    return written_df


def load_dim_locations(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write only the two location dimensions to ``output_dir``, and return their union with a ``role`` column."""
    inputs = Inputs.of(spark, source)
    inputs.require("zone_lookup")
    output_dir = resolve_output_folder(spark, output_dir)
    locations = build_location_dimension(inputs.table("zone_lookup"))

    def write_dimension(role: str) -> DataFrame:
        table = LOCATION_ROLES[role]
        written_df = write_table(
            table.conform(locations).select(*star_columns(table)),
            join(output_dir, table.name),
        )
        return written_df.select(F.lit(role).alias("role"), "*")

    dim_pickup, dim_dropoff = run_concurrently(
        spark, [partial(write_dimension, role) for role in LOCATION_ROLES]
    )
    return dim_pickup.union(dim_dropoff)


def build_warehouse(inputs: Inputs, output_dir: str, strict: bool = False) -> Warehouse:
    """Clean the raw trips and load them. Nothing is written if an input is missing."""
    inputs.require("raw_trips", *LOOKUP_TABLES)
    clean_inputs(inputs, output_dir)
    return load_clean_files(inputs, output_dir, strict)


def load_clean_files(
    inputs: Inputs, output_dir: str, strict: bool = False
) -> Warehouse:
    """Rebuild the warehouse in ``output_dir`` from the clean files there and the lookup tables in ``inputs``."""
    clean_files = CleanFiles(inputs.spark, output_dir)
    if missing := (
        [] if clean_files.is_complete else [clean_files.root.path]
    ) + inputs.missing(*LOOKUP_TABLES):
        raise MissingInputsError(missing)
    warehouse = Warehouse(inputs.spark, output_dir)
    rebuild(
        warehouse, clean_files, clean_files.files, build_code_dimensions(inputs), strict
    )
    return warehouse


def open_or_build(
    spark: SparkSession, source: str | Inputs, output_dir: str | None
) -> Warehouse:
    """Open the warehouse at ``source`` or, if ``source`` is an input folder, the one in ``output_dir``.

    If no warehouse has been loaded yet, build it from the inputs.
    """
    if Warehouse.exists(spark, source):
        return Warehouse.open(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    if Warehouse(spark, output_dir).is_loaded:
        return Warehouse.open(spark, output_dir)
    return build_warehouse(Inputs.of(spark, source), output_dir)


def open_for_change(
    spark: SparkSession, source: str | Inputs, output_dir: str | None
) -> Warehouse:
    """Like ``open_or_build``, but complete any work left by an interrupted job instead of failing."""
    output_dir = (
        source
        if Warehouse.exists(spark, source)
        else resolve_output_folder(spark, output_dir)
    )
    resume_interrupted_load(Warehouse(spark, output_dir).resume(), output_dir)
    return open_or_build(spark, source, output_dir)

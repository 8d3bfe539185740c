"""Apply zone revisions by overwriting the dimensions (SCD Type 1) or keeping full history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.rules import all_rules_pass, first_failed_rule
from tripmart.sources.files import join
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import resolve_output_folder, write_table
from tripmart.warehouse.constraints import LOCATION_RULES
from tripmart.warehouse.dimensions import location_columns, build_location_dimension
from tripmart.warehouse.tables import (
    DIM_DROPOFF_LOCATION,
    DIM_PICKUP_LOCATION,
    REJECTED_REVISIONS,
    Warehouse,
)

REVISION_RULES = {
    **LOCATION_RULES.limits,
    "valid_from_missing": "valid_from IS NOT NULL",
}


def upsert_zone_dimension(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``zone_revisions`` into both location dimensions. Zones are updated or inserted, never deleted.

    The revision with the latest ``valid_from`` is kept, including across earlier runs, so the job is idempotent.
    Invalid revisions go to ``rejected_zone_revisions``. If no dimension exists yet, it is seeded from the zone lookup.
    Returns the locations with an ``action`` column (inserted, updated or unchanged) relative to the lookup.
    """
    inputs = Inputs.of(spark, source)
    inputs.require("zone_lookup", "zone_revisions")
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir)).resume()
    lookup_df = build_location_dimension(inputs.table("zone_lookup"))
    current_df = (
        warehouse.read(DIM_PICKUP_LOCATION)
        if warehouse.root.names(DIM_PICKUP_LOCATION.name)
        else lookup_df
    )
    revisions_df = _select_locations(inputs.table("zone_revisions"))

    merged_df = _get_latest_per_key(
        current_df.unionByName(revisions_df.where(all_rules_pass(REVISION_RULES))),
        "location_id",
    )
    invalid_df = revisions_df.withColumn(
        "reason", first_failed_rule(REVISION_RULES)
    ).where("reason IS NOT NULL")
    rejected_df = warehouse.read(REJECTED_REVISIONS).unionByName(invalid_df).distinct()
    warehouse.rewrite(
        {
            DIM_PICKUP_LOCATION: merged_df,
            DIM_DROPOFF_LOCATION: merged_df,
            REJECTED_REVISIONS: rejected_df,
        }
    )

    action = (
        F.when(F.isnull("listed_names"), "inserted")
        .when(F.col("listed_names") != F.struct("zone", "borough"), "updated")
        .otherwise("unchanged")
    )
    return (
        warehouse.read(DIM_PICKUP_LOCATION)
        .join(
            lookup_df.select(
                "location_id", F.struct("zone", "borough").alias("listed_names")
            ),
            "location_id",
            "left",
        )
        .select("location_id", "zone", "borough", "city", action.alias("action"))
    )


def zone_dimension_history(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each zone with its validity interval, so that past reports can be reproduced."""
    inputs = Inputs.of(spark, source)
    inputs.require("zone_lookup", "zone_revisions")
    return write_table(
        build_zone_versions(inputs),
        join(resolve_output_folder(spark, output_dir), "zone_history"),
    )


def build_zone_versions(inputs: Inputs) -> DataFrame:
    """Build each zone's SCD Type 2 history, without gaps or overlaps. Null bounds are open; ``valid_to`` is exclusive.

    A revision that changes neither the zone name nor the borough does not create a new version.
    """
    revisions_df = _select_locations(inputs.table("zone_revisions")).where(
        all_rules_pass(REVISION_RULES)
    )
    lookup_df = build_location_dimension(inputs.table("zone_lookup"))
    changes_df = _get_latest_per_key(
        lookup_df.unionByName(revisions_df), "location_id", "valid_from"
    )
    window = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("valid_from"))
    tracked_attributes = F.struct("zone", "borough")
    return (
        changes_df.withColumn(
            "repeats_names",
            F.lag(tracked_attributes).over(window).eqNullSafe(tracked_attributes),
        )
        .where("NOT repeats_names")
        .withColumns(
            {
                "version": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
        .select("location_id", "version", "zone", "borough", "valid_from", "valid_to")
        .withColumn("is_current", F.isnull("valid_to"))
    )


def _select_locations(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.select(*location_columns(), "valid_from", "revision_id")


def _get_latest_per_key(locations_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per key by ``valid_from``, then ``revision_id``. Lookup rows have neither and rank lowest."""
    latest_row = F.max_by(
        F.struct(*locations_df.columns), F.struct("valid_from", "revision_id")
    )
    return (
        locations_df.groupBy(*keys).agg(latest_row.alias("latest")).select("latest.*")
    )

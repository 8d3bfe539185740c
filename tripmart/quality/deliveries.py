"""Check source files for completeness, out-of-period rows and changes between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.cleaning.rules import PICKUP_COLUMN, clean_trips, is_clean
from tripmart.sources.inputs import Inputs, MissingInputsError
from tripmart.sources.schemas import RAW_TRIPS_SCHEMA
from tripmart.sources.scratch import materialize


def check_required_inputs(
    spark: SparkSession, source: str | Inputs, strict: bool = False
) -> DataFrame:
    """Reconcile the monthly files listed in ``trip_files`` with those received.

    Each file is ``present``, ``missing`` or ``unexpected``. If ``strict``, raise one error listing all missing files.
    """
    inputs = Inputs.of(spark, source)
    expected_files = inputs.table("trip_files").selectExpr(
        "file_name", "true AS listed"
    )
    received_files = (
        inputs.table("raw_trips")
        .groupBy(F.col("source_file").alias("file_name"))
        .count()
    )
    status = (
        F.when(F.isnull("listed"), "unexpected")
        .when(F.isnull("count"), "missing")
        .otherwise("present")
    )
    report = expected_files.join(received_files, "file_name", "full").select(
        "file_name", status.alias("status"), F.expr("coalesce(count, 0) AS row_count")
    )
    if strict:
        report = materialize(report)
        if missing_files := sorted(
            row.file_name for row in report.where("status = 'missing'").collect()
        ):
            raise MissingInputsError(missing_files)
    return report.orderBy("file_name")


def file_period_audit(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Count late, early and misdated rows by whether the pickup is before, inside or after its file's month."""
    inputs = Inputs.of(spark, source)
    daily_stats = (
        inputs.table("raw_trips")
        .groupBy("source_file", F.expr(f"CAST({PICKUP_COLUMN} AS DATE) AS pickup_date"))
        .agg(
            F.expr("count(*) AS raw_rows"),
            F.expr(f"count_if({is_clean(inputs.period)}) AS clean_rows"),
            F.min(PICKUP_COLUMN).alias("first_pickup"),
            F.max(PICKUP_COLUMN).alias("last_pickup"),
        )
    )
    placement = (
        F.when(F.isnull("file_name"), "unlisted_file")
        .when(F.isnull("pickup_date"), "no_pickup")
        .when(F.expr("pickup_date < period_start"), "before")
        .when(F.expr("pickup_date >= period_end"), "after")
        .otherwise("inside")
    )
    return (
        daily_stats.join(
            inputs.table("trip_files"), F.expr("source_file = file_name"), "left"
        )
        .groupBy("source_file", placement.alias("placement"))
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("clean_rows").alias("clean_rows"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def hour_coverage_gaps(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Find ranges of local-time hours in which a known vendor has no clean trips, such as outages."""
    inputs = Inputs.of(spark, source)
    start = inputs.period.start
    hour_count = 24 * inputs.period.days
    vendors = inputs.table("vendor_codes")
    hour_offset = (
        f"24 * datediff({PICKUP_COLUMN}, DATE'{start}') + hour({PICKUP_COLUMN})"
    )
    covered_hours = (
        clean_trips(inputs.table("raw_trips"), inputs.period)
        .selectExpr("vendorid AS vendor_id", f"{hour_offset} AS covered")
        .distinct()
        .join(vendors.select("vendor_id"), "vendor_id")
    )
    # Add a sentinel hour on each side of the period so that leading and trailing gaps are detected.
    with_sentinels = covered_hours.union(
        vendors.selectExpr("vendor_id", f"explode(array(-1, {hour_count}))")
    )
    gap_start_hour = (
        F.lag("covered").over(Window.partitionBy("vendor_id").orderBy("covered")) + 1
    )
    return (
        with_sentinels.withColumn("first_empty", gap_start_hour)
        .where("first_empty < covered")
        .selectExpr(
            "vendor_id",
            f"TIMESTAMP_NTZ'{start}' + first_empty * INTERVAL 1 HOUR AS gap_start",
            f"TIMESTAMP_NTZ'{start}' + covered * INTERVAL 1 HOUR AS gap_end",
            "covered - first_empty AS gap_hours",
        )
    )


def reissue_differences(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Return the raw rows whose number of occurrences differs between a reissued file and its original version.

    Trips have no primary key, so a corrected trip appears as two rows: the old version and the new one.
    """
    inputs = Inputs.of(spark, source)
    is_reissued = F.col("source_file").isin(inputs.file_names("trip_reissues"))
    original_trips = (
        inputs.table("raw_trips").where(is_reissued).selectExpr("*", "false AS is_new")
    )
    reissued_trips = inputs.table("trip_reissues").selectExpr("*", "true AS is_new")
    # groupBy matches null with null, NaN with NaN and -0.0 with 0.0, and pre-aggregates duplicates before the shuffle.
    return (
        original_trips.unionByName(reissued_trips)
        .groupBy(*RAW_TRIPS_SCHEMA.names)
        .agg(
            F.expr("count_if(NOT is_new) AS copies_before"),
            F.expr("count_if(is_new) AS copies_after"),
        )
        .where("copies_before <> copies_after")
    )

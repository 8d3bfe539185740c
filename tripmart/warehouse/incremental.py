"""Incrementally load new and reissued monthly files into the warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.clean_files import CleanFiles
from tripmart.operators.fingerprints import fingerprint
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs
from tripmart.sources.schemas import SMALLINT, DECIMAL_TOTAL
from tripmart.sources.scratch import resolve_output_folder
from tripmart.warehouse.dimensions import build_code_dimensions
from tripmart.warehouse.load import build_warehouse
from tripmart.warehouse.loader import (
    add_new_codes,
    extend,
    resume_interrupted_load,
    rebuild,
)
from tripmart.warehouse.tables import (
    DIM_TIME,
    FACT_TRIP,
    METRICS_BEFORE_REISSUE,
    Warehouse,
)


def load_files_incrementally(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load new monthly files one at a time, preserving existing time ids.

    Files are identified by name. Those already in the ledger are skipped, so the job is safe to run on every delivery
    and after an interruption. New codes in the lookup tables are also inserted. Returns each hour in ``dim_time`` with
    the file that introduced it and its current trip count and revenue.
    """
    inputs = Inputs.of(spark, source)
    inputs.require("raw_trips", *LOOKUP_TABLES, every_month=False)
    output_dir = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, output_dir).resume()
    clean_files = CleanFiles(spark, output_dir)

    # Clean all new files in a single scan of the input. Each load then reads only its own dataset.
    new_trips = inputs.table("raw_trips").where(
        ~F.col("source_file").isin(list(warehouse.ledger))
    )
    file_names = clean_files.replace_files(new_trips, inputs.period)
    if warehouse.is_loaded:
        add_new_codes(warehouse, build_code_dimensions(inputs), strict)
        resume_interrupted_load(warehouse, output_dir)
    else:
        rebuild(
            warehouse,
            clean_files,
            file_names[:1],
            build_code_dimensions(inputs),
            strict,
        )
    for name in file_names:
        if name not in warehouse.ledger:
            extend(warehouse, clean_files, [name], strict)
    return _compute_hourly_metrics(warehouse)


def replace_reissued_files(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace loaded files with their versions in ``trip_reissues``, and report trips and revenue before and after.

    Only the clean datasets and facts of those files are rewritten; existing time ids are preserved. The result has
    one row per file and pickup month. Versions are compared by content fingerprint alone, so rerunning with the same
    input changes nothing and returns the same report. If ``output_dir`` has no warehouse yet, one is built first.
    """
    inputs = Inputs.of(spark, source)
    inputs.require("trip_reissues")
    output_dir = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, output_dir).resume()
    if not warehouse.is_loaded:
        warehouse = build_warehouse(inputs, output_dir, strict)

    reissues = inputs.table("trip_reissues")
    fingerprints = dict(
        reissues.groupBy("source_file").agg(fingerprint(reissues.columns)).collect()
    )
    changed_files = [
        name
        for name, digest in fingerprints.items()
        if warehouse.reissued_files.get(name) != digest
    ]
    if warehouse.journal.notes.get("reissue") != fingerprints:
        resume_interrupted_load(warehouse, output_dir)
        warehouse.replace(METRICS_BEFORE_REISSUE, _compute_monthly_metrics(warehouse))
        unchanged_files = {
            name: digest
            for name, digest in warehouse.reissued_files.items()
            if name not in changed_files
        }
        warehouse.journal.update(reissue=fingerprints, reissued_files=unchanged_files)
    if changed_files:
        clean_files = CleanFiles(spark, output_dir)
        clean_files.replace_files(
            reissues.where(F.col("source_file").isin(changed_files)), warehouse.period
        )
        extend(warehouse, clean_files, changed_files, strict)
        warehouse.journal.update(reissued_files=warehouse.reissued_files | fingerprints)
    return _compare_reissue_metrics(warehouse, list(fingerprints))


def _compute_hourly_metrics(warehouse: Warehouse) -> DataFrame:
    metrics = (
        warehouse.read(FACT_TRIP)
        .groupBy("time_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").cast(DECIMAL_TOTAL).alias("revenue"),
        )
    )
    hourly_metrics = warehouse.read(DIM_TIME).join(metrics, "time_id", "left")
    return hourly_metrics.selectExpr(
        "time_id",
        "pickup_date",
        "hour",
        "first_file",
        "coalesce(trips, 0) AS trip_count",
        "coalesce(revenue, 0) AS total_revenue",
    )


def _compute_monthly_metrics(
    warehouse: Warehouse, file_names: Collection[str] | None = None
) -> DataFrame:
    return (
        warehouse.facts_of(file_names)
        .groupBy("source_file", F.month("pickup_date").cast(SMALLINT).alias("month"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").cast(DECIMAL_TOTAL).alias("revenue"),
        )
    )


def _compare_reissue_metrics(
    warehouse: Warehouse, reissued_files: list[str]
) -> DataFrame:
    before = warehouse.read(METRICS_BEFORE_REISSUE)
    after = before.where(~F.col("source_file").isin(reissued_files)).unionByName(
        _compute_monthly_metrics(warehouse, reissued_files)
    )
    comparison = before.alias("old").join(
        after.alias("new"), ["source_file", "month"], "full"
    )
    return comparison.selectExpr(
        "source_file",
        "month",
        "coalesce(old.trips, 0) AS trips_before",
        "coalesce(new.trips, 0) AS trips_after",
        "coalesce(old.revenue, 0) AS revenue_before",
        "coalesce(new.revenue, 0) AS revenue_after",
    ).orderBy("source_file", "month")

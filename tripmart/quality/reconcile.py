"""Warehouse audits: source-to-target reconciliation and integrity constraint checks."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.clean_files import CleanFiles
from tripmart.cleaning.rules import PICKUP_COLUMN, fill_tip_and_add_duration, is_clean
from tripmart.functions.exact import hundredths_to_decimal, to_hundredths
from tripmart.functions.rules import all_rules_pass, is_broken
from tripmart.operators.rollups import file_report_level, rollup_with_total
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import resolve_output_folder
from tripmart.warehouse.constraints import FACT_RULES, count_violations
from tripmart.warehouse.facts import with_codes
from tripmart.warehouse.load import open_or_build
from tripmart.warehouse.tables import (
    CODES_AT_LOAD,
    REJECTED_TRIPS,
    STAR_TABLES,
    Warehouse,
)

# Maps each expected metric, derived from the source data, to the metric of the written tables that must equal it.
RECONCILIATION_CHECKS = {
    "clean": "written_clean",
    "facts": "written_facts",
    "clean - facts": "written_rejected",
    "cents": "written_cents",
    "IF(clean_hour IS NULL, 0, 1)": "written_hours",
    "0": "written_outside_period",
}


def reconcile_warehouse(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the raw trips with the fact table, per source file and in total.

    Expected metrics are recomputed from the source trips, using the period of the warehouse in ``output_dir``
    and the lookup codes it had when each file was validated. ``balanced`` is true if the clean files and tables,
    including the archive, match on row counts, revenue and hours and have no pickups outside the period. If
    ``output_dir`` has no warehouse yet, one is built first.
    """
    inputs = Inputs.of(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    warehouse = open_or_build(spark, inputs, output_dir)
    metric_dfs = [
        _compute_expected_metrics(inputs, warehouse),
        *_compute_written_metrics(CleanFiles(spark, output_dir), warehouse),
    ]
    is_balanced = " AND ".join(
        f"coalesce(sum({expected}), 0) = coalesce(sum({written}), 0)"
        for expected, written in RECONCILIATION_CHECKS.items()
    )
    report = rollup_with_total(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        ),
        ["source_file"],
        F.expr("coalesce(sum(raw), 0) AS raw_rows"),
        F.expr("coalesce(sum(clean), 0) AS clean_rows"),
        F.expr("coalesce(sum(clean - facts), 0) AS quarantined_rows"),
        F.expr("coalesce(sum(facts), 0) AS fact_rows"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.count_distinct("clean_hour").alias("pickup_hours"),
        hundredths_to_decimal("coalesce(sum(cents), 0)").alias("total_revenue"),
        F.expr(is_balanced).alias("balanced"),
    )
    return report.select(file_report_level(), "*").orderBy(
        F.asc_nulls_last("source_file")
    )


def audit_warehouse_tables(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Check every key, foreign key, not-null, range and length constraint on the six stored tables.

    A load validates only the rows it writes. This audit covers all loads, plus any changes made by other tools.
    """
    warehouse = open_or_build(spark, source, output_dir)
    tables = {name: warehouse.read(table) for name, table in STAR_TABLES.items()}
    return count_violations(tables).orderBy("table_name", "rule")


def _read_loaded_raw_trips(
    inputs: Inputs, reissued_files: Collection[str]
) -> DataFrame:
    """Read the loaded version of each raw file, taking reissued files from ``trip_reissues`` if still present."""
    if not reissued_files or inputs.missing("trip_reissues"):
        return inputs.table("raw_trips")
    is_reissued = F.col("source_file").isin(
        [name for name in inputs.file_names("trip_reissues") if name in reissued_files]
    )
    return (
        inputs.table("raw_trips")
        .where(~is_reissued)
        .unionByName(inputs.table("trip_reissues").where(is_reissued))
    )


def _compute_expected_metrics(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Compute expected metrics per file and pickup hour in one scan. Rows that fail cleaning get a null hour."""
    trips = with_codes(
        fill_tip_and_add_duration(
            _read_loaded_raw_trips(inputs, warehouse.reissued_files)
        )
    )
    codes = broadcast_if_small(warehouse.read(CODES_AT_LOAD))
    for rule, key in FACT_RULES.codes.items():
        valid_codes = codes.where(f"rule = '{rule}'").selectExpr(
            "source_file", f"code AS {key.column}", f"true AS {rule}"
        )
        trips = trips.join(valid_codes, ["source_file", key.column], "left")
    is_fact = " AND ".join(
        [
            "clean_pickup IS NOT NULL",
            *FACT_RULES.codes,
            all_rules_pass(FACT_RULES.limits),
        ]
    )
    metrics = (
        trips.withColumn(
            "clean_pickup",
            F.expr(f"IF({is_clean(warehouse.period)}, {PICKUP_COLUMN}, NULL)"),
        )
        .groupBy(
            "source_file",
            F.expr(
                "24 * unix_date(date(clean_pickup)) + hour(clean_pickup) AS clean_hour"
            ),
        )
        .agg(
            F.expr("count(*) AS raw"),
            F.expr("count(clean_pickup) AS clean"),
            F.expr(f"count_if({is_fact}) AS facts"),
            F.expr(f"sum(IF({is_fact}, {to_hundredths('total_amount')}, 0)) AS cents"),
            F.min("clean_pickup").alias("first_pickup"),
            F.max("clean_pickup").alias("last_pickup"),
        )
    )
    hours = warehouse.all_hours().groupBy(
        F.expr("24 * unix_date(pickup_date) + hour AS clean_hour")
    )
    return metrics.join(
        hours.agg(F.count("*").alias("written_hours")), "clean_hour", "left"
    )


def _compute_written_metrics(
    clean_files: CleanFiles, warehouse: Warehouse
) -> list[DataFrame]:
    is_outside_period = is_broken(warehouse.period.holds_time(PICKUP_COLUMN))
    aggregations = [
        (
            clean_files.trips(),
            [
                "count(*) AS written_clean",
                f"count_if({is_outside_period}) AS written_outside_period",
            ],
        ),
        (
            warehouse.facts_of(),
            ["count(*) AS written_facts", "100 * sum(total_amount) AS written_cents"],
        ),
        (warehouse.read(REJECTED_TRIPS), ["count(*) AS written_rejected"]),
    ]
    return [
        df.groupBy("source_file").agg(*map(F.expr, agg_exprs))
        for df, agg_exprs in aggregations
    ]

"""Reprocess rejected trips after the lookup tables have been corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.exact import hundredths_to_decimal, to_hundredths
from tripmart.operators.numbering import RowPositions, with_row_address
from tripmart.session import run_concurrently
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs
from tripmart.sources.scratch import materialize, resolve_output_folder
from tripmart.warehouse.dimensions import build_code_dimensions, read_code_dimensions
from tripmart.warehouse.facts import build_fact_rows, with_rejection_reason
from tripmart.warehouse.load import build_warehouse
from tripmart.warehouse.loader import (
    add_new_codes,
    validate_and_register,
    resume_interrupted_load,
)
from tripmart.warehouse.tables import DIM_TIME, FACT_TRIP, REJECTED_TRIPS, Warehouse
from tripmart.warehouse.zone_revisions import upsert_zone_dimension


def readmit_rejected_trips(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Move rejected trips whose codes are now valid into the fact table, without reloading their source files.

    The dimensions are first updated with new lookup codes and any ``zone_revisions``. Returns one row per file that had
    rejected trips, with the count and revenue of the trips readmitted by this run and the count still rejected. If
    ``output_dir`` has no warehouse yet, one is built first.
    """
    inputs = Inputs.of(spark, source)
    inputs.require(*LOOKUP_TABLES)
    warehouse = _open_with_updated_dimensions(
        inputs, resolve_output_folder(spark, output_dir)
    )
    revalidated_df = materialize(
        with_rejection_reason(
            warehouse.read(REJECTED_TRIPS), read_code_dimensions(warehouse)
        )
    )
    report_df = revalidated_df.groupBy("source_file").agg(
        F.expr("count_if(reason IS NULL) AS readmitted"),
        hundredths_to_decimal(
            f"sum(IF(reason IS NULL, {to_hundredths('total_amount')}, 0))"
        ).alias("readmitted_revenue"),
        F.count("reason").alias("still_rejected"),
    )
    entries = {
        file_name: {
            "facts": warehouse.ledger[file_name]["facts"] + readmitted,
            "rejected": still_rejected,
        }
        for file_name, readmitted, _, still_rejected in report_df.where(
            "readmitted > 0"
        ).collect()
    }
    if entries:
        _move_into_facts(
            warehouse,
            revalidated_df.where(F.col("source_file").isin(list(entries))),
            entries,
        )
    return report_df.orderBy("source_file")


def _open_with_updated_dimensions(inputs: Inputs, output_dir: str) -> Warehouse:
    warehouse = Warehouse(inputs.spark, output_dir).resume()
    if warehouse.is_loaded:
        add_new_codes(warehouse, build_code_dimensions(inputs), strict=False)
        resume_interrupted_load(warehouse, output_dir)
    else:
        build_warehouse(inputs, output_dir)
    if not inputs.missing("zone_revisions"):
        upsert_zone_dimension(inputs.spark, inputs, output_dir)
    return Warehouse.open(inputs.spark, output_dir)


def _move_into_facts(
    warehouse: Warehouse, revalidated_df: DataFrame, entries: dict[str, dict[str, int]]
) -> None:
    valid_df = with_row_address(materialize(revalidated_df.where("reason IS NULL")))
    facts_df = build_fact_rows(
        RowPositions(valid_df).placed(valid_df),
        warehouse.last_trip_id,
        warehouse.read(DIM_TIME),
    )
    # The append is not idempotent, so mark these files as unfinished to have them fully reloaded after a failure.
    warehouse.journal.update(unfinished=sorted(entries))
    overwrite_rejected = partial(
        warehouse.replace,
        REJECTED_TRIPS,
        revalidated_df.where("reason IS NOT NULL"),
        entries,
    )
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.append, FACT_TRIP, facts_df), overwrite_rejected],
    )
    validate_and_register(
        warehouse, entries, warehouse.period, ids_taken=valid_df.count()
    )

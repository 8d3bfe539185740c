"""Archive old trips so that the live warehouse covers a rolling time window."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.fingerprints import hold_same_rows
from tripmart.session import run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import DECIMAL_TOTAL
from tripmart.sources.table_folder import Table
from tripmart.warehouse.load import open_for_change
from tripmart.warehouse.tables import (
    ARCHIVED_FACTS,
    ARCHIVED_HOURS,
    DIM_TIME,
    FACT_TRIP,
    Warehouse,
)


def archive_old_facts(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    cutoff: date = date(2024, 2, 1),
) -> DataFrame:
    """Move fact and time dimension rows before ``cutoff`` to ``<output_dir>/archive``, preserving their ids.

    Rows are deleted only after the archive has been read back and verified, so the job is safe to interrupt and rerun.
    Late-arriving trips for an archived date stay in the live warehouse until the next run. Returns the trip count,
    revenue and time id range per store, source file and pickup date.
    """
    warehouse = open_for_change(spark, source, output_dir)
    if not warehouse.read(DIM_TIME).where(F.col("pickup_date") < cutoff).isEmpty():
        _move_to_archive(warehouse, cutoff)
    live_facts = (
        warehouse.read(FACT_TRIP).drop("segment").withColumn("store", F.lit("live"))
    )
    all_facts = live_facts.unionByName(
        warehouse.archived(ARCHIVED_FACTS).withColumn("store", F.lit("archive"))
    )
    return all_facts.groupBy("store", "source_file", "pickup_date").agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").cast(DECIMAL_TOTAL).alias("total_revenue"),
        F.min("time_id").alias("first_time_id"),
        F.max("time_id").alias("last_time_id"),
    )


def _move_to_archive(warehouse: Warehouse, cutoff: date) -> None:
    """Move old rows to a dedicated archive partition, which takes effect only once the live delete is committed."""
    move_id = warehouse.journal.notes.get("open_move") or warehouse.journal.version
    warehouse.journal.update(open_move=move_id)
    is_before_cutoff = F.col("pickup_date") < cutoff
    dim_time = warehouse.read(DIM_TIME)

    def copy_and_verify(table: Table, df: DataFrame) -> None:
        warehouse.archive.replace(
            table, df.withColumn("move", F.lit(move_id)), [move_id]
        )
        if not hold_same_rows(df, warehouse.archive.read(table, [move_id]), df.columns):
            raise RuntimeError(
                f"The archive of {table.name} differs from what was written; nothing has been removed"
            )

    old_facts = warehouse.read(FACT_TRIP).where(is_before_cutoff).drop("segment")
    old_hours = dim_time.where(is_before_cutoff).join(
        warehouse.archived(ARCHIVED_HOURS), "time_id", "left_anti"
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(copy_and_verify, ARCHIVED_FACTS, old_facts),
            partial(copy_and_verify, ARCHIVED_HOURS, old_hours),
        ],
    )
    journal_updates = {
        "moves": [*warehouse.moves, move_id],
        "open_move": None,
        "live_from": cutoff,
    }
    warehouse.remove_facts(
        is_before_cutoff,
        along_with={DIM_TIME: dim_time.where(~is_before_cutoff)},
        **journal_updates,
    )

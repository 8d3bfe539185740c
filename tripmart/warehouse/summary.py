"""Hourly aggregate table that dashboards can roll up instead of scanning the facts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.exact import hundredths_to_decimal
from tripmart.functions.wall_clock import year_month
from tripmart.operators.merges import merge_by_sum
from tripmart.sources.files import join
from tripmart.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    SMALLINT,
    TEXT,
    DECIMAL_TOTAL,
    struct,
)
from tripmart.sources.scratch import resolve_output_folder
from tripmart.sources.table_folder import Table, TableFolder
from tripmart.warehouse.star import Source, Star

log = logging.getLogger(__name__)

KEY_SCHEMA = struct(
    pickup_date=DATE,
    hour=SMALLINT,
    pickup_location_id=BIGINT,
    payment_id=BIGINT,
    service_id=BIGINT,
)

DECIMAL_SUMS = {
    "fare_sum": "fare_cents",
    "tip_sum": "tip_cents",
    "total_sum": "total_cents",
    "distance_sum": "centimiles",
    "duration_sum": "centiminutes",
}

SUMS_SCHEMA = struct(
    trip_count=BIGINT,
    **dict.fromkeys(DECIMAL_SUMS, DECIMAL_TOTAL),
    passenger_sum=BIGINT,
)

HOURLY_SUMMARY = Table(
    "hourly_summary",
    struct(*KEY_SCHEMA, *SUMS_SCHEMA, year_month=INT),
    partition_by=("year_month",),
)


def refresh_hourly_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new monthly files into the totals by hour, pickup zone, payment code and vendor.

    Each merge rewrites only the affected month partitions and is committed together with its journal entry, so no file
    is counted twice. If the source is a warehouse that has reloaded a file, that file's old contribution is replaced.
    """
    star = Star.of(spark, source)
    summary = TableFolder(
        spark, join(resolve_output_folder(spark, output_dir), "summary")
    ).resume()
    merged_files = summary.journal.notes.get("files", {})
    stale_files = {
        name
        for name, entry in merged_files.items()
        if entry["edition"] != star.editions.get(name)
    }
    # Compute the contributions of all files in this run with a single scan of the facts.
    run_id = summary.journal.version
    contributions = _run_contributions_table(run_id)
    summary.replace(
        contributions,
        _compute_file_contributions(star).where(
            ~F.col("source_file").isin(merged_files.keys() - stale_files)
        ),
    )

    for name in sorted(
        stale_files.union(contributions.partitions_of(summary.read(contributions)))
    ):
        delta_df = summary.read(contributions, [name])
        if name in stale_files:
            previous_df = summary.read(
                _run_contributions_table(merged_files[name]["run"]), [name]
            )
            delta_df = delta_df.union(
                previous_df.withColumns(
                    {measure: -F.col(measure) for measure in SUMS_SCHEMA.names}
                )
            )
        months = HOURLY_SUMMARY.partitions_of(delta_df)
        merged_df = merge_by_sum(
            summary.read(HOURLY_SUMMARY, months),
            delta_df.drop("source_file"),
            [*KEY_SCHEMA.names, "year_month"],
        )
        merged_files = merged_files | {
            name: {"edition": star.editions.get(name), "run": run_id}
        }
        summary.rewrite(
            {HOURLY_SUMMARY: merged_df.where("trip_count > 0")},
            months,
            files=merged_files,
        )
        log.info("Merged %s into the hourly summary", name)
    return summary.read(HOURLY_SUMMARY).drop("year_month")


def _run_contributions_table(run_id: int) -> Table:
    """Return the table of a run's per-file contributions, which are retained so they can be subtracted later."""
    return Table(
        f"file_figures/{run_id}",
        struct(*HOURLY_SUMMARY.schema, source_file=TEXT),
        partition_by=("source_file",),
    )


def _compute_file_contributions(star: Star) -> DataFrame:
    return star.totals("source_file", *KEY_SCHEMA.names).withColumns(
        {
            **{
                name: hundredths_to_decimal(hundredths_col)
                for name, hundredths_col in DECIMAL_SUMS.items()
            },
            "passenger_sum": F.col("passenger_count"),
            "year_month": year_month("pickup_date"),
        }
    )

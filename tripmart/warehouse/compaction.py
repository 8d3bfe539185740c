"""Compact a fact table fragmented by repeated loads into a few large, sorted files."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.fingerprints import hold_same_rows
from tripmart.operators.ordered_parts import repartition_sorted
from tripmart.session import run_concurrently
from tripmart.sources.files import join
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import materialize, write_table
from tripmart.warehouse.load import open_for_change
from tripmart.warehouse.tables import FACT_TRIP, FEED_SOURCE, Warehouse

FILE_SORT_COLUMNS = ("pickup_location_id", "time_id", "trip_id")


def compact_fact_table(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    target_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Rewrite each month's facts as files of about ``target_bytes``, sorted by pickup zone and then by time.

    This enables data skipping for queries that filter by month or zone. Already compacted months are left unchanged,
    as are facts from the meter feed, which are still mutable. Old files are deleted only after the new ones have been
    read back and verified, so the job is safe to interrupt and rerun. Returns each month's metrics and its file counts
    before and after compaction.
    """
    warehouse = open_for_change(spark, source, output_dir)
    stats_before = materialize(
        _compute_monthly_stats(_read_file_sourced_facts(warehouse))
    )
    if pending_months := [
        month
        for month in stats_before.collect()
        if not _is_compact(warehouse, month, target_bytes)
    ]:
        new_segments = run_concurrently(
            spark,
            [
                partial(_stage, warehouse, month, target_bytes)
                for month in pending_months
            ],
        )
        warehouse.swap_segments(
            sorted({segment for month in pending_months for segment in month.segments}),
            new_segments,
        )
    stats_after = _compute_monthly_stats(_read_file_sourced_facts(warehouse)).join(
        stats_before.selectExpr("first_day", "files AS files_before"), "first_day"
    )
    return stats_after.orderBy("first_day").selectExpr(
        "smallint(month(first_day)) AS month",
        "trips AS trip_count",
        "CAST(revenue AS DECIMAL(18, 2)) AS total_revenue",
        "files_before",
        "files AS files_after",
        "bytes AS bytes_after",
    )


def _read_file_sourced_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FACT_TRIP, with_file=True).where(
        F.col("source_file") != FEED_SOURCE
    )


def _compute_monthly_stats(facts: DataFrame) -> DataFrame:
    """Return the trip count, revenue, file statistics and segments for each pickup month."""
    per_file = facts.groupBy(
        F.trunc("pickup_date", "month").alias("first_day"),
        "segment",
        "file_path",
        "file_size",
    )
    agg_exprs = [
        "sum(trips) AS trips",
        "sum(revenue) AS revenue",
        "count(*) AS files",
        "sum(file_size) AS bytes",
        "max(file_size) AS largest",
        "collect_set(segment) AS segments",
    ]
    per_file = per_file.agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return per_file.groupBy("first_day").agg(*map(F.expr, agg_exprs))


def _is_compact(warehouse: Warehouse, month: Row, target_bytes: int) -> bool:
    is_sorted = len(month.segments) == 1 and warehouse.compacted.get(
        month.segments[0], False
    )
    return is_sorted and _file_sizes_meet_target(
        month.files, month.bytes, month.largest, target_bytes
    )


def _file_sizes_meet_target(
    num_files: int, total_bytes: int, max_file_bytes: int, target_bytes: int
) -> bool:
    return (
        max_file_bytes <= 2 * target_bytes
        and num_files <= 1 + 2 * total_bytes / target_bytes
    )


def _stage(warehouse: Warehouse, month: Row, target_bytes: int) -> str:
    """Stage one month as a new segment and return the segment name.

    The output size is known only after writing, so if the files miss the target size, the write is retried with an
    adjusted partition count.
    """
    segment = f"month/{month.first_day:%Y-%m}/{warehouse.journal.version}"
    in_month = F.col("pickup_date").between(
        month.first_day, F.last_day(F.lit(month.first_day))
    )
    facts = FACT_TRIP.conform(
        warehouse.read(FACT_TRIP, month.segments).where(in_month)
    ).drop("segment")
    path = join(warehouse.staged_segments.path, f"segment={quote(segment, safe='')}")
    total_bytes, tried_counts = month.bytes, set()
    while (
        num_partitions := min(max(round(total_bytes / target_bytes), 1), month.trips)
    ) not in tried_counts:
        tried_counts.add(num_partitions)
        staged_facts = write_table(
            repartition_sorted(facts, month.trips, num_partitions, FILE_SORT_COLUMNS),
            path,
        )
        file_sizes = staged_facts.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        num_files, total_bytes, max_file_bytes = file_sizes.selectExpr(
            "count(*)", "sum(file_size)", "max(file_size)"
        ).first()
        if _file_sizes_meet_target(
            num_files, total_bytes, max_file_bytes, target_bytes
        ):
            if not hold_same_rows(facts, staged_facts, facts.columns):
                raise RuntimeError(
                    f"The new files of {month.first_day:%Y-%m} differ from the old ones, which stay"
                )
            return segment
    raise ValueError(
        f"Parquet files of facts cannot be as small as {target_bytes} bytes"
    )

"""Streaming ingestion of trip files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import clean_trips
from tripmart.session import run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import BIGINT, DECIMAL_TOTAL, struct
from tripmart.sources.table_folder import Table
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tripmart.warehouse.dimensions import build_code_dimensions
from tripmart.warehouse.facts import (
    decimal_measures,
    select_trip_measures,
    with_rejection_reason,
)
from tripmart.warehouse.tables import FACT_TRIP, REJECTED_TRIPS

_FIELDS_WITHOUT_IDS = [
    field
    for field in FACT_TRIP.schema
    if field.name not in ("trip_id", "time_id", "segment")
]

LIVE_FACTS = Table(
    "facts", struct(*_FIELDS_WITHOUT_IDS, batch_id=BIGINT), partition_by=("batch_id",)
)

LIVE_REJECTED = Table(
    "rejected_trips",
    struct(*REJECTED_TRIPS.schema, batch_id=BIGINT),
    partition_by=("batch_id",),
)


def stream_load_facts(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean and load trip files as they arrive, and return trip counts, revenue and tips per file and pickup date.

    Each micro-batch writes its own partition, which a retry overwrites, so every fact is loaded exactly once.
    Clean trips that fail warehouse validation are written to ``rejected_trips``.
    """
    job = StreamJob("live_facts", Inputs.of(spark, source), output_dir, pace)
    dimensions = build_code_dimensions(job.inputs)

    def process_batch(clean_df: DataFrame, batch_id: int) -> None:
        checked_df = with_rejection_reason(clean_df, dimensions).withColumn(
            "batch_id", F.lit(batch_id)
        )
        facts_df = select_trip_measures(
            checked_df.where("reason IS NULL"), "batch_id"
        ).withColumns(decimal_measures())
        rejected_df = checked_df.where("reason IS NOT NULL").hint("rebalance")
        run_concurrently(
            spark,
            [
                partial(job.put, LIVE_FACTS, facts_df),
                partial(job.put, LIVE_REJECTED, rejected_df),
            ],
        )

    job.run_on_trips(partial(clean_trips, period=job.inputs.period), process_batch)
    return (
        job.read(LIVE_FACTS)
        .groupBy("source_file", "pickup_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").cast(DECIMAL_TOTAL).alias("total_revenue"),
            F.sum("tip_amount").cast(DECIMAL_TOTAL).alias("total_tips"),
        )
    )

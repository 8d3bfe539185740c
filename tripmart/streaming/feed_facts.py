"""Stream meter feed trips into the warehouse fact table, alongside trips from the monthly files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import clean_trips
from tripmart.operators.numbering import RowPositions, with_row_address
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import DECIMAL_TOTAL
from tripmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from tripmart.streaming.feed_revisions import TRIP_BLOCK_EXPR, get_latest_per_trip
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tripmart.warehouse.dimensions import read_code_dimensions, build_time_dimension
from tripmart.warehouse.facts import (
    decimal_measures,
    select_trip_measures,
    with_rejection_reason,
    with_time_id,
)
from tripmart.warehouse.load import open_for_change
from tripmart.warehouse.loader import restore_archived_hours
from tripmart.warehouse.tables import (
    DIM_PICKUP_LOCATION,
    DIM_TIME,
    FACT_TRIP,
    FEED_SOURCE,
    FEED_TRIPS,
    REJECTED_FEED_TRIPS,
    Warehouse,
)


def stream_feed_into_warehouse(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the fact table, so that all reports reflect corrections.

    A trip is loaded if its latest message passes all rules, and its ``trip_id`` is stable across revisions. Clean
    trips that fail warehouse validation go to ``rejected_feed_trips``. Each batch rewrites only the affected
    ``trip_ref`` blocks. If ``output_dir`` has no warehouse yet, one is built; after a full load, the feed is replayed
    from the beginning. Returns trip counts, revenue and tips per origin, pickup date, hour and borough.
    """
    inputs = Inputs.of(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    inputs.require("trip_feed")
    warehouse = open_for_change(spark, inputs, output_dir)
    if "feed_stream" not in warehouse.journal.notes:
        warehouse.journal.update(
            feed_stream=f"live_warehouse_feed/{warehouse.journal.version}"
        )
    job = StreamJob(warehouse.journal.notes["feed_stream"], inputs, output_dir, pace)
    messages_df = job.arrivals("trip_feed").selectExpr(
        "*", f"concat('{FEED_SOURCE}/', {TRIP_BLOCK_EXPR}) AS segment"
    )
    job.run(messages_df, partial(_apply_batch, warehouse))
    return _aggregate_by_origin(warehouse)


def _apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch into the warehouse. Idempotent, because a block's facts depend only on its latest messages."""
    segments = FEED_TRIPS.partitions_of(batch)
    latest_df, last_trip_id = _get_latest_messages(
        warehouse, warehouse.read(FEED_TRIPS, segments), batch
    )
    checked_df = with_rejection_reason(
        clean_trips(latest_df, warehouse.period), read_code_dimensions(warehouse)
    )
    checked_df = checked_df.withColumn("source_file", F.lit(FEED_SOURCE))
    valid_df = checked_df.where("reason IS NULL")

    new_hours_df, (new_hour_count,) = materialize_with_metrics(
        build_time_dimension(valid_df, warehouse.all_hours()), "count(*)"
    )
    if new_hour_count:
        warehouse.append(DIM_TIME, new_hours_df.coalesce(1))
    measures_df = select_trip_measures(valid_df, "trip_id", "segment").withColumns(
        decimal_measures()
    )
    facts_df = with_time_id(measures_df, warehouse.all_hours())
    restore_archived_hours(warehouse, facts_df)
    warehouse.rewrite(
        {
            FEED_TRIPS: latest_df,
            FACT_TRIP: facts_df,
            REJECTED_FEED_TRIPS: checked_df.where("reason IS NOT NULL"),
        },
        segments,
        last_trip_id=last_trip_id,
        editions=warehouse.editions | {FEED_SOURCE: warehouse.journal.version},
    )


def _get_latest_messages(
    warehouse: Warehouse, existing_df: DataFrame, batch: DataFrame
) -> tuple[DataFrame, int]:
    """Return the latest message for each trip with its ``trip_id``, and the highest id assigned so far."""
    latest_df = get_latest_per_trip(existing_df.drop("trip_id").unionByName(batch))
    latest_df = materialize(
        latest_df.join(existing_df.select("trip_ref", "trip_id"), "trip_ref", "left")
    )
    new_df, (new_count,) = materialize_with_metrics(
        latest_df.where("trip_id IS NULL"), "count(*)"
    )
    new_df = with_row_address(new_df)
    numbered_df = (
        RowPositions(new_df)
        .placed(new_df)
        .withColumn("trip_id", F.col("position") + warehouse.last_trip_id)
    )
    return (
        latest_df.where("trip_id IS NOT NULL").union(
            numbered_df.select(latest_df.columns)
        ),
        warehouse.last_trip_id + new_count,
    )


def _aggregate_by_origin(warehouse: Warehouse) -> DataFrame:
    origin = (
        F.when(F.col("source_file") == FEED_SOURCE, "feed")
        .otherwise("file")
        .alias("origin")
    )
    grouped = warehouse.read(FACT_TRIP).groupBy(
        origin, "time_id", F.col("pickup_location_id").alias("location_id")
    )
    return (
        grouped.agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("paid"),
            F.sum("tip_amount").alias("tips"),
        )
        .join(broadcast_if_small(warehouse.read(DIM_TIME)), "time_id")
        .join(broadcast_if_small(warehouse.read(DIM_PICKUP_LOCATION)), "location_id")
        .groupBy("origin", "pickup_date", "hour", "borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("paid").cast(DECIMAL_TOTAL).alias("total_revenue"),
            F.sum("tips").cast(DECIMAL_TOTAL).alias("total_tips"),
        )
    )

"""Upsert meter feed corrections and match them to the revisions they replace."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import clean_trips, fill_tip_and_add_duration, is_clean
from tripmart.functions.wall_clock import microseconds_between
from tripmart.operators.tiled_join import tiled_join
from tripmart.session import cached, run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MESSAGE_SCHEMA,
    TRIP_FEED_SCHEMA,
    struct,
)
from tripmart.sources.table_folder import Table
from tripmart.streaming.message_log import RECEIVED_DATE_EXPR, MessageLog
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# trip_ref tends to increase over time, so a batch touches only a few blocks. The modulo caps the number of
# partitions regardless of how trips are numbered.
TRIP_BLOCK_EXPR = "int(pmod(trip_ref DIV 10000, 65536))"

CURRENT_TRIPS = Table(
    "current_trips",
    struct(*TRIP_FEED_SCHEMA, trip_duration=DOUBLE, block=INT),
    partition_by=("block",),
)

# Tombstones for trips whose latest message is invalid. Without them, an older clean message could reinsert the trip.
VOIDED_TRIPS = Table(
    "voided_trips", struct(*MESSAGE_SCHEMA, block=INT), partition_by=("block",)
)

CORRECTIONS = Table(
    "corrections",
    struct(
        old_message_id=BIGINT,
        new_message_id=BIGINT,
        trip_ref=BIGINT,
        revision=INT,
        delay_seconds=DOUBLE,
        old_tip=DOUBLE,
        new_tip=DOUBLE,
        old_total=DOUBLE,
        new_total=DOUBLE,
        batch_id=BIGINT,
    ),
    partition_by=("batch_id",),
)

PAIRING_COLUMNS = ("trip_ref", "revision", "received_at", "tip_amount", "total_amount")


def stream_feed_upsert(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of current clean trips: insert new trips, apply corrections and delete voided trips.

    A trip's latest message is chosen by highest revision, then highest message id, regardless of arrival order.
    Each batch reads and rewrites only the affected ``trip_ref`` blocks.
    """
    job = StreamJob("live_trips", Inputs.of(spark, source), output_dir, pace)
    messages_df = fill_tip_and_add_duration(job.arrivals("trip_feed")).selectExpr(
        "*", f"{TRIP_BLOCK_EXPR} AS block", f"{is_clean(job.inputs.period)} AS is_clean"
    )
    job.run(messages_df, partial(_upsert_batch, job))
    return job.read(CURRENT_TRIPS).drop("block")


def stream_feed_corrections(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match each clean correction to the clean revision it replaces, if received within 24 hours of each other.

    The pairs show how tips and totals change. Each pair is written by the batch in which its second message arrives.
    """
    job = StreamJob("live_corrections", Inputs.of(spark, source), output_dir, pace)
    message_log = MessageLog(job, *(TRIP_FEED_SCHEMA[name] for name in PAIRING_COLUMNS))
    clean_df = clean_trips(job.arrivals("trip_feed"), job.inputs.period)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as messages_df:
            days = {
                day + timedelta(days=offset)
                for day in message_log.days_of(messages_df)
                for offset in (-1, 0, 1)
            }
            history_df = message_log.before(batch_id, days).join(
                messages_df.select("trip_ref").distinct(), "trip_ref", "left_semi"
            )
            new_df = messages_df.join(history_df, "message_id", "left_anti")
            pairs_df = _match_corrections(history_df.unionByName(new_df), new_df).union(
                _match_corrections(new_df, history_df)
            )
            write_pairs = partial(
                job.put, CORRECTIONS, pairs_df.withColumn("batch_id", F.lit(batch_id))
            )
            run_concurrently(
                spark, [write_pairs, partial(message_log.add, new_df, batch_id)]
            )

    job.run(
        clean_df.selectExpr("message_id", RECEIVED_DATE_EXPR, *PAIRING_COLUMNS),
        process_batch,
    )
    return job.read(CORRECTIONS).drop("batch_id")


def get_latest_per_trip(messages_df: DataFrame) -> DataFrame:
    """Return the message with the highest revision for each trip, breaking ties by highest message id."""
    latest = F.max_by(
        F.struct(*messages_df.columns), F.struct("revision", "message_id")
    )
    return (
        messages_df.groupBy("trip_ref").agg(latest.alias("latest")).select("latest.*")
    )


def _upsert_batch(job: StreamJob, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch with the stored messages, keeping the latest for each trip. Idempotent."""
    blocks = CURRENT_TRIPS.partitions_of(batch)
    current_df = job.read(CURRENT_TRIPS, blocks).withColumn("is_clean", F.lit(True))
    voided_df = job.read(VOIDED_TRIPS, blocks).withColumn("is_clean", F.lit(False))
    with cached(
        get_latest_per_trip(
            batch.unionByName(current_df).unionByName(
                voided_df, allowMissingColumns=True
            )
        )
    ) as latest_df:
        changes = {
            CURRENT_TRIPS: latest_df.where("is_clean"),
            VOIDED_TRIPS: latest_df.where("NOT is_clean"),
        }
        job.rewrite(changes, blocks, batch_id=batch_id)


def _match_corrections(originals_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Join corrections to their previous revision. The day in the join key limits fan-out for high-volume trips."""

    def prefix_columns(prefix: str) -> list[str]:
        aliases = {
            "message_id": "message_id",
            "received_at": "at",
            "tip_amount": "tip",
            "total_amount": "total",
        }
        return [f"{column} AS {prefix}_{alias}" for column, alias in aliases.items()]

    # Most messages have the minimum revision and cannot be corrections, so filter them out before the join.
    candidates_df = corrections_df.where(
        F.col("revision") > originals_df.select(F.min("revision")).scalar()
    )
    adjacent_days_expr = (
        "explode(array(received_date - 1, received_date, received_date + 1)) AS day"
    )
    old_df = originals_df.selectExpr(
        "trip_ref",
        "revision + 1L AS revision",
        "received_date AS day",
        *prefix_columns("old"),
    )
    new_df = candidates_df.selectExpr(
        "trip_ref",
        "bigint(revision) AS revision",
        adjacent_days_expr,
        *prefix_columns("new"),
    )
    pairs_df = tiled_join(old_df, new_df, ["trip_ref", "revision", "day"]).where(
        "abs(new_at - old_at) <= INTERVAL 24 HOURS"
    )
    return pairs_df.withColumn(
        "delay_seconds", microseconds_between("old_at", "new_at") / 1e6
    )

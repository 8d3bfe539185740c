"""Sessionize pickups by zone.

Without a watermark, Spark's session windows only support complete output mode, which re-emits every session on each
batch. Sessions are therefore stored in a table, and each batch is merged into the sessions it could affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.cleaning.rules import PICKUP_COLUMN, clean_trips
from tripmart.functions.wall_clock import time_bucket, year_month
from tripmart.session import cached
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import BIGINT, INT, TIMESTAMP_NTZ, struct
from tripmart.sources.table_folder import Table
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# Inclusive: a gap of exactly this length does not start a new session.
SESSION_GAP_MINUTES = 15
SESSION_GAP = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"

SESSIONS = Table(
    "spells",
    struct(
        pulocationid=BIGINT,
        first_pickup=TIMESTAMP_NTZ,
        last_pickup=TIMESTAMP_NTZ,
        trip_count=BIGINT,
        end_month=INT,
    ),
    partition_by=("end_month",),
)


def stream_zone_busy_spells(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each zone's sessions of clean pickups at most 15 minutes apart. A late trip can merge two sessions."""
    job = StreamJob("live_busy_spells", Inputs.of(spark, source), output_dir, pace)
    all_months = [
        100 * month.start.year + month.start.month
        for month in job.inputs.period.months()
    ]

    def to_single_trip_sessions(raw_df: DataFrame) -> DataFrame:
        return clean_trips(raw_df, job.inputs.period).selectExpr(
            "pulocationid",
            f"{PICKUP_COLUMN} AS first_pickup",
            f"{PICKUP_COLUMN} AS last_pickup",
            "1L AS trip_count",
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if job.has_merged(batch_id):
            return
        # Pickups in one 15-minute bucket always share a session, so pre-aggregate to at most 96 rows per zone and day.
        with cached(
            _aggregate_sessions(batch, time_bucket("first_pickup", SESSION_GAP_MINUTES))
        ) as partial_sessions_df:
            (earliest_month,) = partial_sessions_df.select(
                year_month(f"min(first_pickup) - {SESSION_GAP}")
            ).first()
            months = [
                month
                for month in all_months
                if earliest_month and month >= earliest_month
            ]
            sessions_df = _merge_adjacent_sessions(
                job.read(SESSIONS, months)
                .drop("end_month")
                .unionByName(partial_sessions_df)
            )
            job.rewrite(
                {
                    SESSIONS: sessions_df.withColumn(
                        "end_month", year_month("last_pickup")
                    )
                },
                months,
                batch_id=batch_id,
            )

    job.run_on_trips(to_single_trip_sessions, process_batch)
    return job.read(SESSIONS).drop("end_month")


def _merge_adjacent_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge a zone's sessions that overlap or fall within the session gap, using a running gap count as session id."""
    zone_window = Window.partitionBy("pulocationid").orderBy("first_pickup")
    previous_max_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = F.count_if(F.expr(f"first_pickup > reached + {SESSION_GAP}")).over(
        zone_window
    )
    return _aggregate_sessions(
        sessions_df.withColumn("reached", previous_max_end), session_id
    )


def _aggregate_sessions(sessions_df: DataFrame, session_id: Column) -> DataFrame:
    return (
        sessions_df.withColumn("spell", session_id)
        .groupBy("pulocationid", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
        .drop("spell")
    )

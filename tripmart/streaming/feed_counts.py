"""Running counts over the meter feed, with redelivered messages deduplicated."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import DROPOFF_COLUMN, PICKUP_COLUMN, clean_trips, is_clean
from tripmart.functions.wall_clock import truncate_to_hour, year_month
from tripmart.operators.merges import merge_by_sum
from tripmart.session import cached, run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import BIGINT, BOOLEAN, DATE, INT, TIMESTAMP_NTZ, struct
from tripmart.sources.table_folder import Table
from tripmart.streaming.message_log import (
    RECEIVED_DATE_EXPR,
    MessageLog,
    deduplicate_messages,
)
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# Lateness thresholds for a trip's first revision, measured from the end of the pickup hour and from drop-off respectively.
HOUR_LATENESS_THRESHOLD = "INTERVAL 2 HOURS"
TRIP_LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

# Alert when a vendor's daily ratio of either invalid or late messages exceeds this value.
ALERT_RATIO_THRESHOLD = 0.25

ZONE_DEMAND = Table(
    "zone_demand",
    struct(
        hour_start=TIMESTAMP_NTZ,
        pulocationid=BIGINT,
        trip_count=BIGINT,
        late_count=BIGINT,
        year_month=INT,
    ),
    partition_by=("year_month",),
)

FEED_HEALTH = Table(
    "feed_health",
    struct(
        vendorid=BIGINT,
        received_date=DATE,
        row_count=BIGINT,
        message_count=BIGINT,
        unclean_count=BIGINT,
        late_count=BIGINT,
        alert=BOOLEAN,
        year_month=INT,
    ),
    partition_by=("year_month",),
)


def stream_hourly_zone_demand(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain pickup and late-message counts per hour and zone, based on clean first revisions."""
    job = StreamJob("live_zone_demand", Inputs.of(spark, source), output_dir, pace)
    keys = ["hour_start", "pulocationid", "year_month"]
    is_late = f"received_at > hour_start + INTERVAL 1 HOUR + {HOUR_LATENESS_THRESHOLD}"
    first_revisions_df = (
        clean_trips(job.arrivals("trip_feed").where("revision = 1"), job.inputs.period)
        .withColumns(
            {
                "hour_start": truncate_to_hour(PICKUP_COLUMN),
                "year_month": year_month(PICKUP_COLUMN),
            }
        )
        .selectExpr("message_id", RECEIVED_DATE_EXPR, *keys, f"{is_late} AS is_late")
    )

    def update_counts(existing_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        new_df = messages_df.where("is_new").selectExpr(
            *keys, "1 AS trip_count", "IF(is_late, 1, 0) AS late_count"
        )
        return merge_by_sum(existing_df, new_df, keys)

    job.run(first_revisions_df, partial(_merge_counts, job, ZONE_DEMAND, update_counts))
    return job.read(ZONE_DEMAND).drop("year_month")


def stream_feed_health(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of rows and of distinct, invalid and late messages per vendor, with an ``alert`` flag."""
    job = StreamJob("live_feed_health", Inputs.of(spark, source), output_dir, pace)
    keys = ["vendorid", "received_date", "year_month"]
    feed_df = job.arrivals("trip_feed").selectExpr(
        "message_id",
        "vendorid",
        RECEIVED_DATE_EXPR,
        f"NOT {is_clean(job.inputs.period)} AS is_unclean",
        f"revision = 1 AND received_at - {TRIP_LATENESS_THRESHOLD} > {DROPOFF_COLUMN} AS is_late",
    )

    def update_counts(existing_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        new_df = messages_df.selectExpr(
            *keys,
            "copies AS row_count",
            "IF(is_new, 1, 0) AS message_count",
            "IF(is_new AND is_unclean, 1, 0) AS unclean_count",
            "IF(is_new AND is_late, 1, 0) AS late_count",
        )
        alert = (
            F.greatest("unclean_count", "late_count")
            > F.col("message_count") * ALERT_RATIO_THRESHOLD
        )
        return merge_by_sum(existing_df, new_df, keys).withColumn("alert", alert)

    job.run(
        feed_df.withColumn("year_month", year_month("received_date")),
        partial(_merge_counts, job, FEED_HEALTH, update_counts),
    )
    return job.read(FEED_HEALTH).drop("year_month")


def _merge_counts(
    job: StreamJob,
    table: Table,
    count: Callable[[DataFrame, DataFrame], DataFrame],
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Deduplicate a batch, flag it with ``is_new`` and merge it into the affected month partitions using ``count``."""
    if job.has_merged(batch_id):
        return
    message_log = MessageLog(job)
    with cached(deduplicate_messages(batch)) as messages_df:
        flagged_df = message_log.marked(messages_df, batch_id)
        months, _ = run_concurrently(
            job.spark,
            [
                partial(table.partitions_of, messages_df),
                partial(message_log.add, flagged_df.where("is_new"), batch_id),
            ],
        )
        job.rewrite(
            {table: count(job.read(table, months), flagged_df)},
            months,
            batch_id=batch_id,
        )

"""Live dashboard metrics. Each micro-batch is aggregated and merged into the affected month partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import rank, revenue, trip_count
from tripmart.analytics.standard import TOP_ZONES
from tripmart.functions.wall_clock import year_month
from tripmart.operators.merges import merge_by_sum
from tripmart.session import cached
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    DECIMAL_TOTAL,
    TIMESTAMP_NTZ,
    struct,
)
from tripmart.sources.table_folder import Table
from tripmart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tripmart.warehouse.dimensions import build_code_dimensions
from tripmart.warehouse.star import PICKUP_ZONE, Star

WINDOWS = Table(
    "windows",
    struct(
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        borough=TEXT,
        trip_count=BIGINT,
        total_revenue=DECIMAL_TOTAL,
        year_month=INT,
    ),
    partition_by=("year_month",),
)

DAILY_TRIPS = Table(
    "daily_trips",
    struct(
        pickup_date=DATE, borough=TEXT, zone=TEXT, trip_count=BIGINT, year_month=INT
    ),
    partition_by=("year_month",),
)

LEADERBOARD = Table(
    "leaderboard",
    struct(*DAILY_TRIPS.schema, trip_count_rank=BIGINT),
    partition_by=("year_month",),
)


def stream_sliding_borough_revenue(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain trip counts and revenue per pickup borough over one-hour windows that slide every 15 minutes."""
    job = StreamJob("live_borough_revenue", Inputs.of(spark, source), output_dir, pace)

    def process_batch(facts_df: DataFrame, batch_id: int) -> None:
        if job.has_merged(batch_id):
            return
        totals_df = (
            facts_df.groupBy(
                F.window("pickup_at", "60 minutes", "15 minutes"), "borough"
            )
            .agg(trip_count(), revenue())
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "* EXCEPT (window)",
            )
        )
        with cached(
            totals_df.withColumn("year_month", year_month("window_start"))
        ) as new_df:
            months = WINDOWS.partitions_of(new_df)
            merged_df = merge_by_sum(
                job.read(WINDOWS, months),
                new_df,
                ["window_start", "window_end", "borough", "year_month"],
            )
            job.rewrite({WINDOWS: merged_df}, months, batch_id=batch_id)

    job.run_on_trips(
        _make_fact_transform(job, "pickup_at", "borough", "total_cents"), process_batch
    )
    return job.read(WINDOWS).drop("year_month")


def stream_daily_top_zones(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each day's ten busiest pickup zones. Ties share a rank; ties at the cutoff are broken by name."""
    job = StreamJob("live_top_zones", Inputs.of(spark, source), output_dir, pace)
    keys = ["pickup_date", "borough", "zone"]
    row_number = F.row_number().over(
        Window.partitionBy("pickup_date").orderBy(
            F.desc("trip_count"), "borough", "zone"
        )
    )

    def process_batch(facts_df: DataFrame, batch_id: int) -> None:
        if job.has_merged(batch_id):
            return
        with cached(
            facts_df.groupBy(*keys, year_month("pickup_date").alias("year_month")).agg(
                trip_count()
            )
        ) as new_df:
            months = DAILY_TRIPS.partitions_of(new_df)
            counts_df = merge_by_sum(
                job.read(DAILY_TRIPS, months), new_df, [*keys, "year_month"]
            )
            top_zones_df = counts_df.withColumn("place", row_number).where(
                f"place <= {TOP_ZONES}"
            )
            ranked_df = top_zones_df.withColumn(
                "trip_count_rank", rank("trip_count DESC", within="pickup_date")
            )
            job.rewrite(
                {DAILY_TRIPS: counts_df, LEADERBOARD: ranked_df},
                months,
                batch_id=batch_id,
            )

    job.run_on_trips(_make_fact_transform(job, *keys), process_batch)
    return job.read(LEADERBOARD).drop("year_month")


def _make_fact_transform(
    job: StreamJob, *columns: str
) -> Callable[[DataFrame], DataFrame]:
    def transform(raw_df: DataFrame) -> DataFrame:
        star = Star.from_raw(
            raw_df, build_code_dimensions(job.inputs), job.inputs.period
        )
        return star.named(star.trips, PICKUP_ZONE).select(*columns, "trip_count")

    return transform

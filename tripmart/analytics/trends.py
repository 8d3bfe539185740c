"""Revenue trends and rankings for zones and boroughs.

Window functions run over per-zone aggregates, so their input size is bounded by the zone lookup and the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import rank, revenue, trip_count
from tripmart.functions.exact import hundredths_to_decimal, percent, exact_ratio
from tripmart.operators.running_totals import cumulative_sum
from tripmart.operators.sizing import broadcast_if_small
from tripmart.period import Period
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs
from tripmart.sources.scratch import materialize
from tripmart.warehouse.star import PICKUP_ZONE, Source, Star
from tripmart.warehouse.zone_revisions import build_zone_versions


def zone_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily running revenue, 7-day average trip count and week-over-week trip change per pickup zone.

    Days in the period with no trips are zero-filled.
    """
    star = Star.of(spark, source)
    date_spine_sql = (
        f"sequence(DATE'{star.period.start}', DATE'{star.period.last_day}')"
    )
    zero_fill_sql = f"transform({date_spine_sql}, day -> (day AS pickup_date, 0L AS trip_count, 0L AS total_cents))"
    daily_totals = (
        star.totals(PICKUP_ZONE, "pickup_date")
        .groupBy(PICKUP_ZONE)
        .agg(
            F.expr("collect_list((pickup_date, trip_count, total_cents)) AS busy_days")
        )
        .selectExpr(PICKUP_ZONE, f"inline(concat(busy_days, {zero_fill_sql}))")
        .groupBy(PICKUP_ZONE, "pickup_date")
        .agg(trip_count(), F.sum("total_cents").alias("cents"))
    )
    zone_window = Window.partitionBy(PICKUP_ZONE).orderBy("pickup_date")
    rolling_7d_window = zone_window.rowsBetween(-6, Window.currentRow)
    return daily_totals.withColumns(
        {
            "cents_so_far": F.sum("cents").over(zone_window),
            "week_trips": F.sum("trip_count").over(rolling_7d_window),
            "week_days": F.count("*").over(rolling_7d_window),
            "week_change": F.col("trip_count")
            - F.lag("trip_count", 7).over(zone_window),
        }
    ).select(
        PICKUP_ZONE,
        "pickup_date",
        "trip_count",
        hundredths_to_decimal("cents").alias("total_revenue"),
        hundredths_to_decimal("cents_so_far").alias("running_revenue"),
        exact_ratio("week_trips", "week_days").alias("avg_trips_7d"),
        "week_change",
    )


def zone_rank_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank pickup zones by monthly revenue within their borough, with the rank gain over the previous calendar month."""
    previous_month_window = (
        Window.partitionBy(PICKUP_ZONE)
        .orderBy(F.col("month").cast("int"))
        .rangeBetween(-1, -1)
    )
    return (
        Star.of(spark, source)
        .with_month()
        .named_totals(PICKUP_ZONE, "month")
        .select(
            PICKUP_ZONE,
            "month",
            "borough",
            "zone",
            hundredths_to_decimal("total_cents").alias("total_revenue"),
        )
        .withColumn("revenue_rank", rank("total_revenue DESC", within="borough, month"))
        .withColumn("previous_rank", F.max("revenue_rank").over(previous_month_window))
        .withColumn("rank_gain", F.expr("previous_rank - revenue_rank"))
    )


def zone_revenue_concentration(
    spark: SparkSession, source: Source, core_percent: int = 80
) -> DataFrame:
    """Rank pickup zones by revenue, with cumulative shares (Pareto analysis).

    ``in_core`` flags the smallest set of zones that accounts for ``core_percent`` percent of revenue.
    """
    revenue_desc_order = [F.desc("total_cents"), PICKUP_ZONE]
    return (
        Star.of(spark, source)
        .totals(PICKUP_ZONE)
        .withColumns(
            {
                "revenue_order": F.row_number().over(
                    Window.orderBy(*revenue_desc_order)
                ),
                "cents_so_far": cumulative_sum("total_cents", [], revenue_desc_order),
                "all_cents": F.sum("total_cents").over(Window.partitionBy()),
            }
        )
        .select(
            PICKUP_ZONE,
            hundredths_to_decimal("total_cents").alias("total_revenue"),
            "revenue_order",
            percent("total_cents", "all_cents").alias("share_pct"),
            percent("cents_so_far", "all_cents").alias("cumulative_pct"),
            F.expr(
                f"100BD * (cents_so_far - total_cents) < {core_percent}BD * all_cents AS in_core"
            ),
        )
    )


def borough_revenue_as_of(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Return monthly trip counts and revenue by the pickup zone's borough as of pickup time (point-in-time join).

    ``reassigned_count`` counts the trips that the unversioned lookup would assign to a different borough. A
    warehouse stores only the latest names, so the source must be an input folder.
    """
    inputs = Inputs.of(spark, source)
    inputs.require("raw_trips", *LOOKUP_TABLES, "zone_revisions", every_month=False)
    star = Star.from_inputs(inputs)
    zone_versions = materialize(
        _explode_versions_by_day(build_zone_versions(inputs), inputs.period)
    )
    totals = (
        star.with_month()
        .trips.join(broadcast_if_small(zone_versions), [PICKUP_ZONE, "pickup_date"])
        .where("pickup_at >= valid_from AND pickup_at < valid_to")
        .groupBy("month", PICKUP_ZONE, F.col("borough").alias("borough_then"))
        .agg(trip_count(), F.sum("total_cents").alias("total_cents"))
    )
    return (
        star.named(totals, PICKUP_ZONE)
        .groupBy("month", "borough_then")
        .agg(
            trip_count(),
            revenue(),
            F.expr(
                "sum(IF(borough_then = borough, 0, trip_count)) AS reassigned_count"
            ),
        )
        .withColumnRenamed("borough_then", "borough")
    )


def _explode_versions_by_day(zone_versions: DataFrame, period: Period) -> DataFrame:
    """Explode each zone version into one row per day it overlaps in the period, so the date can be a join key."""
    return (
        zone_versions.selectExpr(
            f"location_id AS {PICKUP_ZONE}",
            "borough",
            f"greatest(valid_from, TIMESTAMP_NTZ'{period.start}') AS valid_from",
            f"least(valid_to, TIMESTAMP_NTZ'{period.end}') AS valid_to",
        )
        .where("valid_from < valid_to")
        .withColumn(
            "pickup_date",
            F.expr(
                "explode(sequence(CAST(valid_from AS DATE), CAST(valid_to AS DATE)))"
            ),
        )
    )

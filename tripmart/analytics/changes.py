"""Revenue change analysis: month-over-month drivers and daily restatements caused by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.standard import DISTANCE_BUCKET_SQL, distance_bucket_label
from tripmart.cleaning.rules import (
    PICKUP_COLUMN,
    cleaning_rules,
    fill_tip_and_add_duration,
)
from tripmart.functions.exact import hundredths_to_decimal, to_hundredths, exact_ratio
from tripmart.operators.running_totals import cumulative_sum
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs
from tripmart.warehouse.dimensions import build_code_dimensions
from tripmart.warehouse.facts import with_rejection_reason
from tripmart.warehouse.star import PICKUP_ZONE, Source, Star


def revenue_change_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose monthly revenue change per pickup borough and distance bucket into volume, mix and price effects.

    The volume effect is the change the segment would have seen had it grown at the overall trip growth rate. The price
    effect is the revenue above the segment's prior-month average per trip. The mix effect is the residual, so the three
    sum exactly to the change. Each month is compared with the previous calendar month, provided both have trips.
    """
    totals = (
        Star.of(spark, source)
        .with_column("first_day", "trunc(pickup_date, 'month')")
        .with_column("length_class", DISTANCE_BUCKET_SQL)
        .named_totals("first_day", PICKUP_ZONE, "length_class")
    )
    measure_cols = ["trips_before", "cents_before", "trips_after", "cents_after"]
    before_after_sql = f"""stack(2, add_months(first_day, 1), trip_count, total_cents, 0L, 0L,
                              first_day, 0L, 0L, trip_count, total_cents) AS (later, {', '.join(measure_cols)})"""
    month_window = Window.partitionBy("later")
    segments = (
        totals.selectExpr("borough", "length_class", before_after_sql)
        .groupBy("later", "borough", "length_class")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .withColumns(
            {
                f"all_{suffix}": F.sum(f"trips_{suffix}").over(month_window)
                for suffix in ("before", "after")
            }
        )
        .where("all_before > 0 AND all_after > 0")
    )
    price_numerator_sql = (
        "1BD * cents_after * trips_before - 1BD * cents_before * trips_after"
    )
    derived_cols = {
        "trip_length_category": distance_bucket_label(),
        "revenue_before": hundredths_to_decimal("cents_before"),
        "revenue_after": hundredths_to_decimal("cents_after"),
        "volume_effect": exact_ratio(
            "1BD * cents_before * (all_after - all_before)", "100 * all_before"
        ),
        "price_effect": F.coalesce(
            exact_ratio(price_numerator_sql, "100 * trips_before"), F.lit(0)
        ),
    }
    return segments.withColumns(derived_cols).selectExpr(
        "smallint(month(later)) AS month",
        "borough",
        "trip_length_category",
        "trips_before",
        "trips_after",
        "revenue_before",
        "revenue_after",
        "volume_effect",
        "CAST(revenue_after - revenue_before - volume_effect - price_effect AS DECIMAL(18, 2)) AS mix_effect",
        "price_effect",
    )


def feed_revenue_restatements(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Return each pickup date's feed trip count and revenue as of the end of every day on which they changed.

    Each trip is represented by its highest-revision message received so far, and counts only if that message passes
    the fact validation rules. A correction can therefore add, update or remove a trip, or move it to another date.
    Messages are first deduplicated to one per trip and day received.
    """
    inputs = Inputs.of(spark, source)
    inputs.require("trip_feed", *LOOKUP_TABLES)
    messages = fill_tip_and_add_duration(inputs.table("trip_feed"))
    validated = with_rejection_reason(
        messages, build_code_dimensions(inputs), first=cleaning_rules(inputs.period)
    )
    booking_sql = f"IF(reason IS NULL, (date({PICKUP_COLUMN}) AS pickup_date, {to_hundredths('total_amount')} AS cents), NULL)"
    latest_per_day = validated.groupBy(
        "trip_ref", F.expr("date(received_at) AS as_of_date")
    ).agg(F.expr(f"max((revision, message_id, {booking_sql} AS booking)) AS best"))
    trip_window = Window.partitionBy("trip_ref").orderBy("as_of_date")
    deltas = (
        latest_per_day.withColumn(
            "standing", F.max("best").over(trip_window)["booking"]
        )
        .withColumn("replaced", F.lag("standing").over(trip_window))
        .selectExpr(
            "as_of_date", "stack(2, standing, 1, replaced, -1) AS (booking, sign)"
        )
        .where("booking IS NOT NULL")
        .groupBy("booking.pickup_date", "as_of_date")
        .agg(
            F.expr("sum(sign) AS trip_change"),
            F.expr("sum(sign * booking.cents) AS cents_change"),
        )
        .where("trip_change <> 0 OR cents_change <> 0")
    )
    running_totals = {
        name: cumulative_sum(f"{name}_change", ["pickup_date"], ["as_of_date"])
        for name in ("trip", "cents")
    }
    return deltas.withColumns(running_totals).select(
        "pickup_date",
        "as_of_date",
        F.col("trip").alias("trip_count"),
        hundredths_to_decimal("cents").alias("total_revenue"),
        "trip_change",
        hundredths_to_decimal("cents_change").alias("revenue_change"),
    )

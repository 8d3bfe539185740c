"""The twelve standard questions: rollups, drill-downs, slices, dices, rankings and trends.

Each one scans the facts once and shuffles only sums. Its windows and sorts see rows that the calendar and
the dimensions bound, whatever the number of trips. Names sort by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analytics.measures import average, rank, revenue, total, trip_count
from tripmart.functions.exact import hundredths_to_decimal, exact_ratio
from tripmart.operators.rollups import rollup_level_name, rollup_with_total
from tripmart.warehouse.star import Source, Star

# Trip distance buckets in ascending order: label -> lower bound in miles.
DISTANCE_BUCKETS = {"0-1 mi": 0, "1-3 mi": 1, "3-5 mi": 3, "5-10 mi": 5, "10+ mi": 10}
DISTANCE_BUCKET_SQL = " + ".join(
    f"IF(centimiles >= {100 * miles}, 1, 0)" for miles in DISTANCE_BUCKETS.values()
)

CASH_LABEL = "Cash"

TOP_ZONES = 10


def trip_count_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips per pickup hour, with daily and monthly subtotals and a grand total."""
    keys = ["month", "pickup_date", "hour"]
    rollup_df = rollup_with_total(
        Star.of(spark, source).named_totals("pickup_date", "hour"), keys, trip_count()
    )
    level = rollup_level_name(keys, ["grand_total", "month_total", "day_total", "hour"])
    return rollup_df.select(*keys, level.alias("rollup_level"), "trip_count").orderBy(
        *map(F.asc_nulls_last, keys)
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and average revenue per month, with quarterly subtotals and a grand total."""
    keys = ["quarter", "month"]
    daily_totals = Star.of(spark, source).named_totals("pickup_date")
    rollup_df = rollup_with_total(
        daily_totals, keys, trip_count(), revenue(), average("total_amount")
    )
    level = rollup_level_name(keys, ["grand_total", "quarter_total", "month"])
    return rollup_df.select(
        *keys,
        level.alias("rollup_level"),
        "trip_count",
        "total_revenue",
        "avg_total_amount",
    ).orderBy(*map(F.asc_nulls_last, keys))


def zone_fares(spark: SparkSession, source: Source) -> DataFrame:
    """Return trip counts and average fares by city, borough and pickup zone. IDs with the same names are grouped together."""
    return (
        Star.of(spark, source)
        .named_totals("pickup_location_id")
        .groupBy("city", "borough", "zone")
        .agg(trip_count(), average("fare_amount"), average("total_amount"))
        .orderBy("city", "borough", F.desc("trip_count"), "zone")
    )


def borough_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return average duration and distance per pickup borough, sorted by descending duration."""
    return (
        Star.of(spark, source)
        .named_totals("pickup_location_id")
        .groupBy("city", "borough")
        .agg(
            trip_count(),
            average("trip_duration", "avg_trip_duration_minutes"),
            average("trip_distance"),
        )
        .orderBy(F.desc("avg_trip_duration_minutes"), "borough")
    )


def january_days(spark: SparkSession, source: Source, month: int = 1) -> DataFrame:
    """Return daily trip count, revenue, and average passengers and distance for ``month`` (January by default)."""
    star = Star.of(spark, source)
    # Date range predicates allow row group skipping in a warehouse; a filter on month(pickup_date) would not.
    date_predicates = [
        month_period.holds_date("pickup_date")
        for month_period in star.period.months()
        if month_period.start.month == month
    ]
    return (
        star.where(" OR ".join(date_predicates) or "false")
        .trips.groupBy("pickup_date")
        .agg(
            trip_count(),
            revenue(),
            exact_ratio("sum(passenger_count)", "sum(trip_count)").alias(
                "avg_passenger_count"
            ),
            average("trip_distance"),
        )
        .orderBy("pickup_date")
    )


def cash_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly trip counts and revenue for cash payments."""
    return (
        Star.of(spark, source)
        .where_named("payment_id", f"payment_type = '{CASH_LABEL}'")
        .named_totals("pickup_date")
        .groupBy("month")
        .agg(
            F.lit(CASH_LABEL).alias("payment_type"),
            trip_count(),
            revenue(),
            average("total_amount"),
        )
        .orderBy("month")
    )


def hour_weekday_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return trip counts and revenue by hour of day and day of week."""
    return (
        Star.of(spark, source)
        .named_totals("pickup_date", "hour")
        .groupBy("hour", "day_of_week", "day_type")
        .agg(trip_count(), revenue())
        .orderBy("hour", "day_of_week")
    )


def distance_bucket_label() -> Column:
    """Return the distance bucket label for the 1-based ``length_class`` index."""
    return F.element_at(F.lit(list(DISTANCE_BUCKETS)), F.col("length_class"))


def length_by_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Return trip count, revenue and average tip by distance bucket and payment type, shortest bucket first."""
    return (
        Star.of(spark, source)
        .with_column("length_class", DISTANCE_BUCKET_SQL)
        .named_totals("length_class", "payment_id")
        .groupBy(
            "length_class",
            distance_bucket_label().alias("trip_length_category"),
            "payment_type",
        )
        .agg(trip_count(), revenue(), average("tip_amount"))
        .orderBy("length_class", "payment_type")
        .drop("length_class")
    )


def top_pickup_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten pickup zones by trip count. Ties share a rank; ties at the cutoff are broken by name."""
    return (
        Star.of(spark, source)
        .named_totals("pickup_location_id")
        .groupBy("borough", "zone")
        .agg(trip_count(), revenue())
        .orderBy(F.desc("trip_count"), "borough", "zone")
        .limit(TOP_ZONES)
        .withColumn("trip_count_rank", rank("trip_count DESC"))
        .orderBy("trip_count_rank", "borough", "zone")
    )


def tip_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank payment types by the mean per-trip tip-to-fare ratio (not the ratio of the sums)."""
    # Grouping by fare limits the divisions to 50,000 per payment code. Quotients keep 20 decimal places and
    # the mean is rounded to 16, so that rounding error does not break ties between equal means.
    ratio_sum_sql = (
        "sum(CAST(tip_cents AS DECIMAL(38, 20)) / CAST(fare_cents AS DECIMAL(10, 0)))"
    )
    return (
        Star.of(spark, source)
        .named_totals("payment_id", "fare_cents")
        .groupBy("payment_type", "payment_category")
        .agg(
            trip_count(),
            total("tip_amount", "total_tips"),
            hundredths_to_decimal("sum(fare_cents * trip_count)").alias("total_fares"),
            F.expr(f"round({ratio_sum_sql} / sum(trip_count), 16) AS mean_ratio"),
        )
        .withColumns(
            {
                "avg_tip_percentage": F.expr(
                    "CAST(round(mean_ratio, 4) * 100 AS DECIMAL(18, 2))"
                ),
                "tip_percentage_rank": rank("mean_ratio DESC"),
            }
        )
        .drop("mean_ratio")
        .orderBy("tip_percentage_rank", "payment_type", "payment_category")
    )


def borough_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the hours of the day by trip count within each pickup borough."""
    return (
        Star.of(spark, source)
        .named_totals("pickup_location_id", "hour")
        .groupBy("borough", "hour")
        .agg(trip_count())
        .withColumn("borough_hour_rank", rank("trip_count DESC", within="borough"))
        .orderBy("borough", "borough_hour_rank", "hour")
    )


def vendor_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vendor's monthly revenue, revenue rank, and change from its previous month with trips."""
    revenue_change_sql = "total_revenue - lag(total_revenue) OVER (PARTITION BY vendor_name ORDER BY month)"
    return (
        Star.of(spark, source)
        .named_totals("service_id", "pickup_date")
        .groupBy("vendor_name", "month")
        .agg(trip_count(), revenue())
        .withColumn(
            "revenue_change_from_previous_month",
            F.expr(f"CAST({revenue_change_sql} AS DECIMAL(18, 2))"),
        )
        .withColumn("monthly_vendor_rank", rank("total_revenue DESC", within="month"))
        .orderBy("vendor_name", "month")
    )

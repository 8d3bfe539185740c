"""Origin-destination flow and speed reports for boroughs and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.analytics.measures import average, trip_count
from tripmart.functions.exact import hundredths_to_decimal, percent, exact_ratio
from tripmart.functions.wall_clock import day_type, is_weekend
from tripmart.warehouse.star import ROUTE, Source, Star


def borough_flow_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips per borough pair, with their share of the origin's trips and the reverse-direction count."""
    borough_cols = ["pickup_borough", "dropoff_borough"]
    flows = (
        Star.of(spark, source)
        .named_totals(*ROUTE)
        .withColumnRenamed("borough", "pickup_borough")
        .groupBy(*borough_cols)
        .agg(trip_count(), average("fare_amount"), average("trip_duration"))
    )
    return flows.withColumns(
        {
            "both_ways": F.sum("trip_count").over(
                Window.partitionBy(F.least(*borough_cols), F.greatest(*borough_cols))
            ),
            "from_origin": F.sum("trip_count").over(
                Window.partitionBy("pickup_borough")
            ),
        }
    ).select(
        *borough_cols,
        "trip_count",
        F.expr(
            "IF(pickup_borough = dropoff_borough, trip_count, both_ways - trip_count) AS return_count"
        ),
        percent("trip_count", "from_origin").alias("origin_share_pct"),
        "avg_fare_amount",
        "avg_trip_duration",
    )


def top_routes_per_borough(
    spark: SparkSession, source: Source, routes: int = 5
) -> DataFrame:
    """Return the top zone-to-zone routes by trip count per pickup borough and month, breaking ties by location ID."""
    rank_window = Window.partitionBy("month", "borough").orderBy(
        F.desc("trip_count"), *ROUTE
    )
    return (
        Star.of(spark, source)
        .with_month()
        .named_totals("month", *ROUTE)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(f"route_rank <= {routes}")
        .select(
            "month",
            "borough",
            "route_rank",
            *ROUTE,
            F.col("zone").alias("pickup_zone"),
            "dropoff_zone",
            "trip_count",
            hundredths_to_decimal("total_cents").alias("total_revenue"),
        )
    )


def zone_net_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures, arrivals and net arrivals per zone and hour of day. Arrivals use the drop-off hour."""
    departure_sql = "(pickup_location_id AS location_id, hour, false AS arrives)"
    arrival_sql = "(dropoff_location_id AS location_id, CAST(hour(dropoff_at) AS SMALLINT) AS hour, true AS arrives)"
    return (
        Star.of(spark, source)
        .trips.selectExpr(f"inline(array({departure_sql}, {arrival_sql}))")
        .groupBy("location_id", "hour")
        .agg(
            F.expr("count_if(NOT arrives) AS departures"),
            F.expr("count_if(arrives) AS arrivals"),
        )
        .withColumn("net_arrivals", F.expr("arrivals - departures"))
    )


def borough_hour_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Measure congestion as speed and fare per mile by pickup borough, day type and hour. Both are ratios of sums."""
    return (
        Star.of(spark, source)
        .with_column("is_weekend", is_weekend("pickup_date"))
        .named_totals("pickup_location_id", "is_weekend", "hour")
        .groupBy("borough", day_type("is_weekend").alias("day_type"), "hour")
        .agg(
            trip_count(),
            exact_ratio("sum(centimiles)", "sum(centiminutes)", times=60).alias(
                "speed_mph"
            ),
            exact_ratio("sum(fare_cents)", "sum(centimiles)").alias("fare_per_mile"),
        )
    )

"""Ad hoc SQL queries over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.cleaning.rules import clean_trips
from tripmart.operators.running_totals import with_running_total
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import materialize
from tripmart.warehouse.dimensions import build_code_dimensions, build_time_dimension
from tripmart.warehouse.facts import (
    filter_valid_trips,
    decimal_measures,
    select_trip_measures,
    with_time_id,
)
from tripmart.warehouse.tables import (
    DIM_TIME,
    FACT_TRIP,
    STAR_TABLES,
    Warehouse,
    star_columns,
)

# Trip ids are assigned in slices of this many source file rows, independent of the column values.
ROWS_PER_SLICE = 1_000_000

WEEKEND_TRIPS_BETWEEN_BOROUGHS = """
SELECT year, quarter, origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       payment_category, service_type,
       count(*) AS trip_count,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue,
       sum(passenger_count) AS passengers
FROM fact_trip
JOIN dim_time USING (time_id)
JOIN dim_pickup_location AS origin ON origin.location_id = pickup_location_id
JOIN dim_dropoff_location AS destination ON destination.location_id = dropoff_location_id
JOIN dim_payment USING (payment_id)
JOIN dim_service USING (service_id)
WHERE is_weekend AND origin.borough <> destination.borough
GROUP BY ALL
"""


def adhoc_star_sql(
    spark: SparkSession,
    source: str | Inputs,
    statement: str = WEEKEND_TRIPS_BETWEEN_BOROUGHS,
) -> DataFrame:
    """Run a SQL query over the six warehouse tables. The default query summarizes weekend trips between boroughs.

    The tables are read from a loaded warehouse or, for an input folder, built on the fly to match a load. They stay
    registered as temporary views, so later ``spark.sql`` calls can use them.
    """
    if Warehouse.exists(spark, source):
        return Warehouse.open(spark, source).sql(statement)
    for name, df in _build_star_tables_from_inputs(Inputs.of(spark, source)).items():
        df.select(*star_columns(STAR_TABLES[name])).createOrReplaceTempView(name)
    return spark.sql(statement)


def _build_star_tables_from_inputs(inputs: Inputs) -> dict[str, DataFrame]:
    clean_df = clean_trips(inputs.addressed_trips(), inputs.period)
    dimensions = build_code_dimensions(inputs)
    dim_time_df = materialize(build_time_dimension(clean_df))
    position_exprs = [
        "row_index",
        f"xxhash64(file_path, row_index DIV {ROWS_PER_SLICE}) AS slice",
    ]
    facts_df = with_time_id(
        select_trip_measures(filter_valid_trips(clean_df, dimensions), *position_exprs),
        dim_time_df,
    )
    # Numbering unmaterialized rows requires a shuffle. Spark prunes it from queries that do not use trip_id.
    numbered_df = with_running_total(
        facts_df, [], ["row_index"], "1"
    ).withColumnRenamed("running_total", "trip_id")
    return dimensions | {
        DIM_TIME.name: dim_time_df,
        FACT_TRIP.name: numbered_df.withColumns(decimal_measures()),
    }

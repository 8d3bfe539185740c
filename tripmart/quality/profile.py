"""Data profiling of the raw measure columns before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.quantiles import value_at_percentile
from tripmart.operators.running_totals import with_range_slice, with_running_total
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import DOUBLE, TRIP_SCHEMA

RAW_MEASURES = [field.name for field in TRIP_SCHEMA if field.dataType == DOUBLE]


def raw_column_profile(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Profile each measure per file: null, NaN and infinite counts, plus exact statistics of the finite values.

    Comparing files reveals drift, and the ranges help set the cleaning thresholds. Raw values have unbounded
    cardinality, so the median is computed over range partitions of the value counts, not in one task per column.
    """
    keys = ["source_file", "column_name"]
    # Identify measures by index until after the aggregation, because an integer is a cheaper grouping key than a name.
    value_counts = (
        Inputs.of(spark, source)
        .table("raw_trips")
        .select(
            "source_file",
            F.posexplode(F.array(*RAW_MEASURES)).alias("measure", "value"),
        )
        .groupBy("source_file", "measure", "value")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "column_name": F.get(F.lit(RAW_MEASURES), "measure"),
                "finite": F.expr("IF(abs(value) < double('Infinity'), value, NULL)"),
            }
        )
    )
    partitioned_counts = with_range_slice(value_counts, keys, ["finite"])
    cumulative_counts = with_running_total(
        partitioned_counts, keys, ["finite"], "IF(finite IS NULL, 0, copies)"
    )
    count_conditions = {
        "row_count": "true",
        "null_count": "value IS NULL",
        "nan_count": "isnan(value)",
        "infinite_count": "abs(value) = double('Infinity')",
        "negative_count": "finite < 0",
        "zero_count": "finite = 0",
    }
    return cumulative_counts.groupBy(*keys).agg(
        *(
            F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.count("finite").alias("distinct_count"),
        F.min("finite").alias("min_value"),
        value_at_percentile("finite", 50).alias("median_value"),
        F.max("finite").alias("max_value"),
    )

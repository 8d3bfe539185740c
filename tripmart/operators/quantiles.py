"""Exact quantiles computed from value counts, so cost scales with a group's distinct values rather than its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.running_totals import cumulative_sum


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``row_count`` n and, for each named percentile, the value at rank ceil(n * percentile / 100).

    A group's distinct values share one window partition, so their cardinality must be bounded, as with fares in
    cents. Otherwise, count the values, call ``with_running_total`` and aggregate with ``value_at_percentile``.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    ranked = value_counts.withColumns(
        {
            "running_total": cumulative_sum("copies", keys, [value_col]),
            "group_total": F.sum("copies").over(Window.partitionBy(*keys)),
        }
    )
    percentile_aggs = [
        value_at_percentile(value_col, percentile).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), *percentile_aggs
    )


def value_at_percentile(value_col: str, percentile: int) -> Column:
    """Build the aggregate for a percentile. Requires ``running_total`` and ``group_total`` columns."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * running_total >= {percentile} * group_total)"
    )

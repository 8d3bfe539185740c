"""Running totals over groups of any size.

A window function processes a whole group in one task. To avoid that, each group is split into slices by sort order.
Slices are summed independently, and only one total per slice goes through the group-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.scratch import materialize


def cumulative_sum(
    amount_expr: str, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum up to and including the current row with a plain window. Use only for groups of bounded size."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(F.expr(amount_expr)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_range_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``slice``, for sort columns whose distribution is not known in advance.

    Spark resamples the range boundaries on every execution, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_expr: str
) -> DataFrame:
    """Add the ``running_total`` of ``amount_expr`` up to and including each row, and the ``group_total``.

    Requires non-null keys and a ``slice`` column that is non-decreasing in the sort order.
    """
    slice_keys = [*keys, "slice"]
    slice_totals = df.groupBy(*slice_keys).agg(
        F.expr(f"sum({amount_expr}) AS slice_total")
    )
    slice_offsets = slice_totals.select(
        *slice_keys,
        (cumulative_sum("slice_total", keys, ["slice"]) - F.col("slice_total")).alias(
            "carried"
        ),
        F.sum("slice_total").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    # Joining after the window avoids a second shuffle, even if the slice offsets are too large to broadcast.
    # Every row has a match, but the optimizer can only eliminate an outer join when the totals are unused.
    return (
        df.withColumn(
            "running_total", cumulative_sum(amount_expr, slice_keys, order_by)
        )
        .join(slice_offsets, slice_keys, "left")
        .withColumn("running_total", F.expr("carried + running_total"))
        .drop("slice", "carried")
    )

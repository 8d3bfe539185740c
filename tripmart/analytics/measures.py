"""Final aggregate expressions for reports, applied to the pre-aggregated rows from ``Star.totals``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.exact import hundredths_to_decimal, mean
from tripmart.warehouse.facts import HUNDREDTHS_COLUMNS


def trip_count() -> Column:
    """Return the total trip count, or 0 for empty input."""
    return F.expr("coalesce(sum(trip_count), 0) AS trip_count")


def total(measure: str, alias: str) -> Column:
    """Return the exact sum of a fact table measure."""
    return hundredths_to_decimal(f"sum({HUNDREDTHS_COLUMNS[measure]})").alias(alias)


def revenue() -> Column:
    """Return the exact sum of ``total_amount`` as ``total_revenue``."""
    return total("total_amount", "total_revenue")


def average(measure: str, alias: str | None = None) -> Column:
    """Return the exact per-trip mean of a measure (not a mean of means), aliased ``avg_<measure>`` by default."""
    return mean(f"sum({HUNDREDTHS_COLUMNS[measure]})", "sum(trip_count)").alias(
        alias or f"avg_{measure}"
    )


def rank(order_by: str, within: str | None = None) -> Column:
    """Return the SQL rank by ``order_by``, optionally partitioned by ``within``. Ties share a rank and leave a gap."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return F.expr(
        f"CAST(rank() OVER ({partition_clause} ORDER BY {order_by}) AS BIGINT)"
    )

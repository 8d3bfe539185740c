"""Estimate vendor tariffs from trip fares."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analytics.measures import trip_count
from tripmart.sources.schemas import DOUBLE, struct
from tripmart.warehouse.star import Source, Star

VARIABLES = ("centimiles", "centiminutes", "fare_cents")

TARIFF_SCHEMA = struct(
    base_fare=DOUBLE, per_mile=DOUBLE, per_minute=DOUBLE, rmse=DOUBLE
)


def fare_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each vendor's effective tariff (base fare, price per mile and price per minute) by least squares.

    The measures and their products are summed exactly in one scan, so the result is independent of row order. The
    tariff is null when there is no unique solution, for example when distance and duration are collinear.
    """
    products = [
        _overflow_safe_sum(f"{left} * {right}")
        for left, right in combinations_with_replacement(VARIABLES, 2)
    ]
    return (
        Star.of(spark, source)
        .trips.groupBy("service_id")
        .agg(
            trip_count(),
            F.array(*map(F.sum, VARIABLES)).alias("sums"),
            F.array(*products).alias("products"),
        )
        .withColumn("tariff", _solve_normal_equations("trip_count", "sums", "products"))
        .select("service_id", "trip_count", "tariff.*")
    )


def _overflow_safe_sum(product_expr: str) -> Column:
    """Build a sum that may exceed 64 bits. Summing the high and low bits separately is cheaper than using decimals."""
    return F.expr(
        f"sum(shiftright({product_expr}, 16)) * 65536BD + sum(({product_expr}) & 65535)"
    )


@F.udf(returnType=TARIFF_SCHEMA, useArrow=True)
def _solve_normal_equations(
    count: int, sums: list[int], products: list[int]
) -> tuple[float | None, ...]:
    """Solve one vendor's normal equations for fare z on miles x and minutes y, using arbitrary-precision arithmetic."""
    n, x, y, z = map(int, [count, *sums])
    xx, xy, xz, yy, yz, zz = (
        n * int(product) - left * right
        for product, (left, right) in zip(
            products, combinations_with_replacement([x, y, z], 2)
        )
    )
    determinant = xx * yy - xy**2
    if determinant == 0:
        return None, None, None, None
    per_mile = Fraction(xz * yy - yz * xy, determinant)
    per_minute = Fraction(yz * xx - xz * xy, determinant)
    base_cents = (z - per_mile * x - per_minute * y) / n
    mse = (zz - per_mile * xz - per_minute * yz) / n**2
    return float(base_cents / 100), float(per_mile), float(per_minute), sqrt(mse) / 100

"""Exact fixed-point arithmetic with two decimal places.

Measures are scanned, shuffled and aggregated as integer hundredths in BIGINT columns. This is exact and avoids
an expensive double-to-decimal cast on every row. Values are converted to decimals only in the final output.

Expression arguments are SQL strings, such as ``"sum(total_cents)"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(value: str) -> str:
    """Return SQL that converts a double to integer hundredths, rounding half away from zero: 1.005 gives 101.

    Multiplying by 100 and rounding would give 100, because the double nearest to 1.005 is slightly below it.
    Comparing against the double nearest to the midpoint is equivalent to rounding the decimal representation,
    without a string conversion. Valid for magnitudes below 1e12.
    """
    midpoint = f"(floor({value} * 100) + 0.5D) / 100"
    rounds_up = f"(abs({value}) >= abs({midpoint})) = ({value} > 0)"
    return f"IF({rounds_up}, ceil({value} * 100), floor({value} * 100))"


def hundredths_to_decimal(hundredths: str, precision: int = 18) -> Column:
    """Convert integer hundredths to a decimal with scale 2."""
    return F.expr(
        f"CAST(CAST({hundredths} AS DECIMAL({precision}, 0)) * 0.01 AS DECIMAL({precision}, 2))"
    )


def exact_ratio(
    numerator: str,
    denominator: str,
    times: int = 1,
    precision: int = 18,
    scale: int = 2,
) -> Column:
    """Compute ``times * numerator / denominator`` for integers, rounding once, half away from zero.

    Spark's decimal division and ``avg`` round to six places first, which can cause double-rounding errors.
    The denominator must be non-negative; the result is null when it is zero.
    """
    dividend = f"CAST({numerator} AS DECIMAL(28, 0))"
    divisor = f"CAST(nullif({denominator}, 0) AS DECIMAL(28, 0))"
    unscaled_value = f"({2 * times * 10**scale} * {dividend} + IF({dividend} < 0, -1, 1) * {divisor}) DIV (2 * {divisor})"
    return F.expr(
        f"CAST(CAST({unscaled_value} AS DECIMAL(20, 0)) * 1E-{scale}BD AS DECIMAL({precision}, {scale}))"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return exact_ratio(part, total, times=100, precision=5)


def mean(sum_hundredths: str, count: str, precision: int = 18) -> Column:
    """Compute the mean from a sum in hundredths and a count, rounded to two decimal places."""
    return exact_ratio(sum_hundredths, f"100 * ({count})", precision=precision)

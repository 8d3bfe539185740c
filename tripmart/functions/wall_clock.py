"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert through the session time zone, which shifts
timestamps around DST transitions. These functions avoid that conversion. Expression arguments are SQL strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def microseconds_between(start: str, end: str) -> Column:
    """Return the exact difference in microseconds for timestamps under 100 days apart, or null on overflow."""
    # Casting an interval truncates it to whole seconds, so multiply by one million first to get microseconds.
    return F.expr(f"CAST(try_multiply({end} - {start}, 1000000) AS BIGINT)")


def follows_within(start: str, end: str, min_minutes: int, max_minutes: int) -> str:
    """Return a SQL predicate that checks whether ``end - start`` is within the inclusive bounds."""
    # In a filter, BETWEEN would repeat the subtraction, which costs more than all other cleaning rules combined.
    midpoint_seconds = 30 * (max_minutes + min_minutes)
    half_width_seconds = 30 * (max_minutes - min_minutes)
    return f"abs({end} - {start} - INTERVAL {midpoint_seconds} SECONDS) <= INTERVAL {half_width_seconds} SECONDS"


def time_bucket(timestamp: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide bucket containing the timestamp, counted from the Unix epoch."""
    return F.expr(f"CAST({timestamp} - {EPOCH} AS BIGINT) DIV {60 * minutes}")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + hour({timestamp}) * INTERVAL 1 HOUR"
    )


def year_month(date_expr: str) -> Column:
    """Return the month of a date or timestamp as a ``yyyyMM`` integer, such as 202401."""
    return F.expr(f"year({date_expr}) * 100 + month({date_expr})")


def is_weekend(date_expr: str) -> str:
    """Return a SQL predicate that is true for Saturdays and Sundays."""
    return f"weekday({date_expr}) >= 5"


def day_type(weekend_flag: str) -> Column:
    """Map a weekend flag to ``Weekend`` or ``Weekday``."""
    return F.expr(f"IF({weekend_flag}, 'Weekend', 'Weekday')")


def calendar_columns(date_expr: str) -> dict[str, Column]:
    """Derive the calendar attributes of a date. ``day_of_week`` runs from 1 (Monday) to 7 (Sunday)."""
    return {
        "year": F.expr(f"CAST(year({date_expr}) AS SMALLINT)"),
        "quarter": F.expr(f"CAST(quarter({date_expr}) AS SMALLINT)"),
        "month": F.expr(f"CAST(month({date_expr}) AS SMALLINT)"),
        "day": F.expr(f"CAST(dayofmonth({date_expr}) AS SMALLINT)"),
        "day_of_week": F.expr(f"CAST(weekday({date_expr}) + 1 AS SMALLINT)"),
        "is_weekend": F.expr(is_weekend(date_expr)),
        "day_type": day_type(is_weekend(date_expr)),
    }

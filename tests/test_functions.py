"""Test column expressions against Python's exact decimal arithmetic and date handling."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from math import inf, nextafter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.compare import to_tuples
from tripmart import Period
from tripmart.functions.exact import to_hundredths, mean, exact_ratio
from tripmart.functions.text import MISSING_VALUE_TOKENS, to_csv_line, name_or_unknown
from tripmart.functions.wall_clock import (
    calendar_columns,
    truncate_to_hour,
    microseconds_between,
)
from tripmart.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP_NTZ, struct
from tripmart.sources.scratch import create_local_table

CENT = Decimal("0.01")

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def assert_rounds_half_up(spark, values):
    df = create_local_table(spark, zip(values), struct(value=DOUBLE))
    expected = [
        (int(100 * Decimal(repr(value)).quantize(CENT, ROUND_HALF_UP)),)
        for value in values
    ]
    assert to_tuples(df.selectExpr(to_hundredths("value"))) == expected


def test_to_hundredths_matches_decimal_rounding_at_midpoints(spark):
    midpoints = [
        float(f"{cents}5e-3") for cents in [*range(2000), *range(10**10 - 50, 10**10)]
    ]
    boundary_values = [
        value
        for midpoint in midpoints
        for value in (
            nextafter(midpoint, 0),
            midpoint,
            nextafter(midpoint, inf),
            -midpoint,
        )
    ]
    assert_rounds_half_up(spark, boundary_values)


@few_examples
@given(values=some.lists(some.floats(-1e11, 1e11), min_size=200))
def test_to_hundredths_matches_decimal_rounding_for_arbitrary_doubles(spark, values):
    assert_rounds_half_up(spark, values)


@few_examples
@given(
    pairs=some.lists(
        some.tuples(some.integers(-(10**15), 10**15), some.integers(1, 10**18)),
        min_size=100,
    )
)
def test_exact_ratio_rounds_once_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (1, 200), (-1, 200), (1, 201), (-1, 201)]
    with localcontext(prec=60):
        expected = [
            ((Decimal(numerator) / denominator).quantize(CENT, ROUND_HALF_UP),)
            for numerator, denominator in pairs
        ]
    df = create_local_table(spark, pairs, struct(top=BIGINT, bottom=BIGINT))
    assert to_tuples(df.select(exact_ratio("top", "bottom"))) == expected


def test_mean_rounds_down_below_midpoint_and_is_null_for_zero_count(spark):
    means_df = spark.range(1).select(
        mean("1999999 * 100 + 1000000", "2000000"), mean("0", "0")
    )
    assert to_tuples(means_df) == [(Decimal("1.00"), None)]


def test_timestamp_functions_ignore_dst_gap(spark):
    timestamps = [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30, 0, 1))]
    df = create_local_table(
        spark, timestamps, struct(first=TIMESTAMP_NTZ, second=TIMESTAMP_NTZ)
    )
    result_df = df.select(
        truncate_to_hour("first"), microseconds_between("first", "second")
    )
    assert to_tuples(result_df) == [(datetime(2024, 3, 10, 2), 3_600_000_001)]


def test_calendar_columns_use_iso_day_of_week(spark):
    dates_df = create_local_table(
        spark, [(date(2024, 1, day),) for day in (1, 5, 6, 7)], struct(date=DATE)
    )
    result_df = dates_df.withColumns(calendar_columns("date")).select(
        "day_of_week", "day_type"
    )
    assert to_tuples(result_df) == [
        (1, "Weekday"),
        (5, "Weekday"),
        (6, "Weekend"),
        (7, "Weekend"),
    ]


def test_name_or_unknown_replaces_only_nulls_and_exact_missing_tokens(spark):
    missing_names = [None, *MISSING_VALUE_TOKENS]
    valid_names = ["Na", "N/A ", " ", "none"]
    result_df = create_local_table(
        spark, zip(missing_names + valid_names), struct(name=TEXT)
    ).select(name_or_unknown("name"))
    assert [name for (name,) in to_tuples(result_df)] == ["Unknown"] * len(
        missing_names
    ) + valid_names


def test_to_csv_line_uses_minimal_quoting(spark):
    fields = [
        " outer ",
        "#first",
        "a,b",
        'say "hi"',
        "two\r\nlines",
        "back\\slash",
        "",
        None,
    ]
    df = create_local_table(
        spark,
        [fields],
        struct(**{f"field {index}": TEXT for index in range(len(fields))}),
    )
    [(line,)] = to_tuples(df.select(to_csv_line(df.columns)))
    assert line == ' outer ,#first,"a,b","say ""hi""","two\r\nlines",back\\slash,,'
    assert next(csv.reader([line])) == [field or "" for field in fields]


def test_period_computes_days_and_months_and_rejects_empty_range():
    period = Period.parse("2023-12-15/2024-03-01")
    assert (period.days, period.last_day) == (77, date(2024, 2, 29))
    assert [month.days for month in period.months()] == [31, 31, 29]
    with pytest.raises(ValueError):
        Period.parse("2024-01-01/2024-01-01")

"""Tests for the cleaning rules at their boundary values and for the stage that writes the cleaned files."""

from __future__ import annotations

import logging
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same_rows, column, to_tuples
from tests.made_up import make_trip
from tripmart import Inputs, Period
from tripmart.cleaning.all_columns import clean_keeping_all_columns
from tripmart.cleaning.clean_files import clean_monthly_files
from tripmart.cleaning.rules import clean_trips
from tripmart.sources.schemas import RAW_TRIPS_SCHEMA
from tripmart.sources.scratch import create_local_table

# Maps each make_trip argument to (valid values, invalid values).
BOUNDARY_VALUES = {
    "pickup": (
        ["2024-01-01", "2024-03-31 23:59:59.999999"],
        ["2023-12-31 23:59:59.999999", "2024-04-01"],
    ),
    "minutes": ([1, 300], [1 - 2e-8, 300 + 2e-8, -5]),
    "trip_distance": ([0.001, 199.99], [0.0, 200.0, -1.0, None, nan]),
    "fare_amount": ([0.001, 499.99], [0.0, 500.0, None, nan]),
    "total_amount": ([0.001, inf], [0.0, None, nan]),
    "passenger_count": ([1.0, 1.5, 6.0], [0.0, 6.5, None, nan]),
    "tpep_pickup_datetime": ([], [None]),
    "tpep_dropoff_datetime": ([], [None]),
    "pulocationid": ([999], [None]),
    "dolocationid": ([-1], [None]),
    "vendorid": ([None], []),
    "payment_type": ([None], []),
}


def test_rules_filter_rows_at_boundary_values(spark):
    cases = [
        (name, value)
        for name, (valid, invalid) in BOUNDARY_VALUES.items()
        for value in valid + invalid
    ]
    trips = [
        make_trip(source_file=f"{name} {value}", **{name: value}).values()
        for name, value in cases
    ]
    actual = column(
        clean_trips(create_local_table(spark, trips, RAW_TRIPS_SCHEMA)), "source_file"
    )
    assert actual == sorted(
        f"{name} {value}"
        for name, (valid, _) in BOUNDARY_VALUES.items()
        for value in valid
    )


def test_missing_tips_default_to_zero_and_durations_are_not_rounded(spark):
    trips = [
        make_trip(minutes=1.005, tip_amount=tip).values() for tip in (None, nan, -2.0)
    ]
    cleaned_df = clean_trips(create_local_table(spark, trips, RAW_TRIPS_SCHEMA)).select(
        "tip_amount", "trip_duration"
    )
    assert to_tuples(cleaned_df) == [(0, 1.005), (0, 1.005), (-2, 1.005)]


def test_cleaning_is_idempotent(spark, awkward_tables):
    cleaned_df = clean_trips(Inputs(spark, awkward_tables).table("raw_trips"))
    assert_same_rows(clean_trips(cleaned_df), cleaned_df)


def test_rerun_for_another_period_overwrites_output_and_logs_dropped_rows(
    spark, deliver, output, caplog
):
    folder = deliver(
        [
            make_trip(),
            make_trip("2024-02-02", source_file="feb"),
            make_trip("2025-06-01", source_file="feb"),
        ]
    )
    trips_dir = Path(output, "clean", "trips")
    clean_monthly_files(spark, folder, output)
    assert sorted(path.name for path in trips_dir.glob("source_file=*")) == [
        "source_file=feb",
        "source_file=jan",
    ]

    with caplog.at_level(logging.INFO, "tripmart"):
        cleaned_df = clean_monthly_files(
            spark, Inputs(spark, folder, Period.parse("2025-01-01/2026-01-01")), output
        )
    assert [path.name for path in trips_dir.glob("source_file=*")] == [
        "source_file=feb"
    ]
    assert cleaned_df.count() == 1
    assert caplog.messages == [
        "Cleaned feb: 2 rows before, 1 after, 50.0% dropped",
        "Cleaned jan: 1 rows before, 0 after, 100.0% dropped",
        "Cleaned all files: 3 rows before, 1 after, 66.7% dropped",
    ]


def test_undeclared_columns_are_preserved_in_per_file_output(spark, tmp_path, output):
    rows = [make_trip("2024-03-10 01:55", tip_amount=None), make_trip(fare_amount=0.0)]
    base_table = pa.Table.from_pylist(rows).drop_columns(
        ["source_file", "passenger_count"]
    )
    extra_columns = {
        "Passenger_Count": pa.array([1, 1], pa.int8()),
        "mta.tax": [[0.5, None], []],
        "row": [{"é": " x "}, None],
    }
    wide_table = pa.table(
        extra_columns | dict(zip(base_table.column_names, base_table.columns))
    )
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if "datetime" in field.name
            else field
        )
        for field in wide_table.schema
    ]
    pq.write_table(wide_table.cast(pa.schema(utc_fields)), tmp_path / "wide.parquet")
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "plain.parquet")

    paths = [str(tmp_path / f"{name}.parquet") for name in ("wide", "plain")]
    for _ in range(2):
        cleaned_df = clean_keeping_all_columns(spark, str(tmp_path), output, paths)
    actual = cleaned_df.select(
        "input_name", "tpep_pickup_datetime", "passenger_count", "trip_duration"
    ).collect()
    assert actual == [
        (name, rows[0]["tpep_pickup_datetime"], 1.0, 10.0) for name in ("wide", "plain")
    ]
    raw_df = spark.read.parquet(paths[0])
    written_df = spark.read.parquet(f"{output}/clean_all_columns/wide")
    assert written_df.dtypes == [*raw_df.dtypes, ("trip_duration", "double")]
    assert written_df.first().asDict() == raw_df.first().asDict() | {
        "tip_amount": 0.0,
        "trip_duration": 10.0,
    }

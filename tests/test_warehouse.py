"""Tests for the star schema load and its integrity constraints."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_crosscheck, column, to_tuples
from tests.made_up import LOOKUPS, make_trip, write_inputs
from tests.stops import stopped_before_saving
from tripmart import Inputs, Star, Warehouse
from tripmart.catalogue import JOBS
from tripmart.quality.deliveries import check_required_inputs
from tripmart.quality.reconcile import audit_warehouse_tables, reconcile_warehouse
from tripmart.quality.rejections import validate_warehouse_rules
from tripmart.sources.inputs import MissingInputsError
from tripmart.warehouse.adhoc import adhoc_star_sql
from tripmart.warehouse.constraints import IntegrityError, check_tables
from tripmart.warehouse.facts import with_time_id
from tripmart.warehouse.load import build_warehouse, load_fact_trip, load_warehouse
from tripmart.warehouse.tables import (
    DIM_TIME,
    FACT_TRIP,
    REJECTED_TRIPS,
    STAR_TABLES,
    UnfinishedLoadError,
)

TRIPS = [
    make_trip(),
    make_trip(payment_type=0),
    make_trip("2024-02-03 08:00", source_file="feb"),
    make_trip(trip_distance=0.004),
    make_trip(),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    """Load ``TRIPS`` into a warehouse and return its output directory, for read-only tests."""
    output_dir = tmp_path_factory.mktemp("loaded")
    build_warehouse(
        Inputs(spark, write_inputs(output_dir / "inputs", raw_trips=TRIPS)),
        str(output_dir),
    )
    return str(output_dir)


def test_tables_are_plain_parquet_with_schema_and_column_comments(spark, loaded):
    for name, table in STAR_TABLES.items():
        written_df = spark.read.parquet(f"{loaded}/warehouse/{name}")
        assert written_df.schema.simpleString() == table.schema.simpleString()
        for file in written_df.inputFiles():
            assert all(
                field.metadata["comment"] for field in spark.read.parquet(file).schema
            )
    fact_counts = duckdb.sql(
        f"SELECT source_file, count(*) FROM '{loaded}/warehouse/fact_trip/*/*.parquet' GROUP BY 1"
    )
    assert dict(fact_counts.fetchall()) == {"jan": 2, "feb": 1}


def test_rejected_trips_are_stored_with_reason_and_counted_per_file(spark, loaded):
    warehouse = Warehouse.open(spark, loaded)
    assert column(warehouse.read(REJECTED_TRIPS), "reason") == [
        "distance_positive",
        "payment_fk",
    ]
    assert warehouse.ledger == {
        "feb": {"facts": 1, "rejected": 0},
        "jan": {"facts": 2, "rejected": 2},
    }


@pytest.mark.parametrize("folder", ["", "/inputs"])
def test_adhoc_sql_can_query_all_star_tables_from_warehouse_or_raw_inputs(
    spark, loaded, folder
):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})" for name in STAR_TABLES
    )
    assert tuple(
        adhoc_star_sql(spark, loaded + folder, f"SELECT {count_subqueries}").first()
    ) == (2, 2, 4, 4, 2, 3)
    assert column(spark.table("fact_trip"), "trip_id") == [1, 2, 3]
    assert all(
        spark.table(name).dtypes == Warehouse.open(spark, loaded).table(name).dtypes
        for name in STAR_TABLES
    )


def test_audit_covers_every_table_and_finds_no_violations_after_load(spark, loaded):
    audit = audit_warehouse_tables(spark, loaded).collect()
    assert {row.table_name for row in audit if row.rule == "primary_key"} == set(
        STAR_TABLES
    )
    assert all(row.checked_rows and not row.violations for row in audit)


@pytest.mark.parametrize(
    ("table", "changes", "violations"),
    [
        (
            "dim_payment",
            {"payment_id": "1", "payment_type": "repeat('x', 41)"},
            {"primary_key": 1, "text_length": 2},
        ),
        (
            "dim_service",
            {"vendor_id": "1", "service_type": "repeat('é', 40)"},
            {"unique_vendor": 1},
        ),
        (
            "dim_pickup_location",
            {"location_id": "location_id - 1", "city": "NULL"},
            {"id_positive": 1, "not_null": 4},
        ),
        (
            "dim_dropoff_location",
            {"zone": "space(121)", "borough": "space(80)"},
            {"zone_length": 4},
        ),
        (
            "dim_dropoff_location",
            {"zone": "space(120)", "borough": "space(81)"},
            {"borough_length": 4},
        ),
        ("dim_dropoff_location", {"city": "space(81)"}, {"city_length": 4}),
        (
            "dim_time",
            {"pickup_date": "DATE'2024-01-01'", "hour": "24"},
            {"unique_hour": 1, "calendar_range": 2},
        ),
        (
            "fact_trip",
            {"trip_id": "trip_id % 2 + 1", "time_id": "time_id + 1"},
            {"primary_key": 1, "time_fk": 1},
        ),
        (
            "fact_trip",
            {"pickup_location_id": "9", "service_id": "NULL"},
            {"pickup_location_fk": 3, "service_fk": 3},
        ),
        (
            "fact_trip",
            {"passenger_count": "7", "trip_duration": "0.99"},
            {"passenger_range": 3, "duration_range": 3},
        ),
        (
            "fact_trip",
            {"fare_amount": "0", "total_amount": "0"},
            {"fare_positive": 3, "total_positive": 3},
        ),
    ],
)
def test_reports_exactly_the_violated_constraints(
    spark, loaded, table, changes, violations
):
    warehouse = Warehouse.open(spark, loaded)
    tables = {name: warehouse.table(name) for name in STAR_TABLES}
    tables[table] = tables[table].withColumns(
        {name: F.expr(value) for name, value in changes.items()}
    )
    with pytest.raises(IntegrityError) as exc_info:
        check_tables(tables, [table], strict=True)
    assert exc_info.value.violations == {
        f"{table}.{rule}": count for rule, count in violations.items()
    }


def test_job_fails_when_trip_hour_is_missing_from_time_dimension(spark, loaded):
    dim_time = Warehouse.open(spark, loaded).table("dim_time").where("hour <> 8")
    with pytest.raises(Exception, match="dim_time has no row for 2024-02-03, hour 8"):
        with_time_id(Star.of(spark, loaded).trips, dim_time).collect()


def test_invalid_load_leaves_warehouse_unchanged_and_interrupted_load_can_be_rerun(
    spark, deliver, output
):
    counts = to_tuples(load_warehouse(spark, deliver(TRIPS), output))
    with pytest.raises(IntegrityError, match=r"fact_trip.service_fk \(1 rows\)"):
        load_warehouse(spark, deliver([make_trip(vendorid=6)]), output, strict=True)
    with pytest.raises(IntegrityError, match="dim_pickup_location.primary_key"):
        load_warehouse(
            spark,
            deliver([make_trip()], zone_lookup=LOOKUPS["zone_lookup"] * 2),
            output,
        )
    assert to_tuples(Warehouse.open(spark, output).row_counts()) == counts

    input_dir = deliver([make_trip("2024-03-03", source_file="mar")])
    with stopped_before_saving(lambda notes: "last_trip_id" in notes):
        load_warehouse(spark, input_dir, output)
    with pytest.raises(UnfinishedLoadError):
        Star.of(spark, output)
    assert to_tuples(
        load_fact_trip(spark, input_dir, output).select("trip_id", "time_id")
    ) == [(1, 1)]
    assert Warehouse.open(spark, output).read(REJECTED_TRIPS).isEmpty()


def test_nothing_is_written_if_inputs_are_missing(spark, tmp_path, output):
    with pytest.raises(MissingInputsError, match="4 input"):
        load_warehouse(spark, str(tmp_path), output)
    assert not Path(output).exists()


def test_strict_audits_raise_and_list_every_violation(spark, deliver):
    input_dir = deliver([make_trip(source_file="other", payment_type=0, vendorid=None)])
    with pytest.raises(MissingInputsError, match="feb, jan"):
        check_required_inputs(spark, input_dir, strict=True)
    with pytest.raises(IntegrityError, match="payment_fk.*service_fk"):
        validate_warehouse_rules(spark, input_dir, strict=True)


def test_reconciliation_flags_source_file_with_missing_fact_rows(
    spark, deliver, output
):
    input_dir = deliver(TRIPS)
    warehouse = build_warehouse(Inputs(spark, input_dir), output)
    warehouse.rewrite({FACT_TRIP: warehouse.read(FACT_TRIP, ["jan"]).limit(1)}, ["jan"])
    report = reconcile_warehouse(spark, input_dir, output).select(
        "source_file", "fact_rows", "balanced"
    )
    assert to_tuples(report) == [("feb", 1, True), ("jan", 2, False), (None, 3, False)]


def test_reconciliation_flags_missing_time_dimension_row(spark, deliver, output):
    input_dir = deliver(TRIPS)
    warehouse = build_warehouse(Inputs(spark, input_dir), output)
    warehouse.rewrite({DIM_TIME: warehouse.read(DIM_TIME).where("month = 1")})
    report = reconcile_warehouse(spark, input_dir, output).select(
        "source_file", "balanced"
    )
    assert to_tuples(report) == [("feb", False), ("jan", True), (None, False)]


def test_report_requiring_raw_inputs_raises_on_warehouse_source(spark, loaded):
    with pytest.raises(MissingInputsError, match="zone_revisions"):
        JOBS["borough_revenue_as_of"](spark, loaded)


def test_reports_from_warehouse_match_reports_from_raw_inputs(
    spark, awkward_tables, output
):
    build_warehouse(Inputs(spark, awkward_tables), output)
    for name in "export_flat_trips", "trips_in_progress", "january_days", "tip_ranking":
        assert_matches_crosscheck(JOBS[name](spark, output), JOBS[name], awkward_tables)

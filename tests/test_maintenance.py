"""Test that jobs which modify existing tables are idempotent and recover from interrupted runs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_matches_crosscheck, assert_same_rows, column, to_tuples
from tests.made_up import LOOKUPS, make_trip
from tests.stops import rewrite_is_copied, rewrite_is_staged, stopped_before_saving
from tripmart import Inputs, Warehouse
from tripmart.quality.reconcile import reconcile_warehouse
from tripmart.warehouse.incremental import (
    load_files_incrementally,
    replace_reissued_files,
)
from tripmart.warehouse.load import build_warehouse
from tripmart.warehouse.readmission import readmit_rejected_trips
from tripmart.warehouse.summary import refresh_hourly_summary
from tripmart.warehouse.tables import (
    REJECTED_REVISIONS,
    REJECTED_TRIPS,
    UnfinishedLoadError,
)
from tripmart.warehouse.zone_revisions import upsert_zone_dimension

FIRST_BATCH = [
    make_trip("2024-01-20", source_file="a"),
    make_trip(source_file="a", vendorid=9),
    make_trip(source_file="a"),
]
SECOND_BATCH = [
    make_trip("2024-02-05", source_file="b"),
    make_trip("2024-01-02", source_file="b"),
    make_trip(source_file="b"),
]


def list_parquet_files(*folder: str) -> list[Path]:
    return sorted(Path(*folder).rglob("*.parquet"))


def test_incremental_load_ingests_files_exactly_once_after_failure(
    spark, deliver, output
):
    load_files_incrementally(spark, deliver(FIRST_BATCH), output)
    first_batch_files = list_parquet_files(output, "warehouse/fact_trip")

    folder = deliver(FIRST_BATCH + SECOND_BATCH)
    with stopped_before_saving(lambda state: "last_trip_id" in state):
        load_files_incrementally(spark, folder, output)
    with pytest.raises(UnfinishedLoadError):
        Warehouse.open(spark, output)
    assert_matches_crosscheck(
        load_files_incrementally(spark, folder, output),
        load_files_incrementally,
        folder,
    )
    assert column(Warehouse.open(spark, output).table("fact_trip"), "trip_id") == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (
        list_parquet_files(output, "warehouse/fact_trip/segment=a") == first_batch_files
    )

    all_files = list_parquet_files(output)
    assert_matches_crosscheck(
        load_files_incrementally(spark, folder, output),
        load_files_incrementally,
        folder,
    )
    assert list_parquet_files(output) == all_files


def test_reissue_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, deliver, output
):
    reissued_trips = [
        make_trip("2024-01-01", source_file="b"),
        make_trip(source_file="b", total_amount=99.0),
    ]
    folder = deliver(FIRST_BATCH + SECOND_BATCH, trip_reissues=reissued_trips)
    dim_time_before = sorted(
        to_tuples(build_warehouse(Inputs(spark, folder), output).table("dim_time"))
    )
    unaffected_files = list_parquet_files(output, "warehouse/fact_trip/segment=a")

    with stopped_before_saving(lambda state: "last_trip_id" in state):
        replace_reissued_files(spark, folder, output)
    assert_matches_crosscheck(
        replace_reissued_files(spark, folder, output), replace_reissued_files, folder
    )
    warehouse = Warehouse.open(spark, output)
    assert sorted(to_tuples(warehouse.table("dim_time")))[:-1] == dim_time_before
    assert (
        len(set(column(warehouse.table("fact_trip"), "trip_id")))
        == warehouse.fact_count
        == 4
    )
    assert (
        list_parquet_files(output, "warehouse/fact_trip/segment=a")
        == unaffected_files
        != []
    )
    assert column(reconcile_warehouse(spark, folder, output), "balanced") == [True] * 3

    all_files = list_parquet_files(output)
    folder = deliver(FIRST_BATCH + SECOND_BATCH, trip_reissues=reissued_trips[::-1])
    assert_matches_crosscheck(
        replace_reissued_files(spark, folder, output), replace_reissued_files, folder
    )
    assert list_parquet_files(output) == all_files


def test_second_reissue_is_detected_by_content_and_first_is_retained(
    spark, deliver, output
):
    reissued_trips = [make_trip(source_file="a"), make_trip(source_file="b")]
    replace_reissued_files(
        spark, deliver(FIRST_BATCH + SECOND_BATCH, trip_reissues=reissued_trips), output
    )
    unaffected_files = list_parquet_files(output, "warehouse/fact_trip/segment=a")
    report_df = replace_reissued_files(
        spark,
        deliver(FIRST_BATCH + SECOND_BATCH, trip_reissues=reissued_trips[1:] * 3),
        output,
    )
    assert to_tuples(
        report_df.select("source_file", "trips_before", "trips_after")
    ) == [("a", 1, 1), ("b", 1, 3)]
    folder = deliver(
        FIRST_BATCH + SECOND_BATCH,
        trip_reissues=reissued_trips + reissued_trips[1:] * 2,
    )
    assert column(reconcile_warehouse(spark, folder, output), "balanced") == [True] * 3
    replace_reissued_files(spark, folder, output)
    assert (
        list_parquet_files(output, "warehouse/fact_trip/segment=a") == unaffected_files
    )


def test_late_arriving_dimension_keys_do_not_break_reconciliation(
    spark, deliver, output
):
    trips = [*FIRST_BATCH, make_trip(source_file="a", pulocationid=5)]
    revisions = [
        (1, 5, datetime(2024, 2, 1), "West", "Mill"),
        (2, 0, datetime(2024, 2, 1), "West", "No id"),
    ]
    build_warehouse(Inputs(spark, deliver(trips)), output)
    upsert_zone_dimension(spark, deliver(trips, zone_revisions=revisions), output)
    trips.append(make_trip(source_file="b", vendorid=9, pulocationid=5))
    folder = deliver(
        trips, vendor_codes=[*LOOKUPS["vendor_codes"], (9, "Newcomer", "Dispatch")]
    )
    for job, expected_count in (load_files_incrementally, 3), (
        readmit_rejected_trips,
        5,
    ):
        job(spark, folder, output)
        report_df = reconcile_warehouse(spark, folder, output).select(
            "fact_rows", "balanced"
        )
        assert to_tuples(report_df) == [
            (expected_count - 1, True),
            (1, True),
            (expected_count, True),
        ]

    assert Warehouse.open(spark, output).read(REJECTED_REVISIONS).count() == 1
    assert (
        build_warehouse(Inputs(spark, folder), output)
        .read(REJECTED_REVISIONS)
        .isEmpty()
    )


@pytest.mark.parametrize("stops", [False, True])
def test_rejected_trips_are_readmitted_exactly_once_after_vendor_is_added(
    spark, deliver, output, stops
):
    trips = [*FIRST_BATCH, make_trip(source_file="a", vendorid=9, payment_type=0)]
    build_warehouse(Inputs(spark, deliver(trips)), output)
    files_before = list_parquet_files(output, "warehouse/fact_trip")
    folder = deliver(
        trips, vendor_codes=[*LOOKUPS["vendor_codes"], (9, "Newcomer", "Dispatch")]
    )
    if stops:
        with stopped_before_saving(lambda state: "last_trip_id" in state):
            readmit_rejected_trips(spark, folder, output)
    else:
        assert to_tuples(readmit_rejected_trips(spark, folder, output)) == [
            ("a", 1, 13, 1)
        ]
        assert set(files_before) < set(
            list_parquet_files(output, "warehouse/fact_trip")
        )

    assert to_tuples(readmit_rejected_trips(spark, folder, output)) == [("a", 0, 0, 1)]
    warehouse = Warehouse.open(spark, output)
    assert column(
        warehouse.table("fact_trip").dropDuplicates(["trip_id"]), "service_id"
    ) == [1, 1, 9]
    assert warehouse.ledger == {
        "a": {"facts": warehouse.table("fact_trip").count(), "rejected": 1}
    }
    assert column(warehouse.read(REJECTED_TRIPS), "reason") == ["payment_fk"]


def test_zone_upsert_handles_out_of_order_revisions_across_runs(spark, deliver, output):
    newer_revisions = [
        (7, 1, datetime(2024, 3, 1), "East", "N/A"),
        (8, 0, datetime(2024, 3, 1), "East", "No id"),
    ]
    older_revisions = [
        (9, 1, datetime(2024, 2, 1), "West", "Quay"),
        (10, 5, datetime(2024, 2, 1), "West", "Mill"),
    ]
    with stopped_before_saving(rewrite_is_copied):
        upsert_zone_dimension(spark, deliver(zone_revisions=newer_revisions), output)
    for _ in range(2):
        merged_df = upsert_zone_dimension(
            spark, deliver(zone_revisions=older_revisions), output
        )
        assert sorted(
            to_tuples(merged_df.where("action <> 'unchanged'").drop("city"))
        ) == [
            (1, "Unknown", "East", "updated"),
            (5, "Mill", "West", "inserted"),
        ]
    warehouse = Warehouse(spark, output)
    assert_same_rows(
        warehouse.table("dim_dropoff_location"), warehouse.table("dim_pickup_location")
    )
    assert to_tuples(
        warehouse.read(REJECTED_REVISIONS).select("revision_id", "reason")
    ) == [(8, "id_positive")]


@pytest.mark.parametrize("moment", [rewrite_is_staged, rewrite_is_copied])
def test_hourly_summary_counts_out_of_order_files_exactly_once(
    spark, deliver, output, moment
):
    refresh_hourly_summary(spark, deliver(SECOND_BATCH), output)
    february_files = list_parquet_files(
        output, "summary/hourly_summary/year_month=202402"
    )
    folder = deliver(FIRST_BATCH + SECOND_BATCH)
    with stopped_before_saving(moment):
        refresh_hourly_summary(spark, folder, output)
    for _ in range(2):
        assert_matches_crosscheck(
            refresh_hourly_summary(spark, folder, output),
            refresh_hourly_summary,
            folder,
        )
    assert (
        list_parquet_files(output, "summary/hourly_summary/year_month=202402")
        == february_files
        != []
    )


def test_hourly_summary_from_warehouse_reflects_reissued_files(spark, deliver, output):
    reissued_trips = [make_trip(source_file="b", total_amount=99.0)]
    folder = deliver(FIRST_BATCH + SECOND_BATCH, trip_reissues=reissued_trips)
    build_warehouse(Inputs(spark, folder), output)
    refresh_hourly_summary(spark, output, output)
    replace_reissued_files(spark, folder, output)
    folder = deliver(FIRST_BATCH + reissued_trips)
    for _ in range(2):
        assert_matches_crosscheck(
            refresh_hourly_summary(spark, output, output),
            refresh_hourly_summary,
            folder,
        )

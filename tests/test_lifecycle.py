"""Test warehouse archiving, compaction, publishing and streaming ingestion, and their interaction with later loads."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_crosscheck, assert_same_rows, column, to_tuples
from tests.made_up import append_input_file, make_message, make_trip
from tests.stops import rewrite_is_copied, rewrite_is_staged, stopped_before_saving
from tripmart import Inputs, Star, Warehouse
from tripmart.analytics.standard import january_days, revenue_rollup
from tripmart.operators import ordered_parts
from tripmart.quality.reconcile import audit_warehouse_tables, reconcile_warehouse
from tripmart.streaming.feed_facts import stream_feed_into_warehouse
from tripmart.warehouse import archive
from tripmart.warehouse.archive import archive_old_facts
from tripmart.warehouse.compaction import compact_fact_table
from tripmart.warehouse.incremental import (
    load_files_incrementally,
    replace_reissued_files,
)
from tripmart.warehouse.load import build_warehouse
from tripmart.warehouse.publishing import publish_warehouse_catalog
from tripmart.warehouse.tables import (
    ARCHIVED_FACTS,
    ARCHIVED_HOURS,
    REJECTED_FEED_TRIPS,
    UnfinishedLoadError,
)

FIRST_BATCH = [
    make_trip("2024-01-20", source_file="a"),
    make_trip(source_file="a"),
    make_trip("2024-02-05", source_file="a"),
]
SECOND_BATCH = [
    make_trip("2024-02-05", source_file="b"),
    make_trip("2024-01-02", source_file="b"),
    make_trip("2024-03-01", source_file="b"),
]
REISSUED_BATCH = [
    make_trip("2024-01-20", source_file="b", total_amount=50.0),
    make_trip("2024-03-09", source_file="b"),
]


def list_data_files(output: str) -> list[Path]:
    files = Path(output, "warehouse/fact_trip").rglob("part-*.parquet")
    return sorted(file for file in files if pq.read_metadata(file).num_rows)


def assert_warehouse_consistent(spark, folder: str, output: str) -> None:
    assert all(column(reconcile_warehouse(spark, folder, output), "balanced"))
    assert audit_warehouse_tables(spark, output).where("violations > 0").collect() == []


def test_archiving_recovers_from_failures_without_data_loss_or_duplicates(
    spark, deliver, output, monkeypatch
):
    folder = deliver(FIRST_BATCH + SECOND_BATCH, trip_reissues=REISSUED_BATCH)
    expected_facts = build_warehouse(Inputs(spark, folder), output).facts_of().toArrow()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="nothing has been removed"
    ):
        patch.setattr(archive, "hold_same_rows", lambda *_: False)
        archive_old_facts(spark, output, cutoff=date(2024, 4, 1))
    for failure_point in rewrite_is_staged, rewrite_is_copied:
        with stopped_before_saving(failure_point):
            archive_old_facts(spark, output, cutoff=date(2024, 1, 15))
    for cutoff in date(2024, 2, 1), date(2024, 1, 5):
        assert_matches_crosscheck(
            archive_old_facts(spark, output, cutoff=cutoff), archive_old_facts, folder
        )
    warehouse = Warehouse.open(spark, output)
    assert_same_rows(warehouse.facts_of(), expected_facts)
    for table in ARCHIVED_HOURS, ARCHIVED_FACTS:
        assert column(warehouse.archived(table), "time_id") == [1, 2, 3]
    assert Star.of(spark, output).period.start == date(2024, 2, 1)

    replace_reissued_files(spark, folder, output)
    assert column(january_days(spark, output), "total_revenue") == [50]
    assert_warehouse_consistent(spark, folder, output)
    archived_df = (
        archive_old_facts(spark, output)
        .where("store = 'archive'")
        .select("source_file", "first_time_id")
    )
    assert sorted(to_tuples(archived_df)) == [("a", 2), ("a", 3), ("b", 3)]
    assert column(
        Warehouse.open(spark, output).archived(ARCHIVED_HOURS), "time_id"
    ) == [1, 2, 3]


def test_compaction_sorts_each_month_across_files_of_target_size(
    spark, usual_tables, output
):
    expected_facts = (
        build_warehouse(Inputs(spark, usual_tables), output).facts_of().toArrow()
    )
    target_bytes = 100_000
    for failure_point in (lambda state: state.get("swap")), (
        lambda state: state == {"swap": None}
    ):
        with stopped_before_saving(failure_point):
            compact_fact_table(spark, output, target_bytes=target_bytes)
    with pytest.raises(UnfinishedLoadError):
        Warehouse.open(spark, output)
    files = list_data_files(output)
    report = compact_fact_table(spark, output, target_bytes=target_bytes).collect()
    assert list_data_files(output) == files and sum(
        month_stats.files_after for month_stats in report
    ) == len(files)

    for month_stats in report:
        month_files = [
            file
            for file in files
            if f"2024-{month_stats.month:02d}" in file.parent.name
        ]
        rows = [
            row
            for file in month_files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [(row["pickup_location_id"], row["time_id"]) for row in rows]
        assert sort_keys == sorted(sort_keys) and {
            row["pickup_date"].month for row in rows
        } == {month_stats.month}
        assert (len(rows), sum(row["total_amount"] for row in rows)) == (
            month_stats.trip_count,
            month_stats.total_revenue,
        )
        file_sizes = [file.stat().st_size for file in month_files]
        assert (
            sum(file_sizes) == month_stats.bytes_after
            and max(file_sizes) <= 2 * target_bytes
        )
        assert 1 < len(month_files) <= 1 + 2 * sum(file_sizes) / target_bytes
    assert_same_rows(Warehouse.open(spark, output).facts_of(), expected_facts)
    assert_matches_crosscheck(
        revenue_rollup(spark, output), revenue_rollup, usual_tables
    )


def test_compaction_bounds_sort_partition_size_regardless_of_file_size(
    spark, deliver, output, monkeypatch
):
    trips = [
        make_trip(f"2024-01-{1 + i * 7 % 31:02d}", total_amount=20 + i / 100)
        for i in range(3000)
    ]
    warehouse = build_warehouse(Inputs(spark, deliver(trips)), output)
    expected_facts = warehouse.facts_of().toArrow()
    expected_schema = spark.read.parquet(str(list_data_files(output)[0])).schema
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    original_sort = dataframe_cls.sortWithinPartitions

    def spy_on_sort(df, *sort_cols):
        partition_sizes.extend(
            column(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", spy_on_sort)
    monkeypatch.setattr(ordered_parts, "ROWS_PER_SORT", 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        compact_fact_table(
            spark,
            output,
            target_bytes=sum(file.stat().st_size for file in list_data_files(output))
            // 2,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = list_data_files(output)
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    sort_keys = [
        (row["pickup_location_id"], row["time_id"], row["trip_id"]) for row in rows
    ]
    assert (
        len(files) == 2
        and sort_keys == sorted(sort_keys)
        and max(partition_sizes) <= 600
    )
    assert spark.read.parquet(str(files[0])).schema == expected_schema
    assert_same_rows(Warehouse.open(spark, output).facts_of(), expected_facts)


def test_incremental_loads_and_reissues_work_after_compaction(spark, deliver, output):
    assert column(
        compact_fact_table(spark, deliver(FIRST_BATCH + SECOND_BATCH), output),
        "files_after",
    ) == [1, 1, 1]
    late_batch = [make_trip("2024-03-20", source_file="c")]
    folder = deliver(
        FIRST_BATCH + SECOND_BATCH + late_batch, trip_reissues=REISSUED_BATCH
    )
    load_files_incrementally(spark, folder, output)
    files_before = list_data_files(output)
    assert to_tuples(
        compact_fact_table(spark, output).select("files_before", "files_after")
    ) == [(1, 1), (1, 1), (2, 1)]
    assert len(set(files_before) & set(list_data_files(output))) == 2

    assert_matches_crosscheck(
        replace_reissued_files(spark, folder, output), replace_reissued_files, folder
    )
    assert_warehouse_consistent(spark, folder, output)
    assert_matches_crosscheck(
        revenue_rollup(spark, output),
        revenue_rollup,
        deliver(FIRST_BATCH + REISSUED_BATCH + late_batch),
    )


def test_published_catalog_reflects_each_load_in_other_sessions(
    spark, deliver, tmp_path
):
    output = str(tmp_path / "odd [1] 100%")
    other_session = spark.newSession()
    spark.sql("CREATE DATABASE published")
    spark.range(7).write.saveAsTable("published.dim_time")
    catalog_rows = publish_warehouse_catalog(
        spark, deliver(FIRST_BATCH), output, "published"
    ).collect()
    assert (
        publish_warehouse_catalog(spark, output, database="published").collect()
        == catalog_rows
    )
    column_metadata = {row[:2]: row[2:] for row in catalog_rows}
    assert len(column_metadata) == 36 and column_metadata[
        "fact_trip", "fare_amount"
    ] == ("decimal(10,2)", "Metered fare", 3)
    assert column_metadata["dim_time", "day_of_week"] == (
        "smallint",
        "1 for Monday to 7 for Sunday",
        3,
    )
    [backup_table] = [
        table.name
        for table in other_session.catalog.listTables("published")
        if "replaced" in table.name
    ]
    assert other_session.table(f"published.{backup_table}").count() == 7

    assert other_session.table("published.fact_trip").count() == 3
    for trips in FIRST_BATCH + SECOND_BATCH, []:
        build_warehouse(Inputs(spark, deliver(trips)), output)
        assert other_session.table("published.fact_trip").count() == len(trips)
    assert compact_fact_table(spark, output).collect() == []


def test_feed_trip_keeps_id_across_corrections_and_is_restored_after_full_load(
    spark, deliver, output
):
    def ingest_messages(*messages: dict) -> list[tuple]:
        append_input_file(folder, "trip_feed", list(messages))
        stream_feed_into_warehouse(spark, folder, output)
        feed_facts_df = (
            Warehouse.open(spark, output).table("fact_trip").where("trip_id > 3")
        )
        return to_tuples(feed_facts_df.select("trip_id", "time_id", "total_amount"))

    folder = deliver(FIRST_BATCH)
    assert ingest_messages(make_message(1, 1, 1)) == [(4, 1, 13)]
    assert (
        ingest_messages(
            make_message(2, 1, 3, fare_amount=0.0),
            make_message(3, 50_000, 1, vendorid=9),
        )
        == []
    )
    assert ingest_messages(
        make_message(4, 1, 2),
        make_message(5, 1, 4, pickup="2024-01-01", total_amount=20.0),
    ) == [(4, 4, 20)]
    assert column(
        Warehouse.open(spark, output).read(REJECTED_FEED_TRIPS), "reason"
    ) == ["service_fk"]
    assert column(january_days(spark, output), "total_revenue") == [13, 13, 20]
    assert_warehouse_consistent(spark, folder, output)

    assert (
        build_warehouse(Inputs(spark, folder), output).table("fact_trip").count() == 3
    )
    assert [total_amount for _, _, total_amount in ingest_messages()] == [20]

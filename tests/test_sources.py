"""Tests for reading the supported input formats and for crash-safe table writes."""

from __future__ import annotations

import csv
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_tuples
from tests.made_up import EDGE_CASE_ZONES
from tests.stops import rewrite_is_copied, rewrite_is_staged, stopped_before_saving
from tripmart import Inputs
from tripmart.sources.csv_files import read_zone_csv, write_csv_file
from tripmart.sources.inputs import MissingInputsError
from tripmart.sources.journal import Journal
from tripmart.sources.monthly_files import read_monthly_files
from tripmart.sources.schemas import BIGINT, RAW_TRIPS_SCHEMA, TEXT, struct
from tripmart.sources.scratch import create_local_table, materialize, get_shared_folder
from tripmart.sources.table_folder import Table, TableFolder

AMOUNTS_TABLE = Table(
    "amounts", struct(name=TEXT, amount=BIGINT), partition_by=("name",)
)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_zone_text_round_trips_through_csv(spark, tmp_path, line_end, encoding):
    path = tmp_path / "zone_lookup.csv"
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["Zone", "remark", "LocationID", "Borough"])
        writer.writerows(
            (zone, "ignored", location_id, borough)
            for location_id, borough, zone in EDGE_CASE_ZONES
        )
    expected = [
        (location_id, borough, zone or None)
        for location_id, borough, zone in EDGE_CASE_ZONES
    ]
    assert to_tuples(Inputs(spark, str(tmp_path)).table("zone_lookup")) == expected


def test_zone_csv_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("LocationID,Zone\n1,Harbour\n")
    with pytest.raises(ValueError, match="lacks borough"):
        read_zone_csv(spark, str(tmp_path / "zones.csv"))


def test_monthly_files_may_differ_in_column_names_order_and_types(spark, tmp_path):
    pickup_time = datetime(2024, 3, 10, 2, 30)
    columns_by_file = {
        "a.parquet": {
            "VendorID": pa.array([2], pa.int32()),
            "tpep_pickup_datetime": [pickup_time],
            "Extra": ["x"],
        },
        "b.parquet": {
            "TPEP_PICKUP_DATETIME": [pickup_time.replace(tzinfo=UTC)],
            "passenger_count": [3],
            "vendorid": [1.0],
        },
        "c.parquet": {
            "vendorid": ["one"],
            "passenger_count": ["2"],
            "tpep_pickup_datetime": [str(pickup_time)],
        },
    }
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    trips = read_monthly_files(
        spark, [str(tmp_path / name) for name in columns_by_file]
    )
    assert trips.schema.simpleString() == RAW_TRIPS_SCHEMA.simpleString()
    assert to_tuples(
        trips.select(
            "source_file", "vendorid", "tpep_pickup_datetime", "passenger_count"
        )
    ) == [
        ("a.parquet", 2, pickup_time, None),
        ("b.parquet", 1, pickup_time, 3.0),
        ("c.parquet", None, pickup_time, 2.0),
    ]


def test_all_missing_inputs_are_reported_in_one_error(spark, tmp_path):
    (tmp_path / "trips_2024-02.parquet").touch()
    with pytest.raises(MissingInputsError) as exc_info:
        Inputs(spark, str(tmp_path)).require(
            "raw_trips", "zone_lookup", "payment_codes"
        )
    names = sorted(Path(path).name for path in exc_info.value.missing)
    assert names == ["*2024-01.parquet", "*2024-03.parquet", "zone_lookup.parquet"]


def test_csv_write_preserves_order_across_partitions_and_overwrites_existing_file(
    spark, tmp_path
):
    write_csv_file(spark.range(5000), str(tmp_path), "ids.csv")
    write_csv_file(spark.range(1000, numPartitions=13), str(tmp_path), "ids.csv")
    assert (tmp_path / "ids.csv").read_text().splitlines() == [
        "id",
        *map(str, range(1000)),
    ]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["ids.csv"]


def test_partition_overwrite_clears_targets_without_new_rows_and_keeps_other_partitions(
    spark, output
):
    folder = TableFolder(spark, output)
    partitions = ["", "007", "a/b=c %41", "kept", "renewed"]
    folder.replace(
        AMOUNTS_TABLE,
        create_local_table(
            spark, [(name, 1) for name in partitions], AMOUNTS_TABLE.schema
        ),
    )
    assert sorted(to_tuples(folder.read(AMOUNTS_TABLE, partitions[:3]))) == [
        (name, 1) for name in partitions[:3]
    ]
    folder.replace(
        AMOUNTS_TABLE,
        create_local_table(spark, [("renewed", 2)], AMOUNTS_TABLE.schema),
        [*partitions[:3], "renewed", "absent"],
    )
    assert sorted(to_tuples(folder.read(AMOUNTS_TABLE))) == [
        ("kept", 1),
        ("renewed", 2),
    ]


def test_append_ignores_temporary_files_from_crashed_write(spark, output):
    stale_task_dir = Path(
        output, "amounts/_temporary/0/task_202401010000_0001_m_000000/name=a"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"amount": [1]}), stale_task_dir / "part-0.parquet")
    folder = TableFolder(spark, output)
    folder.append(
        AMOUNTS_TABLE, create_local_table(spark, [("a", 1)], AMOUNTS_TABLE.schema)
    )
    assert to_tuples(folder.read(AMOUNTS_TABLE)) == [("a", 1)]


@pytest.mark.parametrize(
    ("moment", "amount", "note"),
    [(rewrite_is_staged, 1, None), (rewrite_is_copied, 2, True)],
)
def test_interrupted_rewrite_is_atomic_with_its_journal_entry(
    spark, output, moment, amount, note
):
    folder = TableFolder(spark, output)
    folder.replace(
        AMOUNTS_TABLE,
        create_local_table(spark, [("a", 1), ("b", 1)], AMOUNTS_TABLE.schema),
    )
    doubled = folder.read(AMOUNTS_TABLE, ["a"]).selectExpr(
        "name", "2 * amount AS amount"
    )
    with stopped_before_saving(moment):
        folder.rewrite({AMOUNTS_TABLE: doubled}, ["a"], doubled=True)
    if note:
        # Simulate a crash after Spark deleted the old partition but before it moved the new one into place.
        folder.replace(
            AMOUNTS_TABLE, create_local_table(spark, [], AMOUNTS_TABLE.schema), ["a"]
        )

    resumed = TableFolder(spark, output).resume()
    assert sorted(to_tuples(resumed.read(AMOUNTS_TABLE))) == [("a", amount), ("b", 1)]
    assert resumed.journal.notes.get("doubled") is note


def test_journal_rejects_second_concurrent_writer(spark, output):
    first = Journal(spark, output)
    second = Journal(spark, output)
    first.update(writer="first")
    with pytest.raises(FileExistsError):
        second.update(writer="second")
    assert Journal(spark, output).notes == {"writer": "first"}


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

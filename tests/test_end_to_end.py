"""End-to-end tests of the pipeline and CLI, from monthly files in their published format to CSV results."""

from __future__ import annotations

import csv
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_tuples, run_sql
from tests.made_up import make_trip
from tests.stops import stopped_before_saving
from tripmart import Inputs, Star
from tripmart.catalogue import JOBS
from tripmart.cli import main
from tripmart.crosscheck import crosscheck_sql
from tripmart.exports.results import REPORT_CATALOGUE, export_results
from tripmart.plans.end_to_end import run_end_to_end
from tripmart.sources import csv_files

TLC_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_resumed_run_skips_completed_stages_and_writes_correct_results(
    spark, awkward_tables, output, caplog
):
    with stopped_before_saving(lambda updates: "last_trip_id" in updates):
        run_end_to_end(spark, awkward_tables, output)
    with caplog.at_level(logging.INFO, "tripmart.plans"):
        counts = to_tuples(run_end_to_end(spark, awkward_tables, output))
        assert to_tuples(run_end_to_end(spark, awkward_tables, output)) == counts
    skipped_stages = [
        message.split()[-1]
        for message in caplog.messages
        if message.startswith("Keeping")
    ]
    assert skipped_stages == ["clean", "clean", "load", "export"]
    Path(output, "results/result_q1.csv").write_text("")
    assert to_tuples(run_end_to_end(spark, awkward_tables, output)) == counts

    for number, question in REPORT_CATALOGUE.items():
        expected = run_sql(awkward_tables, crosscheck_sql(question.report))
        expected_rows = [
            ["" if value is None else str(value) for value in row]
            for row in to_tuples(expected)
        ]
        assert read_csv(Path(output, f"results/result_q{number}.csv")) == [
            expected.column_names,
            *expected_rows,
        ]


def test_changed_input_reruns_clean_stage(spark, deliver, output):
    for num_trips in 1, 2:
        counts_df = run_end_to_end(
            spark, deliver([make_trip()] * num_trips), output, stages=["clean"]
        )
        assert to_tuples(counts_df) == [(1, "clean", num_trips, num_trips)]


def test_cli_processes_published_files_stage_by_stage(spark, tmp_path, output, capsys):
    for month in "2025-06", "2025-07":
        trips = pa.Table.from_pylist(
            [
                make_trip(f"{month}-04 10:00", payment_type=2),
                make_trip(fare_amount=-3.0),
            ]
        )
        published = trips.drop_columns(
            ["source_file", "surcharge_amount"]
        ).rename_columns(TLC_COLUMN_NAMES)
        pq.write_table(published, tmp_path / f"cab_trips_{month}.parquet")
    (tmp_path / "city_zone_lookup.csv").write_text(
        '"LocationID","Borough","Zone"\n1,"N/A","Pier, East"\n2,"A","B"\n'
    )
    args = [
        "run_end_to_end",
        str(tmp_path),
        "--output-dir",
        output,
        "--period",
        "2025-06-01/2025-08-01",
        "--strict",
    ]

    assert main([*args, "--stages", "load"]) == main([*args, "--stages", "export"]) == 1
    assert [
        main([*args, "--stages", stage]) for stage in ("clean", "load", "export")
    ] == [0, 0, 0]
    assert Path(output, "results/result_q9.csv").read_text().splitlines() == [
        "borough,zone,trip_count,total_revenue,trip_count_rank",
        'Unknown,"Pier, East",2,26.00,1',
    ]

    assert main(["january_days", output, "--month", "7", "--csv-dir", output]) == 0
    assert read_csv(Path(output, "january_days.csv"))[1:] == [
        ["2025-07-04", "1", "13.00", "1.00", "2.00"]
    ]
    assert (
        main(
            [
                "adhoc_star_sql",
                output,
                "--statement",
                "SELECT payment_type FROM dim_payment",
            ]
        )
        == 0
    )
    assert "Voided trip" in capsys.readouterr().out


def test_large_result_is_written_as_part_files(spark, deliver, output, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_SINGLE_FILE_ROWS", 2)
    assert (
        main(["export_flat_trips", deliver([make_trip()] * 3), "--csv-dir", output])
        == 0
    )
    [part_file] = Path(output, "export_flat_trips").glob("*.csv")
    assert [row[0] for row in read_csv(part_file)] == ["month", "1", "1", "1"]


def test_multiple_zone_files_are_rejected(spark, tmp_path):
    for name in "old_zone_lookup.csv", "new_zone_lookup.csv":
        (tmp_path / name).write_text("LocationID,Borough,Zone\n")
    with pytest.raises(ValueError, match="several zone files"):
        Inputs(spark, str(tmp_path)).table("zone_lookup")


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)])
def test_every_command_prints_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: tripmart" in capsys.readouterr().out


@pytest.mark.parametrize("numbers", [range(1, 12), [2, 1, *range(3, 13)]])
def test_incomplete_or_out_of_order_catalogue_is_rejected(
    spark, empty_tables, output, numbers
):
    with pytest.raises(ValueError, match="exactly the questions 1 to 12"):
        export_results(
            Star.of(spark, empty_tables),
            output,
            {number: REPORT_CATALOGUE[number] for number in numbers},
        )

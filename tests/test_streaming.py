"""Arrival order, batch sizes and stops do not change what a stream ends up with."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import assert_matches_crosscheck, column, to_tuples
from tests.made_up import append_input_file, make_message, make_trip
from tests.stops import (
    INJECTED_FAILURE_MESSAGE,
    rewrite_is_staged,
    stopped_before_saving,
)
from tripmart.catalogue import JOBS_BY_TOPIC
from tripmart.streaming.boards import (
    stream_daily_top_zones,
    stream_sliding_borough_revenue,
)
from tripmart.streaming.facts import stream_load_facts
from tripmart.streaming.feed_counts import stream_feed_health
from tripmart.streaming.feed_revisions import (
    stream_feed_corrections,
    stream_feed_upsert,
)
from tripmart.streaming.runner import Pace, StreamJob
from tripmart.streaming.spells import stream_zone_busy_spells


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Streams"], ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_repeated_one_give_the_batch_result(
    spark, tmp_path, output, monkeypatch, job
):
    tables = made_up.awkward_tables(seed=2)
    arriving = {name: tables.pop(name) for name in ("raw_trips", "trip_feed")}
    folder = made_up.write_inputs(
        tmp_path / "inputs",
        **tables,
        **{name: rows[::3] for name, rows in arriving.items()},
    )
    for name, rows in arriving.items():
        append_input_file(folder, name, rows[1::3])
        append_input_file(folder, name, rows[2::3])
    run = StreamJob.run

    def run_until_the_second_batch_is_written(self, stream, apply_batch, **options):
        def apply_and_stop(batch, batch_id):
            apply_batch(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        run(self, stream, apply_and_stop, **options)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(StreamJob, "run", run_until_the_second_batch_is_written)
        job(spark, folder, output, Pace(files_per_batch=1))
    assert_matches_crosscheck(job(spark, folder, output), job, folder)


def test_a_late_trip_joins_two_spells_across_the_turn_of_the_month(
    spark, deliver, output
):
    folder = deliver([make_trip("2024-01-31 23:45"), make_trip("2024-02-01 00:15")])
    assert stream_zone_busy_spells(spark, folder, output).count() == 2
    append_input_file(folder, "raw_trips", [make_trip("2024-02-01 00:00")])
    spells = to_tuples(stream_zone_busy_spells(spark, folder, output))
    assert spells == [
        (1, datetime(2024, 1, 31, 23, 45), datetime(2024, 2, 1, 0, 15), 3)
    ]


def test_a_voided_trip_stays_deleted_and_other_blocks_are_not_even_read(
    spark, deliver, output
):
    folder = deliver(
        trip_feed=[make_message(1, trip_ref=1, revision=1), make_message(2, 50_000, 1)]
    )
    assert column(stream_feed_upsert(spark, folder, output), "trip_ref") == [1, 50_000]
    # Deliberately corrupted, so that any batch which reads it fails.
    [other_block] = Path(output, "live_trips/current_trips/block=5").glob("*.parquet")
    content = other_block.read_bytes()
    other_block.write_bytes(b"not Parquet")

    for late in make_message(3, 1, 3, fare_amount=0.0), make_message(4, 1, 2):
        append_input_file(folder, "trip_feed", [late, make_message(5, 90_000, 1)])
        stream_feed_upsert(spark, folder, output)
    other_block.write_bytes(content)
    assert column(stream_feed_upsert(spark, folder, output), "trip_ref") == [
        50_000,
        90_000,
    ]


def test_the_pairs_of_one_hot_trip_are_made_by_several_tasks(spark, deliver, output):
    folder = deliver(
        trip_feed=[make_message(number, 1, 1 + number % 2) for number in range(1200)]
    )
    pairs = stream_feed_corrections(spark, folder, output)
    assert (
        pairs.count()
        == pairs.dropDuplicates(["old_message_id", "new_message_id"]).count()
        == 600**2
    )
    files = Path(output, "live_corrections/corrections").rglob("*.parquet")
    per_task = [pq.read_metadata(file).num_rows for file in files]
    assert max(per_task) < 0.6 * 600**2


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (stream_load_facts, [1, 2, 3]),
        (stream_sliding_borough_revenue, [3, 1, 2]),
        (stream_daily_top_zones, [2, 3, 1]),
        (stream_zone_busy_spells, [3, 2, 1]),
    ],
)
def test_monthly_files_of_different_layouts_give_the_batch_result(
    spark, deliver, tmp_path, output, job, order
):
    def trips_of(month: int) -> list[dict]:
        changes = {
            "source_file": f"cabs 100%_2024-0{month}.parquet",
            "tip_amount": None if month == 1 else 2.0,
        }
        return [
            make_trip(f"2024-0{month}-10 12:00", **changes),
            make_trip("2024-01-10 12:05", **changes),
        ]

    layouts = {
        month: pa.Table.from_pylist(trips_of(month)).drop_columns("source_file")
        for month in order
    }
    layouts[1] = layouts[1].drop_columns("tip_amount")
    riders = pa.array([1, 1], pa.int32())
    layouts[2] = (
        layouts[2]
        .drop_columns("passenger_count")
        .append_column("Passenger_Count", riders)
    )
    layouts[3] = (
        layouts[3]
        .select(layouts[3].column_names[::-1])
        .append_column("airport_fee", pa.array([1.75, 0.0]))
    )
    published = tmp_path / "published"
    for name, rows in made_up.LOOKUPS.items():
        made_up.write_rows(published / f"{name}.parquet", name, rows)
    for arriving in order[:1], order[1:]:
        for month in arriving:
            pq.write_table(
                layouts[month], published / trips_of(month)[0]["source_file"]
            )
        result = job(spark, str(published), output)
    assert_matches_crosscheck(
        result, job, deliver([row for month in order for row in trips_of(month)])
    )


def test_messages_logged_by_a_stopped_batch_still_count_as_new(spark, deliver, output):
    folder = deliver(trip_feed=[make_message(1, 1, 1)] * 2)
    with stopped_before_saving(rewrite_is_staged):
        stream_feed_health(spark, folder, output)
    append_input_file(folder, "trip_feed", [make_message(1, 1, 1)])
    assert to_tuples(
        stream_feed_health(spark, folder, output).select("row_count", "message_count")
    ) == [(3, 1)]


def test_published_monthly_files_are_loaded_as_they_land(spark, tmp_path, output):
    (tmp_path / "zone_lookup.csv").write_text(
        "LocationID,Borough,Zone\n1,North,Harbour\n2,North,Market\n"
    )
    names = ["cabs+vans 2024-01.parquet", "cabs+vans 2024-02.parquet"]
    published = pa.Table.from_pylist([make_trip(passenger_count=2)]).drop_columns(
        ["source_file", "surcharge_amount"]
    )
    for count, name in enumerate(names, 1):
        pq.write_table(
            published.rename_columns({"vendorid": "VendorID"}), tmp_path / name
        )
        assert (
            column(stream_load_facts(spark, str(tmp_path), output), "source_file")
            == names[:count]
        )


def test_a_paced_stream_keeps_running_and_sets_bad_trips_aside(spark, deliver, output):
    folder = deliver([make_trip(), make_trip(vendorid=9)])
    first_commit = Path(output, "live_facts/_checkpoint/commits/0")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_load_facts, spark, folder, output, Pace(every="1 second")
        )
        while not (running.done() or first_commit.exists()):
            time.sleep(0.2)
        [query] = spark.streams.active
        assert not query.awaitTermination(2)
        query.stop()
    assert column(running.result(), "trip_count") == [1]
    assert column(
        spark.read.parquet(f"{output}/live_facts/rejected_trips"), "reason"
    ) == ["service_fk"]

"""Tests that partitioned writes do not buffer a task's rows in memory."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow as pa

from tests.compare import to_tuples
from tripmart.sources.schemas import BIGINT, struct
from tripmart.sources.table_folder import Table, TableFolder

MONTHLY_TABLE = Table("by_month", struct(id=BIGINT, month=BIGINT), ("month",))


def test_task_writes_to_all_partitions_before_input_is_exhausted(spark, output):
    def generate_batches_then_count_files(_):
        for _ in range(3):
            yield pa.record_batch(
                {"id": range(12_000), "month": list(range(1, 13)) * 1000}
            )
        deadline = time.monotonic() + 20
        while (
            len(files := list(Path(output).rglob("part-*"))) < 12
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield pa.record_batch({"id": [len(files)], "month": [0]})

    folder = TableFolder(spark.newSession(), output)
    df = folder.spark.range(1, numPartitions=1).mapInArrow(
        generate_batches_then_count_files, MONTHLY_TABLE.schema
    )
    folder.replace(MONTHLY_TABLE, df)
    assert (
        to_tuples(folder.read(MONTHLY_TABLE, [0])) == [(12, 0)]
        and folder.read(MONTHLY_TABLE).count() == 36_001
    )


def test_no_rows_are_lost_when_partitions_exceed_concurrent_writer_limit(spark, output):
    folder = TableFolder(spark, output)
    folder.replace(
        MONTHLY_TABLE,
        spark.range(400, numPartitions=1).selectExpr("id", "id % 40 AS month"),
    )
    assert sorted(to_tuples(folder.read(MONTHLY_TABLE))) == [
        (row_id, row_id % 40) for row_id in range(400)
    ]

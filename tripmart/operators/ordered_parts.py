"""Build sorted partitions that are too large to sort efficiently in a single task.

Rows take several times more space during a sort than on disk, so they are first sorted in small range partitions
(runs). Adjacent runs are then shuffled together as compressed Arrow batches, and only the batches need ordering.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SORT = 500_000


def repartition_sorted(
    rows: DataFrame, row_count: int, num_partitions: int, order_by: Sequence[str]
) -> DataFrame:
    """Sort rows globally into ``num_partitions`` partitions. Rows with equal sort keys are sorted by a single task."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run_id = TaskContext.get().partitionId()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch_index, batch in enumerate(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {
                    "run": [run_id],
                    "place": [batch_index],
                    "content": [sink.getvalue().to_pybytes()],
                }
            )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["content"]:
                yield from pa.ipc.open_stream(payload.as_py())

    runs_per_partition = max(math.ceil(row_count / num_partitions / ROWS_PER_SORT), 1)
    sorted_runs = rows.repartitionByRange(
        num_partitions * runs_per_partition, *order_by
    ).sortWithinPartitions(*order_by)
    serialized = sorted_runs.mapInArrow(
        serialize_batches, "run long, place long, content binary"
    )
    repartitioned = serialized.repartitionById(
        num_partitions, F.expr(f"int(run DIV {runs_per_partition})")
    )
    return repartitioned.sortWithinPartitions("run", "place").mapInArrow(
        deserialize_batches, rows.schema
    )

"""Global ranking and rank-range joins, used to apply a histogram-based plan to individual rows."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import Batches, map_batches
from tripmart.llm.tables import create_literal_table
from tripmart.sources.scratch import materialize

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id above them.
ROW_OFFSET_BITS = 33


def with_global_rank(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` column in the given sort order.

    Range partitioning avoids skew, however many rows share the leading sort columns. Rows that tie on all columns
    are ordered by source partition id, so they can also be split across tasks. Range boundaries are sampled, so the
    rows are materialized to keep the ranks stable. One count per partition is collected and broadcast.
    """
    partitioned_df = rows.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*order_by, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(*order_by, "origin").drop("origin")
    indexed_df = materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id()),
        compression="zstd",
    )
    indexed_df = indexed_df.withColumn("stretch", F.shiftright("rank", ROW_OFFSET_BITS))
    partition_sizes = sorted(indexed_df.groupBy("stretch").count().collect())
    first_ranks = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        {
            "stretch": partition_id,
            "shift": first_rank - (partition_id << ROW_OFFSET_BITS),
        }
        for (partition_id, _), first_rank in zip(partition_sizes, first_ranks)
    ]
    joined_df = indexed_df.join(
        F.broadcast(
            create_literal_table(rows.sparkSession, offsets, "stretch long, shift long")
        ),
        "stretch",
    )
    return joined_df.selectExpr(*rows.columns, "rank + shift AS rank")


def join_rank_ranges(rows: DataFrame, rank_ranges: dict[str, np.ndarray]) -> DataFrame:
    """Join each row to the range containing its ``rank``, adding that range's integer columns.

    The ranges must be sorted by ``first_rank``. They are broadcast, so the caller must limit their number.
    """
    broadcast_ranges = rows.sparkSession.sparkContext.broadcast(rank_ranges)

    def append_range_columns(batches: Batches) -> Batches:
        for batch in batches:
            range_indices = (
                np.searchsorted(
                    broadcast_ranges.value["first_rank"],
                    batch["rank"].to_numpy(),
                    "right",
                )
                - 1
            )
            for name, values in broadcast_ranges.value.items():
                batch = batch.append_column(
                    name, pa.array(values[range_indices], pa.int64())
                )
            yield batch

    output_fields = [*rows.dtypes, *((name, "long") for name in rank_ranges)]
    return map_batches(
        rows,
        append_range_columns,
        ", ".join(f"{name} {dtype}" for name, dtype in output_fields),
    )

"""Assign consecutive row numbers to Parquet rows without a full shuffle.

A row's position is the row count of all preceding files plus its index within its own file. This is independent of
the row's values and of how Spark splits the scan, so a retried task assigns the same numbers.

When rows are excluded, the remaining rows keep their positions, except that trailing rows are renumbered to fill
the gaps. Only the gaps and those trailing rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.running_totals import cumulative_sum, with_running_total
from tripmart.sources.scratch import materialize

# At two longs per file, the broadcast is 64 MB at this limit. Above it, the rows are shuffled by file.
MAX_BROADCAST_FILES = 4_000_000

# Maximum number of positions sorted by a single task.
POSITIONS_PER_SLICE = 4_000_000


def with_row_address(parquet_df: DataFrame) -> DataFrame:
    """Add the ``file_path`` and ``row_index`` metadata columns to a DataFrame read directly from Parquet."""
    return parquet_df.selectExpr("*", "_metadata.file_path", "_metadata.row_index")


class RowPositions:
    """1-based row positions across a set of Parquet files. All inputs need the columns from ``with_row_address``."""

    def __init__(self, all_rows: DataFrame, size: str = "count(*)") -> None:
        """``all_rows`` may be pre-aggregated by ``file_path`` if the ``size`` aggregate gives each file's row count."""
        row_counts = all_rows.groupBy("file_path").agg(F.expr(size).alias("size"))
        self._files = materialize(
            row_counts.withColumn(
                "last_position", cumulative_sum("size", [], ["file_path"])
            )
        )
        offsets = self._files.selectExpr(
            "xxhash64(file_path) AS file_key",
            "last_position - size + 1 AS first_position",
        )
        self._starts = (
            F.broadcast(offsets)
            if self._files.count() <= MAX_BROADCAST_FILES
            else offsets
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the ``position`` column to any subset of the rows."""
        with_offsets = rows.join(self._starts, F.expr("xxhash64(file_path) = file_key"))
        return with_offsets.selectExpr(
            "* EXCEPT (file_key, first_position)",
            "first_position + row_index AS position",
        )

    def staying(self, retained_rows: DataFrame, retained_count: int) -> DataFrame:
        """Return the retained rows whose ``position`` is at most ``retained_count`` and so needs no renumbering."""
        return self.placed(retained_rows).where(f"position <= {retained_count}")

    def moving(
        self, retained_rows: DataFrame, retained_count: int, left_out: DataFrame
    ) -> DataFrame:
        """Give each trailing retained row the ``position`` of a ``left_out`` row, scanning only the trailing files."""
        tail_files = self._files.where(f"last_position > {retained_count}")
        first_file, total_count = tail_files.agg(
            F.min("file_path"), F.max("last_position")
        ).first()
        tail_rows = self.placed(
            retained_rows.where(F.col("file_path") >= first_file)
        ).where(f"position > {retained_count}")
        position_mapping = _plan_gap_fills(
            self.placed(left_out).select("position"),
            retained_count,
            total_count or retained_count,
        )
        return (
            tail_rows.join(position_mapping, "position")
            .drop("position")
            .withColumnRenamed("new_position", "position")
        )


def _plan_gap_fills(
    gaps: DataFrame, retained_count: int, total_count: int
) -> DataFrame:
    """Map the n-th occupied ``position`` above ``retained_count`` to the n-th gap, returned as ``new_position``."""
    tail_positions = gaps.sparkSession.range(retained_count + 1, total_count + 1).toDF(
        "position"
    )
    unpaired = gaps.where(f"position <= {retained_count}").union(
        tail_positions.join(gaps, "position", "left_anti")
    )
    unpaired = unpaired.selectExpr(
        "position",
        f"position > {retained_count} AS moves",
        f"position DIV {POSITIONS_PER_SLICE} AS slice",
    )
    if total_count - retained_count <= POSITIONS_PER_SLICE:
        ranked = unpaired.withColumn(
            "running_total", cumulative_sum("1", ["moves"], ["position"])
        )
    else:
        ranked = with_running_total(unpaired, ["moves"], ["position"], "1")
    pairs = ranked.groupBy("running_total").agg(F.max("position"), F.min("position"))
    return pairs.drop("running_total").toDF("position", "new_position")

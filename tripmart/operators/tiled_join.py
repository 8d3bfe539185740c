"""A salted inner join for keys that may be skewed on both sides.

Spark splits skewed partitions based on input size, so a key with modest input but huge output stays in one task.
This join counts the rows per key first, then splits each hot key's cross product into tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize

# Approximate number of rows per tile from each side of the join.
TILE_SIDE = 256


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equivalent to ``left.join(right, keys)``. The salt is a row hash, so rows should be distinct to spread evenly."""
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    tile_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(is_left) / {TILE_SIDE}) AS tile_rows"),
        F.expr(f"ceil(count_if(NOT is_left) / {TILE_SIDE}) AS tile_columns"),
    )
    hot_keys = broadcast_if_small(
        materialize(tile_counts.where("tile_rows * tile_columns > 1"))
    )
    tile_keys = [*keys, "tile_row", "tile_column"]
    # Without an explicit partition count, AQE would coalesce the tiles again because their input is small.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce({salt_col}s, 1)")),
            )
            .withColumn(
                replica_col,
                F.expr(f"explode(sequence(0, coalesce({replica_col}s, 1) - 1))"),
            )
            .select(*df.columns, salt_col, replica_col)
            .repartition(num_partitions, *tile_keys)
        )

    joined = salt_and_replicate(left, "tile_row", "tile_column").join(
        salt_and_replicate(right, "tile_column", "tile_row").hint("merge"), tile_keys
    )
    return joined.drop("tile_row", "tile_column")

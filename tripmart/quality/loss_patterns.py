"""Root-cause analysis of rows dropped by cleaning, by source file, vendor, code, zone and hour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import PICKUP_COLUMN, is_clean
from tripmart.functions.exact import exact_ratio
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import materialize_with_metrics

ATTRIBUTES = (
    "source_file",
    "vendorid",
    "store_and_fwd_flag",
    "payment_type",
    "pulocationid",
    "dolocationid",
    "hour",
)

# Minimum support: a pattern must cover at least 1/N of all dropped rows.
MIN_SUPPORT_ONE_IN = 1000


def dropped_row_patterns(
    spark: SparkSession, source: str | Inputs, min_lift: int = 2, min_dropped: int = 10
) -> DataFrame:
    """Find the minimal value combinations whose drop rate is at least ``min_lift`` times the overall drop rate.

    A pattern fixes the values of the columns named in ``attributes``, treating null as a value. It must cover at least
    ``min_dropped`` dropped rows and 0.1% of all dropped rows. The search is level-wise, as in Apriori: a pattern is
    counted only if every sub-pattern with one fewer condition meets minimum support and is below ``min_lift``.
    """
    inputs = Inputs.of(spark, source)
    trips = inputs.table("raw_trips").withColumn(
        "hour", F.expr(f"smallint(hour({PICKUP_COLUMN}))")
    )
    counts = trips.groupBy(*ATTRIBUTES).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if(NOT {is_clean(inputs.period)}) AS dropped_count"),
    )
    counts, (total_rows, total_dropped) = materialize_with_metrics(
        counts, "nvl(sum(row_count), 0)", "nvl(sum(dropped_count), 0)"
    )
    observed = f"dropped_count * {total_rows}BD"
    expected = f"row_count * {total_dropped}BD"

    high_lift_dfs, frontier = [], None
    for size in range(1, len(ATTRIBUTES) + 1):
        patterns, (frontier_count,) = materialize_with_metrics(
            _count_candidate_patterns(counts, size, frontier)
            .where(
                f"dropped_count >= {min_dropped} AND dropped_count * {MIN_SUPPORT_ONE_IN} >= {total_dropped}"
            )
            .withColumn("stands_out", F.expr(f"{observed} >= {min_lift} * {expected}")),
            "count_if(NOT stands_out)",
        )
        high_lift_dfs.append(patterns.where("stands_out"))
        frontier = broadcast_if_small(
            patterns.where("NOT stands_out").select("pattern")
        )
        if frontier_count <= size:
            break
    attribute_names = [
        F.when(_is_bit_set("chosen", bit), name) for bit, name in enumerate(ATTRIBUTES)
    ]
    return reduce(DataFrame.union, high_lift_dfs).select(
        F.concat_ws(",", *attribute_names).alias("attributes"),
        *ATTRIBUTES,
        "row_count",
        "dropped_count",
        exact_ratio(observed, expected).alias("lift"),
    )


def _count_candidate_patterns(
    counts: DataFrame, size: int, frontier: DataFrame | None
) -> DataFrame:
    """Count patterns of ``size`` whose sub-patterns are all in ``frontier``. ``chosen`` is their attribute bitmask."""
    masks = [_to_bitmask(bits) for bits in combinations(range(len(ATTRIBUTES)), size)]
    hashes = {
        f"hash_{bit}": F.xxhash64(F.lit(name), name)
        for bit, name in enumerate(ATTRIBUTES)
    }
    df = (
        counts.withColumns(hashes)
        .withColumn("chosen", F.explode(F.lit(masks)))
        .withColumn("rest", F.col("chosen"))
    )
    for _ in range(size if frontier is not None else 0):
        # Each iteration checks one sub-pattern, omitting the lowest bit of `chosen` that has not been omitted yet.
        df = df.withColumns(
            {
                "part": F.expr("chosen ^ (rest & -rest)"),
                "rest": F.expr("rest & (rest - 1)"),
            }
        )
        df = df.join(frontier, _pattern_hash("part") == F.col("pattern"), "left_semi")
    values = [
        F.when(_is_bit_set("chosen", bit), F.col(name)).alias(name)
        for bit, name in enumerate(ATTRIBUTES)
    ]
    sums = [F.sum(name).alias(name) for name in ("row_count", "dropped_count")]
    return df.groupBy(_pattern_hash("chosen").alias("pattern"), "chosen", *values).agg(
        *sums
    )


def _pattern_hash(mask: str) -> Column:
    """Return a 64-bit hash of a row's values for the attributes selected by the ``mask`` column."""
    return F.expr(
        " ^ ".join(
            f"IF({mask} & {1 << bit} > 0, hash_{bit}, 0)"
            for bit in range(len(ATTRIBUTES))
        )
    )


def _is_bit_set(mask: str, bit: int) -> Column:
    return F.expr(f"{mask} & {1 << bit} > 0")


def _to_bitmask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)

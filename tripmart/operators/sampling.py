"""Deterministic, exact-size sampling that depends on row values and a seed, never on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.running_totals import with_running_total
from tripmart.operators.sizing import broadcast_if_small, prefilter_by_keys
from tripmart.sources.scratch import materialize

# Approximate size limit for one chunk of a row's duplicates and for one slice of sampling keys.
ROWS_PER_PIECE = 100_000

# Initial oversampling margin, in standard deviations. It yields too few candidates about once in 10 ** 15 times.
FIRST_MARGIN = 8.0

ROW_HASH_COLUMNS = ("hash_0", "hash_1")


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / one_in) of the n rows in each stratum, adding ``stratum_size`` and ``weight``.

    Every row, including each duplicate, gets a hash-based sampling key (``ticket``) between 0 and 1, and the lowest
    keys are selected. Selection runs on 128-bit row hashes, so only sampled rows are shuffled with all their columns.
    The strata columns must not be null.
    """
    null_mask = F.array(*map(F.isnull, rows.columns))
    hashed = rows.withColumns(
        {
            name: F.xxhash64(F.lit(name), null_mask, *rows.columns)
            for name in ROW_HASH_COLUMNS
        }
    )
    sample_keys = materialize(
        _select_sample_keys(
            hashed.select(*strata, *ROW_HASH_COLUMNS), strata, one_in, seed
        )
    )

    # The first copy's key can be computed from the row alone. Only rows selected through a later copy need a lookup.
    thresholds = materialize(
        sample_keys.groupBy(*strata).agg(F.max("ticket").alias("cut"))
    )
    first_copy_matches = hashed.join(
        broadcast_if_small(thresholds), list(strata)
    ).where(_sampling_key(seed, F.lit(1)) <= F.col("cut"))
    later_copy_matches = prefilter_by_keys(
        hashed,
        materialize(sample_keys.where("copy > 1").select(*ROW_HASH_COLUMNS)),
        ROW_HASH_COLUMNS,
    )
    sampled = (
        first_copy_matches.drop("cut")
        .unionByName(later_copy_matches)
        .distinct()
        .join(sample_keys.drop(*strata), list(ROW_HASH_COLUMNS))
    )
    return sampled.selectExpr(
        *rows.columns, "stratum_size", "stratum_size / quota AS weight"
    )


def _select_sample_keys(
    hashes: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Select the lowest sampling keys in each stratum, ranking only the candidates below a threshold."""
    stratum_sizes = hashes.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    quotas = materialize(
        stratum_sizes.withColumn(
            "quota", F.expr(f"(stratum_size + {one_in - 1}) DIV {one_in}")
        )
    )
    sampling_keys = _with_sampling_keys(hashes, seed).join(
        broadcast_if_small(quotas), list(strata)
    )

    margin = FIRST_MARGIN
    while True:
        candidates = materialize(
            sampling_keys.where(
                f"ticket * stratum_size < quota + {margin} * (sqrt(quota) + {margin})"
            )
        )
        candidate_counts = quotas.join(
            candidates.groupBy(*strata).count(), list(strata), "left"
        )
        if candidate_counts.where("coalesce(count, 0) < quota").isEmpty():
            break
        margin = 2 * margin + 1

    sliced = candidates.withColumn(
        "slice", F.expr(f"floor(ticket * stratum_size / {ROWS_PER_PIECE})")
    )
    return with_running_total(sliced, strata, ["ticket", *ROW_HASH_COLUMNS], "1").where(
        "running_total <= quota"
    )


def _with_sampling_keys(hashes: DataFrame, seed: int) -> DataFrame:
    """Assign a sampling key to each copy of a row.

    Duplicates are counted before the shuffle and numbered after it. Heavily duplicated rows are split across
    partitions to avoid skew.
    """
    hash_counts = hashes.groupBy(*hashes.columns).agg(F.count("*").alias("copies"))
    chunk_starts = F.explode(F.expr(f"sequence(1L, copies, {ROWS_PER_PIECE}L)"))
    unskewed = hash_counts.where(f"copies <= {ROWS_PER_PIECE}").withColumn(
        "first_copy", F.expr("1L")
    )
    skewed = hash_counts.where(f"copies > {ROWS_PER_PIECE}").withColumn(
        "first_copy", chunk_starts
    )
    rebalanced = skewed.repartition(
        hashes.sparkSession.sparkContext.defaultParallelism, *skewed.columns
    )
    copy_number = F.explode(
        F.expr(
            f"sequence(first_copy, least(first_copy + {ROWS_PER_PIECE - 1}, copies))"
        )
    )
    return (
        unskewed.union(rebalanced)
        .withColumn("copy", copy_number)
        .withColumn("ticket", _sampling_key(seed, F.col("copy")))
    )


def _sampling_key(seed: int, copy_number: Column) -> Column:
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *ROW_HASH_COLUMNS, copy_number.cast("long")), 11
        )
        / 2**53
    )

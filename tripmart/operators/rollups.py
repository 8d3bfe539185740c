"""Rollup helpers for hierarchical subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Like ``rollup``, but return a grand total even for empty input, as standard SQL does and Spark does not.

    Keys must not be null. ``rollup`` expands each row once per level, so pass pre-aggregated input.
    """
    # An all-null placeholder row forces a grand total. Aggregates ignore its nulls, and its own groups are dropped.
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select()
    rolled_up = (
        df.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(*measures, F.grouping(keys[0]).alias("is_total"))
    )
    return rolled_up.where(f"is_total = 1 OR {keys[0]} IS NOT NULL").drop("is_total")


def rollup_without_total(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Like ``rollup``, but omit the grand total, so the first key is the highest level."""
    return df.groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)


def rollup_level_name(keys: Sequence[str], level_names: Sequence[str]) -> Column:
    """Label a rollup row by its number of non-null keys: ``level_names[0]`` for none, and so on."""
    cases = " ".join(
        f"WHEN {key} IS NULL THEN '{name}'" for key, name in zip(keys, level_names)
    )
    return F.expr(f"CASE {cases} ELSE '{level_names[len(keys)]}' END")


def file_report_level() -> Column:
    """Build the ``report_level`` column that distinguishes per-file rows from the total in a ``source_file`` rollup."""
    return rollup_level_name(["source_file"], ["total", "file"]).alias("report_level")

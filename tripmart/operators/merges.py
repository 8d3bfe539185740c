"""Merge incremental updates into existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_sum(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, summing each non-key column of ``updates`` over both inputs. Null keys compare equal."""
    sums = [
        F.sum(column).alias(column) for column in updates.columns if column not in keys
    ]
    return (
        existing.select(*updates.columns).unionByName(updates).groupBy(*keys).agg(*sums)
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``updates`` plus the ``existing`` rows with no matching key. Keys must not be null."""
    return existing.join(updates, list(keys), "left_anti").unionByName(
        updates.select(*existing.columns)
    )

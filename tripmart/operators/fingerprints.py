"""Order-independent checksums for comparing tables without shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Build an aggregate of the row count and the sum of row hashes. Unlike with XOR, duplicates do not cancel out."""
    # xxhash64 skips nulls, so hash the null mask as well.
    row_hash = F.xxhash64(F.array(*map(F.isnull, columns)), *columns)
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


def hold_same_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> bool:
    left_fingerprint, right_fingerprint = (
        left.select(fingerprint(columns))
        .union(right.select(fingerprint(columns)))
        .collect()
    )
    return left_fingerprint == right_fingerprint

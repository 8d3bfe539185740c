"""Join optimizations for small tables, each guarded by a check of the table's size on disk.

A ``scan_df`` must be a direct file scan, with at most filters and derived columns applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.files import Folder

MAX_BROADCAST_BYTES = 16 * 2**20


def fits(scan_df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files total at most ``max_bytes``. False if there are none, as the size is unknown."""
    files = scan_df.inputFiles()
    sizes = (Folder(scan_df.sparkSession, unquote(uri)).size(".") for uri in files)
    return bool(files) and all(
        total_bytes <= max_bytes for total_bytes in accumulate(sizes)
    )


def broadcast_if_small(scan_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small. Otherwise Spark shuffles it and splits skewed partitions."""
    return F.broadcast(scan_df) if fits(scan_df, MAX_BROADCAST_BYTES) else scan_df


def prefilter_by_keys(
    rows: DataFrame, scan_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reduce a later shuffle with a broadcast semi join against ``scan_df`` if it is small; otherwise keep all rows."""
    return (
        rows.join(F.broadcast(scan_df), list(keys), "left_semi")
        if fits(scan_df, MAX_BROADCAST_BYTES)
        else rows
    )

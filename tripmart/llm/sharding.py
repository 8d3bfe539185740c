"""Assign documents to shards of near-equal byte size, keeping exact duplicates in the same shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.best_fit import best_fit_decreasing, find_min_capacity
from tripmart.llm.ranking import with_global_rank, join_rank_ranges
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize

# A key collision is harmless: the two texts would just share a shard.
GROUP_KEY_COLUMNS = ["size", "text_hash"]


def assign_shards(
    documents: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Pack groups of identical texts into shards using best-fit decreasing bin packing.

    Pass either the shard ``capacity`` in bytes, to use as few shards as the heuristic can, or the number of
    ``shards``, to search for the capacity that balances them. Groups are never split: a group that exceeds the
    capacity gets its own shard, and trailing shards stay empty if there are too few groups.

    Returns ``doc_id``, ``size`` (the text's UTF-8 byte length plus one for a separator), ``text_crc32``, ``shard``
    and ``slot``, the document's consecutive zero-based position in its shard. Duplicates get adjacent slots.

    No text is shuffled, and only the histogram of group sizes is collected. A corpus of B bytes has at most
    sqrt(2 B) distinct sizes: 15 million at 100 TB, and usually a hundredth of that.

    Null text is treated as empty. Every row gets a slot, including duplicate rows and rows with a null id. Ties are
    broken by text hash and then ``doc_id``, so the result is independent of row order. Empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    fingerprints_df = materialize(
        documents.selectExpr(
            "doc_id", "binary(coalesce(text, '')) AS content"
        ).selectExpr(
            "doc_id",
            "length(content) + 1L AS size",
            "crc32(content) AS text_crc32",
            "xxhash64(content) AS text_hash",
        )
    )
    groups_df = fingerprints_df.groupBy(GROUP_KEY_COLUMNS).agg(
        F.sum("size").alias("group_size")
    )
    groups_df = with_global_rank(groups_df, F.desc("group_size"), *GROUP_KEY_COLUMNS)
    groups_df = materialize(
        join_rank_ranges(groups_df, _plan_shards(groups_df, capacity, shards)).select(
            *GROUP_KEY_COLUMNS, "shard"
        )
    )
    ranked_df = with_global_rank(
        fingerprints_df.join(groups_df, GROUP_KEY_COLUMNS),
        "shard",
        "text_hash",
        "size",
        "doc_id",
    )
    shard_offsets_df = materialize(
        ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return ranked_df.join(broadcast_if_small(shard_offsets_df), "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "int(shard) AS shard",
        "rank - first_rank AS slot",
    )


def _plan_shards(
    groups_df: DataFrame, capacity: int | None, shards: int | None
) -> dict[str, np.ndarray]:
    size_counts = (
        groups_df.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    histogram = np.column_stack([column.to_numpy() for column in size_counts.columns])
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    _, counts, shard_ids = np.fromiter(placements, (np.int64, 3)).T
    return {"first_rank": np.cumsum(counts) - counts, "shard": shard_ids}

"""Find the few duplicate hashes in a very large collection, such as the signatures of an entire corpus.

Storing one hash per Spark row would add several times its size in overhead. Instead, hashes are packed by bucket for
the shuffle, and only the duplicates are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripmart.llm.batches import (
    Batches,
    RaggedArray,
    column_names,
    distinct,
    map_batches,
)
from tripmart.llm.tables import get_shuffle_partitions

# A record's integer metadata fields and its uint64 hashes.
HashRecord = tuple[Sequence[int], np.ndarray]

# These limit memory usage in the packing and sorting tasks, respectively.
HASHES_PER_BATCH = 1_000_000
HASHES_PER_BUCKET = 2_000_000

# Splitting a chunk into more buckets than this would leave too few hashes per row. Above this limit, each bucket is
# split again after the shuffle, and Spark's external sort groups the rows of each sub-bucket.
MAX_SHUFFLED_BUCKETS = 8192

# A hash that occurs at least this many times in one chunk is treated as a hot key.
HOT_HASH_THRESHOLD = 4

PACKED_SCHEMA = "bucket int, holders binary, counts binary, hashes binary"


class _HashChunk(NamedTuple):
    """A chunk of hashes. ``owners`` maps each hash to its row of record metadata in ``holders``."""

    holders: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


def shared_hashes(
    df: DataFrame,
    holdings: Callable[[Batches], Iterable[HashRecord]],
    metadata_columns: Sequence[str],
    estimated_hashes: int,
) -> DataFrame:
    """Return the record's metadata columns and the ``hash`` for every occurrence of a duplicated hash.

    ``estimated_hashes`` is the approximate total number of hashes and determines the bucket count. Hot hashes are
    salted to avoid skew: each chunk sends its occurrences to a randomly offset bucket, and only a sentinel to the
    unsalted bucket, so that single occurrences in other chunks are still detected as duplicates.

    A retried task must produce the same chunks, so the input must be materialized or sorted within partitions.
    """
    required_buckets = -(-estimated_hashes // HASHES_PER_BUCKET)
    buckets = min(
        max(get_shuffle_partitions(df.sparkSession), required_buckets),
        MAX_SHUFFLED_BUCKETS,
    )
    packed_df = map_batches(
        df, partial(_bucket_hashes, holdings=holdings, buckets=buckets), PACKED_SCHEMA
    )
    packed_df = packed_df.repartitionById(buckets, "bucket")
    if required_buckets > buckets:
        packed_df = map_batches(
            packed_df,
            partial(_rebucket_hashes, buckets=-(-required_buckets // buckets)),
            PACKED_SCHEMA,
        )
        packed_df = packed_df.sortWithinPartitions("bucket")
    columns = [*metadata_columns, "hash"]
    return map_batches(
        packed_df,
        partial(_filter_shared_hashes, columns=columns),
        ", ".join(f"{name} long" for name in columns),
    )


def _bucket_hashes(
    batches: Batches, holdings: Callable[[Batches], Iterable[HashRecord]], buckets: int
) -> Batches:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for metadata, owner_indices, hashes in _iter_hash_chunks(holdings(batches)):
        hot_indices = _find_hot_hash_indices(hashes)
        hot_hashes = distinct(hashes[hot_indices])
        hashes = np.append(hashes, hot_hashes)
        owner_indices = np.pad(
            owner_indices, (0, len(hot_hashes)), constant_values=len(metadata)
        )
        # Add the sentinel as an extra metadata row, flagged in an extra column.
        metadata = np.pad(metadata, (0, 1))
        metadata[-1, -1] = 1
        bucket_ids = hashes % buckets
        bucket_ids[hot_indices] = (
            bucket_ids[hot_indices] + int(rng.integers(buckets))
        ) % buckets
        yield _pack_by_bucket(_HashChunk(metadata, owner_indices, hashes), bucket_ids)


def _rebucket_hashes(batches: Batches, buckets: int) -> Batches:
    for batch in filter(len, batches):
        chunk = _unpack_batches([batch])
        yield _pack_by_bucket(chunk, (chunk.hashes >> 32) % buckets)


def _filter_shared_hashes(batches: Batches, columns: Sequence[str]) -> Batches:
    batch_slices = (
        batch.slice(start, end - start)
        for batch in filter(len, batches)
        for start, end in pairwise(_find_run_boundaries(batch["bucket"].to_numpy()))
    )
    for _, bucket_slices in groupby(
        batch_slices, lambda batch_slice: batch_slice["bucket"][0]
    ):
        metadata, owner_indices, hashes = _unpack_batches(list(bucket_slices))
        sort_order = np.argsort(hashes)
        equals_next = np.diff(hashes[sort_order]) == 0
        duplicate_indices = np.sort(
            sort_order[np.r_[False, equals_next] | np.r_[equals_next, False]]
        )
        *metadata_arrays, is_sentinel = metadata[owner_indices[duplicate_indices]].T
        duplicates = pa.table(
            [*metadata_arrays, hashes[duplicate_indices].view(np.int64)], columns
        )
        yield from duplicates.filter(is_sentinel == 0).to_batches(100_000)


def _pack_by_bucket(chunk: _HashChunk, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack a chunk into one row per bucket, storing each record's metadata once with its hash count in that bucket."""
    sort_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    hashes = chunk.hashes[sort_order]
    owner_indices = chunk.owners[sort_order]
    bucket_ids = bucket_ids[sort_order]
    rows = []
    for start, end in pairwise(_find_run_boundaries(bucket_ids).tolist()):
        run_boundaries = _find_run_boundaries(owner_indices[start:end])
        columns = (
            chunk.holders[owner_indices[start + run_boundaries[:-1]]],
            np.diff(run_boundaries).astype(np.int32),
            hashes[start:end],
        )
        rows.append((bucket_ids[start], *(column.tobytes() for column in columns)))
    bucket_column, *binary_columns = zip(*rows)
    return pa.record_batch(
        [np.array(bucket_column, np.int32), *map(pa.array, binary_columns)],
        column_names(PACKED_SCHEMA),
    )


def _unpack_batches(batches: Sequence[pa.RecordBatch]) -> _HashChunk:
    metadata, counts, hashes = (
        np.concatenate(
            [RaggedArray.of_bytes(batch[name]).values for batch in batches]
        ).view(dtype)
        for name, dtype in (
            ("holders", np.int64),
            ("counts", np.int32),
            ("hashes", np.uint64),
        )
    )
    return _HashChunk(
        metadata.reshape(len(counts), -1), _expand_owner_indices(counts), hashes
    )


def _iter_hash_chunks(holdings: Iterable[HashRecord]) -> Iterator[_HashChunk]:
    def build_chunk(records: list[HashRecord]) -> _HashChunk:
        metadata, hash_arrays = zip(*records)
        return _HashChunk(
            np.array(metadata, np.int64),
            _expand_owner_indices(list(map(len, hash_arrays))),
            np.concatenate(hash_arrays),
        )

    buffer, hash_count = [], 0
    for record in holdings:
        buffer.append(record)
        hash_count += len(record[1])
        if hash_count >= HASHES_PER_BATCH:
            yield build_chunk(buffer)
            buffer, hash_count = [], 0
    if hash_count:
        yield build_chunk(buffer)


def _expand_owner_indices(counts: Sequence[int]) -> np.ndarray:
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def _find_hot_hash_indices(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    shifted_hashes = sorted_hashes[HOT_HASH_THRESHOLD - 1 :]
    hot_hashes = distinct(
        shifted_hashes[shifted_hashes == sorted_hashes[: len(shifted_hashes)]]
    )
    return np.flatnonzero(pc.is_in(hashes, pa.array(hot_hashes)))


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )

"""Write a corpus as token ids in the exact order a trainer will read it."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import (
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
    train_dictionary,
)

from tripmart.llm.batches import Batches, column_names, map_batches, slice_text_batches
from tripmart.llm.feistel import FeistelPermutation
from tripmart.llm.tables import get_shuffle_partitions, select_document_texts
from tripmart.llm.token_shards import MANIFEST_FILE, Manifest, shard_writer
from tripmart.llm.tokens import encoder_for, resolve_vocabulary_path
from tripmart.operators.running_totals import with_range_slice, with_running_total
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.files import Folder, literal
from tripmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

END_TOKEN = "<|endoftext|>"

# Tokens are written to disk three times (scratch table, shuffle, shards), and Spark's default codecs barely shrink them.
COMPRESSION_LEVEL = 6
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": COMPRESSION_LEVEL,
}

# Approximate upper limit on the bytes a task sorts and writes, unless a single shard is larger.
BYTES_PER_RANGE = 256 * 2**20

TOKENISED_SCHEMA = (
    "doc_id long, task int, run long, tokens_before long, n_tokens long, ids binary"
)
INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, n_documents long, ids_crc32 long"


def write_training_order(
    documents: DataFrame,
    output_dir: str | None = None,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise all documents, pack the tokens into sequences, shuffle them by ``key``, and write binary shards.

    Documents are concatenated into a token stream in ``doc_id`` order, each followed by the end token, which also
    pads the last sequence. A keyed Feistel permutation assigns each sequence a slot without sorting. Each task
    writes the shards for a range of slots with a fixed stride, so ``read_sequences`` can seek to any slot. Ids use
    two bytes if the vocabulary fits, otherwise four. The output is deterministic for the same documents and key.

    Returns the index, one row per sequence: ``slot``, ``sequence_id`` (its position in the stream), ``shard``,
    ``byte_offset``, ``n_tokens`` excluding padding, ``n_documents`` and the ``ids_crc32`` of the stored bytes. A
    second table, named in the manifest, holds each document's ``first_token`` and ``n_tokens`` in the stream.

    The manifest is written last as the commit marker. A folder that already has one raises ``FileExistsError``;
    an interrupted run can be retried.

    Null or empty text encodes to just the end token. Rows with duplicate or null ids are kept as separate
    documents, in unspecified relative order. Empty input produces a manifest with no shards.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("Sequences and shards cannot be empty")
    spark = documents.sparkSession
    vocabulary = resolve_vocabulary_path(vocabulary)
    folder = Folder(spark, resolve_output_folder(spark, output_dir))
    if folder.has(MANIFEST_FILE):
        raise FileExistsError(f"{folder.path} holds finished shards already")

    encoder = encoder_for(vocabulary)
    dtype = "<u2" if encoder.vocabulary_size <= 2**16 else "<u4"
    end_id = encoder.id_of(END_TOKEN) or 0
    tokenise = partial(_tokenise, vocabulary=vocabulary, end_id=end_id, dtype=dtype)
    tokenised_df = materialize(
        map_batches(select_document_texts(documents), tokenise, TOKENISED_SCHEMA),
        **COMPRESSION_OPTIONS,
    )
    token_stream_df, total_tokens = _add_token_offsets(tokenised_df)
    attempt_id = uuid.uuid4().hex[:8]
    manifest = Manifest(
        key,
        total_tokens,
        sequence_length,
        sequences_per_shard,
        dtype,
        end_id,
        f"index-{attempt_id}",
        f"documents-{attempt_id}",
    )

    token_stream_df.select("doc_id", "first_token", "n_tokens").write.parquet(
        folder / manifest.documents
    )
    zstd_dict = _build_compression_dictionary(tokenised_df)
    write_shards = partial(
        _write_shards, folder=folder.uri, manifest=manifest, phrases=zstd_dict
    )
    map_batches(
        _partition_fragments_by_slot(token_stream_df, manifest, zstd_dict),
        write_shards,
        INDEX_SCHEMA,
    ).write.parquet(folder / manifest.index)
    folder.add_text(MANIFEST_FILE, manifest.to_json())
    return spark.read.schema(INDEX_SCHEMA).parquet(literal(folder / manifest.index))


def _tokenise(batches: Batches, vocabulary: str, end_id: int, dtype: str) -> Batches:
    """Tokenise documents and label runs: adjacent rows with consecutive ids, which stay contiguous in the stream."""
    run_offset = 0
    for batch in slice_text_batches(batches):
        ids = encoder_for(vocabulary).encode(batch["text"], end_id)
        is_run_start = np.r_[
            True, np.diff(batch["doc_id"].fill_null(-(2**63)).to_numpy()) != 1
        ]
        run_index = np.cumsum(is_run_start) - 1
        flat_ids = ids.values.astype(dtype)
        buffers = [
            None,
            pa.py_buffer((ids.bounds * flat_ids.itemsize).astype(np.int32)),
            pa.py_buffer(flat_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "task": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "run": run_offset + run_index,
                "tokens_before": ids.bounds[:-1]
                - ids.bounds[:-1][is_run_start][run_index],
                "n_tokens": ids.lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )
        run_offset += len(batch)


def _add_token_offsets(tokenised_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with their ``first_token`` offset added, and the total token count.

    The running total is computed over runs. A corpus stored in id order has few, so its tokens are not shuffled here.
    """
    runs_df = tokenised_df.groupBy("task", "run").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("size")
    )
    sort_columns = ["first_id", "task", "run"]
    totals_df = with_running_total(
        with_range_slice(runs_df, [], sort_columns), [], sort_columns, "size"
    )
    run_ends_df, (total_tokens,) = materialize_with_metrics(
        totals_df.select("task", "run", "size", "running_total"), "sum(size)"
    )
    token_stream_df = tokenised_df.join(
        broadcast_if_small(run_ends_df), ["task", "run"]
    )
    return (
        token_stream_df.withColumn(
            "first_token", F.expr("running_total - size + tokens_before")
        ),
        total_tokens or 0,
    )


def _build_compression_dictionary(tokenised_df: DataFrame) -> bytes:
    """Train a zstd dictionary, since fragments are too short to compress well alone. It does not affect the output."""
    samples = [
        bytes(ids)
        for (ids,) in tokenised_df.select(F.substring("ids", 1, 4096)).take(2000)
    ]
    if sum(map(len, samples)) < 2**20:
        return b""
    return train_dictionary(
        2**17, samples, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _partition_fragments_by_slot(
    token_stream_df: DataFrame, manifest: Manifest, phrases: bytes
) -> DataFrame:
    """Split documents at sequence boundaries, partition the fragments by shard range, and sort them in write order."""
    split_documents = partial(_split_into_fragments, manifest=manifest, phrases=phrases)
    fragments_df = map_batches(
        token_stream_df.select("first_token", "ids"),
        split_documents,
        "slot long, first_token long, ids binary",
    )
    num_shards = max(manifest.shards, 1)
    shards_per_partition = max(
        BYTES_PER_RANGE // (manifest.sequences_per_shard * manifest.stride), 1
    )
    num_partitions = max(
        min(num_shards, get_shuffle_partitions(token_stream_df.sparkSession)),
        -(-num_shards // shards_per_partition),
    )
    partition_id = F.expr(
        f"int(slot DIV {manifest.sequences_per_shard} * {num_partitions} DIV {num_shards})"
    )
    return fragments_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("slot", "first_token")


def _split_into_fragments(
    batches: Batches, manifest: Manifest, phrases: bytes
) -> Batches:
    sequence_length = manifest.sequence_length
    bytes_per_token = np.dtype(manifest.dtype).itemsize
    permutation = FeistelPermutation(manifest.sequences, manifest.key)
    compressor = ZstdCompressor(COMPRESSION_LEVEL, ZstdCompressionDict(phrases))
    for batch in filter(len, batches):
        starts, payloads = [], []
        for first_token, ids in _iter_rows(batch):
            for boundary in range(
                first_token - first_token % sequence_length,
                first_token + len(ids) // bytes_per_token,
                sequence_length,
            ):
                starts.append(max(boundary, first_token))
                payloads.append(
                    ids[
                        (starts[-1] - first_token)
                        * bytes_per_token : (boundary + sequence_length - first_token)
                        * bytes_per_token
                    ]
                )
        slots = permutation.forward(np.array(starts) // sequence_length)
        compressed = pa.array(map(compressor.compress, payloads), pa.binary())
        yield pa.record_batch({"slot": slots, "first_token": starts, "ids": compressed})


def _write_shards(
    batches: Batches, folder: str, manifest: Manifest, phrases: bytes
) -> Batches:
    pad_token = np.array(manifest.end_id, manifest.dtype).tobytes()
    decompressor = ZstdDecompressor(ZstdCompressionDict(phrases))
    fragments = (
        (slot, start, decompressor.decompress(ids))
        for batch in batches
        for slot, start, ids in _iter_rows(batch)
    )
    for shard, shard_fragments in groupby(
        fragments, lambda row: row[0] // manifest.sequences_per_shard
    ):
        index_rows = []
        with shard_writer(folder, shard) as file:
            for slot, slot_fragments in groupby(shard_fragments, itemgetter(0)):
                _, starts, payloads = zip(*slot_fragments)
                num_tokens = sum(map(len, payloads)) // len(pad_token)
                record = b"".join(payloads) + pad_token * (
                    manifest.sequence_length - num_tokens
                )
                file.write(record)
                location = (
                    slot,
                    starts[0] // manifest.sequence_length,
                    shard,
                    len(index_rows) * manifest.stride,
                )
                index_rows.append(
                    (*location, num_tokens, len(payloads), zlib.crc32(record))
                )
        yield pa.record_batch(
            list(np.array(index_rows, np.int64).T), column_names(INDEX_SCHEMA)
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))

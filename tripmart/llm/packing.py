"""Pack tokenised documents into training sequences with minimal padding and no unnecessary splits."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import Batches, column_names, map_batches, slice_text_batches
from tripmart.llm.length_patterns import PackingPattern, fit_patterns, pack_residual
from tripmart.llm.ranking import with_global_rank, join_rank_ranges
from tripmart.llm.tables import select_document_texts
from tripmart.llm.tokens import encoder_for, resolve_vocabulary_path
from tripmart.sources.scratch import materialize

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)


def tokenize_into_pieces(
    documents: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split only documents longer than ``sequence_length``.

    When a document is split, the first piece holds the remainder and all others are full length. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (the token offset within the document), ``length``, ``ids_crc32`` and the token
    ``ids``, encoded as little-endian uint32 values.

    Null or empty text produces one piece containing only ``end_id``. Every row is treated as a separate document,
    including duplicate rows and rows with a null id.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenize = partial(
        _tokenize_and_split,
        vocabulary=resolve_vocabulary_path(vocabulary),
        sequence_length=sequence_length,
        end_id=end_id,
    )
    return map_batches(select_document_texts(documents), tokenize, PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based with no gaps.

    Only the length histogram is collected to the driver. Packing patterns of a few lengths each are fitted to it by
    non-negative least squares and rounded, and the residual pieces are packed by best fit; ``by_pattern`` records
    which method was used. Each piece's position is then derived from its global rank by length, so pieces of the
    same length do not have to be processed in a single task.

    Any ``tokenize_into_pieces`` columns in the input are retained: drop ``ids`` if only the layout is needed.
    Ties are broken by ``doc_id`` and ``piece``, so the layout is independent of row order. Empty input returns no
    rows. Raises ``ValueError`` if a length is null or outside the range 1 to ``sequence_length``.
    """
    piece_columns = [
        name for name in column_names(PIECES_SCHEMA) if name in pieces.columns
    ]
    materialized_df = materialize(pieces.select(piece_columns), compression="zstd")
    histogram = np.zeros(sequence_length + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    for length, count in materialized_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces are empty or longer than {sequence_length} tokens"
            )
        histogram[length] = count
    fitted_patterns, residual = fit_patterns(histogram)
    assigned_df = join_rank_ranges(
        with_global_rank(materialized_df, "length", "doc_id", "piece"),
        _build_rank_ranges([*fitted_patterns, *pack_residual(residual)]),
    )
    return assigned_df.selectExpr(
        *piece_columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    ).withColumn(
        "by_pattern",
        F.col("sequence_id") < sum(pattern.repeats for pattern in fitted_patterns),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, and ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: str, sequence_length: int, end_id: int
) -> Batches:
    for batch in slice_text_batches(batches):
        pieces = []
        for row_index, token_ids in enumerate(
            encoder_for(vocabulary).encode(batch["text"], end_id)
        ):
            end_offsets = range(
                (len(token_ids) - 1) % sequence_length + 1,
                len(token_ids) + 1,
                sequence_length,
            )
            for piece_index, (start, end) in enumerate(pairwise([0, *end_offsets])):
                pieces.append(
                    (
                        row_index,
                        piece_index,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        row_indices, piece_indices, starts, lengths, token_bytes = zip(*pieces)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, token_bytes), pa.int64()),
                "ids": pa.array(token_bytes, pa.binary()),
            }
        )


def _build_rank_ranges(patterns: list[PackingPattern]) -> dict[str, np.ndarray]:
    """Build one rank range per length in each pattern. There are at most a few patterns per possible length."""
    placements, first_sequence = [], 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            placements.append(
                (length, first_sequence, offset, per_sequence, per_sequence * repeats)
            )
            offset += length * per_sequence
        first_sequence += repeats
    _, first_sequences, offsets, per_sequence_counts, range_sizes = (
        np.array(sorted(placements), np.int64).reshape(-1, 5).T
    )
    return {
        "first_rank": np.cumsum(range_sizes) - range_sizes,
        "first_sequence": first_sequences,
        "first_offset": offsets,
        "per_sequence": per_sequence_counts,
    }

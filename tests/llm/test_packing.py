from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text
from tripmart.llm.length_patterns import fit_repeats, fit_patterns, pack_residual
from tripmart.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tripmart.llm.queries import pattern_packing
from tripmart.llm.tokens import resolve_vocabulary_path

ROWS = [(doc_id, generate_text(doc_id, doc_id * 13 % 70)) for doc_id in range(300)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_patterns_use_every_piece_once_and_never_overflow(counts):
    histogram = np.array([0, *counts])
    patterns, residual = fit_patterns(histogram)
    packed_counts = np.zeros_like(histogram)
    for lengths, repeats in [*patterns, *pack_residual(residual)]:
        assert sum(lengths) <= len(counts) and repeats > 0
        np.add.at(packed_counts, list(lengths), repeats)
    assert packed_counts.tolist() == histogram.tolist()
    assert all(
        sum(lengths) == len(counts) and len(lengths) <= 3 for lengths, _ in patterns
    )


def test_fit_repeats_reconstructs_histogram_of_known_patterns():
    pattern_counts = {(9, 7, 0): 500, (11, 3, 2): 120, (6, 6, 4): 70}
    histogram = sum(
        np.bincount(pattern, minlength=17) * repeats
        for pattern, repeats in pattern_counts.items()
    )
    histogram[0] = 0
    triples, repeats = fit_repeats(histogram)
    assert np.bincount(triples.ravel(), np.repeat(repeats, 3), 17)[1:] == pytest.approx(
        histogram[1:], abs=0.1
    )


def test_packing_is_near_optimal_for_billions_of_documents():
    lengths = np.random.default_rng(0).lognormal(5, 0.9, 200_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths, minlength=513) * 100_000
    patterns, residual = fit_patterns(histogram)
    num_sequences = sum(repeats for _, repeats in [*patterns, *pack_residual(residual)])
    assert num_sequences <= 1.001 * (histogram @ np.arange(513)) / 512
    assert residual.sum() < 0.3 * histogram.sum()


def test_sequences_contain_every_token_exactly_once(spark):
    rows = ROWS + edge_case_rows()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        piece_starts = [0, *range(len(token_ids) % 128 or 128, len(token_ids), 128)]
        for piece, (start, piece_tokens) in enumerate(
            zip(piece_starts, np.split(token_ids, piece_starts[1:]))
        ):
            expected[
                doc_id,
                piece,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens),
                piece_tokens.tobytes(),
            ] += 1

    packed_df = pack_pieces(tokenize_into_pieces(documents(spark, rows), 128), 128)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert Counter((*piece[:5], bytes(piece.ids)) for piece in pieces) == expected
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    for sequence_id, sequence_pieces in groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        sequence_bytes = b""
        for piece in sequence_pieces:
            assert piece.offset * 4 == len(sequence_bytes)
            sequence_bytes += piece.ids
        assert (
            sequences[sequence_id].ids == sequence_bytes
            and len(sequence_bytes) <= 4 * 128
        )


def test_packing_is_independent_of_row_order(spark):
    forward_df, reversed_df = (
        pack_pieces(tokenize_into_pieces(documents(spark, rows), 128), 128)
        for rows in (ROWS, ROWS[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_corpus_packs_densely_and_mostly_by_pattern(spark, usual_tables):
    metric_exprs = [
        "count(DISTINCT sequence_id)",
        "ceil(sum(length) / 2048)",
        "avg(int(by_pattern))",
    ]
    num_sequences, lower_bound, pattern_fraction = (
        pattern_packing(spark, usual_tables).selectExpr(metric_exprs).first()
    )
    assert num_sequences <= lower_bound + 1 and pattern_fraction > 0.7


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="longer than 16"):
        pack_pieces(tokenize_into_pieces(documents(spark, ROWS[:5])), 16)

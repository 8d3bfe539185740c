"""Represent passages as TF-IDF vectors and fit a latent space with a distributed randomised SVD.

Passages are stored as a matrix of term ids with one row per passage, padded with ``PADDING_TERM``. Terms are
deduplicated within each row so that a heavily repeated word cannot dominate the vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.llm.batches import (
    Batches,
    RaggedArray,
    distinct,
    hash_words,
    map_batches,
    sum_arrays,
    slice_text_batches,
)

# Words are hashed into a fixed vocabulary, which bounds the size of everything this module collects or broadcasts.
TERM_BITS = 15
PADDING_TERM = 2**TERM_BITS
TERM_DTYPE = np.min_scalar_type(PADDING_TERM)

PASSAGE_WORDS = 32

# Number of passages a task projects per batch.
PASSAGE_BATCH_SIZE = 25_000

# Extra columns in the random test matrix beyond the number of latent dimensions.
OVERSAMPLING = 8

# Number of matrix rows gathered and summed per batch, small enough to stay in the CPU cache.
GATHER_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF weights (computed over passages) and term vectors already scaled by those weights."""

    weights: np.ndarray
    term_vectors: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        return _sparse_matmul(passages, self.term_vectors)

    def mass(self, passages: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage before projection."""
        return np.square(self.weights[passages]).sum(axis=1)

    def shared_mass(
        self, passages: np.ndarray, other_passages: np.ndarray
    ) -> np.ndarray:
        """Return the exact row-wise dot product of ``passages`` and ``other_passages``."""
        is_shared = np.zeros(passages.shape, bool)
        for terms in other_passages.T:
            is_shared |= passages == terms[:, None]
        return self.mass(np.where(is_shared, passages, PADDING_TERM))


def hash_normalised_words(texts: pa.Array) -> RaggedArray:
    """Hash whitespace-separated words after lowercasing them and removing everything but letters and digits."""
    return hash_words(
        texts,
        lambda words: pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\pL\pN]+", ""
        ),
    )


def split_into_passages(
    words: RaggedArray, width: int, min_rows: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Split whole texts into rows of ``width`` terms. Return the rows and each text's row offsets."""
    offsets = np.r_[0, np.cumsum(np.maximum(-(-words.lengths // width), min_rows))]
    terms = np.full(offsets[-1] * width, PADDING_TERM, np.int32)
    positions = np.arange(len(words.values)) + np.repeat(
        (offsets * width - words.bounds)[:-1], words.lengths
    )
    terms[positions] = words.values >> (64 - TERM_BITS)
    rows = np.sort(terms.reshape(-1, width))
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = PADDING_TERM
    return rows, offsets


def with_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``terms`` of all its passages. Already tokenised input is returned unchanged.

    Counting and fitting accept either form. Materializing the result avoids tokenising again on every pass.
    """

    def tokenise(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            passages, offsets = split_into_passages(
                hash_normalised_words(batch["text"]), PASSAGE_WORDS
            )
            terms = [
                text_terms.tobytes()
                for text_terms in RaggedArray(passages.astype(TERM_DTYPE), offsets)
            ]
            yield batch.append_column(
                "terms", pa.array(terms, pa.binary())
            ).drop_columns("text")

    if "text" not in texts.columns:
        return texts
    return map_batches(
        texts, tokenise, texts.drop("text").schema.add("terms", "binary")
    )


def count_passage_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total number of passages."""

    def count_terms(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for passages, _ in _iter_passage_slices(batch, PASSAGE_BATCH_SIZE):
                counts = np.bincount(passages.ravel(), minlength=PADDING_TERM + 1)
                counts[PADDING_TERM] = len(passages)
                yield counts

    counts = sum_arrays(
        with_terms(texts).select("terms"), count_terms, (PADDING_TERM + 1,)
    )
    return counts[:PADDING_TERM], int(counts[PADDING_TERM])


def fit_latent_space(
    texts: DataFrame,
    frequencies: np.ndarray,
    passages: int,
    dimensions: int,
    batch_size: int = PASSAGE_BATCH_SIZE,
) -> LatentSpace:
    """Compute the leading right singular vectors of ``A``, the TF-IDF matrix with one row per passage.

    Each row is scaled by the square root of its text's ``weight``. Following Halko, Martinsson and Tropp (2011), one
    pass finds the range of ``A'A`` times a random matrix, and a second solves the SVD within that range. ``A`` stays on
    the executors, which process ``batch_size`` rows at a time. The result has at most ``rank(A)`` dimensions, which
    may be fewer than ``dimensions``.
    """
    weights = np.r_[np.log((passages + 2) / (frequencies + 1)), 0].astype(np.float32)[
        :, None
    ]
    basis = _compute_range_basis(texts, weights, dimensions + OVERSAMPLING, batch_size)
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(basis)
    gram = _sum_over_passages(
        texts,
        lambda: broadcast_basis.value,
        _gram_matrix,
        (basis.shape[1],) * 2,
        batch_size,
    )
    broadcast_basis.destroy()
    return LatentSpace(
        weights.ravel(),
        basis @ np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :dimensions].copy(),
    )


def _compute_range_basis(
    texts: DataFrame, weights: np.ndarray, columns: int, batch_size: int
) -> np.ndarray:
    """Return an orthonormal basis of ``A'A`` times a random matrix, scaled by the term weights.

    Every task generates the same random matrix and returns a partial sum of that size, so the input is coalesced to
    one partition per core. The sketch is upcast to double precision one block at a time.
    """

    def make_random_matrix() -> np.ndarray:
        return weights * np.random.default_rng(0).standard_normal(
            (PADDING_TERM + 1, columns), np.float32
        )

    coalesced = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    sketch = _sum_over_passages(
        coalesced,
        make_random_matrix,
        _sparse_transpose_matmul,
        (PADDING_TERM + 1, columns),
        batch_size,
    )
    sketch *= weights
    blocks = np.array_split(sketch, 32)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block.astype(np.float64) for block in blocks)
    )
    is_significant = eigenvalues > eigenvalues[-1] * 1e-12
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    for block in blocks:
        block[:, : is_significant.sum()] = block @ whitening
    return weights * sketch[:, : is_significant.sum()]


def _sum_over_passages(
    texts: DataFrame,
    make_matrix: Callable[[], np.ndarray],
    map_fn: Callable,
    shape: tuple[int, int],
    batch_size: int,
) -> np.ndarray:
    """Sum ``map_fn(passages, projected, weights)`` over all passage slices, projecting with ``make_matrix()``."""

    def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        matrix = make_matrix()
        for batch in batches:
            weights = batch["weight"].to_numpy().astype(np.float32)
            for passages, row_indices in _iter_passage_slices(batch, batch_size):
                yield map_fn(
                    passages,
                    _sparse_matmul(passages, matrix),
                    weights[row_indices, None],
                )

    return sum_arrays(with_terms(texts), compute_partial_sums, shape, np.float32)


def _iter_passage_slices(
    batch: pa.RecordBatch, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of the passages in a ``with_terms`` batch, along with each passage's source row index."""
    term_bytes = RaggedArray.of_bytes(batch["terms"])
    passages = term_bytes.values.view(TERM_DTYPE).reshape(-1, PASSAGE_WORDS)
    row_indices = np.repeat(
        np.arange(len(batch)),
        term_bytes.lengths // (PASSAGE_WORDS * TERM_DTYPE.itemsize),
    )
    for start in range(0, len(passages), batch_size):
        yield passages[start : start + batch_size], row_indices[
            start : start + batch_size
        ]


def _sparse_matmul(indices: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``, such as the term ids of a passage."""
    product = np.zeros((len(indices), matrix.shape[1]), np.float32)
    step = max(GATHER_BATCH_SIZE // indices.shape[1], 1)
    ones = np.ones(GATHER_BATCH_SIZE, np.float32)
    for row_start in range(0, len(indices), step):
        sums = product[row_start : row_start + step].ravel()
        for col_start in range(0, indices.shape[1], GATHER_BATCH_SIZE):
            gathered = matrix.take(
                indices[
                    row_start : row_start + step,
                    col_start : col_start + GATHER_BATCH_SIZE,
                ].T,
                axis=0,
            )
            sums += ones[: len(gathered)] @ gathered.reshape(len(gathered), len(sums))
    return product


def _sparse_transpose_matmul(
    passages: np.ndarray, projected: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each term, sum the weighted projections of the passages containing it. Terms are batched by frequency."""
    terms = passages.ravel().astype(TERM_DTYPE)
    weighted = projected * weights
    passage_indices = np.argsort(terms, kind="stable") // passages.shape[1]
    counts = np.bincount(terms, minlength=PADDING_TERM)[:PADDING_TERM]
    starts = np.cumsum(counts) - counts
    product = np.zeros((PADDING_TERM + 1, projected.shape[1]), np.float32)
    for count in distinct(counts[counts > 0]).tolist():
        term_ids = np.flatnonzero(counts == count)
        product[term_ids] = _sparse_matmul(
            passage_indices[starts[term_ids, None] + np.arange(count)], weighted
        )
    return product


def _gram_matrix(
    passages: np.ndarray, projected: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return projected.T @ (projected * weights)

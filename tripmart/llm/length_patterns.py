"""Compute sequence packing patterns and their repeat counts from a histogram of lengths.

This follows the non-negative least squares histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Time and memory depend only on the sequence length, not on the size of the corpus.
A histogram is an array of counts indexed by length, from 0 to the sequence length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# These limits only affect packing density, since the fit is rounded and the residual is packed afterwards.
FIT_PASSES = 12
STEPS_PER_PASS = 150

# Lengths that fit no pattern pack poorly on their own, so hold back a fraction of all lengths to pack with them.
FITTED_SHARE = 0.9


class PackingPattern(NamedTuple):
    """The lengths packed into one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def fit_patterns(histogram: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns of up to three chunks that fill a sequence exactly, and the histogram of remaining chunks.

    Fitted repeat counts are rounded in descending order and capped by the number of chunks still available.
    """
    triples, repeats = fit_repeats(np.ceil(histogram * FITTED_SHARE))
    remaining = histogram.copy()
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        lengths = tuple(length for length in triples[index].tolist() if length)
        if count := min(
            round(repeats[index]), _max_pattern_repeats(remaining, lengths)
        ):
            np.subtract.at(remaining, list(lengths), count)
            patterns.append(PackingPattern(lengths, count))
    return patterns, remaining


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``|A x - histogram|`` over ``x >= 0``, where a column of ``A`` counts the lengths in one pattern.

    Returns the active patterns, as zero-padded triples, and their ``x``. There are 350,000 patterns for 2,048 tokens,
    so only a working set is optimised; each pass scans all patterns for those that reduce the error most.
    This keeps the solution sparse, so little is lost to rounding.
    """
    triples = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(FIT_PASSES):
        new_triples = _select_best_triples(
            histogram > 0, _compute_residual(histogram, triples, repeats)
        )
        if not len(new_triples):
            break
        triples, unique_indices = np.unique(
            np.concatenate([triples, new_triples]), axis=0, return_index=True
        )
        repeats = _run_projected_gradient(
            histogram,
            triples,
            np.concatenate([repeats, np.zeros(len(new_triples))])[unique_indices],
        )
        triples = triples[repeats > 0]
        repeats = repeats[repeats > 0]
    return triples, repeats


def pack_residual(histogram: np.ndarray) -> list[PackingPattern]:
    """Greedily pack a whole histogram: start each sequence with the longest chunk, then add the best-fitting ones."""
    remaining = histogram.copy()
    patterns = []
    while remaining.any():
        lengths = _find_best_fill(remaining.copy())
        count = _max_pattern_repeats(remaining, lengths)
        np.subtract.at(remaining, list(lengths), count)
        patterns.append(PackingPattern(lengths, count))
    return patterns


def _compute_residual(
    histogram: np.ndarray, triples: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        triples.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _select_best_triples(is_present: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """For each length, select the exact-fit pattern of available lengths that reduces the error fastest, if any."""
    capacity = len(is_present) - 1
    gain = np.where(is_present, residual, -np.inf)
    gain[0] = 0
    triples = []
    for length in np.flatnonzero(is_present).tolist():
        free_space = capacity - length
        pair_gains = gain[: free_space + 1] + gain[free_space::-1]
        second = int(pair_gains.argmax())
        if gain[length] + pair_gains[second] > 1e-3:
            triples.append(sorted((length, second, free_space - second), reverse=True))
    return np.array(triples, np.int64).reshape(-1, 3)


def _run_projected_gradient(
    histogram: np.ndarray, triples: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. A pattern's step size is the inverse of its row sum in ``A'A``."""
    length_counts = np.bincount(triples.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_size = 1 / length_counts[triples].sum(axis=1)
    first, second, third = triples.T.copy()
    lookahead = repeats
    for step in range(STEPS_PER_PASS):
        residual = _compute_residual(histogram, triples, lookahead)
        updated = np.maximum(
            lookahead
            + step_size * (residual[first] + residual[second] + residual[third]),
            0,
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _find_best_fill(remaining: np.ndarray) -> tuple[int, ...]:
    """Repeatedly take the longest chunk that fits, unless two chunks fill the rest of the sequence exactly."""
    free_space, lengths = len(remaining) - 1, []
    while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
        length = int(candidates[-1])
        if lengths and length < free_space:
            exact_fits = candidates[
                (2 * candidates >= free_space)
                & (remaining[free_space - candidates] > (2 * candidates == free_space))
            ]
            length = int(exact_fits[0]) if exact_fits.size else length
        lengths.append(length)
        remaining[length] -= 1
        free_space -= length
    return tuple(sorted(lengths, reverse=True))


def _max_pattern_repeats(remaining: np.ndarray, lengths: tuple[int, ...]) -> int:
    """Return how many times a pattern can be built from the remaining chunks."""
    return min(
        int(remaining[length]) // lengths.count(length) for length in set(lengths)
    )

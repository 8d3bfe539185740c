"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins")."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.batches import distinct, hash_words, mix64

# Any odd number works; this is 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Using more partitions than the guarantee requires makes similar sets share several signatures. Each set can then
# drop its most frequent ones, such as those that cover only boilerplate.
SLACK_FACTOR = 1.15


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``words``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    for word_hashes in hash_words(texts, pc.ascii_lower):
        shingle_size = max(min(words, len(word_hashes)), 1)
        num_shingles = len(word_hashes) - shingle_size + 1
        shingles = word_hashes[:num_shingles]
        for offset in range(1, shingle_size):
            shingles = (
                shingles * HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
            )
        yield distinct(mix64(shingles))


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme in which any two sets with Jaccard similarity of at least ``percent`` share a signature.

    The Hamming distance between such sets is bounded by their size. The hash domain is split into enough partitions
    that the sets differ by at most ``tolerated`` elements in at least one of them. Each partition has ``parts`` parts,
    and every combination of all but ``tolerated`` parts produces a signature: the hash of the set's elements in those
    parts. At least one combination excludes all the differing elements.

    Set sizes are grouped into power-of-two bands, and each pair is matched in the band of its smaller set.
    """

    percent: int = 80
    parts: int = 3
    tolerated: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 <= self.tolerated < self.parts):
            raise ValueError(
                "The similarity must be 1 to 100 percent, and a signature must keep at least one part"
            )

    def bands(self, size: int) -> range:
        """Return the size bands from a non-empty set's smallest possible match up to the set's own band."""
        return range(
            (-(-size * self.percent // 100)).bit_length(), size.bit_length() + 1
        )

    def signatures(self, elements: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a set's signatures in a band and how many can be pruned; every match shares more than that many.

        If all sets prune their signatures in the same global order, matching sets still share at least one. Empty
        signatures come first in that order and are pruned here.
        """
        max_size = 2**band - 1
        num_partitions = (
            math.ceil(
                SLACK_FACTOR
                * (self._differences(max_size, max_size) + 1)
                / (self.tolerated + 1)
            )
            + 1
        )
        num_prunable = (
            num_partitions * (self.tolerated + 1)
            - self._differences(len(elements), max_size)
            - 1
        )
        part_sums = np.zeros(num_partitions * self.parts, np.uint64)
        np.add.at(
            part_sums,
            ((elements >> 32) * len(part_sums) >> 32).view(np.int64),
            elements,
        )
        combination_sums = (
            part_sums.reshape(self.parts, num_partitions)[self._choices]
            .sum(axis=1)
            .ravel()
        )
        indices = np.flatnonzero(combination_sums)
        num_prunable -= len(combination_sums) - len(indices)
        if num_prunable < 0:
            indices = np.arange(len(combination_sums))
            num_prunable = 0
        return (
            combination_sums[indices]
            + (indices.view(np.uint64) + (band << 40)) * HASH_MULTIPLIER,
            num_prunable,
        )

    def _differences(self, size: int, max_size: int) -> int:
        """Return the maximum Hamming distance to a match when the smaller set has at most ``max_size`` elements."""
        max_match_size = size * 100 // self.percent if size <= max_size else max_size
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    @cached_property
    def _choices(self) -> np.ndarray:
        return np.array(
            list(combinations(range(self.parts), self.parts - self.tolerated))
        )

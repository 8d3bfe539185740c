"""A keyed permutation of an integer range that needs no lookup table or coordination between tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tripmart.llm.batches import mix64

ROUND_KEY_BYTES = 8
NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` determined by ``key``. Intended for shuffling; not cryptographically secure.

    A balanced Feistel network permutes the smallest power-of-four domain that covers the range. Out-of-range outputs
    are passed through the network again until they are in range (cycle-walking; Black and Rogaway, 2002), which
    takes fewer than four iterations on average.
    """

    size: int
    key: str

    def forward(self, values: Sequence[int] | np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys())

    def inverse(self, values: Sequence[int] | np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys()[::-1])

    def _walk(
        self, values: Sequence[int] | np.ndarray, round_keys: np.ndarray
    ) -> np.ndarray:
        permuted = np.array(values, np.int64).view(np.uint64)
        if (permuted >= self.size).any():
            raise ValueError(f"Only values from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(permuted))
        while pending.size:
            permuted[pending] = self._network(permuted[pending], round_keys)
            pending = pending[permuted[pending] >= self.size]
        return permuted.view(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The output halves are swapped, so reversing the round keys gives the inverse."""
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        return (right << half_bits) | left

    def _round_keys(self) -> np.ndarray:
        digest = hashlib.blake2b(
            self.key.encode(), digest_size=NUM_ROUNDS * ROUND_KEY_BYTES
        ).digest()
        return np.frombuffer(digest, "<u8")

"""A keyed permutation of ``0 .. size - 1`` that needs no lookup table (Black and Rogaway 2002)."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from tagloom.llm.arrays import splitmix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle walking to keep results in range."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._subkeys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be at least 0 and less than {self.size}")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

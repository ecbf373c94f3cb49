"""A keyed permutation of an index range of any size, with no lookup table or sort."""

import hashlib
from collections.abc import Callable

import numpy as np

from curbwatch.llm.texts import mix64


class FeistelPermutation:
    """A pseudo-random bijection on ``range(size)``, determined by ``key``.

    A Feistel network permutes the smallest power-of-four domain that covers ``size``. Cycle walking
    re-encrypts out-of-range values until they are in range (Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains", 2002), which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, positions: np.ndarray) -> np.ndarray:
        """Apply the permutation to ``positions``."""
        return self._walk(positions, self._encipher)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to ``positions``."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, positions: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(positions).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"positions must lie from 0 to below {self.size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for subkey in self._subkeys:
            left, right = right, left ^ (mix64(right + subkey) & self._half_mask)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for subkey in self._subkeys[::-1]:
            left, right = right ^ (mix64(left + subkey) & self._half_mask), left
        return left << self._half_bits | right

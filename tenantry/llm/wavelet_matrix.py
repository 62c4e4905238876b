"""Wavelet matrix for counting symbols in any range of a sequence, in one step per symbol bit.

See Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). All queries are vectorized over arrays.
"""

from __future__ import annotations

import numpy as np

from tenantry.llm.arrays import lengths_to_offsets


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletMatrix:
    """Stores one bit vector per symbol bit. Each level stably partitions the symbols by its bit, zeros first."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self._levels = []
        for bit in reversed(range(bits)):
            is_set = symbols & (1 << bit) != 0
            self._levels.append((bit, BitVector(is_set)))
            if bit:
                symbols = np.concatenate(
                    [symbols.compress(~is_set), symbols.compress(is_set)]
                )

    def count(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` in each range."""
        return self._ranks(symbols, end) - self._ranks(symbols, start)

    def select(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray, k: np.ndarray
    ) -> np.ndarray:
        """Binary search on ranks for the end of each range's shortest prefix with ``k`` occurrences of ``symbols``."""
        target_rank = self._ranks(symbols, start) + k
        low = start
        high = end
        while (low < high).any():
            middle = (low + high) // 2
            reached_target = self._ranks(symbols, middle) >= target_rank
            low = np.where(reached_target, low, middle + 1)
            high = np.where(reached_target, middle, high)
        return high

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the sum of the symbols' ranks at each position, plus a constant that cancels on subtraction."""
        offsets = positions[None, :]
        for bit, level in self._levels:
            ones = level.rank(offsets)
            offsets = np.where(
                symbols[:, None] >> bit & 1, level.zeros + ones, offsets - ones
            )
        return offsets.sum(axis=0)

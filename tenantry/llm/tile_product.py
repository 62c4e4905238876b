"""Exact integer matrix multiplication using fast floating-point BLAS.

A float64 represents every integer below 2**53 exactly. Impacts have 20 bits, weights are split into 21-bit digits, and
each product sums at most 2**12 terms. Partial sums are therefore never rounded, regardless of summation order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tenantry.llm.arrays import lengths_to_offsets, parent_indices, expand_ranges

IMPACT_BITS = 20
_TERM_BITS = 12
_DIGIT_BITS = 53 - IMPACT_BITS - _TERM_BITS


@dataclass(frozen=True)
class SparseTile:
    """A sparse matrix of non-negative integers with one row per term. ``counts`` holds each row's entry count."""

    width: int
    counts: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def dense(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Return the rows for ``terms`` as a dense matrix."""
        entries = expand_ranges(self._starts[terms], self.counts[terms])
        matrix = np.zeros((len(terms), self.width), dtype)
        matrix[parent_indices(self.counts[terms]), self.column[entries]] = self.value[
            entries
        ]
        return matrix

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)


def multiply_tiles(
    weights: SparseTile,
    weight_terms: np.ndarray,
    impacts: SparseTile,
    impact_terms: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each ``weights`` column with each ``impacts`` column over the paired terms."""
    total = np.zeros((weights.width, impacts.width), np.int64)
    for start in range(0, len(weight_terms), 2**_TERM_BITS):
        block = slice(start, start + 2**_TERM_BITS)
        left = weights.dense(weight_terms[block], np.int64).T
        right = impacts.dense(impact_terms[block], np.float64)
        for shift in range(0, int(left.max()).bit_length(), _DIGIT_BITS):
            digits = (left >> shift & 2**_DIGIT_BITS - 1).astype(np.float64)
            total += (digits @ right).astype(np.int64) << shift
    return total

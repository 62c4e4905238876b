"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_DEFAULT_POWER_COUNT = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a position-independent, signed 64-bit rolling hash of each ``values[start:end]``."""
    powers, inverses = _compute_powers(max(len(values) + 1, _DEFAULT_POWER_COUNT))
    sums = np.zeros(len(values) + 1, np.uint64)
    sums[1:] = values
    sums *= powers[: len(sums)]
    np.cumsum(sums, out=sums)
    return mix64(
        (sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64)
    ).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(start - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(start, minlength=size + 1) - np.bincount(
        end, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def duplicate_mask(
    group_ids: np.ndarray, hashes: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Mark duplicate hashes within each group. With ``first_too``, also mark their first occurrences."""
    keys = hashes.view(np.uint64) + group_ids.astype(np.uint64) * _HASH_BASE
    return (
        pd.Series(keys, copy=False)
        .duplicated(keep=False if first_too else "first")
        .to_numpy()
    )


def count_hashes(
    hashes: Iterable[np.ndarray], buffer_size: int = 2**22
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct hashes and their counts for each chunk of about ``buffer_size`` hashes."""
    buffer, size = [], 0
    for values in hashes:
        buffer.append(values)
        size += len(values)
        if size >= buffer_size:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, size = [], 0
    if size:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from sequence lengths and flat values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


@lru_cache(maxsize=1)
def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = (
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    return powers, inverses

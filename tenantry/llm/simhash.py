"""SimHash fingerprints of sliding windows (Charikar, 2002) and an index for exact Hamming radius search."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

from tenantry.llm.arrays import expand_ranges

FINGERPRINT_BITS = 64


class WindowHasher:
    """Computes SimHash fingerprints for arbitrary windows over a sequence of weighted words.

    Each bit is set by a weighted majority vote of the word hashes. Votes are precomputed as prefix sums, so a
    window of any length costs one subtraction.
    """

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray, max_window_length: int
    ) -> None:
        # Counters are just wide enough for one window and are summed as packed 64-bit integers. Any overflow into
        # an adjacent counter cancels out when two prefix sums are subtracted.
        self._counter = np.min_scalar_type(
            max_window_length * int(weights.max(initial=1))
        )
        votes = (
            np.unpackbits(np.append(0, hashes).view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .astype(self._counter, copy=False)
        )
        votes *= np.append(0, weights).astype(self._counter)[:, None]
        self._votes = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = np.cumsum(np.append(0, weights))

    def fingerprints(self, start: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit fingerprint for the window of ``length`` words at each ``start`` offset."""
        votes = (
            self._votes.take(start + length, axis=0) - self._votes.take(start, axis=0)
        ).view(self._counter)
        half_weight = (
            (self._weights[start + length] - self._weights[start]) // 2
        ).astype(self._counter)
        return np.packbits(votes > half_weight[:, None]).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a probe.

    Follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints
    are split into blocks. Two fingerprints that differ by at most ``radius`` bits must differ by at most
    ``radius // blocks`` bits in some block, so each block is indexed with all variants of up to that many bit flips.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        if not 3 <= blocks <= FINGERPRINT_BITS:
            raise ValueError(f"There must be 3 to {FINGERPRINT_BITS} blocks")
        self._fingerprints = fingerprints
        self._radius = radius
        bit_ranges = pairwise(
            FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)
        )
        self._blocks = [
            _Block(fingerprints, low, high - low, radius // blocks)
            for low, high in bit_ranges
        ]

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and fingerprint indices of all pairs within the radius. Pairs are not deduplicated."""
        probe_indices, candidate_indices = map(
            np.concatenate, zip(*(block.search(probes) for block in self._blocks))
        )
        within_radius = (
            np.bitwise_count(
                probes[probe_indices] ^ self._fingerprints[candidate_indices]
            )
            <= self._radius
        )
        return probe_indices[within_radius], candidate_indices[within_radius]


class _Block:
    def __init__(
        self, fingerprints: np.ndarray, shift: int, width: int, max_flips: int
    ) -> None:
        self._shift, self._mask = shift, 2**width - 1
        bit_masks = [1 << bit for bit in range(width)]
        flip_masks = np.array(
            [
                sum(flipped_bits)
                for n in range(max_flips + 1)
                for flipped_bits in combinations(bit_masks, n)
            ],
            np.uint32,
        )
        keys = (self._keys(fingerprints)[:, None] ^ flip_masks).ravel()
        sort_order = np.argsort(keys)
        self._sorted = keys[sort_order]
        self._stored = (sort_order // len(flip_masks)).astype(np.int32)
        # Most probes have no match, so prefilter them with a bitmap that fits in the CPU cache.
        is_present = np.zeros(2**width, bool)
        is_present[keys] = True
        self._present = np.packbits(is_present, bitorder="little")

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._keys(probes)
        hits = np.flatnonzero(
            self._present.take(keys >> 3) >> (keys & 7).astype(np.uint8) & 1
        )
        hits = hits[np.argsort(keys[hits])]
        low, high = (
            np.searchsorted(self._sorted, keys[hits], side)
            for side in ("left", "right")
        )
        return np.repeat(hits, high - low), self._stored[expand_ranges(low, high - low)]

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self._shift & self._mask).astype(np.uint32)

"""MinHash signatures from a single hash of each shingle.

One-permutation hashing (Li, Owen and Zhang, 2012) partitions the shingles into bins and keeps each bin's minimum.
Empty bins are filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from functools import cache

import numpy as np

from tenantry.llm.arrays import mix64
from tenantry.llm.text import HashedSpans

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_signatures(shingles: HashedSpans, bins: int) -> np.ndarray:
    """Return one signature per text. The fraction of bins in which two agree estimates their Jaccard similarity."""
    hashes = shingles.hashes.view(np.uint64)
    min_hashes = np.full(len(shingles.counts) * bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes, shingles.owner * bins + (hashes % bins).astype(np.intp), hashes
    )
    return _densify(min_hashes.reshape(-1, bins), shingles.counts > 0)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per text and band. Texts share a key if they agree in all of the band's bins."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys) ^ values
    return keys.view(np.int64)


def _densify(min_hashes: np.ndarray, has_shingles: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe order, which is the same for all texts."""
    dense = min_hashes.copy()
    text_idx, empty_bins = np.nonzero(
        (min_hashes == _EMPTY_BIN) & has_shingles[:, None]
    )
    for source_bins in _probe_orders(min_hashes.shape[1]):
        if not len(text_idx):
            break
        fill_values = dense[text_idx, empty_bins] = min_hashes[
            text_idx, source_bins[empty_bins]
        ]
        text_idx = text_idx[fill_values == _EMPTY_BIN]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN]
    return dense


@cache
def _probe_orders(bins: int) -> np.ndarray:
    """Return a matrix whose column ``b`` lists all bins in the pseudo-random probe order for bin ``b``."""
    return mix64(np.arange(1, bins * bins + 1)).reshape(bins, bins).argsort(axis=0)

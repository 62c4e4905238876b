"""An LSH forest (Bawa, Condie and Ganesan, 2005) over directions.

Each tree gives a vector a long string of bits: the sides of random hyperplanes on which it lies. Sorted, the strings
are a prefix tree without pointers, in which every node is one range of the array. Two vectors at an angle share each
bit with a known chance, so a search can tell how far it must ascend (Aumüller et al., "PUFFINN", 2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tenantry.llm.arrays import expand_ranges

_ROWS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class HyperplaneHasher:
    """The hyperplanes of a forest. A string's ``bits`` follow the number of its tree in one 64-bit word."""

    trees: int = 64
    bits: int = 48
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits % 8
            or not 8 <= self.bits <= 56
            or not 1 <= self.trees < 2 ** (63 - self.bits)
        ):
            raise ValueError(
                "Strings take 1 to 7 whole bytes, and must leave room for the number of their tree"
            )

    def strings(self, directions: np.ndarray) -> np.ndarray:
        """A row of one string per tree for each of some unit vectors."""
        shape = (directions.shape[1], self.trees * self.bits)
        planes = np.random.default_rng(self.seed).standard_normal(shape, np.float32)
        words = np.zeros((len(directions), self.trees, 8), np.uint8)
        for first in range(0, len(directions), _ROWS_PER_PRODUCT):
            rows = slice(first, first + _ROWS_PER_PRODUCT)
            sides = np.packbits(directions[rows] @ planes > 0)
            words[rows, :, -self.bits // 8 :] = sides.reshape(
                -1, self.trees, self.bits // 8
            )
        return words.view(">i8")[:, :, 0] | np.arange(self.trees) << self.bits

    def chance_of_meeting(self, cosine: np.ndarray, depth: int) -> np.ndarray:
        """The chance that two vectors with this cosine share their first ``depth`` bits in at least one tree."""
        same_side = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return 1 - (1 - same_side**depth) ** self.trees


class HashForest:
    """The sorted strings of all trees, end to end, and the vector that each belongs to."""

    def __init__(self, directions: np.ndarray, hashing: HyperplaneHasher) -> None:
        self.size = len(directions)
        self.bits = hashing.bits
        by_tree = np.ascontiguousarray(hashing.strings(directions).T)
        order = np.argsort(by_tree, axis=1)
        self.strings = np.take_along_axis(by_tree, order, axis=1).ravel()
        self.vectors = order.astype(np.int32).ravel()


class ForestTraversal:
    """Where some probes stand in every tree: they descend to their longest matching prefix and ascend together."""

    def __init__(self, forest: HashForest, probes: np.ndarray) -> None:
        # Looking the strings up in order keeps successive searches in the processor's cache.
        self._forest = forest
        self._cells = np.argsort(probes, axis=None)
        self._strings, self._probes = (
            probes.take(self._cells),
            self._cells // probes.shape[1],
        )
        place = np.searchsorted(forest.strings, self._strings)
        # The longest prefix is shared with a neighbour in the array. It ends at the highest bit of this difference.
        before, after = (
            forest.strings.take(place + step, mode="clip") for step in (-1, 0)
        )
        self._difference = np.minimum(before ^ self._strings, after ^ self._strings)
        self._low, self._high = np.zeros((2, *probes.shape), np.int64)
        self._given = np.zeros((len(probes), forest.size), bool)

    def ascend(self, walking: np.ndarray, depth: int) -> np.ndarray:
        """Move the flagged probes up to ``depth`` in each tree where they got that deep; count each one's entries."""
        free_bits = self._forest.bits - depth
        moving = np.flatnonzero(
            (self._difference < 1 << free_bits) & walking.take(self._probes)
        )
        cells = self._cells[moving]
        first = self._strings[moving] >> free_bits << free_bits
        self._low.put(cells, np.searchsorted(self._forest.strings, first))
        self._high.put(
            cells, np.searchsorted(self._forest.strings, first + (1 << free_bits))
        )
        return (self._high - self._low).sum(axis=1)

    def new_candidates(self, probe: int) -> np.ndarray:
        """The distinct vectors below a probe's nodes that it has not been given before."""
        below = np.zeros(self._forest.size, bool)
        below[
            self._forest.vectors.take(
                expand_ranges(self._low[probe], self._high[probe] - self._low[probe])
            )
        ] = True
        new = np.flatnonzero(below ^ self._given[probe])
        self._given[probe] = below
        return new

"""A bounded-memory prefilter that rules out texts that cannot contain any benchmark item.

The prefilter is a Bloom filter with numeric cells instead of bits. Each cell stores the maximum normalized weight
(fraction of the item's total, rounded up) of the shingles that hash to it. The minimum over a shingle's cells is thus
an upper bound on its true weight, and the sum over a window of text is an upper bound on its similarity to any item.
A saturated filter produces more false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, inline

from tenantry.functions.columns import alias_columns
from tenantry.llm.arrays import lengths_to_offsets
from tenantry.llm.text import HashedSpans

# Bit offsets at which a shingle's cell indices are read from its hash.
_SHIFTS = (0, 19, 38)
_CELLS_PER_SHINGLE = 64
# The cell value that represents an item's total weight.
_FULL_WEIGHT = 255


@dataclass(frozen=True)
class LeakPrefilter:
    """Holds the filter ``cells``, the benchmark's shingle ``widths`` and the word count of its ``longest`` item."""

    cells: np.ndarray
    widths: Sequence[int]
    longest: int

    @classmethod
    def of(cls, items: DataFrame, shingle_size: int, max_bytes: int) -> LeakPrefilter:
        """Build the filter from items with ``words`` and weighted ``shingles``. Collects at most one row per cell."""
        num_shingles, max_item_words, widths = items.selectExpr(
            "coalesce(sum(size(shingles)), 1)",
            "coalesce(max(size(words)), 0)",
            f"collect_set(least(size(words), {shingle_size}))",
        ).first()
        cells = np.zeros(
            2 ** (min(max_bytes, _CELLS_PER_SHINGLE * num_shingles).bit_length() - 1),
            np.uint8,
        )
        totals_df = items.select(
            "shingles",
            *alias_columns(
                total="aggregate(shingles.weight, 0D, (sum, own) -> sum + own)"
            ),
        )
        cell_indices = [
            expr(f"int(shiftright(shingle, {shift}) & {len(cells) - 1})")
            for shift in _SHIFTS
        ]
        entries_df = totals_df.select("total", inline("shingles")).withColumn(
            "cell", explode(array(cell_indices))
        )
        cell_weights = (
            entries_df.groupBy("cell")
            .agg(expr(f"smallint(ceil({_FULL_WEIGHT} * max(weight / total)))"))
            .toArrow()
        )
        cells[cell_weights[0].to_numpy()] = cell_weights[1].to_numpy()
        return cls(cells, widths, max_item_words)

    def admits(
        self, words: HashedSpans, window_size: int, min_similarity: float
    ) -> np.ndarray:
        """Flag the texts in which any window of ``window_size`` words could reach ``min_similarity`` to an item."""
        is_candidate = np.zeros(len(words.counts), bool)
        for width in self.widths:
            hits = words.shingles(width)
            for shift in _SHIFTS:
                hits = hits.where(self._shares(hits, shift) > 0)
            prefix_sums = lengths_to_offsets(
                np.minimum.reduce([self._shares(hits, shift) for shift in _SHIFTS])
            )
            window_ends = np.minimum(
                np.searchsorted(hits.start, hits.start + window_size),
                hits.bounds[hits.owner + 1],
            )
            is_candidate |= (
                hits.count_where(
                    prefix_sums[window_ends] - prefix_sums[:-1]
                    >= _FULL_WEIGHT * min_similarity
                )
                > 0
            )
        return is_candidate

    def _shares(self, shingles: HashedSpans, shift: int) -> np.ndarray:
        return self.cells.take(shingles.hashes >> shift & len(self.cells) - 1)

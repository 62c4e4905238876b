"""Detect benchmark items that have leaked into the corpus.

Each document is scanned with sliding windows of about an item's length. A window whose SimHash is close to that of an
item window is a candidate, which is verified by an exact comparison of weighted shingles. Words are case-insensitive
runs of letters and digits, so changes to case, punctuation or line breaks do not affect matching.

Window sizes come from a fixed series, so items of similar length share them. Documents and items are both
fingerprinted at every word offset. A verbatim copy therefore always has a window at Hamming distance zero, and an
edited copy has many windows that may fall within the radius. Half-length windows find copies split by a long insertion.

Edits can still push every window outside the radius. However, a leak must contain at least one of the item's
highest-weight shingles (its anchors), so exhaustive mode also runs an exact search on texts that contain one.

The corpus is scanned once, regardless of benchmark size. That pass materializes the texts that ``LeakPrefilter`` cannot
rule out, and only those are searched against the Hamming indexes, of which a large benchmark needs many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from tenantry.functions.columns import alias_columns
from tenantry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    hash_ranges,
    expand_ranges,
)
from tenantry.llm.batches import (
    Batch,
    join_doc_results,
    map_partitions,
    map_texts,
    slice_batches,
    select_texts,
)
from tenantry.llm.leak_sieve import LeakPrefilter
from tenantry.llm.simhash import HammingIndex, WindowHasher
from tenantry.llm.text import TextBatch, HashedSpans
from tenantry.operators.joins import lookup_join, union_by_name
from tenantry.scratch import materialize

_ITEMS_SCHEMA = "item_id long, words array<long>, weights array<long>, shingles array<struct<shingle: long, weight: long>>"
_CANDIDATES_SCHEMA = "doc_id long, row_key long, text string"
_LEAKS_SCHEMA = (
    "doc_id long, row_key long, item_id long, similarity double, start long, end long"
)
# Tolerance on similarity bounds, so that rounding errors cannot exclude a match exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LeakMatchConfig:
    """Match thresholds and search parameters for leak detection.

    ``radius`` is the Hamming radius on 64-bit fingerprints, searched using ``blocks`` tables. ``exhaustive`` adds an
    exact search, so no span that meets the threshold is missed. Two limits on broadcast size affect cost but never
    results: the prefilter takes at most ``sieve_bytes``, and the texts that pass it are searched against
    ``words_per_pass`` benchmark words at a time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 8
    blocks: int = 3
    words_per_pass: int = 100_000
    exhaustive: bool = False
    sieve_bytes: int = 2**26


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return one row per document row and matched ``item_id``, with the best ``similarity`` and its span.

    ``benchmark_df`` has ``item_id`` and ``text``. Similarity is the fraction of the item's shingle weight present in
    the span; the threshold is inclusive. A shingle's weight is the sum of its word weights (longer words weigh more)
    divided by the number of items containing it, which down-weights shared template text. ``start`` and ``end`` are
    code point offsets. An item shorter than a shingle is treated as one shingle and must match in full. Items and
    texts that are null or have no words never match. Very long ones are searched without truncation.
    """
    items_df = materialize(_build_weighted_items(benchmark_df, config))
    candidates_df = _find_candidates(select_texts(docs_df), items_df, config)
    leak_dfs = []
    for item_batch in _batch_items(items_df.toLocalIterator(), config.words_per_pass):
        finder = docs_df.sparkSession.sparkContext.broadcast(
            _LeakFinder(item_batch, config)
        )
        leak_dfs.append(materialize(_scan_for_leaks(candidates_df, finder)))
        finder.destroy()
    return union_by_name(*leak_dfs)


def report_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``leaks`` sorted by item.

    Each row is evaluated on its own text, regardless of its id. An empty benchmark flags no documents, and an
    empty corpus returns no rows.
    """
    leak = struct("item_id", "similarity", "start", "end")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, config)
        .groupBy("doc_id", "row_key")
        .agg(collect_set(leak).alias("leaks"))
    )
    join_key = struct("doc_id", "row_key").alias("document")
    return lookup_join(
        select_texts(docs_df).select(join_key),
        leaks_df.select(join_key, "leaks"),
        ["document"],
    ).select(
        "document.doc_id",
        *alias_columns(
            contaminated="leaks IS NOT NULL",
            leaks="coalesce(sort_array(leaks), array())",
        ),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a benchmark item."""
    contaminated_df = materialize(
        find_leaks(docs_df, benchmark_df, config).select("doc_id", "row_key").distinct()
    )
    return join_doc_results(docs_df, contaminated_df, "left_anti")


def choose_window_size(word_count: int) -> int:
    """Return the largest size in 1, 2, 3, 4, 6, 8, 12, ... that fits the item at ``max(1, size // 4)`` or more offsets.

    A window as long as the item would give only one fingerprint to match against an edited copy.
    """
    return max(
        size
        for size in _ladder(word_count)
        if word_count - size + 1 >= max(1, size // 4)
    )


def _get_window_sizes(word_count: int, shingle_words: int) -> set[int]:
    """Return an item's window size, plus the largest size that fits half the item if it is longer than a shingle."""
    return {
        choose_window_size(word_count),
        *(size for size in _ladder(word_count // 2)[-1:] if size > shingle_words),
    }


def _ladder(limit: int) -> list[int]:
    return sorted(
        size
        for power in range(limit.bit_length())
        for size in (2**power, 3 * 2**power)
        if size <= limit
    )


def _word_weights(words: HashedSpans) -> np.ndarray:
    """Weight words from 1 to 4 by length, since short words are frequent and would make all fingerprints similar."""
    return np.clip(words.end - words.start - 2, 1, 4)


def _build_weighted_items(
    benchmark_df: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    """Return the items that have at least one shingle, with their words and hash-sorted weighted shingles."""

    def extract_features(batch: pa.RecordBatch, texts: TextBatch) -> Batch:
        words = texts.terms()
        weights = _word_weights(words)
        shingles = words.shingles(config.shingle_words, short_too=True).distinct()
        prefix_sums = lengths_to_offsets(weights)
        fields = [
            shingles.hashes,
            prefix_sums[shingles.end] - prefix_sums[shingles.start],
        ]
        return {
            "item_id": batch["item_id"],
            "words": to_list_array(words.counts, words.hashes),
            "weights": to_list_array(words.counts, weights),
            "shingles": to_list_array(
                shingles.counts,
                pa.StructArray.from_arrays(fields, ["shingle", "weight"]),
            ),
        }

    input_df = benchmark_df.select(
        col("item_id").cast("long"), col("text").cast("string")
    )
    items_df = materialize(
        map_texts(input_df, extract_features, _ITEMS_SCHEMA).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    exploded_df = items_df.select("item", inline("shingles"))
    frequency_df = exploded_df.groupBy("shingle").agg(count("*").alias("items"))
    shingles = lookup_join(exploded_df, frequency_df, ["shingle"]).groupBy("item")
    shingles = shingles.agg(
        *alias_columns(
            shingles="sort_array(collect_list(struct(shingle, weight / items AS weight)))"
        )
    )
    return items_df.drop("shingles").join(shingles, "item").hint("rebalance")


def _find_candidates(
    texts_df: DataFrame, items_df: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    """Prefilter the texts and materialize the rows that could contain a benchmark item."""
    prefilter = texts_df.sparkSession.sparkContext.broadcast(
        LeakPrefilter.of(items_df, config.shingle_words, config.sieve_bytes)
    )

    def apply_prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        max_span_words = prefilter.value.longest + 2 * _span_padding(
            prefilter.value.longest
        )
        for batch in slice_batches(batches):
            words = TextBatch.of(batch["text"]).terms()
            yield batch.filter(
                prefilter.value.admits(
                    words, max_span_words, config.min_similarity - _ROUNDING_TOLERANCE
                )
            )

    candidates_df = materialize(
        map_partitions(texts_df, apply_prefilter, _CANDIDATES_SCHEMA)
    )
    prefilter.destroy()
    return candidates_df


def _batch_items(items: Iterable[Row], words_per_pass: int) -> Iterator[list[Row]]:
    """Yield at least one batch of items. Each has at most ``words_per_pass`` words, unless it is a single item."""
    batch, word_count = [], 0
    for item in items:
        if batch and word_count + len(item.words) > words_per_pass:
            yield batch
            batch, word_count = [], 0
        batch.append(item)
        word_count += len(item.words)
    yield batch


def _scan_for_leaks(texts_df: DataFrame, finder: Broadcast) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for batch in slice_batches(batches):
            if matches := finder.value.search(TextBatch.of(batch["text"])):
                text_indices, *match_columns = map(list, zip(*matches))
                doc_keys = {
                    name: batch[name].take(text_indices)
                    for name in ("doc_id", "row_key")
                }
                yield doc_keys | dict(
                    zip(["item_id", "similarity", "start", "end"], match_columns)
                )

    return map_partitions(texts_df, scan_partition, _LEAKS_SCHEMA)


def _anchors(
    shingles: np.ndarray, weights: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return enough of an item's highest-weight shingles that the rest cannot reach ``min_similarity``."""
    weight_order = np.argsort(weights)
    return shingles[weight_order][
        np.cumsum(weights[weight_order]) / weights.sum()
        >= min_similarity - _ROUNDING_TOLERANCE
    ]


def _span_padding(length: int) -> int:
    """Return the padding, in words, on each side of the candidate span for an item of this length."""
    return length // 8 + 1


class _LeakFinder:
    """Search index over a batch of benchmark items, keyed by window fingerprints and anchor shingles."""

    def __init__(self, items: list[Row], config: LeakMatchConfig) -> None:
        self._matching = config
        self._ids = [item.item_id for item in items]
        self._lengths = np.array([len(item.words) for item in items], np.int64)
        self._shingles = [tuple(map(np.array, zip(*item.shingles))) for item in items]
        window_sizes = [
            _get_window_sizes(len(item.words), config.shingle_words) for item in items
        ]
        self._longest = max(map(max, window_sizes), default=1)
        words = np.array([word for item in items for word in item.words], np.int64)
        weights = np.array(
            [weight for item in items for weight in item.weights], np.int64
        )
        hasher = WindowHasher(words, weights, self._longest)
        item_offsets = lengths_to_offsets(self._lengths)
        # Maps window size to its Hamming index and the item index and word offset of each indexed window.
        self._ladder: dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]] = {}
        for size in set().union(*window_sizes):
            item_indices = np.flatnonzero([size in sizes for sizes in window_sizes])
            counts = self._lengths[item_indices] - size + 1
            starts = expand_ranges(item_offsets[item_indices], counts)
            window_items = np.repeat(item_indices, counts)
            index = HammingIndex(
                hasher.fingerprints(starts, size), config.radius, config.blocks
            )
            self._ladder[size] = (
                index,
                window_items,
                starts - item_offsets[window_items],
            )
        anchors = [
            _anchors(*weighted_shingles, config.min_similarity)
            for weighted_shingles in self._shingles
        ]
        hashes = np.concatenate([np.empty(0, np.int64), *anchors])
        unique_hashes, self._anchor_counts = np.unique(hashes, return_counts=True)
        self._anchors, self._anchor_bounds = pd.Index(
            unique_hashes
        ), lengths_to_offsets(self._anchor_counts)
        self._anchor_items = parent_indices(
            [len(item_anchors) for item_anchors in anchors]
        )[np.argsort(hashes)]

    def search(self, texts: TextBatch) -> list[tuple[int, int | None, float, int, int]]:
        """Return (text index, item id, similarity, start, end) for the best span per text and leaked item."""
        words, best = texts.terms(), {}
        anchor_candidates = self._anchored(words) if self._matching.exhaustive else ()
        for text_idx, item_idx, start_word in [
            *sorted(self._candidates(words)),
            *anchor_candidates,
        ]:
            similarity, start, end = self._compare(
                words, text_idx, item_idx, start_word
            )
            if (
                similarity >= self._matching.min_similarity
                and similarity > best.get((text_idx, item_idx), (0,))[0]
            ):
                best[text_idx, item_idx] = (
                    similarity,
                    start - texts.bounds[text_idx],
                    end - texts.bounds[text_idx],
                )
        return [
            (text_idx, self._ids[item_idx], *match)
            for (text_idx, item_idx), match in best.items()
        ]

    def _candidates(self, words: HashedSpans) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied start word) for each window pair within the Hamming radius."""
        hasher = WindowHasher(words.hashes, _word_weights(words), self._longest)
        candidates = set()
        for size, (index, window_items, offsets) in self._ladder.items():
            counts = np.maximum(words.counts - size + 1, 0)
            window_texts = parent_indices(counts)
            starts = expand_ranges(words.bounds[:-1], counts)
            hits, entries = index.search(hasher.fingerprints(starts, size))
            candidates.update(
                zip(
                    window_texts[hits].tolist(),
                    window_items[entries].tolist(),
                    (starts[hits] - offsets[entries]).tolist(),
                )
            )
        return candidates

    def _anchored(self, words: HashedSpans) -> Iterator[tuple[int, int, int]]:
        """Yield candidates from texts that contain an anchor shingle. The best span of each leak is always included."""
        shingles = words.shingles(self._matching.shingle_words)
        matches = shingles.where(
            self._anchors.get_indexer(shingles.hashes) >= 0
        ).distinct()
        anchor_indices = self._anchors.get_indexer(matches.hashes)
        for text_idx in np.flatnonzero(matches.counts).tolist():
            anchors = anchor_indices[
                matches.bounds[text_idx] : matches.bounds[text_idx + 1]
            ]
            item_indices = np.unique(
                self._anchor_items[
                    expand_ranges(
                        self._anchor_bounds[anchors], self._anchor_counts[anchors]
                    )
                ]
            )
            hashes = shingles.hashes[
                shingles.bounds[text_idx] : shingles.bounds[text_idx + 1]
            ]
            order = np.argsort(hashes)
            hashes, starts = hashes[order], order + words.bounds[text_idx]
            for item_idx in item_indices.tolist():
                yield from (
                    (text_idx, item_idx, start_word)
                    for start_word in self._places(item_idx, hashes, starts)
                )

    def _places(
        self, item_idx: int, hashes: np.ndarray, starts: np.ndarray
    ) -> list[int]:
        """Return the start words of spans with enough of the item's weight, given a text's shingles sorted by hash."""
        (shingles, weights), length = self._shingles[item_idx], self._lengths[item_idx]
        min_weight = (
            self._matching.min_similarity - _ROUNDING_TOLERANCE
        ) * weights.sum()
        low, high = (
            np.searchsorted(hashes, shingles, side) for side in ("left", "right")
        )
        if weights[high > low].sum() < min_weight:
            return []
        hits = starts[expand_ranges(low, high - low)]
        order = np.argsort(hits)
        hits = hits[order]
        prefix_sums = np.append(0, np.cumsum(np.repeat(weights, high - low)[order]))
        # Only spans starting at a hit need checking, and one can outscore the previous only by including a later hit.
        end = np.searchsorted(
            hits,
            hits + length + 2 * _span_padding(length) - self._matching.shingle_words,
            "right",
        )
        is_candidate = (prefix_sums[end] - prefix_sums[:-1] >= min_weight) & (
            np.diff(end, prepend=0) > 0
        )
        return (hits[is_candidate] + _span_padding(length)).tolist()

    def _compare(
        self, words: HashedSpans, text_idx: int, item_idx: int, start_word: int
    ) -> tuple[float, int, int]:
        """Return a candidate's exact similarity and matched span, with padding to allow for inserted words."""
        length = self._lengths[item_idx]
        width = min(self._matching.shingle_words, length)
        low = max(start_word - _span_padding(length), words.bounds[text_idx])
        high = min(
            start_word + length + _span_padding(length), words.bounds[text_idx + 1]
        )
        starts = np.arange(max(0, high - low - width + 1))
        span_hashes = hash_ranges(words.hashes[low:high], starts, starts + width)
        shingles, weights = self._shingles[item_idx]
        shingle_indices = np.minimum(
            np.searchsorted(shingles, span_hashes), len(shingles) - 1
        )
        hits = np.flatnonzero(shingles[shingle_indices] == span_hashes)
        if not len(hits):
            return 0.0, 0, 0
        similarity = weights[np.unique(shingle_indices[hits])].sum() / weights.sum()
        return (
            float(similarity),
            words.start[low + hits[0]],
            words.end[low + hits[-1] + width - 1],
        )

"""Filter low-quality documents with two fixed rules and an isolation forest over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, xxhash64

from tenantry.llm.batches import Batch, filter_texts, map_partitions
from tenantry.llm.isolation_forest import IsolationForest
from tenantry.llm.labels import clean_binary_labels
from tenantry.llm.sampling import sample_bottom_k
from tenantry.llm.statistics import (
    Counts,
    count,
    extract_counts,
    compute_document_statistics,
    compute_ratios,
)
from tenantry.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fallback when the labels cannot calibrate a threshold. Rejects only rows isolated within about half the average
# path length.
UNCALIBRATED_THRESHOLD = 0.7
# Excludes duplicate lines (handled by line deduplication) and digits (not a sign of low quality).
_FOREST_RATIOS = [
    "word_length",
    "symbols",
    "repeated_words",
    "echoes",
    "short_words",
    "capitals",
    "marks",
]
_THRESHOLD_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score threshold above which documents are rejected."""

    forest: IsolationForest
    threshold: float = UNCALIBRATED_THRESHOLD

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        num_trees: int = 200,
        rows_per_tree: int = 256,
        seed: int = 0,
    ) -> QualityRules:
        """Fit the forest and calibrate its threshold on the rows that have a ``quality`` label.

        ``stats_df`` is the materialized output of ``compute_document_statistics``. As in the standard algorithm,
        each tree is trained on ``rows_per_tree`` rows sampled from the whole corpus.
        """
        sample_df = sample_bottom_k(
            stats_df, xxhash64(lit(seed), *stats_df.columns), num_trees * rows_per_tree
        )
        forest = IsolationForest.grow(
            _compute_forest_features(extract_counts(sample_df.toArrow())),
            num_trees,
            rows_per_tree,
            seed,
        )
        labelled_df = cls(forest).judge(
            stats_df.join(clean_binary_labels(labels, "quality"), "doc_id")
        )
        return cls(forest, _calibrate_threshold(labelled_df.where("NOT base_failed")))

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add the ``base_failed``, ``anomaly_score`` and ``kept`` columns to the statistics."""

        def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
            for rows in batches:
                yield dict(zip(rows.column_names, rows.columns)) | self.verdicts(
                    extract_counts(rows)
                )

        schema = f"{stats_df.schema.toDDL()}, base_failed boolean, anomaly_score double, kept boolean"
        return map_partitions(stats_df, evaluate_partition, schema)

    def verdicts(self, counts: Counts) -> dict[str, np.ndarray]:
        """Compute ``base_failed``, ``anomaly_score`` and ``kept`` for a batch of counts."""
        word_counts = counts["n_words"]
        base_failed = (word_counts < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
        )
        scores = self.forest.scores(_compute_forest_features(counts))
        return {
            "base_failed": base_failed,
            "anomaly_score": scores,
            "kept": ~base_failed & (scores <= self.threshold),
        }


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``anomaly_score`` and ``kept``.

    A document fails the base rules if it has fewer than 50 words (including null and empty texts) or more than
    half of its words are in repeated shingles. It is kept if it passes both rules and its anomaly score is at or
    below the threshold. Each row is evaluated on its own text regardless of id, and long texts are not truncated.
    Empty input returns an empty DataFrame.
    """
    stats_df = materialize(compute_document_statistics(docs))
    return QualityRules.fit(stats_df, labels).judge(stats_df)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that pass ``judge_quality``. The filter recomputes counts to avoid shuffling text."""
    rules = QualityRules.fit(materialize(compute_document_statistics(docs)), labels)
    return filter_texts(docs, count, lambda counts: rules.verdicts(counts)["kept"])


def _compute_forest_features(counts: Counts) -> np.ndarray:
    """Build the feature matrix. Square roots spread out small ratios so outliers do not dominate the splits."""
    ratios = compute_ratios(counts)
    return np.sqrt(np.column_stack([ratios[name] for name in _FOREST_RATIOS]))


def _calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the threshold that misclassifies the fewest labelled rows, taking the middle candidate on ties."""
    score_bin = ceil(col("anomaly_score") * _THRESHOLD_STEPS)
    histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bin_idx, row_count in (
        labelled_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_idx] = row_count
    cumulative_bad, cumulative_good = histogram.cumsum(axis=1)
    if not (cumulative_bad[-1] and cumulative_good[-1]):
        return UNCALIBRATED_THRESHOLD
    errors = cumulative_bad + cumulative_good[-1] - cumulative_good
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)

"""Document quality classifier using QDA, based on Friedman, "Regularized Discriminant Analysis" (1989)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantry.llm.batches import Batch, map_partitions
from tenantry.llm.labels import clean_binary_labels
from tenantry.llm.statistics import (
    COUNTS,
    Counts,
    extract_counts,
    compute_document_statistics,
    compute_ratios,
)
from tenantry.scratch import materialize

# Prevents a feature that is constant in the training data from dominating the score.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. ``whitener`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by both classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary classifier with one Gaussian per class (poor, good) over the output of ``compute_features``."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> QuadraticDiscriminant:
        """Fit the model on all rows from ``compute_document_statistics`` that have a ``quality`` label.

        Only the per-class moments are collected to the driver. Each class covariance is blended with the pooled
        covariance by ``pooling``, then shrunk towards the pooled diagonal by ``shrinkage``. If either class has
        no rows, every score equals the smoothed fraction of good documents.
        """
        moments = _compute_class_moments(
            stats_df.join(clean_binary_labels(labels, "quality"), "doc_id")
        )
        log_priors = np.log(moments[:, 0, 0] + 1)
        if not moments[:, 0, 0].all():
            moments[:] = moments.sum(axis=0)
        class_sizes = np.maximum(moments[:, 0, 0], 1)
        means = moments[:, 0, 1:] / class_sizes[:, None]
        covariances = (
            moments[:, 1:, 1:] / class_sizes[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(covariances, axis=0, weights=class_sizes)
        regularized_covs = (1 - shrinkage) * (
            (1 - pooling) * covariances + pooling * pooled_cov
        )
        regularized_covs += np.diag(shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE)
        return cls(
            *map(
                Gaussian,
                means,
                np.linalg.inv(np.linalg.cholesky(regularized_covs)),
                log_priors,
            )
        )

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its probability of good quality as ``score``, and the ``log_odds``."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
            for rows in batches:
                features = compute_features(extract_counts(rows))
                log_odds = self.good.log_density(features) - self.poor.log_density(
                    features
                )
                yield {
                    "doc_id": rows["doc_id"],
                    "score": np.exp(-np.logaddexp(0, -log_odds)),
                    "log_odds": log_odds,
                }

        return map_partitions(
            stats_df, score_partition, "doc_id long, score double, log_odds double"
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the classifier on the labelled documents and return each row's ``doc_id``, ``score`` and ``log_odds``.

    Scores depend only on the text, so identical texts get the same score and rows with duplicate or null ids are
    scored normally. Null text is treated as empty, and long texts are not truncated. Without labels, every score
    is 0.5. Empty input returns an empty DataFrame.
    """
    stats_df = materialize(compute_document_statistics(docs))
    return QuadraticDiscriminant.fit(stats_df, labels).score(stats_df)


def compute_features(counts: Counts) -> np.ndarray:
    """Build the feature matrix, taking logs of sizes and square roots of ratios to make them more Gaussian."""
    log_sizes = [np.log1p(counts["n_words"]), np.log1p(counts["n_lines"])]
    return np.column_stack([*log_sizes, *map(np.sqrt, compute_ratios(counts).values())])


def _compute_class_moments(labelled_df: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *features)`` per label, giving the count, sums and sums of products."""

    def compute_partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for rows in batches:
            features, is_good = (
                np.insert(compute_features(extract_counts(rows)), 0, 1, axis=1),
                rows["label"].to_numpy() == 1,
            )
            sums = np.stack(
                [x.T @ x for x in (features[~is_good], features[is_good])]
            ).ravel()
            yield {"cell": np.arange(len(sums)), "value": sums}

    dim = compute_features(dict.fromkeys(COUNTS, np.zeros(0))).shape[1] + 1
    moments = np.zeros((2, dim, dim))
    partial_moments_df = map_partitions(
        labelled_df, compute_partial_moments, "cell long, value double"
    )
    for flat_idx, value in partial_moments_df.groupBy("cell").sum("value").collect():
        moments.flat[flat_idx] = value
    return moments

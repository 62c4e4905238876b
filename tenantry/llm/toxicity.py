"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by ``deobfuscation``, then scored with a noisy-OR model. Each feature (a word or stem) has a
learned probability of independently making a text toxic, so one insult is not diluted by a long, non-toxic text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, xxhash64, zeroifnull

from tenantry.functions.columns import alias_columns
from tenantry.llm.arrays import to_list_array, parent_indices, count_hashes
from tenantry.llm.batches import Batch, map_partitions, slice_batches, select_texts
from tenantry.llm.deobfuscation import Deobfuscator, count_char_ngrams
from tenantry.llm.labels import clean_binary_labels
from tenantry.llm.sampling import sample_bottom_k
from tenantry.llm.text import TextBatch
from tenantry.scratch import materialize

MAX_TRAINING_ROWS = 100_000
STEM_LENGTHS = (4, 6)
# Minimum log-likelihood ratio of a feature against the base rate, roughly that of four toxic texts out of four.
_MIN_EVIDENCE = 7.0
# Pseudocount of non-toxic texts per feature, which shrinks features that only co-occur with others towards zero.
_PRIOR_NON_TOXIC = 2
_EM_ITERATIONS = 300
_MIN_PROBABILITY = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    Holds the character n-gram model (``characters``), the feature hashes (``cues``), each feature's probability of
    making a text toxic (``chances``), and the probability that a text with no features is toxic (``leak``).
    """

    characters: Broadcast
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Count character n-grams in all documents, and fit every feature supported by the ``toxic`` labels.

        At most ``max_training_rows`` labels are sampled by id hash. This limit allows the labels to be
        broadcast, which avoids shuffling the texts.
        """
        char_ngrams = docs.sparkSession.sparkContext.broadcast(count_char_ngrams(docs))
        texts = select_texts(docs).select("doc_id", "text")
        matched_labels = clean_binary_labels(labels, "toxic").join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
        sample = materialize(
            sample_bottom_k(
                materialize(matched_labels), xxhash64("doc_id"), max_training_rows
            )
        )
        num_toxic, num_labelled = sample.selectExpr(
            "count_if(label = 1)", "count(*)"
        ).first()
        base_rate = (num_toxic + 0.1) / (num_labelled + 1)

        candidates = _select_candidate_features(
            texts.join(broadcast(sample), "doc_id"), char_ngrams, base_rate
        )
        features, doc_counts, toxic_counts = (
            candidates[name].to_numpy() for name in ("cue", "seen", "seen_toxic")
        )
        toxic_texts = texts.join(broadcast(sample.where("label = 1")), "doc_id")
        doc_features = _collect_feature_indices(toxic_texts, char_ngrams, features)
        probs, leak = _fit_noisy_or(
            doc_features, doc_counts, toxic_counts, num_labelled, base_rate
        )
        is_informative = probs > _MIN_PROBABILITY
        return cls(char_ngrams, features[is_informative], probs[is_informative], leak)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1], and counts of deobfuscated words and matched features."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
            feature_lookup = pd.Index(self.cues)
            log_non_toxic = np.log1p(-self.chances)
            for batch, restored_counts, row_idx, hashes in _extract_restored_features(
                batches, self.characters
            ):
                feature_idx = feature_lookup.get_indexer(hashes)
                row_idx = row_idx[feature_idx >= 0]
                feature_idx = feature_idx[feature_idx >= 0]
                yield {
                    "doc_id": batch["doc_id"],
                    "score": 1
                    - (1 - self.leak)
                    * np.exp(
                        np.bincount(row_idx, log_non_toxic[feature_idx], len(batch))
                    ),
                    "n_restored": restored_counts,
                    "n_cues": np.bincount(row_idx, minlength=len(batch)),
                }

        texts = select_texts(docs).select("doc_id", "text")
        return map_partitions(
            texts,
            score_partition,
            "doc_id long, score double, n_restored long, n_cues long",
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit a ``ToxicityModel`` and score every row with it.

    Scores depend only on the text, so identical texts score the same and duplicate or null ids need no special
    handling. Null and empty texts score as texts with no features. With no labels, every row scores 0.1.
    Long texts are deobfuscated and scored without truncation. Empty input produces empty output.
    """
    return ToxicityModel.fit(docs, labels, max_training_rows).score(docs)


def _extract_restored_features(
    batches: Iterator[pa.RecordBatch], char_ngrams: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Deobfuscate each text and extract its distinct words and stems as features.

    Yields each batch slice, its deobfuscated word count per row, and the row index and hash of each feature.
    The lowest bit of every hash is cleared so that callers can store a label in it.
    """
    deobfuscator = Deobfuscator(char_ngrams.value)
    for batch in slice_batches(batches):
        texts, restored_counts = deobfuscator.restore(TextBatch.of(batch["text"]))
        text_batch = TextBatch(texts)
        terms = text_batch.terms().distinct()
        stems = [
            text_batch.stems(terms.where(terms.end - terms.start >= length), length)
            for length in STEM_LENGTHS
        ]
        features = [terms, *(spans.distinct() for spans in stems)]
        row_idx = np.concatenate([spans.owner for spans in features])
        hashes = np.concatenate([spans.hashes for spans in features])
        yield batch, restored_counts, row_idx, hashes & ~1


def _select_candidate_features(
    labelled_texts: DataFrame, char_ngrams: Broadcast, base_rate: float
) -> pa.Table:
    """Select words and stems significantly overrepresented in toxic texts, by descending log-likelihood ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        features = _extract_restored_features(batches, char_ngrams)
        labelled_hashes = (
            hashes | batch["label"].to_numpy()[row_idx]
            for batch, _, row_idx, hashes in features
        )
        return (
            {"cue": keys & ~1, "seen": counts, "seen_toxic": counts * (keys & 1)}
            for keys, counts in count_hashes(labelled_hashes)
        )

    partial_counts = map_partitions(
        labelled_texts, count_features, "cue long, seen long, seen_toxic long"
    )
    totals = partial_counts.groupBy("cue").agg(
        *alias_columns(seen="sum(seen)", seen_toxic="sum(seen_toxic)")
    )
    doc_count = col("seen")
    toxic_count = col("seen_toxic")
    outcomes = [
        (toxic_count, base_rate * doc_count),
        (doc_count - toxic_count, (1 - base_rate) * doc_count),
    ]
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / expected))
        for observed, expected in outcomes
    )
    candidates = totals.where(
        (toxic_count > base_rate * doc_count) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return candidates.orderBy(log_likelihood_ratio.desc(), "cue").toArrow()


def _collect_feature_indices(
    toxic_texts: DataFrame, char_ngrams: Broadcast, features: np.ndarray
) -> pa.ListArray:
    """Collect each toxic document's features to the driver as indices into ``features``."""

    def index_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        feature_lookup = pd.Index(features)
        for batch, _, row_idx, hashes in _extract_restored_features(
            batches, char_ngrams
        ):
            feature_idx = feature_lookup.get_indexer(hashes)
            row_idx = row_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            indices = to_list_array(
                np.bincount(row_idx, minlength=len(batch)),
                feature_idx[np.lexsort([feature_idx, row_idx])],
            )
            yield {"doc_id": batch["doc_id"], "cues": indices}

    indexed_df = map_partitions(
        toxic_texts, index_features, "doc_id long, cues array<int>"
    )
    deduplicated_df = indexed_df.groupBy("doc_id").agg(F.max("cues").alias("cues"))
    return deduplicated_df.toArrow().sort_by("doc_id")["cues"].combine_chunks()


def _fit_noisy_or(
    doc_features: pa.ListArray,
    doc_counts: np.ndarray,
    toxic_counts: np.ndarray,
    num_labelled: int,
    base_rate: float,
) -> tuple[np.ndarray, float]:
    """Fit feature and leak probabilities by expectation-maximization. Non-toxic texts contribute only counts."""
    doc_idx = parent_indices(doc_features.value_lengths().to_numpy())
    feature_idx = doc_features.flatten().to_numpy()
    probs = (toxic_counts - base_rate * doc_counts) / (doc_counts + 1)
    leak = base_rate
    for _ in range(_EM_ITERATIONS):
        p_toxic = 1 - (1 - leak) * np.exp(
            np.bincount(doc_idx, np.log1p(-probs)[feature_idx], len(doc_features))
        )
        expected_counts = probs * np.bincount(
            feature_idx, 1 / p_toxic[doc_idx], len(probs)
        )
        probs = expected_counts / (doc_counts + _PRIOR_NON_TOXIC)
        leak = (leak * np.sum(1 / p_toxic) + 0.1) / (num_labelled + 1)
    return probs, float(leak)

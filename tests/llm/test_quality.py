"""Tests for document statistics, quality rules and the quality classifier. Low-quality texts are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tenantry.llm import queries
from tenantry.llm.isolation_forest import IsolationForest, expected_path_length
from tenantry.llm.quality_classifier import compute_features, score_quality
from tenantry.llm.quality_rules import drop_low_quality, judge_quality
from tenantry.llm.sampling import sample_bottom_k
from tenantry.llm.statistics import count
from tenantry.llm.text import TextBatch
from tests.helpers import collect_by_key, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_labels_df,
    generate_text,
    split_words,
)

FRAGMENTS = [*" \n\t\r\v\fab#<é 😀", "a b c ", "a\n"]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated = {
        i + j
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_python_reference(texts):
    counts = count(TextBatch(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*(counts[name] for name in names))) == [
        reference_quality_counts(text) for text in texts
    ]


def test_isolation_forest_scores_outliers_highest():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.grow(points, trees=50, rows_per_tree=256, seed=0)
    centre_score, edge_score, outlier_score = forest.scores(
        np.array([[0, 0, 0], [2, 0, 0], [6, 6, -6]])
    )
    assert (
        centre_score < 0.45
        and centre_score < edge_score < outlier_score
        and outlier_score > 0.7
    )


def test_anomaly_scores_match_reference_tree_traversal():
    points = np.random.default_rng(1).integers(0, 6, size=(40, 2)).astype(float)
    forest = IsolationForest.grow(points, trees=7, rows_per_tree=40, seed=0)

    def compute_path_length(point, tree):
        node, depth, samples = 0, 0, points
        while depth < 6 and np.ptp(samples, axis=0).any():
            feature = forest.feature[tree, node]
            threshold = forest.threshold[tree, node]
            right = point[feature] > threshold
            node = 2 * node + 1 + right
            depth = depth + 1
            samples = samples[(samples[:, feature] > threshold) == right]
        return depth + expected_path_length(len(samples))

    mean_lengths = np.array(
        [
            np.mean([compute_path_length(point, tree) for tree in range(7)])
            for point in points
        ]
    )
    assert forest.scores(points) == pytest.approx(
        2 ** (-mean_lengths / expected_path_length(40))
    )


@pytest.mark.parametrize(
    "value", ["id", "if(id % 10 = 0, id, -1)"], ids=["distinct", "mostly one value"]
)
def test_bottom_k_sample_matches_full_sort_but_sorts_few_rows(
    spark, stored_steps, value
):
    df = spark.range(50_000, numPartitions=8).selectExpr(f"{value} AS value")
    sort_key = xxhash64("value")
    assert (
        sample_bottom_k(df, sort_key, 100).collect()
        == df.orderBy(sort_key).limit(100).collect()
    )
    assert stored_steps[-1].count() < 400


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_identical_points_get_neutral_anomaly_score(rows):
    forest = IsolationForest.grow(
        np.ones((rows, 2)), trees=5, rows_per_tree=256, seed=0
    )
    assert forest.scores(np.ones((1, 2))) == pytest.approx([0.5])


@pytest.fixture(scope="module")
def mixed(spark):
    """Return texts with every seventh one corrupted, and quality labels for the first half."""
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    ]
    texts = [generate_text(seed, 80 + seed % 200, 30) for seed in range(700)]
    texts = [
        text if doc_id % 7 else corruptions[doc_id % 2](text)
        for doc_id, text in enumerate(texts)
    ]
    return texts, make_labels_df(
        spark, "quality", [(doc_id, int(doc_id % 7 > 0)) for doc_id in range(350)]
    )


def test_calibrated_forest_rejects_unlabelled_low_quality_documents(spark, mixed):
    texts, labels = mixed
    kept_ids = values(
        judge_quality(documents(spark, texts), labels).where("kept"), "doc_id"
    )
    assert len(set(kept_ids) ^ {doc_id for doc_id in range(700) if doc_id % 7}) <= 7
    assert (
        values(
            drop_low_quality(documents(spark, texts, partitions=5), labels), "doc_id"
        )
        == kept_ids
    )


def test_calibrated_threshold_minimises_errors_on_labelled_rows(spark, mixed):
    texts, labels = mixed
    rows = (
        judge_quality(documents(spark, texts), labels)
        .join(labels, "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    scores = np.array([row.anomaly_score for row in rows])
    is_good = np.array([row.quality == 1 for row in rows])
    min_errors = min(
        ((scores <= step / 10_000) != is_good).sum() for step in range(10_001)
    )
    assert sum(row.kept != row.quality for row in rows) == min_errors


def test_base_rules_at_boundary_values(spark):
    def make_text(num_unique, num_repeated):
        return " ".join([f"w{i}" for i in range(num_unique)] + ["again"] * num_repeated)

    docs = documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
    )
    results = judge_quality(docs, make_labels_df(spark, "quality", []))
    assert collect_by_key(results, "doc_id", "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_discriminant_equals_difference_of_gaussian_log_densities(spark, mixed):
    texts, labels = mixed
    features = compute_features(count(TextBatch(texts)))
    is_good = np.arange(700) % 7 > 0
    class_samples = [features[:350][is_good[:350] == label] for label in (False, True)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 350
    )

    def log_density(samples):
        covariance = 0.95 * (
            0.95 * np.cov(samples.T, bias=True) + 0.05 * pooled_cov
        ) + np.diag(0.05 * np.diag(pooled_cov) + 1e-4)
        centred = features - samples.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)
        return (
            np.log(len(samples) + 1) - (np.linalg.slogdet(covariance)[1] + distance) / 2
        )

    log_odds = np.array(
        list(
            collect_by_key(
                score_quality(documents(spark, texts), labels), "doc_id", "log_odds"
            ).values()
        )
    )
    assert log_odds == pytest.approx(
        log_density(class_samples[1]) - log_density(class_samples[0])
    )
    assert ((log_odds > 0) == is_good).all()


def test_held_out_accuracy_on_sample_data(spark, sample_archive):
    labels = queries.read_table(spark, sample_archive, "labels")
    rows = (
        queries.quality_scores(spark, sample_archive).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )


@pytest.mark.parametrize(
    ("given_labels", "score"),
    [([], 0.5), ([(7, 1), (7, 1), (5, 0), (5, 1), (None, 0), (1, None)], 2 / 3)],
)
def test_handles_edge_case_rows_and_labels(spark, odd_docs, given_labels, score):
    labels = make_labels_df(spark, "quality", given_labels)
    assert values(score_quality(odd_docs, labels), "score") == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )
    expected = odd_docs.where(r"regexp_count(text, '\\S+') >= 50")
    assert values(drop_low_quality(odd_docs, labels)) == values(expected)


def test_scores_edge_case_rows_with_one_example_per_class(spark, odd_docs):
    scores = values(
        score_quality(odd_docs, make_labels_df(spark, "quality", [(7, 1), (1, 0)])),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 <= scores[0] < 0.5 < scores[-1] <= 1


def test_empty_input_returns_no_rows(spark, no_docs):
    labels = make_labels_df(spark, "quality", [(1, 1)])
    assert [
        job(no_docs, labels).count()
        for job in (judge_quality, drop_low_quality, score_quality)
    ] == [0, 0, 0]

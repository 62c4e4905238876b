"""Tests for SimHash, the Hamming index and benchmark contamination detection. All benchmark data is synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tenantry.llm.decontamination import (
    LeakMatchConfig,
    drop_contaminated,
    find_leaks,
    report_contamination,
    choose_window_size,
)
from tenantry.llm.simhash import HammingIndex, WindowHasher
from tests.helpers import values
from tests.llm.corpus import documents, replace_words, generate_text


def make_benchmark_df(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("length", [1, 12, 63, 64, 400])
def test_fingerprints_match_weighted_bitwise_majority(length):
    rng = np.random.default_rng(length)
    hashes = rng.integers(-(2**63), 2**63, 900)
    weights = rng.integers(1, 5, 900)
    votes = (2 * (hashes[:, None] >> np.arange(64) & 1) - 1) * weights[:, None]
    starts = np.arange(0, 900 - length, 7)
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(votes[start : start + length].sum(axis=0) > 0)
        )
        for start in starts
    ]
    assert (
        WindowHasher(hashes, weights, length).fingerprints(starts, length).tolist()
        == expected
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 3), (3, 4), (8, 3), (11, 4)])
def test_hamming_index_matches_brute_force_radius_search(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(4000)
    ]
    probes = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius, blocks).search(probes))) == set(
        zip(*expected)
    )


def test_window_covers_most_of_item_and_leaves_room_for_stride():
    for num_words in range(1, 2000):
        window_size = choose_window_size(num_words)
        assert (
            num_words / 2 < window_size
            and window_size + max(1, window_size // 4) - 1 <= num_words
        )


@pytest.mark.parametrize("words_per_pass", [900, 100_000])
def test_finds_all_verbatim_copies_with_correct_offsets(spark, words_per_pass):
    items = [
        generate_text(num_words, num_words).rstrip(".")
        for num_words in [*range(5, 60), 300]
    ]
    prefixes = [generate_text(1000 + num_words, num_words) for num_words in range(14)]
    cases = [
        (prefix, item_id, item)
        for prefix in prefixes
        for item_id, item in enumerate(items)
    ]
    texts = [
        f"{prefix} {item} {generate_text(2000 + i, i % 3)}"
        for i, (prefix, _, item) in enumerate(cases)
    ]
    docs_df = documents(
        spark, texts + [generate_text(seed, 300) for seed in range(5000, 5200)]
    )
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, items),
        LeakMatchConfig(words_per_pass=words_per_pass),
    )
    assert values(leaks_df.drop("row_key")) == [
        (doc_id, item_id, 1.0, len(prefix) + 1, len(prefix) + 1 + len(item))
        for doc_id, (prefix, item_id, item) in enumerate(cases)
    ]


def test_finds_lightly_edited_copies(spark):
    items = [generate_text(seed, 30 + seed % 30) for seed in range(300)]
    texts = [
        f"{generate_text(-seed, seed % 20)} {replace_words(item, [seed % 30], 'e')}"
        for seed, item in enumerate(items)
    ]
    assert (
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
        .where("doc_id = item_id")
        .count()
        >= 0.9 * 300
    )


def brute_force_search(texts, items):
    """Return the maximum similarity over all windows for each (document, item) pair that meets the threshold."""

    def extract_shingles(text):
        words = re.findall(r"\w+", text.lower())
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    texts, items, similarities = (
        [*map(extract_shingles, texts)],
        [*map(extract_shingles, items)],
        {},
    )
    item_freqs = Counter(shingle for item in items for shingle in set(item))
    for item_id, item in enumerate(items):
        weights = {
            shingle: sum(min(max(len(word) - 2, 1), 4) for word in shingle)
            / item_freqs[shingle]
            for shingle in item
        }
        width = len(item) + 2 * ((len(item) + 4) // 8 + 1)
        for doc_id, text in enumerate(texts):
            if weights.keys() & text:
                max_overlap = max(
                    sum(map(weights.get, weights.keys() & text[start : start + width]))
                    for start in range(len(text))
                )
                similarities[doc_id, item_id] = max_overlap / sum(weights.values())
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


# Synthetic edits as (words removed, words added): substitutions, insertions, deletions and long gaps that split a copy.
EDITS = [(1, 1), (2, 2), (3, 3), (4, 4), (0, 4), (4, 0), (0, 12), (0, 40)]


def make_perturbed_copies(items):
    texts = []
    for seed, item in enumerate(items):
        for num_removed, num_added in EDITS:
            words = item.split()
            start = (7 * seed + num_added) % len(words)
            words[start : start + num_removed] = [
                f"changed{i}" for i in range(num_added)
            ]
            texts.append(
                " ".join(
                    [
                        generate_text(1000 + seed, seed % 13),
                        *words,
                        generate_text(2000 + seed, seed % 7),
                    ]
                )
            )
    return texts


def test_exhaustive_search_matches_brute_force(spark):
    items = [generate_text(seed, 20 + seed) for seed in range(60)]
    items += [
        f"{generate_text(70, 20)} {generate_text(seed, 25)}" for seed in range(71, 75)
    ] + [" ".join([generate_text(75, 12)] * 3)]
    texts = make_perturbed_copies(items) + [
        f"{replace_words(item, [9, 10], 'e')} {replace_words(item, [1], 'e')}"
        for item in items
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        LeakMatchConfig(exhaustive=True),
    )
    similarities = {
        leak[:2]: leak[2]
        for leak in values(leaks_df, "doc_id", "item_id", "similarity")
    }
    assert similarities == pytest.approx(brute_force_search(texts, items))


def test_fingerprint_search_recall_is_at_least_90_percent_per_edit_type(spark):
    items = [generate_text(seed, 20 + seed % 60) for seed in range(300)]
    texts = make_perturbed_copies(items)
    actual = set(
        values(
            find_leaks(documents(spark, texts), make_benchmark_df(spark, items)),
            "doc_id",
            "item_id",
        )
    )
    expected = brute_force_search(texts, items).keys()
    assert actual <= expected
    for edit_index in range(len(EDITS)):
        assert (
            np.mean(
                [
                    pair in actual
                    for pair in expected
                    if pair[0] % len(EDITS) == edit_index
                ]
            )
            >= 0.9
        )


def test_prefilter_size_does_not_affect_results(spark):
    items = [generate_text(seed, 1 + seed) for seed in range(60)]
    docs_df = documents(spark, make_perturbed_copies(items))
    filter_sizes = [1, 2**11, 2**26]
    results = [
        values(
            find_leaks(
                docs_df,
                make_benchmark_df(spark, items),
                LeakMatchConfig(sieve_bytes=size),
            )
        )
        for size in filter_sizes
    ]
    assert results[0] == results[1] == results[2] != []


def test_sharded_benchmark_scans_corpus_once(spark, tmp_path, stored_steps):
    items = [generate_text(seed, 40) for seed in range(40)]
    corpus_path = str(tmp_path / "corpus")
    texts = [
        f"{generate_text(100 + seed, 50)} {item}" for seed, item in enumerate(items)
    ]
    documents(
        spark, texts + [generate_text(seed, 300) for seed in range(1000, 1500)]
    ).write.parquet(corpus_path)
    stored_steps.clear()
    leaks_df = find_leaks(
        spark.read.parquet(corpus_path),
        make_benchmark_df(spark, items),
        LeakMatchConfig(words_per_pass=400),
    )
    assert values(leaks_df, "doc_id", "item_id") == [(i, i) for i in range(40)]
    assert (
        sum(any(corpus_path in file for file in df.inputFiles()) for df in stored_steps)
        == 1
    )
    assert spark.read.parquet(*stored_steps[-1].inputFiles()).count() == len(texts)


def test_items_under_five_words_require_full_match(spark):
    items = ["Zarvath", "pale green", "who wrote the iliad"]
    texts = [
        "So, WHO wrote the Iliad?",
        "who wrote the odyssey",
        "green pale zarvaths",
        "Zarvath",
        "a pale, green sea",
    ]
    leaks_df = find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
    assert values(leaks_df.drop("row_key")) == [
        (0, 2, 1.0, 4, 23),
        (3, 0, 1.0, 0, 7),
        (4, 1, 1.0, 2, 13),
    ]


def test_matching_ignores_formatting_but_not_word_order(spark):
    item = generate_text(1, 40)
    texts = [
        item.upper().replace(" ", ",\n"),
        " ".join(reversed(item.split())),
        " ".join(item.split()[:15]),
    ]
    report_df = report_contamination(
        documents(spark, texts), make_benchmark_df(spark, [item])
    )
    assert values(report_df, "doc_id", "contaminated") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_shared_template_is_not_flagged_as_leak(spark):
    template = generate_text(1, 50)
    items = [f"{template} {generate_text(seed, 8)}" for seed in range(10, 40)]
    leaks_df = find_leaks(
        documents(spark, [f"{template} {generate_text(99, 8)}", items[3]]),
        make_benchmark_df(spark, items),
    )
    assert values(leaks_df, "doc_id", "item_id") == [(1, 3)]


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    last_words = " ".join(generate_text(8, 120_000).split()[-30:])
    items_without_words = [(1, None), (2, ""), (3, "?!")]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *items_without_words,
            (None, generate_text(7, 60)),
            *[(4, generate_text(6, 70))] * 2,
            (5, last_words),
        ],
    )
    contaminated_df = report_contamination(odd_docs, benchmark_df).where("contaminated")
    assert values(contaminated_df, "doc_id", "leaks.item_id") == [
        (None, [None]),
        (5, [4]),
        (7, [5]),
    ]
    clean_rows = [
        row
        for row in values(odd_docs)
        if row[0] != 7 and row[1] not in (generate_text(7, 60), generate_text(6, 70))
    ]
    assert values(drop_contaminated(odd_docs, benchmark_df)) == clean_rows


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert (
        drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count()
        == odd_docs.count()
    )
    assert (
        report_contamination(
            no_docs, make_benchmark_df(spark, [generate_text(1, 20)])
        ).count()
        == 0
    )

"""Compare deduplication of repeated line runs with a brute-force reference."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from tenantry.llm.near_duplicates import NearDuplicateConfig
from tenantry.llm.repeated_lines import (
    drop_repeated_runs,
    remove_repeated_runs,
    window_argmin,
)
from tests.helpers import collect_by_key, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    split_words,
)


def brute_force_line_dedup(texts, min_words):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        nonblank_lines = [
            (idx, tuple(split_words(line)))
            for idx, line in enumerate(lines)
            if split_words(line)
        ]
        deleted = set()
        for first in range(len(nonblank_lines)):
            for last in range(first, len(nonblank_lines)):
                run = tuple(words for _, words in nonblank_lines[first : last + 1])
                if sum(map(len, run)) >= min_words and run in seen:
                    deleted.update(
                        range(nonblank_lines[first][0], nonblank_lines[last][0] + 1)
                    )
                seen.add(run)
        for (prev_idx, _), (next_idx, _) in pairwise(nonblank_lines):
            if {prev_idx, next_idx} <= deleted:
                deleted.update(range(prev_idx, next_idx))
        results[doc_id] = (
            "\n".join(line for idx, line in enumerate(lines) if idx not in deleted),
            len(deleted),
        )
    return results


@pytest.mark.parametrize("min_words", [1, 12, 30])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_words):
    rng = random.Random(min_words)
    lines = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 3, 5, 8, 11, 14, 35])
    ] + ["", " \r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(200)]
    cleaned = remove_repeated_runs(documents(spark, texts), min_words)
    assert collect_by_key(
        cleaned, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(texts, min_words)


def test_window_argmin_selects_rightmost_minimum():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-5, 5, 500)
    start = np.arange(490)
    end = start + rng.integers(1, 12, len(start))
    expected = [
        min(range(low, high), key=lambda idx: (hashes[idx], -idx))
        for low, high in zip(start, end)
    ]
    assert window_argmin(hashes, start, end).tolist() == expected


def test_winnowing_density_is_one_fifth_for_nine_line_windows():
    hashes = np.random.default_rng(0).integers(2**62, size=20_008)
    start = np.arange(20_000)
    assert len(set(window_argmin(hashes, start, start + 9))) == pytest.approx(
        4000, rel=0.03
    )


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    passage = generate_text(0, 60, 6)
    footer = "All rights reserved."
    texts = [
        f"{generate_text(seed, 40)}\n{passage}\n{generate_text(-seed - 1000, 9)}\n{footer}"
        for seed in range(1, 600)
    ]
    texts[5] = texts[5].replace("\n", " \r\n")
    cleaned = collect_by_key(
        remove_repeated_runs(documents(spark, texts)), "doc_id", "text", "removed_runs"
    )
    assert cleaned[0] == (texts[0], [])
    assert cleaned[1][0] == texts[1].replace(f"{passage}\n", "")
    assert all(runs == [(1, 11)] for doc_id, (_, runs) in cleaned.items() if doc_id)


def test_drops_near_duplicates_of_source_and_only_trims_other_documents(spark):
    def get_shingles(text):
        words = split_words(text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    originals = [generate_text(seed, 300, 30) for seed in range(15)]
    copies = [
        replace_words(text, range(3, 4 + 8 * edits, 8), f"e{edits}")
        for edits, text in enumerate(originals)
    ]
    texts = [*originals, *copies, "\n".join([generate_text(99, 40)] * 2)]
    shingle_pairs = zip(map(get_shingles, originals), map(get_shingles, copies))
    near_dup_ids = {
        doc_id
        for doc_id, (a, b) in enumerate(shingle_pairs, 15)
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    expected = {
        doc_id: text
        for doc_id, (text, _) in brute_force_line_dedup(texts, 30).items()
        if doc_id not in near_dup_ids
    }
    assert 0 < len(near_dup_ids) < len(copies)
    assert (
        collect_by_key(
            drop_repeated_runs(
                documents(spark, texts), near_copies=NearDuplicateConfig()
            ),
            "doc_id",
            "text",
        )
        == expected
    )


def test_handles_edge_case_rows(spark, odd_docs):
    expected = documents(
        spark,
        [(doc_id, "" if doc_id == 4 else text) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert values(remove_repeated_runs(odd_docs), "doc_id", "text") == values(expected)
    assert values(drop_repeated_runs(odd_docs)) == values(
        odd_docs.where("NOT doc_id <=> 4")
    )


def test_preserves_rows_with_identical_id_and_text(spark):
    rows = [(1, generate_text(1, 50))] * 2
    assert values(drop_repeated_runs(documents(spark, rows))) == rows


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_runs(no_docs).count() == 0

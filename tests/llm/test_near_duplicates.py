"""Tests comparing near-duplicate grouping with a brute-force all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tenantry.llm import minhash, near_duplicates, queries
from tenantry.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tenantry.llm.text import TextBatch
from tenantry.queries.plain_sql import statement
from tests.helpers import assert_same_table, run_duckdb_sql, values
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_groups(texts):
    tokenized_texts = [
        split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def make_near_duplicate_texts():
    """Generate edited, extended and truncated variants of a few texts, with many pairs near the similarity threshold."""
    rng, texts = random.Random(1), []
    for seed, num_copies in enumerate([400, 30, 10, 3]):
        for i in range(num_copies):
            words = replace_words(
                generate_text(seed, 110),
                rng.sample(range(110), rng.randint(1, 5)),
                f"c{i % 50}",
            ).split()
            texts.append(
                " ".join(words[rng.randint(0, 9) :] + [f"tail{i}"] * rng.randint(0, 3))
            )
    chain_words = generate_text(9, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "a b c d e f g",
        "A b c d e f g h",
        "one two",
        "ONE\ttwo\n",
        "one two three",
        "É",
        "é",
        "",
        None,
        " ",
        "",
    ]
    texts += texts[:20]
    rng.shuffle(texts)
    return texts


def collect_duplicate_groups(docs_df):
    return values(group_near_duplicates(docs_df).drop("row_key"))


def test_groups_match_brute_force(spark):
    assert collect_duplicate_groups(
        documents(spark, make_near_duplicate_texts())
    ) == brute_force_groups(make_near_duplicate_texts())


def test_finds_pairs_missed_by_star_candidates(spark, monkeypatch):
    original_stars = near_duplicates._stars
    monkeypatch.setattr(
        near_duplicates,
        "_stars",
        lambda members_df: original_stars(members_df.where("crowd = 2")),
    )
    assert collect_duplicate_groups(
        documents(spark, make_near_duplicate_texts())
    ) == brute_force_groups(make_near_duplicate_texts())


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_pair_count)
    texts = [
        replace_words(generate_text(1, 150), rng.sample(range(150), i % 12), f"c{i}")
        for i in range(3000)
    ]
    assert (
        group_near_duplicates(documents(spark, texts)).where("component_id = 0").count()
        >= 1250
    )
    num_star_pairs, num_prefix_pairs = pair_counts
    assert num_star_pairs < NearDuplicateConfig().bands * len(
        texts
    ) and num_prefix_pairs < len(texts)


def test_templated_pages_are_merged_by_additional_star_rounds(spark, monkeypatch):
    rng = random.Random(3)
    template = generate_text(2, 100)
    original_prefix_candidates = near_duplicates._prefix_candidates
    candidate_counts = []

    def record_candidate_count(prefixes_df):
        candidate_counts.append(original_prefix_candidates(prefixes_df).count())
        return original_prefix_candidates(prefixes_df)

    monkeypatch.setattr(near_duplicates, "_prefix_candidates", record_candidate_count)
    pages = [
        replace_words(
            template,
            [position for position in range(5, 95, 6) if rng.random() < 0.5],
            "",
        )
        for _ in range(1200)
    ]
    assert collect_duplicate_groups(documents(spark, pages)) == brute_force_groups(
        pages
    )
    assert sum(candidate_counts) < NearDuplicateConfig().bands * len(pages)


@pytest.mark.parametrize("words", [12, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    tokenized_texts = [generate_text(seed, words + 4).split() for seed in range(60)]
    batch = TextBatch(
        [
            " ".join(variant)
            for tokens in tokenized_texts
            for variant in (tokens, tokens[words // 4 :])
        ]
    )
    signatures = minhash.compute_signatures(NearDuplicateConfig().shingles(batch), 160)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.02)
    assert not (signatures[0] == signatures[2]).any()


def test_handles_edge_case_documents(odd_docs):
    actual = [
        (doc_id, component_id, is_kept)
        for doc_id, _, component_id, is_kept in collect_duplicate_groups(odd_docs)
    ]
    representatives = [
        (doc_id, doc_id, True) for doc_id in (None, None, -9, 1, 2, 3, 5, 5, 6, 7, 8)
    ]
    assert actual == [
        *representatives[:6],
        (4, -9, False),
        (4, -9, False),
        *representatives[6:],
    ]
    assert values(drop_near_duplicates(odd_docs)) == values(
        odd_docs.where("NOT doc_id <=> 4")
    )


def test_deduplicates_nonblank_rows_with_same_id_and_text(spark):
    unique_rows = [
        (None, generate_text(3, 40)),
        (1, generate_text(1, 40)),
        (1, generate_text(2, 40)),
    ]
    blank_rows = [(5, ""), (5, "")]
    docs_df = with_conflicting_columns(
        documents(spark, [*unique_rows * 3, (2, generate_text(1, 40)), *blank_rows])
    )
    assert values(drop_near_duplicates(docs_df)) == values(
        with_conflicting_columns(documents(spark, unique_rows + blank_rows))
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_query_matches_reference_sql(spark, sample_archive):
    expected = run_duckdb_sql(
        statement("near_duplicate_groups", queries.SQL_FOLDER), sample_archive
    )
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_archive).toArrow(), expected
    )

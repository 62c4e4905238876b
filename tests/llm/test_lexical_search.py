"""Tests comparing BM25 ranking with a brute-force Python reference."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tenantry.llm import queries
from tenantry.llm.lexical_search import BM25Config, TilingConfig, rank_documents
from tenantry.llm.tile_product import IMPACT_BITS, SparseTile, multiply_tiles
from tenantry.queries.plain_sql import statement
from tests.helpers import assert_same_table, run_duckdb_sql, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, items, k=20, scoring=BM25Config()):
    doc_term_freqs = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(terms.total() for _, terms in doc_term_freqs)
    doc_freqs = Counter(term for _, terms in doc_term_freqs for term in terms)

    def compute_score(query_terms, terms):
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * terms.total() * num_docs // total_terms
        )
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * terms[term]
                // (1000 * terms[term] + scoring.k1_tenths * length_norm)
            )
            for term, query_freq in query_terms.items()
            if term in terms
        )

    rankings = Counter()
    for item_id, text in items:
        query_terms = Counter(extract_terms(text))
        scores = sorted(
            (-compute_score(query_terms, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, terms in doc_term_freqs
        )
        rankings.update(
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(scores[:k], start=1)
            if hit[0]
        )
    return rankings


def make_items_df(spark, rows):
    return with_conflicting_columns(documents(spark, rows).toDF("item_id", "text"))


def make_dense_tile(matrix):
    num_terms, width = matrix.shape
    return SparseTile(
        width,
        np.full(num_terms, width),
        np.tile(np.arange(width), num_terms),
        matrix.ravel(),
    )


def test_tile_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    terms = np.arange(10_000)
    weights = rng.integers(2**29, size=(len(terms), 3))
    impacts = rng.integers(2**IMPACT_BITS, size=(len(terms), 5))
    expected = weights.T.astype(object) @ impacts.astype(object)
    assert expected.min() > 2**53
    assert (
        multiply_tiles(
            make_dense_tile(weights), terms, make_dense_tile(impacts), terms
        ).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    ("scoring", "tiling"),
    [
        (BM25Config(), TilingConfig()),
        (BM25Config(20, 75), TilingConfig(documents=7, items=2, terms_per_block=70)),
    ],
)
def test_rankings_match_brute_force_with_tied_scores(spark, scoring, tiling):
    docs = [
        (
            1000 - seed,
            generate_text(seed, 5 + seed % 60) if seed % 3 else generate_text(1, 30),
        )
        for seed in range(300)
    ]
    items = [(seed, generate_text(seed, 25).upper()) for seed in range(12)]
    ranked_df = rank_documents(
        documents(spark, docs, 5), make_items_df(spark, items), 5, scoring, tiling
    )
    assert Counter(values(ranked_df)) == brute_force_search(docs, items, 5, scoring)


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = [
        *EDGE_CASE_ROWS,
        (20, "ÜNÏ"),
        (21, "Ünï,é_İ"),
        (22, "absent"),
        (23, "한국어 " * 40_000),
    ]
    assert Counter(
        values(rank_documents(odd_docs, make_items_df(spark, items)))
    ) == brute_force_search(EDGE_CASE_ROWS, items)


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs_df = documents(spark, [f"common only{i}" for i in range(1500)])
    assert values(
        rank_documents(docs_df, make_items_df(spark, ["common", "common only7"])),
        "item_id",
        "doc_id",
    ) == [(1, 7)]


def test_empty_documents_or_items_return_no_rows(spark, odd_docs, no_docs):
    assert rank_documents(no_docs, make_items_df(spark, ["the"])).count() == 0
    assert rank_documents(odd_docs, make_items_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_archive):
    expected = run_duckdb_sql(
        statement("best_documents", queries.SQL_FOLDER), sample_archive
    )
    assert_same_table(queries.best_documents(spark, sample_archive).toArrow(), expected)

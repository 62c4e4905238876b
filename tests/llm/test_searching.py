"""Tests for behaviour shared by lexical and vector search: per-query top-k selection and scratch space cleanup."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantry import scratch
from tenantry.llm.batches import prepare_session
from tenantry.llm.lexical_search import rank_documents
from tenantry.llm.nearest_neighbours import find_neighbours
from tenantry.llm.searching import TopKMatches
from tests.helpers import values
from tests.llm.corpus import documents

NUM_QUERIES = 3
MATCH_STRATEGY = st.tuples(
    st.integers(0, NUM_QUERIES - 1), st.integers(1, 4), st.none() | st.integers(-3, 3)
)


@settings(deadline=None)
@given(
    st.lists(st.lists(MATCH_STRATEGY, min_size=1, max_size=12), max_size=5),
    st.integers(1, 4),
)
def test_top_k_matches_full_sort_regardless_of_batching(batches, k):
    top_k = TopKMatches(NUM_QUERIES, k, lowest=1)
    for batch in batches:
        query, score, ids = zip(*batch)
        top_k.offer(np.array(query), np.array(score), pa.array(ids, pa.int64()))

    ranked = sorted(
        sum(batches, []), key=lambda match: (-match[1], match[2] is None, match[2] or 0)
    )
    expected = [
        [match for match in ranked if match[0] == query][:k]
        for query in range(NUM_QUERIES)
    ]
    assert list(zip(top_k.query, top_k.score, top_k.ids.to_pylist())) == sum(
        expected, []
    )
    assert top_k.bar.tolist() == [
        matches[-1][1] if len(matches) == k else 1 for matches in expected
    ]


def test_searches_clean_up_scratch_space(spark, tmp_path, monkeypatch):
    prepare_session(spark)
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(tmp_path))
    docs = documents(spark, ["red fox", "blue hen"])
    items = documents(spark, ["hen"]).toDF("item_id", "text")
    vectors = spark.range(1, 4).selectExpr(
        "id AS vec_id", "array(double(id), 1D) AS embedding"
    )
    with scratch.temporary_steps():
        assert values(rank_documents(docs, items), "doc_id") == [1]
        assert values(find_neighbours(vectors, vectors, k=1), "query_id", "vec_id") == [
            (1, 3),
            (2, 3),
            (3, 2),
        ]
    assert list(tmp_path.iterdir()) == []

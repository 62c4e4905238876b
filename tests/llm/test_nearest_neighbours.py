"""Compare LSH forest search with brute-force k-NN. Test vectors are synthetic."""

from __future__ import annotations

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantry.llm import queries
from tenantry.llm.hash_forest import HashForest, HyperplaneHasher, ForestTraversal
from tenantry.llm.nearest_neighbours import NeighbourSearchConfig, find_neighbours
from tests.helpers import values
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows, partitions=2):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    ).selectExpr("*", "1 AS query")


def inner_product(left, right):
    return reduce(add, map(mul, left, right))


def brute_force_knn(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-inner_product(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def recall(results, rows, k):
    """Return recall@k after asserting that results have every rank, exact scores, correct order and no duplicates."""
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], k)
    vectors = dict(rows)
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    assert all(
        score == inner_product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score in results
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    pairs = {(row[0], row[2]) for row in results}
    assert len(pairs) == len(results)
    return len(pairs & {(row[0], row[2]) for row in expected}) / len(expected)


def generate_vectors(kind, size=2000, dimension=24):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((size, dimension))
    return {
        "uniform": noise,
        "clustered": rng.standard_normal((30, dimension))[np.arange(size) % 30]
        + 0.2 * noise,
        "of very different lengths": noise * np.exp(2 * rng.standard_normal((size, 1))),
        "a third copies": np.where(np.arange(size)[:, None] % 3 == 0, noise[0], noise),
        "far from the origin": noise + 10,
    }[kind]


def test_candidates_are_exactly_the_vectors_that_share_a_prefix_in_some_tree():
    hasher = HyperplaneHasher(trees=5, bits=16)
    vectors = generate_vectors("clustered", 300).astype(np.float32)
    hashes = hasher.strings(vectors)
    traversal = ForestTraversal(HashForest(vectors[10:], hasher), hashes[:10])
    candidates = [[] for _ in range(10)]
    for depth in reversed(range(17)):
        entry_counts = traversal.ascend(np.ones(10, bool), depth)
        for query_idx in range(10):
            prefix_matches = (hashes[10:] ^ hashes[query_idx]) >> 16 - depth == 0
            assert entry_counts[query_idx] == prefix_matches.sum()
            candidates[query_idx] += traversal.new_candidates(query_idx).tolist()
            assert (
                sorted(candidates[query_idx])
                == np.flatnonzero(prefix_matches.any(axis=1)).tolist()
            )


@pytest.mark.parametrize(
    "kind",
    [
        "uniform",
        "clustered",
        "of very different lengths",
        "a third copies",
        "far from the origin",
    ],
)
def test_recall_meets_target(spark, kind):
    rows = list(enumerate(generate_vectors(kind).tolist()))
    vectors = make_embeddings_df(spark, rows)
    assert (
        recall(
            values(find_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10)),
            rows,
            10,
        )
        >= 0.95
    )


def test_low_recall_target_returns_approximate_results(spark):
    rows = list(enumerate(generate_vectors("uniform").tolist()))
    vectors = make_embeddings_df(spark, rows, 1)
    neighbours = find_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), 10, NeighbourSearchConfig(recall=0.3)
    )
    assert 0.3 <= recall(values(neighbours), rows, 10) < 0.9


def test_recall_meets_target_with_multiple_forests_and_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rows = list(enumerate(generate_vectors("a third copies").tolist()))
    vectors = make_embeddings_df(session, rows)
    config = NeighbourSearchConfig(forest_numbers=20_000, block_numbers=3000)
    assert (
        recall(
            values(
                find_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10, config)
            ),
            rows,
            10,
        )
        >= 0.95
    )


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark, k):
    valid_rows = [
        *[(1, [1.0, 2.0])] * 6,
        *[(vec_id, [1.0, 2.0]) for vec_id in (9, -3, 4)],
        (1, [2.0, 4.0]),
        (5, [-1.0, -2.0]),
        (6, [1e-150, 1e-150]),
        (7, [1.0] * 3000),
        (8, [-0.5] * 3000),
        (10, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=100)]
    )
    assert values(find_neighbours(vectors, vectors, k)) == brute_force_knn(
        valid_rows, valid_rows, k
    )


def test_empty_input_on_either_side_returns_no_rows(spark):
    vectors = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_neighbours(vectors, empty_df).count()
        == find_neighbours(empty_df, vectors).count()
        == 0
    )


def test_nearest_vectors_query_reaches_90_percent_recall(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert (
        recall(
            values(queries.nearest_vectors(spark, str(data_root / "sf0.1"))), rows, 20
        )
        >= 0.9
    )

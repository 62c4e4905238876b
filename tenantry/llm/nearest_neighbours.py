"""Approximate maximum inner product search using LSH forests.

Each task indexes its own partition in bounded chunks, so vectors are never shuffled and large groups of duplicates
stay distributed across tasks. Queries probe every forest in blocks. A query ascends the trees until any vector that
could still enter its top k would have been retrieved with the target recall. Only retrieved candidates are scored,
and the best of them are rescored in double precision.

The hashes depend only on direction, so vectors are grouped by norm into separate forests, searched in descending
norm order. A forest whose norms are too small to affect the results is never built.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, size

from tenantry.functions.columns import alias_columns
from tenantry.llm.arrays import lengths_to_offsets, expand_ranges
from tenantry.llm.batches import Batch
from tenantry.llm.hash_forest import HashForest, HyperplaneHasher, ForestTraversal
from tenantry.llm.searching import TopKMatches, merge_top_k, search_in_blocks

_QUERIES_PER_TRAVERSAL = 512
# Score candidates once their count reaches this multiple of k, and again each time it grows by this factor.
_GROWTH_FACTOR = 8
# Vector norms within one forest differ by less than this factor.
_LENGTH_RATIO = 1.25
# Per-dimension upper bound on the rounding error of a single-precision cosine.
_ROUNDING_TOLERANCE = 2.0**-22


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Nearest neighbour search settings. Each true neighbour is found with probability at least ``recall``.

    ``forest_numbers`` and ``block_numbers`` are approximate limits on the number of values (vector components and
    hash strings) per forest and per query block.
    """

    recall: float = 0.95
    hashing: HyperplaneHasher = HyperplaneHasher()
    forest_numbers: int = 2**22
    block_numbers: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1:
            raise ValueError("The recall must be above 0 and at most 1")


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    probing: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a numeric array column ``embedding``; other columns are ignored. The score is the
    inner product, summed left to right in double precision. Ties go to the smaller id. Rows with the query's own id
    or a different dimension are excluded. If fewer than ``k`` rows remain, all of them are returned.

    Rows are skipped if the id is null, or if the vector is null, empty, zero, or has a null or non-finite
    component. Duplicate rows are treated as separate candidates and queries. High-dimensional vectors only reduce
    the rows per forest. The result is empty if either input is. Which neighbours are missed depends on partitioning.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    numbered_queries = _filter_valid_vectors(queries).withColumn(
        "query", monotonically_increasing_id()
    )
    query_size = size("embedding") + probing.hashing.trees
    search_fn = partial(_search_partition, k=k, probing=probing)
    schema = "query long, query_id long, vec_id long, score double"
    matches = search_in_blocks(
        numbered_queries,
        query_size,
        probing.block_numbers,
        _filter_valid_vectors(vectors),
        search_fn,
        schema,
    )
    return merge_top_k(matches, "vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, component -> abs(component) < double('infinity'))"
    is_nonzero = "array_min(embedding) != 0 OR array_max(embedding) != 0"
    vectors = rows.select(
        *alias_columns(vec_id="cast(vec_id AS long)", embedding="embedding")
    )
    return vectors.where(f"vec_id IS NOT NULL AND ({is_nonzero}) AND {is_finite}")


class _Vectors:
    """Raw vectors of the same dimension, with their L2 norms and single-precision unit vectors."""

    def __init__(self, embeddings: np.ndarray) -> None:
        self.components = embeddings
        max_abs = np.abs(embeddings).max(axis=1).astype(np.float64)
        scaled = embeddings / max_abs[:, None]
        norms = np.linalg.norm(scaled, axis=1)
        self.lengths = max_abs * norms
        self.directions = (scaled / norms[:, None]).astype(np.float32)


class _VectorIndex(_Vectors):
    """An LSH forest over deduplicated vectors, with a mapping from each vector to its row ids."""

    def __init__(
        self, ids: np.ndarray, embeddings: np.ndarray, k: int, hasher: HyperplaneHasher
    ) -> None:
        vector_bytes = (
            np.ascontiguousarray(embeddings).view(f"V{embeddings[0].nbytes}").ravel()
        )
        _, first_indices, vector_indices = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        super().__init__(embeddings[first_indices])
        self._hashing, self.shortest, self.longest = (
            hasher,
            self.lengths.min(),
            self.lengths.max(),
        )
        # Duplicate vectors tie, so only the k smallest ids other than the query's can be returned. With each id capped
        # at k occurrences, those are among the first 2k.
        order = np.lexsort([ids, vector_indices])
        vector_indices, ids, keep_mask = (
            vector_indices[order],
            ids[order],
            np.ones(len(ids), bool),
        )
        keep_mask[k:] = (vector_indices[k:] != vector_indices[:-k]) | (
            ids[k:] != ids[:-k]
        )
        self._ids = ids[keep_mask]
        offsets = lengths_to_offsets(np.bincount(vector_indices[keep_mask]))
        self._first = offsets[:-1]
        self._holders = np.minimum(np.diff(offsets), 2 * k)
        self._lowest_id, self._highest_id = (
            self._ids[self._first],
            self._ids[offsets[1:] - 1],
        )

    @cached_property
    def forest(self) -> HashForest:
        """The LSH forest, built lazily on first access."""
        return HashForest(self.directions, self._hashing)

    def without(self, vector_indices: np.ndarray, excluded_id: int) -> np.ndarray:
        """Return a mask of the vectors that have at least one id other than ``excluded_id``."""
        return (self._lowest_id[vector_indices] != excluded_id) | (
            self._highest_id[vector_indices] != excluded_id
        )

    def holders(self, vector_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ids eligible for the top k per vector, and those ids as a flat array."""
        return (
            self._holders[vector_indices],
            self._ids[
                expand_ranges(
                    self._first[vector_indices], self._holders[vector_indices]
                )
            ],
        )


class _QueryBatch(_Vectors):
    """A batch of queries that traverse the forests together, with their running top-k matches."""

    def __init__(self, rows: pa.Table, k: int, probing: NeighbourSearchConfig) -> None:
        super().__init__(_to_embedding_matrix(rows))
        self._rows = rows
        self._ids = rows["vec_id"].to_numpy()
        self._k = k
        self._probing = probing
        self._strings = probing.hashing.strings(self.directions)
        self._leaders = TopKMatches(len(rows), k, lowest=-np.inf)
        self._slack = _ROUNDING_TOLERANCE * self.directions.shape[1]

    def search(self, index: _VectorIndex) -> None:
        """Traverse all trees bottom-up in lockstep until each query reaches the target recall."""
        is_active = self._least_cosine(index) <= 1
        if not is_active.any():
            return
        traversal = ForestTraversal(index.forest, self._strings)
        scored_counts = np.full(len(self._ids), self._k)
        for depth in reversed(range(index.forest.bits + 1)):
            entry_counts = traversal.ascend(is_active, depth)
            should_score = (
                is_active
                & (entry_counts > 0)
                & (
                    self._is_far_enough(index, depth)
                    | (entry_counts >= _GROWTH_FACTOR * scored_counts)
                )
            )
            self._score(index, traversal, np.flatnonzero(should_score))
            scored_counts[should_score] = entry_counts[should_score]
            is_active &= ~self._is_far_enough(index, depth)

    def matches(self) -> Batch:
        """Return the top-k matches for each query."""
        query_indices = self._leaders.query
        query_keys = self._rows["query"].to_numpy()
        match_columns = {"vec_id": self._leaders.ids, "score": self._leaders.score}
        return {
            "query": query_keys[query_indices],
            "query_id": self._ids[query_indices],
            **match_columns,
        }

    def _least_cosine(self, index: _VectorIndex) -> np.ndarray:
        """Return the minimum cosine similarity an indexed vector needs to reach each query's k-th score."""
        threshold = self._leaders.bar / self.lengths
        return (
            threshold / np.where(threshold > 0, index.longest, index.shortest)
            - self._slack
        )

    def _is_far_enough(self, index: _VectorIndex, depth: int) -> np.ndarray:
        return (
            self._probing.hashing.chance_of_meeting(self._least_cosine(index), depth)
            >= self._probing.recall
        )

    def _score(
        self, index: _VectorIndex, traversal: ForestTraversal, queries: np.ndarray
    ) -> None:
        if not len(queries):
            return
        tolerance = self._slack * index.longest
        shortlists = [
            self._finalists(index, query, traversal.new_candidates(query), tolerance)
            for query in queries
        ]
        scores = [
            self._products(query, index.components[shortlist])
            for query, shortlist in zip(queries, shortlists)
        ]
        counts, ids = index.holders(np.concatenate(shortlists))
        query = np.repeat(
            np.repeat(queries, [len(shortlist) for shortlist in shortlists]), counts
        )
        is_other_id = ids != self._ids[query]
        self._leaders.offer(
            query[is_other_id],
            np.repeat(np.concatenate(scores), counts)[is_other_id],
            pa.array(ids[is_other_id]),
        )

    def _finalists(
        self, index: _VectorIndex, query: int, candidates: np.ndarray, tolerance: float
    ) -> np.ndarray:
        """Return the candidates whose single-precision scores could reach the top k within ``tolerance``."""
        approx_scores = (
            index.directions.take(candidates, axis=0)
            @ self.directions[query]
            * index.lengths.take(candidates)
        )
        eligible = np.flatnonzero(
            approx_scores >= self._leaders.bar[query] / self.lengths[query] - tolerance
        )
        eligible = eligible[index.without(candidates[eligible], self._ids[query])]
        if len(eligible) > self._k:
            eligible = eligible[
                approx_scores[eligible]
                >= np.partition(approx_scores[eligible], -self._k)[-self._k]
                - 2 * tolerance
            ]
        return candidates[eligible]

    def _products(self, query: int, embeddings: np.ndarray) -> np.ndarray:
        """Compute inner products. Unlike BLAS, ``cumsum`` adds in a fixed order, so equal vectors get equal scores."""
        return (
            np.multiply(embeddings, self.components[query], dtype=np.float64)
            .cumsum(axis=1)[:, -1]
            .copy()
        )


def _search_partition(
    queries: pa.Table,
    batches: Iterator[pa.RecordBatch],
    k: int,
    probing: NeighbourSearchConfig,
) -> Iterator[Batch]:
    """Index one partition's vectors and search them with a block of queries."""
    query_batches_by_dim: dict[int, list[_QueryBatch]] = {}
    for dimension, rows in _shares(batches, probing):
        if dimension not in query_batches_by_dim:
            dim_queries = queries.filter(
                pc.equal(pc.list_value_length(queries["embedding"]), dimension)
            )
            offsets = range(0, len(dim_queries), _QUERIES_PER_TRAVERSAL)
            query_batches_by_dim[dimension] = [
                _QueryBatch(
                    dim_queries.slice(offset, _QUERIES_PER_TRAVERSAL), k, probing
                )
                for offset in offsets
            ]
        ids = rows["vec_id"].to_numpy()
        embeddings = _to_embedding_matrix(rows)
        log_norms = np.log(_Vectors(embeddings).lengths) / np.log(_LENGTH_RATIO)
        norm_buckets = np.floor(log_norms.max() - log_norms)
        for bucket in np.unique(norm_buckets):
            index = _VectorIndex(
                ids[norm_buckets == bucket],
                embeddings[norm_buckets == bucket],
                k,
                probing.hashing,
            )
            for query_batch in query_batches_by_dim[dimension]:
                query_batch.search(index)
    return (
        query_batch.matches()
        for dim_queries in query_batches_by_dim.values()
        for query_batch in dim_queries
    )


def _shares(
    batches: Iterable[pa.RecordBatch], probing: NeighbourSearchConfig
) -> Iterator[tuple[int, pa.Table]]:
    """Group rows by embedding dimension and yield them in chunks sized for one forest."""
    buffers = defaultdict(list)
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            buffers[dimension].append(batch.filter(dimensions == dimension))
            if (
                sum(map(len, buffers[dimension])) * (dimension + probing.hashing.trees)
                >= probing.forest_numbers
            ):
                yield dimension, pa.Table.from_batches(buffers.pop(dimension))
    yield from (
        (dimension, pa.Table.from_batches(remaining))
        for dimension, remaining in buffers.items()
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)

"""Shared search utilities: broadcast queries in size-bounded blocks and merge each task's top-k matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, spark_partition_id

from tenantry.functions.columns import derive_columns
from tenantry.llm.arrays import expand_ranges
from tenantry.llm.batches import Batch, map_partitions
from tenantry.operators.ranking import top_n_per_key
from tenantry.operators.running import total
from tenantry.operators.segmented import scan_segments
from tenantry.scratch import materialize_and_observe, new_tracked_path
from tenantry.sources import paths

# Fan-in of the first merge stage, so that no single task receives the matches from every search task.
_TASKS_PER_MERGE = 1024

SearchFunction = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[Batch]]


class TopKMatches:
    """Running top ``k`` matches per query, ordered by score descending, then id ascending with nulls last."""

    def __init__(self, num_queries: int, k: int, lowest: int | float) -> None:
        self._k = k
        # Minimum score needed to enter each query's top k. Ties are broken by the smaller id.
        self.bar = np.full(num_queries, lowest)
        self.query, self.score = np.empty(0, np.int64), self.bar[:0].copy()
        self._id = np.empty(0, np.int64)
        self._is_null = np.empty(0, bool)

    @property
    def ids(self) -> pa.Array:
        """The id of each match, aligned with ``query`` and ``score``."""
        return pa.array(self._id, mask=self._is_null)

    def offer(self, query: np.ndarray, score: np.ndarray, ids: pa.Array) -> None:
        """Merge candidate matches into the current top ``k`` and update the score thresholds."""
        if not len(query):
            return
        candidates = (
            query,
            score,
            ids.fill_null(0).to_numpy(),
            ids.is_null().to_numpy(zero_copy_only=False),
        )
        current = (self.query, self.score, self._id, self._is_null)
        columns = query, score, match_id, is_null = [
            np.concatenate(pair) for pair in zip(current, candidates)
        ]
        counts = np.bincount(query, minlength=len(self.bar))
        query_offsets = np.cumsum(counts) - counts
        sort_order = np.lexsort([match_id, is_null, -score, query])
        has_k_matches = counts >= self._k
        self.bar[has_k_matches] = score[
            sort_order[query_offsets[has_k_matches] + self._k - 1]
        ]
        top_k_indices = sort_order[
            expand_ranges(query_offsets, np.minimum(counts, self._k))
        ]
        self.query, self.score, self._id, self._is_null = (
            column[top_k_indices] for column in columns
        )


def search_in_blocks(
    queries_df: DataFrame,
    query_size: Column,
    block_size: int,
    corpus_df: DataFrame,
    search_fn: SearchFunction,
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on each corpus partition and return the matches. The ``query`` column numbers the queries.

    Queries are broadcast one block at a time. A block's total size is less than ``block_size`` plus the size of
    one query. Each block's matches are written before the next block starts, so losing an executor only reruns
    its in-flight tasks.
    """
    spark = corpus_df.sparkSession
    matches_dir = new_tracked_path(corpus_df.sparkSession)
    cumulative_df = scan_segments(
        derive_columns(queries_df, line="0", size=query_size),
        ["line"],
        ["query"],
        {"size_so_far": total("size")},
    )
    query_blocks_df = cumulative_df.select(
        *queries_df.columns, expr(f"(size_so_far - size) div {block_size} AS block")
    )
    materialized_df, block_ids = materialize_and_observe(
        query_blocks_df, "sort_array(collect_set(block))"
    )

    def search_block(broadcast_block: Broadcast) -> DataFrame:
        return map_partitions(
            corpus_df, lambda batches: search_fn(broadcast_block.value, batches), schema
        )

    paths.ensure_dir(spark, matches_dir)
    for block_id in block_ids:
        broadcast_block = spark.sparkContext.broadcast(
            materialized_df.where(col("block") == block_id).drop("block").toArrow()
        )
        search_block(broadcast_block).withColumn(
            "task", spark_partition_id()
        ).write.parquet(f"{matches_dir}/{block_id}")
        broadcast_block.destroy()
    return (
        spark.read.schema(f"{schema}, task int")
        .option("recursiveFileLookup", True)
        .parquet(matches_dir)
    )


def merge_top_k(matches_df: DataFrame, id_column: str, k: int) -> DataFrame:
    """Merge ``search_in_blocks`` results into each query's top ``k``, with ``rank`` in ``TopKMatches`` order."""
    sort_cols = [desc("score"), asc_nulls_last(id_column)]
    partial_top_k_df = top_n_per_key(
        matches_df, ["query", expr(f"task div {_TASKS_PER_MERGE}")], sort_cols, k
    )
    return top_n_per_key(partial_top_k_df, ["query"], sort_cols, k).withColumnRenamed(
        "ordinal", "rank"
    )

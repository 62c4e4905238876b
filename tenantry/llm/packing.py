"""Pack documents into training sequences using multiway differencing.

Based on Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982). Each task
packs its own partition in pools of bounded size, so tokens are never shuffled.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from tenantry.llm.arrays import lengths_to_offsets
from tenantry.llm.batches import Batch, map_partitions, select_texts
from tenantry.llm.tokens import Vocabulary

SEQUENCE_TOKENS = 2048
POOL_TOKENS = 2**22
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_SEQUENCES_PER_TASK = 2**32
_SEQUENCES_PER_BATCH = 128


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Documents are split only at multiples of ``capacity``, so one that fits in a sequence stays whole. ``start``
    is the piece's token offset in the document, and ``offset`` its token offset in the sequence. ``token_ids`` holds
    little-endian unsigned 32-bit ids. Sequence ids are unique but not consecutive, and which documents share
    a sequence depends on the input partitioning. Pieces of the same sequence are in adjacent rows.

    Null and empty texts encode to just the end-of-document token. Every row is packed, including duplicates and
    rows with null ids. Pieces of equal length are placed in input order. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _group_into_pools(
            _split_into_pieces(batches, vocabulary, capacity), pool_tokens
        ):
            bins = bin_pack([piece.length for piece in pool], capacity)
            for start in range(0, len(bins), _SEQUENCES_PER_BATCH):
                yield _build_placement_batch(
                    pool,
                    bins[start : start + _SEQUENCES_PER_BATCH],
                    next_sequence_id + start,
                )
            next_sequence_id += len(bins)
            pool.clear()

    return map_partitions(
        select_texts(docs).select("doc_id", "text"), pack_partition, PIECES_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of ``token_ids``, so readers can verify each piece."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def bin_pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into a small number of bins of size at most ``capacity`` and return each bin's item indices.

    Items are balanced across the minimum number of bins for their total size. Bins within capacity are final.
    Items in overfull bins need more bins than they were given, and are rebalanced across that larger number.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError("Every item must have a size between 1 and the capacity")
    packed_bins, pending = [], list(range(len(sizes)))
    while pending:
        num_bins = -(-sum(sizes[item] for item in pending) // capacity)
        balanced_bins = partition_by_differencing(
            [sizes[item] for item in pending], num_bins
        )
        bins = [
            (total, [pending[index] for index in indices])
            for total, indices in balanced_bins
        ]
        packed_bins += [items for total, items in bins if total <= capacity]
        pending = [item for total, items in bins if total > capacity for item in items]
    return packed_bins


def partition_by_differencing(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Split items into at most ``num_bins`` balanced bins, returned as ``(total, indices)`` in ascending order.

    Each item starts as a partial partition with all other bins empty. The two partitions with the widest
    spread are merged, pairing the largest bin of one with the smallest of the other so that their imbalances
    cancel. Empty bins are not stored, so the cost of a merge depends only on its smaller side.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, larger), (_, _, smaller) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # Each side's largest bins pair with the other's empty bins, so only the smallest bins need merging.
        overlap = max(0, len(larger) + len(smaller) - num_bins)
        merged_bins = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(larger[:overlap], reversed(smaller[:overlap]))
        ]
        del larger[:overlap]
        for bin_entry in merged_bins + smaller[overlap:]:
            insort(larger, bin_entry)
        min_total = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(heap, (min_total - larger[-1][0], tiebreaker, larger))
    return heap[0][2] if heap else []


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[_Piece]:
    for rows, token_ids, lengths in vocabulary.encode(batches):
        for doc_id, doc_token_ids in zip(
            rows["doc_id"].to_pylist(),
            np.split(token_ids, lengths_to_offsets(lengths)[1:-1]),
        ):
            for start in range(0, len(doc_token_ids), capacity):
                piece = doc_token_ids[start : start + capacity].astype(
                    "<u4", copy=False
                )
                yield _Piece(
                    doc_id, start, len(piece), len(doc_token_ids), piece.tobytes()
                )


def _group_into_pools(
    pieces: Iterator[_Piece], pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, token_count = [], 0
    for piece in pieces:
        pool.append(piece)
        token_count += piece.length
        if token_count >= pool_tokens:
            yield pool
            pool, token_count = [], 0
    if pool:
        yield pool


def _build_placement_batch(
    pool: list[_Piece], bins: list[list[int]], first_sequence_id: int
) -> Batch:
    rows = []
    for sequence_id, piece_indices in enumerate(bins, first_sequence_id):
        offset = 0
        for index in piece_indices:
            rows.append((*pool[index], sequence_id, offset))
            offset += pool[index].length
    return dict(zip([*_Piece._fields, "sequence_id", "offset"], zip(*rows)))

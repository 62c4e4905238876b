"""Write and read token sequences sharded in training order.

A keyed permutation assigns each sequence a slot, its position in the epoch. Consecutive slots form a shard: a
headerless file of fixed-length records, so a reader can resume from any slot with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tenantry.llm.arrays import mix64
from tenantry.llm.batches import Batch, map_partitions, select_texts
from tenantry.llm.tokens import Vocabulary
from tenantry.operators.sizing import get_shuffle_partitions
from tenantry.sources import paths

MANIFEST = "manifest.json"
_FEISTEL_ROUNDS = 8
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_FRAGMENT_SCHEMA = (
    "slot long, sequence_id long, offset long, token_ids binary, doc_ids array<long>"
)
_INDEX_SCHEMA = "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate each slot's record, stored alongside the shards as their manifest."""

    sequences: int
    sequence_tokens: int
    sequences_per_shard: int
    dtype: str

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map indices through a pseudo-random permutation of ``range(size)`` without a lookup table.

    A Feistel network permutes a domain rounded up to a power of four. Out-of-range results are permuted again until
    they are in range (cycle walking), as in Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Indices must lie in range({size})")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = 2**half_bits - 1
    round_keys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest(), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    out_dir: str,
    key: str,
    sequence_tokens: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Pack the tokenized corpus into sequences, write them shuffled by ``key``, and return the stored index.

    The index has one row per sequence: its ``slot``, its position before shuffling (``sequence_id``), the record's
    location and CRC-32, and the documents it contains. Only the last sequence is padded, with the
    end-of-document id. Token ids use two bytes if the vocabulary fits, otherwise four.

    The documents are read twice, once to count tokens and once to split them, to avoid storing intermediate tokens.
    Partitioning and row order must therefore match across both passes, or the job fails. This holds for file sources
    even when executors are added or removed. ``out_dir`` must not exist, and the manifest marks the output as
    complete.

    A null or empty text produces only the end-of-document id. Every row is written, including duplicates and rows
    with a null id. A long text spans as many sequences as needed. Each sequence gets a unique slot, even if its
    tokens match another's. Empty input produces a manifest and no shards.
    """
    spark = docs.sparkSession
    if paths.exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already")
    out_dir = paths.qualify_path(spark, out_dir)
    texts = select_texts(docs).select("doc_id", "text")
    with _pin_file_splits(spark):
        partition_stats = _census(texts, vocabulary)
        num_sequences = -(
            -sum(num_tokens for num_tokens, _ in partition_stats) // sequence_tokens
        )
        layout = ShardLayout(
            num_sequences,
            sequence_tokens,
            sequences_per_shard,
            "<u2" if vocabulary.size <= 2**16 else "<u4",
        )

        fragments = map_partitions(
            texts,
            lambda batches: _split_into_fragments(
                batches, vocabulary, partition_stats, layout, key
            ),
            _FRAGMENT_SCHEMA,
        )
        # Slots are contiguous, so the range partition boundaries are known without sampling.
        num_shards = max(1, layout.shards)
        num_partitions = min(num_shards, get_shuffle_partitions(docs))
        partition_id = expr(
            f"cast(slot div {sequences_per_shard} * {num_partitions} div {num_shards} AS int)"
        )
        sorted_df = fragments.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("slot", "offset")
        index = map_partitions(
            sorted_df,
            lambda batches: _write_shards(batches, out_dir, layout, vocabulary.end_id),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{out_dir}/index")
    paths.write_bytes(
        spark, f"{out_dir}/{MANIFEST}", json.dumps(asdict(layout)).encode()
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{out_dir}/index")


def read_training_order(directory: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in slot order, starting at ``first_slot``. This is the entry point for training processes."""
    filesystem, root = _resolve_filesystem(directory)
    with filesystem.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, records_to_skip = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with filesystem.open_input_file(_shard_path(root, shard)) as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits stable across jobs. By default, Spark sizes them by the number of cores currently available."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is not None:
        yield
        return
    parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(_MIN_PARTITIONS_CONF, parallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def _census(texts: DataFrame, vocabulary: Vocabulary) -> list[tuple[int, int]]:
    """Return the token count and checksum of each partition."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        num_tokens = checksum = 0
        for _, ids, _ in vocabulary.encode(batches):
            num_tokens = num_tokens + len(ids)
            checksum = zlib.crc32(ids, checksum)
        yield {
            "part": [TaskContext.get().partitionId()],
            "tokens": [num_tokens],
            "checksum": [checksum],
        }

    rows = map_partitions(
        texts, count_tokens, "part int, tokens long, checksum long"
    ).collect()
    stats = {row.part: (row.tokens, row.checksum) for row in rows}
    return [
        stats.get(partition_id, (0, 0))
        for partition_id in range(max(stats, default=-1) + 1)
    ]


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    partition_stats: list[tuple[int, int]],
    layout: ShardLayout,
    key: str,
) -> Iterator[Batch]:
    """Tokenize one partition and split its tokens at the global sequence boundaries."""
    partition_id = TaskContext.get().partitionId()
    seq_len = layout.sequence_tokens
    partition_start = position = sum(
        num_tokens for num_tokens, _ in partition_stats[:partition_id]
    )
    checksum = 0
    for batch, ids, lengths in vocabulary.encode(batches):
        starts = np.union1d([0], np.arange(-position % seq_len, len(ids), seq_len))
        sequence_ids, offsets = np.divmod(position + starts, seq_len)
        doc_ids, doc_ends = batch["doc_id"].to_pylist(), list(accumulate(lengths))
        first_docs = np.searchsorted(doc_ends, starts, "right")
        last_docs = np.searchsorted(doc_ends, [*starts[1:], len(ids)])
        yield {
            "slot": permute(sequence_ids, layout.sequences, key),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "token_ids": [
                fragment.tobytes()
                for fragment in np.split(ids.astype(layout.dtype), starts[1:])
            ],
            "doc_ids": [
                doc_ids[low : high + 1] for low, high in zip(first_docs, last_docs)
            ],
        }
        position = position + len(ids)
        checksum = zlib.crc32(ids, checksum)
    if partition_stats[partition_id : partition_id + 1] != [
        (position - partition_start, checksum)
    ]:
        raise RuntimeError(
            "The documents changed between counting and cutting; store them first"
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], directory: str, layout: ShardLayout, pad_id: int
) -> Iterator[Batch]:
    """Write sorted fragments to shard files and yield their index rows.

    Each task attempt writes to a temporary file and renames it, so a retry never leaves a partial shard.
    """
    filesystem, root = _resolve_filesystem(directory)
    padding = np.full(layout.sequence_tokens, pad_id, layout.dtype).tobytes()
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_fragments in groupby(
        fragments, lambda fragment: fragment["slot"] // layout.sequences_per_shard
    ):
        temp_path, index = f"{root}/_attempt-{TaskContext.get().taskAttemptId()}", []
        filesystem.create_dir(root)
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as file:
            for slot, group in groupby(shard_fragments, itemgetter("slot")):
                parts = list(group)
                token_bytes = b"".join(part["token_ids"] for part in parts)
                record = token_bytes + padding[len(token_bytes) :]
                index.append(
                    {
                        "slot": slot,
                        "sequence_id": parts[0]["sequence_id"],
                        "shard": shard,
                        "byte_offset": file.tell(),
                        "n_tokens": len(token_bytes)
                        * layout.sequence_tokens
                        // layout.stride,
                        "crc32": zlib.crc32(record),
                        "doc_ids": [
                            doc_id for part in parts for doc_id in part["doc_ids"]
                        ],
                    }
                )
                file.write(record)
        filesystem.move(temp_path, _shard_path(root, shard))
        yield {name: [entry[name] for entry in index] for name in index[0]}


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and path, converting ``file:`` and ``s3a:`` to the forms Arrow expects."""
    if re.match("file:|[^:]*$", uri):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

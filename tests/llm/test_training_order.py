"""Tests for the keyed permutation and the binary shard write/read round trip."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import udf

from tenantry.llm import training_order
from tenantry.llm.training_order import (
    permute,
    read_training_order,
    write_training_order,
)
from tests.helpers import values
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_matches_reference_feistel_cycle_walk():
    def mix64(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def compute_slot(index):
        left, right = divmod(index, 32)
        for round_key in struct.unpack("<8Q", hashlib.blake2b(b"key").digest()):
            left, right = right, left ^ mix64(right ^ round_key) % 32
        return (
            candidate
            if (candidate := 32 * left + right) < 300
            else compute_slot(candidate)
        )

    assert permute(np.arange(300), 300, "key").tolist() == list(
        map(compute_slot, range(300))
    )


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    indices = np.arange(10_000)
    slots = permute(indices, 10_000, "one")
    assert (permute(indices[::7], 10_000, "one") == slots[::7]).all()
    assert (permute(indices, 10_000, "two") == slots).mean() < 0.01
    assert abs(np.corrcoef(indices, slots)[0, 1]) < 0.05
    assert permute(np.array([10**12]), 10**12 + 1, "one")[0] <= 10**12


def test_shards_round_trip_corpus_and_reads_resume_from_any_slot(
    odd_docs, vocabulary, token_ids, tmp_path
):
    output_dir = str(tmp_path / "first epoch")
    index_df = write_training_order(
        odd_docs,
        vocabulary,
        output_dir,
        "key",
        sequence_tokens=500,
        sequences_per_shard=64,
    )
    entries = sorted(index_df.collect())
    records = list(read_training_order(output_dir))

    assert [(row.slot, row.shard, row.byte_offset, row.crc32) for row in entries] == [
        (slot, slot // 64, slot % 64 * 1000, zlib.crc32(record))
        for slot, record in enumerate(records)
    ]
    docs = odd_docs.select("doc_id", "text").collect()
    token_stream = [
        (row.doc_id, token) for row in docs for token in token_ids(row.text)
    ]
    unshuffled = sorted(entries, key=lambda row: row.sequence_id)
    actual_tokens = [
        token for row in unshuffled for token in records[row.slot][: row.n_tokens]
    ]
    assert actual_tokens == [token for _, token in token_stream]
    for row in unshuffled:
        assert set(row.doc_ids) == {
            doc_id
            for doc_id, _ in token_stream[
                row.sequence_id * 500 : (row.sequence_id + 1) * 500
            ]
        }
    for slot in (1, 64, 100, len(records) - 1, len(records), len(records) + 5):
        assert [
            record.tolist() for record in read_training_order(output_dir, slot)
        ] == [record.tolist() for record in records[slot:]]


def test_empty_corpus_writes_no_shards_and_existing_output_is_rejected(
    no_docs, vocabulary, tmp_path
):
    output_dir = str(tmp_path / "empty")
    assert write_training_order(no_docs, vocabulary, output_dir, "key").count() == 0
    assert list(read_training_order(output_dir)) == []
    with pytest.raises(FileExistsError):
        write_training_order(no_docs, vocabulary, output_dir, "key")


def test_rejects_documents_that_change_between_passes(spark, vocabulary, tmp_path):
    nondeterministic_udf = udf(
        lambda text: f"{text} {random.SystemRandom().random()}"
    ).asNondeterministic()
    docs_df = documents(spark, [generate_text(1, 20)]).withColumn(
        "text", nondeterministic_udf("text")
    )
    with pytest.raises(PythonException, match="changed between"):
        write_training_order(docs_df, vocabulary, str(tmp_path / "out"), "key")


def test_tolerates_reduced_parallelism_between_passes(
    spark, tmp_path, monkeypatch, vocabulary, token_ids
):
    texts = [generate_text(seed, 40) for seed in range(60)]
    session = spark.newSession()
    count_tokens = training_order._census
    documents(spark, texts, partitions=6).write.parquet(str(tmp_path / "docs"))

    def count_then_reduce_parallelism(*args):
        counts = count_tokens(*args)
        session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
        return counts

    monkeypatch.setattr(training_order, "_census", count_then_reduce_parallelism)
    docs_df = session.read.parquet(str(tmp_path / "docs"))
    index_df = write_training_order(docs_df, vocabulary, str(tmp_path / "out"), "key")
    assert sum(values(index_df, "n_tokens")) == sum(
        len(token_ids(text)) for text in texts
    )
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None

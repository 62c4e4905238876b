"""Compare byte-balanced sharding with a sequential reference implementation."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tenantry.llm.sharding import assign_shards, write_shards
from tests.helpers import values
from tests.llm.corpus import documents, generate_text


def assign_shards_sequentially(docs, num_shards, slack_percent=1):
    rows = values(
        docs,
        "xxhash64(coalesce(text, ''))",
        "doc_id",
        "octet_length(coalesce(text, '')) + 16",
    )
    row_bounds = [0, *accumulate(row[2] for row in rows)]
    group_bounds = [
        0,
        *(row_bounds[i] for i in range(1, len(rows)) if rows[i][0] != rows[i - 1][0]),
        row_bounds[-1],
    ]
    shard_size = Fraction(row_bounds[-1], num_shards)
    split_points = []
    for target in (shard_size * i for i in range(1, num_shards)):
        group_split, row_split = (
            min(bounds, key=lambda x: abs(x - target))
            for bounds in (group_bounds, row_bounds)
        )
        split_points.append(
            group_split
            if 100 * abs(group_split - target) <= slack_percent * shard_size
            else row_split
        )
    assignments = Counter()
    slots = Counter()
    offsets = Counter()
    for (_, doc_id, size), start in zip(rows, row_bounds):
        shard = bisect_right(split_points, start)
        assignments[doc_id, size, shard, slots[shard], offsets[shard]] += 1
        slots[shard], offsets[shard] = slots[shard] + 1, offsets[shard] + size
    return assignments


@pytest.mark.parametrize("partitions", [1, 7])
def test_shards_are_balanced_despite_skew_from_duplicate_text(spark, partitions):
    texts = [
        generate_text(seed % 900, seed % 900 // 10) if seed % 3 else "é" * 150
        for seed in range(3000)
    ]
    docs = documents(spark, texts, partitions)
    assigned = assign_shards(docs, 40)
    assert Counter(values(assigned)) == assign_shards_sequentially(docs, 40)
    sizes = values(assigned.groupBy("shard").sum("size").drop("shard"))
    max_doc_size = max(values(assigned, "size"))
    assert len(sizes) == 40 and all(
        abs(size - sum(sizes) / 40) <= max_doc_size for size in sizes
    )


@pytest.mark.parametrize(
    "unrelated", [[], [generate_text(-1, 400)]], ids=["alone", "beside a long text"]
)
def test_small_duplicate_groups_are_not_split_across_shards(spark, unrelated):
    docs = documents(
        spark, [generate_text(seed // 3, 20) for seed in range(3000)] + unrelated
    )
    assigned = assign_shards(docs, 40, slack_percent=3)
    assert Counter(values(assigned)) == assign_shards_sequentially(
        docs, 40, slack_percent=3
    )
    assert (
        len(set(values(assigned.where("doc_id < 3000"), "doc_id div 3", "shard")))
        == 1000
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    assigned = assign_shards(documents(spark, [(1, "same")] * 12), 4)
    assert values(assigned, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(3)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert Counter(values(assign_shards(odd_docs, 40))) == assign_shards_sequentially(
        odd_docs, 40
    )
    assert assign_shards(no_docs, 40).count() == 0


def test_writes_one_file_per_shard_in_slot_order(spark, odd_docs, tmp_path):
    write_shards(odd_docs, 3, str(tmp_path / "out"))
    assert values(
        spark.read.parquet(str(tmp_path / "out")).select("document.*")
    ) == values(odd_docs)
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_large_shard_is_written_by_multiple_tasks_and_preserves_order(spark, tmp_path):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(400)])
    write_shards(docs, 1, str(tmp_path / "out"), block_bytes=2000)
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    written = [
        (row["slot"], row["document"]["doc_id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 4
    assert written == values(assign_shards(docs, 1), "slot", "doc_id")

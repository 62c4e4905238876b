"""Compare query results on the sample dataset with pure Python reference implementations."""

from __future__ import annotations

import re
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tenantry.llm import queries
from tenantry.llm.labels import in_fold
from tenantry.llm.training_order import read_training_order
from tests.helpers import collect_by_key, values
from tests.llm.corpus import split_words


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def test_packed_chunk_checksums_match_token_ids(spark, folder, texts, token_ids):
    tokens_by_doc = {
        doc_id: np.array(token_ids(text), "<u4") for doc_id, text in texts.items()
    }
    lengths = Counter()
    for chunk in queries.packed_sequences(spark, folder).collect():
        tokens = tokens_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(tokens),
            zlib.crc32(tokens[chunk.start :][: chunk.length]),
        )
        assert chunk.offset + chunk.length <= 2048
        lengths[chunk.doc_id] += chunk.length
    assert lengths == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}


def test_training_order_preserves_all_tokens(spark, folder, texts, token_ids):
    index = queries.training_order_index(spark, folder).orderBy("sequence_id").collect()
    records = list(read_training_order(index[0].folder))
    actual_tokens = [
        token for row in index for token in records[row.slot][: row.n_tokens]
    ]
    assert actual_tokens == [
        token for text in texts.values() for token in token_ids(text)
    ]


def test_deduplication_keeps_each_long_line_exactly_once(spark, folder, texts):
    def count_long_lines(corpus):
        lines = (
            tuple(split_words(line)) for text in corpus for line in text.split("\n")
        )
        return Counter(line for line in lines if len(line) >= 30)

    remaining = count_long_lines(
        values(queries.deduplicated_lines(spark, folder), "text")
    )
    assert (
        remaining
        == Counter(count_long_lines(texts.values()).keys())
        != count_long_lines(texts.values())
    )


def test_quality_verdicts_follow_base_rules(spark, folder, texts):
    rows = queries.quality_verdicts(spark, folder).collect()
    assert {row.doc_id: row.n_words for row in rows} == {
        key: len(split_words(text)) for key, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert any(row.kept for row in rows) and not any(
        row.kept and row.base_failed for row in rows
    )


def test_shards_report_sizes_checksums_and_balancing_strategy(spark, folder, texts):
    shards = queries.balanced_shards(spark, folder)
    slots_by_shard = defaultdict(list)
    assert collect_by_key(
        shards, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    }
    for shard, slot in values(shards, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        0 <= shard < 40 and slots == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, folder, texts
):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(item)
        for item in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(queries.benchmark_leaks(spark, folder), "doc_id", "contaminated")
        == expected
    )
    assert any(expected.values())


@pytest.mark.parametrize(
    ("scores", "label", "fold"),
    [
        (queries.toxicity_scores, "toxic", (2, 4)),
        (queries.quality_scores, "quality", (0, 5)),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, folder, tmp_path, scores, label, fold
):
    labels = queries.read_table(spark, folder, "labels")
    flipped = labels.withColumn(
        label, labels[label].bitwiseXOR(in_fold(*fold).cast("int"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    shutil.copyfile(f"{folder}/documents.parquet", tmp_path / "documents.parquet")
    before, after = (
        collect_by_key(scores(spark, data_dir), "doc_id", "score")
        for data_dir in (folder, str(tmp_path))
    )
    assert values(flipped) != values(labels) and after == pytest.approx(before)

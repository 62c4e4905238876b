"""Tests for tokenisation and sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenantry.llm import tokens
from tenantry.llm.packing import (
    partition_by_differencing,
    bin_pack,
    pack_documents,
    with_checksums,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *" \n\t\r'aZ9.é×ÿß \u0085 　\x1c한😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def encode_to_lists(vocabulary, texts):
    batches = vocabulary.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    return [
        encoded.tolist()
        for _, ids, lengths in batches
        for encoded in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, token_ids, texts):
    assert encode_to_lists(vocabulary, texts) == [token_ids(text) for text in texts]


def test_special_tokens_are_recognised_unless_escaped(vocabulary):
    text = "a <|endoftext|> b"
    escaping_tokenizer = Tokenizer.from_str(vocabulary.definition)
    escaping_tokenizer.encode_special_tokens = True
    assert encode_to_lists(vocabulary, [text]) == [[64, 220, 50256, 275, 1]]
    assert encode_to_lists(vocabulary.load(escape_special=True), [text]) == [
        [*escaping_tokenizer.encode(text).ids, 1]
    ]


def test_cache_eviction_does_not_change_token_ids(vocabulary, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 4)
    tokens._get_encoder.cache_clear()
    for text in (generate_text(1, 300), generate_text(2, 300), generate_text(1, 300)):
        assert encode_to_lists(vocabulary, [text]) == [token_ids(text)]
    tokens._get_encoder.cache_clear()


def test_rejects_tokenizer_with_normalizer(vocabulary, tmp_path):
    file = tmp_path / "lower.json"
    file.write_text('{"normalizer": {"type": "Lowercase"}, "pre_tokenizer": null}')
    with pytest.raises(ValueError, match="byte-level"):
        vocabulary.load(str(file))


def test_differencing_matches_textbook_example():
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=30), st.integers(1, 6))
def test_differencing_matches_naive_partition_merge(sizes, num_bins):
    partitions = [
        (idx, [0] * (num_bins - 1) + [size]) for idx, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        (idx, left), (_, right), *partitions = sorted(
            partitions, key=lambda part: (part[1][0] - part[1][-1], part[0])
        )
        partitions.append((idx, sorted(map(sum, zip(left, reversed(right))))))
    assert [total for total, _ in partition_by_differencing(sizes, num_bins)] == [
        total for total in partitions[0][1] if total
    ]


def test_bin_pack_adds_bins_when_capacity_is_exceeded():
    assert len(bin_pack([6] * 10, capacity=10)) == 10


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_bin_pack_assigns_each_item_once_within_capacity(sizes):
    bins = bin_pack(sizes, 50)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in bin_items) <= 50 for bin_items in bins)


def test_padding_is_below_two_percent():
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(3000)]
    assert sum(sizes) / (2048 * len(bin_pack(sizes, 2048))) > 0.98


@pytest.mark.parametrize(
    "rows",
    [
        [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(120)],
        EDGE_CASE_ROWS,
    ],
)
def test_every_token_is_packed_into_exactly_one_chunk(
    spark, vocabulary, token_ids, rows
):
    chunks = with_checksums(
        pack_documents(
            documents(spark, rows), vocabulary, capacity=256, pool_tokens=5000
        )
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        for start in range(0, len(ids), 256):
            chunk_tokens = ids[start : start + 256]
            expected[
                doc_id,
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
                len(ids),
                chunk_tokens.tobytes(),
            ] += 1
    assert Counter((*chunk[:5], bytes(chunk.token_ids)) for chunk in chunks) == expected

    for _, group in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in chunks),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*group)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 256


def test_handles_extra_columns_and_empty_input(odd_docs, no_docs, vocabulary):
    assert pack_documents(odd_docs, vocabulary).where("start = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert pack_documents(no_docs, vocabulary).count() == 0

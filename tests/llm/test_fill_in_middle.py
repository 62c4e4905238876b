"""Tests comparing fill-in-the-middle (FIM) with a regex reference, and the wavelet matrix with a linear scan."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tenantry.llm import queries
from tenantry.llm.fill_in_middle import FimConfig, apply_fim, restore
from tenantry.llm.wavelet_matrix import WaveletMatrix
from tenantry.queries.plain_sql import statement
from tests.helpers import assert_same_table, run_duckdb_sql, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
EDGE_CASE_TEXTS = [
    "a",
    " a",
    "a ",
    "\n\n",
    " a b\x85c \x0b\x0c d\n",
    "has <M> inside",
    "< P> <S <M<",
    "😀 é 😀\x1c😀",
]


def reference_fill_in_middle(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    is_ineligible = (
        doc_id is None
        or not text
        or any(marker in text for marker in config.markers.values())
    )
    if is_ineligible or hash_values[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix = "".join(units[:middle_start])
    middle = "".join(units[middle_start:middle_end])
    suffix = "".join(units[middle_end:])
    context = [config.prefix_marker + prefix, config.suffix_marker + suffix]
    form, context = (
        ("spm", context[::-1])
        if hash_values[3] % 100 < config.suffix_first_percent
        else ("psm", context)
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, config.middle_marker, middle]),
        text,
    )


@given(
    st.lists(st.integers(0, 15), max_size=200),
    st.sets(st.integers(0, 15), min_size=1),
    st.data(),
)
def test_wavelet_matrix_count_and_select_match_linear_scan(
    sequence, target_symbols, data
):
    start, end = sorted(data.draw(st.integers(0, len(sequence))) for _ in range(2))
    expected_offsets = [
        start,
        *(i + 1 for i in range(start, end) if sequence[i] in target_symbols),
    ]
    matrix = WaveletMatrix(np.array(sequence, np.uint8), 4)
    symbols = np.array(list(target_symbols))
    starts = np.full(len(expected_offsets), start)
    stops = np.full(len(expected_offsets), end)
    assert matrix.count(symbols, starts, stops)[0] == len(expected_offsets) - 1
    assert (
        matrix.select(symbols, starts, stops, np.arange(len(expected_offsets))).tolist()
        == expected_offsets
    )


@pytest.mark.parametrize(
    "recipe",
    [
        FimConfig(),
        FimConfig(percent=100, suffix_first_percent=50),
        FimConfig(
            seed=7,
            percent=100,
            unit="line",
            prefix_marker="[pre]",
            suffix_marker="[suf]",
            middle_marker="§",
        ),
        FimConfig(percent=100, suffix_first_percent=0, unit="character"),
    ],
)
def test_examples_match_reference_and_round_trip(spark, recipe):
    texts = [
        *(generate_text(seed, seed, 5) for seed in range(60)),
        *EDGE_CASE_TEXTS * 12,
    ]
    rows = [*enumerate(texts, start=100), *EDGE_CASE_ROWS]
    examples_df = apply_fim(
        with_conflicting_columns(documents(spark, rows)).withColumn("form", lit("own")),
        recipe,
    )
    actual = values(
        examples_df.withColumn("restored", restore(col("output"), col("form"), recipe))
    )
    assert Counter(actual) == Counter(
        reference_fill_in_middle(*row, recipe) for row in rows
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_archive, capsys):
    examples_df = queries.infilling_examples(spark, sample_archive)
    assert_same_table(
        examples_df.toArrow(),
        run_duckdb_sql(
            statement("infilling_examples", queries.SQL_FOLDER), sample_archive
        ),
    )
    examples_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("cuts(") == 1


def test_empty_input_returns_no_examples(no_docs):
    assert apply_fim(no_docs).count() == 0


@pytest.mark.parametrize(
    "wrong",
    [*({"middle_marker": marker} for marker in ("<P>", ">x", "")), {"unit": "page"}],
)
def test_rejects_ambiguous_markers_and_unknown_units(wrong):
    with pytest.raises(ValueError):
        FimConfig(**wrong)

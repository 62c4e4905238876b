"""Per-document text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantry.llm.arrays import coverage_mask, duplicate_mask
from tenantry.llm.batches import map_texts, select_texts
from tenantry.llm.text import DIGIT, OTHER, UPPER, TextBatch, to_code_points

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_LENGTH = 3

# Words are delimited by ASCII whitespace, and characters are Unicode code points.
COUNTS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has more than once",
    "n_echo_words": "words that equal the word before",
    "n_short_words": "words of at most SHORT_WORD characters",
    "n_lines": "lines with a word",
    "n_capitals": "upper-case letters",
    "n_digits": "decimal digits",
    "n_marks": "characters in words that are neither letters nor digits",
}

Counts = Mapping[str, np.ndarray]


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNTS`` columns for every row. All counts are zero for null or empty text."""
    schema = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    texts_df = select_texts(docs).select("doc_id", "text")
    return map_texts(
        texts_df, lambda rows, batch: {"doc_id": rows["doc_id"], **count(batch)}, schema
    )


def count(batch: TextBatch) -> Counts:
    """Compute the ``COUNTS`` statistics for each text in the batch."""
    words = batch.words()
    word_lengths = words.end - words.start
    shingles = words.shingles(REPEAT_WINDOW)
    is_repeated = duplicate_mask(shingles.owner, shingles.hashes, first_too=True)
    repeats_previous_word = (words.hashes == np.roll(words.hashes, 1)) & (
        np.arange(len(words)) > words.bounds[words.owner]
    )
    lines_per_doc = [
        [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        for text in batch.texts
    ]
    non_alnum_indices = np.flatnonzero(batch.classes == OTHER)
    symbol_indices = non_alnum_indices[
        np.isin(batch.codes[non_alnum_indices], to_code_points(SYMBOLS))
    ]
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.owner, word_lengths, len(batch.texts)).astype(
            np.int64
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_indices, batch.bounds)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc]
        ),
        "n_repeat_words": words.count_where(
            coverage_mask(
                len(words), shingles.start[is_repeated], shingles.end[is_repeated]
            )
        ),
        "n_echo_words": words.count_where(repeats_previous_word),
        "n_short_words": words.count_where(word_lengths <= SHORT_WORD_LENGTH),
        "n_lines": np.array([len(lines) for lines in lines_per_doc]),
        "n_capitals": batch.count_where(batch.classes == UPPER),
        "n_digits": batch.count_where(batch.classes == DIGIT),
        "n_marks": np.diff(np.searchsorted(non_alnum_indices, batch.bounds)),
    }


def extract_counts(rows: pa.RecordBatch | pa.Table) -> Counts:
    """Extract the ``COUNTS`` columns from ``compute_document_statistics`` output as NumPy arrays."""
    return {name: rows[name].to_numpy() for name in COUNTS}


def compute_ratios(counts: Counts) -> dict[str, np.ndarray]:
    """Normalise the counts by text size so that long and short documents are comparable."""
    word_counts = np.maximum(counts["n_words"], 1)
    char_counts = np.maximum(counts["word_chars"], 1)
    return {
        "word_length": counts["word_chars"] / word_counts,
        "symbols": counts["n_symbols"] / char_counts,
        "duplicate_lines": counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        "repeated_words": counts["n_repeat_words"] / word_counts,
        "echoes": counts["n_echo_words"] / word_counts,
        "short_words": counts["n_short_words"] / word_counts,
        "capitals": counts["n_capitals"] / char_counts,
        "digits": counts["n_digits"] / char_counts,
        "marks": counts["n_marks"] / char_counts,
    }

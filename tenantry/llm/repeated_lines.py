"""Deduplicate runs of consecutive lines across the corpus.

Matches are found by winnowing (Schleimer, Wilkerson and Aiken, 2003). A window is a minimal run of lines with
at least ``min_words`` words, and its fingerprint is its smallest line hash. Adjacent windows usually select the
same line, so there are fewer fingerprints than lines. Two copies of a sufficiently long run always have a window
in common, so they are guaranteed to share a fingerprint.

Positions that share a fingerprint are not compared pairwise, since one footer may appear in a third of all
documents. Instead, each position is extended left and right over the windows that selected it, then joined to
the first position with an identical extension. Overlapping extensions are merged into the full repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tenantry.llm.arrays import to_list_array, lengths_to_offsets, hash_ranges
from tenantry.llm.batches import (
    Batch,
    join_doc_results,
    map_partitions,
    map_texts,
    select_texts,
    columns_with_text,
)
from tenantry.llm.near_duplicates import NearDuplicateConfig, verify_candidate_pairs
from tenantry.llm.text import TextBatch, HashedSpans
from tenantry.operators.joins import lookup_join
from tenantry.scratch import materialize

MIN_WORDS = 30
_EXTENSION_TYPE = (
    "struct<extension: long, first_line: int, end_line: int, next_line: int>"
)
_POSITIONS_SCHEMA = (
    f"doc_id long, row_key long, fingerprint long, extensions array<{_EXTENSION_TYPE}>"
)
_RUNS_SCHEMA = "doc_id long, row_key long, runs array<struct<first_line: int, end_line: int>>, sources array<long>"


def find_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find runs of lines that also occur earlier in the corpus, returning one row per affected document.

    ``runs`` holds zero-based, end-exclusive line ranges. A run spans one or more lines and has at least
    ``min_words`` words. "Earlier" means in a document with a smaller id, or higher up in the same document. Lines
    are compared by their words. Lines without words are ignored, and belong to a run only if the lines on both
    sides do. ``sources`` holds the row keys of the other documents in which the runs first occur.

    Null ids sort first. Different texts with the same id are ordered by hash, and exact duplicate rows count as
    one document. Null and empty texts have no runs, and long texts are not truncated. Empty input returns an
    empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    fingerprints_df = materialize(
        map_texts(
            select_texts(docs),
            lambda rows, batch: _winnow(rows, batch, min_words),
            _POSITIONS_SCHEMA,
        )
    )
    duplicate_keys_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    candidates_df = lookup_join(
        fingerprints_df, duplicate_keys_df, ["fingerprint"], "inner"
    ).select("*", inline("extensions"))
    position = struct("doc_id", "row_key", "first_line")
    join_keys = ["fingerprint", "extension"]
    first_seen_df = candidates_df.groupBy(*join_keys).agg(
        F.min(position).alias("origin"), count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        candidates_df, first_seen_df.where("copies > 1"), join_keys, "inner"
    ).where(position > col("origin"))
    extents = collect_set(array("first_line", "end_line", "next_line")).alias("extents")
    sources = expr("collect_set(nullif(origin.row_key, row_key))").alias("sources")
    return materialize(
        map_partitions(
            duplicates_df.groupBy("doc_id", "row_key").agg(extents, sources),
            _merge_extents,
            _RUNS_SCHEMA,
        )
    )


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_runs`` and ``n_removed_lines``.

    Text without repeated runs, including null, is unchanged. Fully duplicated text becomes an empty string.
    """
    joined_df = _join_runs(
        select_texts(docs).drop("row_key"), find_repeated_runs(docs, min_words)
    )
    return joined_df.select(
        "doc.doc_id",
        _remaining_text().alias("text"),
        expr("coalesce(found.runs, array())").alias("removed_runs"),
        expr(
            "aggregate(removed_runs, 0L, (n, run) -> n + run.end_line - run.first_line)"
        ).alias("n_removed_lines"),
    )


def drop_repeated_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    near_copies: NearDuplicateConfig | None = None,
    min_words_left: int = 1,
) -> DataFrame:
    """Remove repeated runs and drop documents left with fewer than ``min_words_left`` words.

    Documents without repeated runs are kept regardless of length.

    Removing runs from a near duplicate leaves only its edited lines, which downstream steps cannot match to the
    original. If ``near_copies`` is set, a document is therefore dropped entirely when it is a near duplicate of
    the source of one of its runs.
    """
    runs_df = find_repeated_runs(docs, min_words)
    keep_condition = _remaining_text().rlike(rf"\A(?:\s*+\S++){{{min_words_left}}}")
    if near_copies:
        verified_pairs_df = verify_candidate_pairs(
            docs,
            runs_df.selectExpr("row_key AS a", "explode(sources) AS b"),
            near_copies,
        )
        runs_df = runs_df.join(
            materialize(
                verified_pairs_df.selectExpr(
                    "a AS row_key", "true AS copied"
                ).distinct()
            ),
            "row_key",
            "left",
        )
        keep_condition &= col("found.copied").isNull()
    filtered_df = _join_runs(docs, runs_df).where(
        col("found.runs").isNull() | keep_condition
    )
    return filtered_df.select(*columns_with_text(docs, _remaining_text()))


def window_argmin(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the index in ``hashes`` of the minimum of each ``hashes[start:end]``, taking the rightmost on ties."""
    sort_order = np.lexsort([-np.arange(len(hashes)), hashes])
    ranks = np.append(np.argsort(sort_order), 0)
    # Start and end offsets are interleaved, so every other reduceat segment is a window.
    return sort_order[
        np.minimum.reduceat(ranks, np.column_stack([start, end]).ravel())[::2]
    ]


def _join_runs(docs: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Left join documents to their repeated runs.

    The runs grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return join_doc_results(docs, runs_df.hint("shuffle_hash"), "left")


def _winnow(rows: pa.RecordBatch, batch: TextBatch, min_words: int) -> Batch:
    """Return one row per fingerprint line, with its extensions over the windows that selected it."""
    lines, line_numbers = batch.lines(batch.words())
    start, end = _find_minimal_windows(lines, min_words)
    min_indices = window_argmin(lines.hashes, start, end)
    window_order = np.argsort(min_indices, kind="stable")
    selected_lines, window_counts = np.unique(min_indices, return_counts=True)
    return {
        "doc_id": rows["doc_id"].take(lines.owner[selected_lines]),
        "row_key": rows["row_key"].take(lines.owner[selected_lines]),
        "fingerprint": lines.hashes[selected_lines],
        "extensions": to_list_array(
            window_counts,
            _build_extensions(
                lines, line_numbers, start[window_order], end[window_order]
            ),
        ),
    }


def _build_extensions(
    lines: HashedSpans, line_numbers: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.StructArray:
    """Return each range's hash and line numbers. ``next_line`` is the document's next line with a word, if any."""
    end_line = line_numbers[end - 1] + 1
    next_line = np.where(
        end < lines.bounds[lines.owner[start] + 1],
        line_numbers.take(end, mode="clip"),
        end_line,
    )
    return pa.StructArray.from_arrays(
        [
            hash_ranges(lines.hashes, start, end),
            line_numbers[start],
            end_line,
            next_line,
        ],
        ["extension", "first_line", "end_line", "next_line"],
    )


def _find_minimal_windows(
    lines: HashedSpans, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest runs of at least ``min_words`` words that start or end at each line.

    Together, these windows cover every longer run.
    """
    line_indices = np.arange(len(lines))
    ends = np.searchsorted(lines.end, lines.start + min_words) + 1
    starts = np.searchsorted(lines.start, lines.end - min_words, "right") - 1
    forward = np.column_stack([line_indices, ends])[
        ends <= lines.bounds[lines.owner + 1]
    ]
    backward = np.column_stack([starts, line_indices + 1])[
        starts >= lines.bounds[lines.owner]
    ]
    return tuple(np.unique(np.concatenate([forward, backward]), axis=0).T)


def _merge_extents(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Merge each document's line ranges that overlap or have no words between them."""
    for rows in batches:
        counts = rows["extents"].value_lengths().to_numpy()
        first_line, end_line, next_line = (
            rows["extents"].flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        # Offset line numbers per document, leaving a gap so ranges never merge across documents.
        doc_offsets = lengths_to_offsets(
            np.maximum.reduceat(next_line, lengths_to_offsets(counts)[:-1]) + 1
        )
        line_offsets = np.repeat(doc_offsets[:-1], counts)
        start_order = np.argsort(first_line + line_offsets)
        end_order = np.argsort(next_line + line_offsets)
        starts = (first_line + line_offsets)[start_order]
        ends = (next_line + line_offsets)[end_order]
        is_run_start = np.append(True, starts[1:] > ends[:-1])
        merged_bounds = [
            first_line[start_order][is_run_start],
            end_line[end_order][np.roll(is_run_start, -1)],
        ]
        runs = pa.StructArray.from_arrays(merged_bounds, ["first_line", "end_line"])
        counts = np.diff(np.searchsorted(starts[is_run_start], doc_offsets))
        yield {name: rows[name] for name in ("doc_id", "row_key", "sources")} | {
            "runs": to_list_array(counts, runs)
        }


def _remaining_text() -> Column:
    """Return ``doc.text`` with the line ranges in ``found.runs`` removed."""
    runs = col("found.runs")

    def remove_runs(lines: Column) -> Column:
        starts = array_prepend(runs.end_line, 0)
        ends = array_append(runs.first_line, size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Pass the lines as a lambda argument so the text is split once rather than once per slice.
    remaining_lines = transform(array(split("doc.text", "\n")), remove_runs)[0]
    return when(runs.isNull(), col("doc.text")).otherwise(
        array_join(remaining_lines, "\n")
    )

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba be bo da de di fa fo ga gu ka ke la le li lo ma me mi na ne no pa pe ra re ro sa se ta te to va vi"
).split()
COMMON_WORDS = "the of and to in a is that".split()


def generate_text(seed: int, num_words: int, words_per_line: int | None = None) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word
        word = word.capitalize() if not parts or parts[-2].endswith(".") else word
        ends_line = words_per_line and position % words_per_line == 0
        parts += [word + "." * (rng.random() < 0.1), "\n" if ends_line else " "]
    return "".join(parts[:-1])


def replace_words(text: str, positions: Sequence[int], prefix: str) -> str:
    """Replace the words at the given positions with placeholders that start with ``prefix``."""
    return " ".join(
        f"{prefix}x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Sequence, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = [pair[0] for pair in pairs]
    texts = [pair[1] for pair in pairs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_labels_df(
    spark: SparkSession, column: str, rows: Sequence[tuple]
) -> DataFrame:
    ids, values = (
        pa.array([row[field] for row in rows], pa.int64()) for field in (0, 1)
    )
    return spark.createDataFrame(pa.table({"doc_id": ids, column: values}))


# Covers nulls, blank text, a duplicate row, a duplicate ID, a tie, unusual characters and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, generate_text(4, 80, 20)),
    (4, generate_text(4, 80, 20)),
    (5, generate_text(5, 70)),
    (5, generate_text(6, 70)),
    (None, generate_text(7, 60)),
    (None, None),
    (6, "Ünï 😀 한국어 İ\x00 é"),
    (7, generate_text(8, 120_000, 40)),
    (8, "x" * 100_000),
    (-9, generate_text(4, 80, 20)),
]
INTERNAL_COLUMN_NAMES = "row_key size shard slot start end kept score label spans runs digest node payload found doc a.b".split()


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )

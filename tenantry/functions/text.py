"""Unicode-aware text handling."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    isnotnull,
    lit,
    lower,
    nullif,
    reflect,
    regexp_replace,
    when,
)

from tenantry.functions.columns import Expr, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def trim(text: Expr) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def is_blank(text: Expr) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return coalesce(trim(text), lit("")) == ""


def null_if_empty(text: Expr) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def remove_white_space_and_tokens(text: Expr, tokens: Sequence[str] = ()) -> Column:
    """Remove all whitespace and the given literal tokens in a single left-to-right pass."""
    pattern = whitespace = r"\p{IsWhite_Space}"
    if tokens:
        # A one-character lookahead avoids trying every alternative at most positions.
        first_chars = re.escape("".join(sorted({token[0] for token in tokens})))
        pattern = f"(?=[{first_chars}{whitespace}])(?:{'|'.join(map(re.escape, tokens))}|{whitespace})"
    return regexp_replace(as_column(text), pattern, "")


def extract_digits(text: Expr) -> Column:
    """Extract the ASCII digits from the text, or return null if there are none."""
    return null_if_empty(regexp_replace(as_column(text), "[^0-9]+", ""))


def contains_any(text: Expr, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings (case-sensitive)."""
    text_col = as_column(text)
    conditions = [text_col.contains(substring) for substring in substrings]
    return reduce(or_, conditions) if conditions else lit(False)


def fold(text: Expr) -> Column:
    """Normalize text to Unicode NFKC and lowercase it for width- and case-insensitive matching.

    Spark has no normalization function but bundles ICU, which is called via reflection to stay in the JVM.
    Catalyst applies neither subexpression elimination nor predicate pushdown to ``reflect`` calls, so
    filter first and compute the result once as a column.
    """
    text_col = as_column(text)
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text_col, lit(True)
    )
    return when(isnotnull(text_col), lower(normalized))


def fold_filterably(text: Expr) -> Column:
    """Normalize text like ``fold`` without blocking predicate pushdown, for views that are filtered downstream.

    Catalyst can push filters past a Python UDF. The UDF normalizes each distinct value once per batch.
    """

    @arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct_values = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        normalized = [
            unicodedata.normalize("NFKC", raw.decode(errors="replace"))
            for raw in distinct_values
        ]
        return pa.array(normalized, texts.type).take(encoded.indices)

    return lower(compose(as_column(text)))

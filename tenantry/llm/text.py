"""Vectorized extraction and hashing of words, lines and shingles for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from tenantry.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    hash_ranges,
    expand_ranges,
    duplicate_mask,
    find_true_runs,
)

# Character classes. Order matters: classes >= DIGIT are alphanumeric, and classes >= LOWER are letters.
SPACE, OTHER, DIGIT, LOWER, UPPER = range(5)
WHITE_SPACE = " \t\n\v\f\r"
CODE_POINTS = 0x110000


@dataclass(frozen=True)
class HashedSpans:
    """Hashed spans of characters, words or lines, in text order. ``counts`` holds the number of spans per text."""

    counts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The offset of each text's first span, followed by the total span count."""
        return lengths_to_offsets(self.counts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return parent_indices(self.counts)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the spans selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.counts))

    def where(self, mask: np.ndarray) -> HashedSpans:
        """Filter the spans with a boolean mask."""
        return HashedSpans(
            self.count_where(mask), self.start[mask], self.end[mask], self.hashes[mask]
        )

    def distinct(self) -> HashedSpans:
        """Deduplicate spans within each text, keeping the first occurrence."""
        return self.where(~duplicate_mask(self.owner, self.hashes))

    def shingles(self, width: int, short_too: bool = False) -> HashedSpans:
        """Build shingles of ``width`` spans. With ``short_too``, a shorter non-empty text yields one shingle."""
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(short_too))
        )
        start = expand_ranges(self.bounds[:-1], counts)
        end = start + np.repeat(np.minimum(self.counts, width), counts)
        return HashedSpans(counts, start, end, hash_ranges(self.hashes, start, end))


class TextBatch:
    """Texts concatenated into one array of code points, each terminated by a newline."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.texts = texts
        self.joined = "\n".join([*texts, ""])
        self.codes = to_code_points(self.joined)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow column. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
        raw_texts = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return cls([(text or b"").decode(errors="replace") for text in raw_texts])

    @cached_property
    def classes(self) -> np.ndarray:
        """The character class of each code point."""
        return character_classes().take(self.codes)

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lowercased code points."""
        return lower_case().take(self.codes)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, lower_ascii: bool = False) -> HashedSpans:
        """Split the texts into words on ASCII whitespace."""
        codes = self.codes
        if lower_ascii:
            codes = np.where(
                (codes >= ord("A")) & (codes <= ord("Z")),
                codes + (ord("a") - ord("A")),
                codes,
            )
        return self._units(self.classes != SPACE, codes)

    def terms(self) -> HashedSpans:
        """Extract alphanumeric terms, hashed case-insensitively."""
        return self._units(self.classes >= DIGIT, self.lowered)

    def stems(self, terms: HashedSpans, length: int) -> HashedSpans:
        """Truncate each term to ``length`` characters. Stem hashes are salted to differ from whole-term hashes."""
        end = np.minimum(terms.end, terms.start + length)
        return HashedSpans(
            terms.counts,
            terms.start,
            end,
            hash_ranges(self.lowered, terms.start, end) ^ length,
        )

    def lines(self, words: HashedSpans) -> tuple[HashedSpans, np.ndarray]:
        """Return the non-blank lines as spans of ``words``, and their zero-based line numbers within each text."""
        newlines = np.flatnonzero(self.codes == ord("\n"))
        line_offsets = np.concatenate([[0], np.searchsorted(words.start, newlines)])
        non_blank = np.flatnonzero(np.diff(line_offsets))
        start = line_offsets[non_blank]
        end = line_offsets[non_blank + 1]
        lines = HashedSpans(
            np.diff(np.searchsorted(start, words.bounds)),
            start,
            end,
            hash_ranges(words.hashes, start, end),
        )
        return lines, non_blank - np.searchsorted(newlines, self.bounds)[lines.owner]

    def _units(self, mask: np.ndarray, codes: np.ndarray) -> HashedSpans:
        start, end = find_true_runs(mask)
        return HashedSpans(
            np.diff(np.searchsorted(start, self.bounds)),
            start,
            end,
            hash_ranges(codes, start, end),
        )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class. Letters of caseless scripts map to LOWER."""
    characters = np.arange(CODE_POINTS, dtype="<u4").view("<U1")
    classes = np.full(CODE_POINTS, OTHER, np.uint8)
    classes[np.strings.isdecimal(characters)] = DIGIT
    classes[np.strings.isalpha(characters)] = LOWER
    classes[np.strings.isupper(characters)] = UPPER
    classes[to_code_points(WHITE_SPACE)] = SPACE
    return classes


@cache
def lower_case() -> np.ndarray:
    """Build a lowercase lookup table. Each entry is a single code point, so character offsets stay valid."""
    table = np.arange(CODE_POINTS, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(character_classes() == UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table

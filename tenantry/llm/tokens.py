"""Batch tokenization with a byte-level BPE vocabulary in the ``tokenizers`` format."""

from __future__ import annotations

import codecs
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenantry.llm.arrays import lengths_to_offsets, hash_ranges, expand_ranges
from tenantry.llm.batches import slice_batches

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# These limit the cache to 64 MB per worker process. Both must be powers of two.
REMEMBERED_IDS = 2**23
_CACHE_SLOTS = 2**22
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# An optional space followed by UTF-8 encoded Latin-1 letters is a single word, so it can skip the pre-tokenizer.
_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++")


def _bytes_to_unicode() -> str:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    replacements = map(chr, itertools.count(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(replacements)
        for char in map(chr, range(256))
    )


_BYTES_TO_UNICODE = _bytes_to_unicode()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and end-of-document id, serialized to the executors with the job.

    Token ids match those of the underlying tokenizer, which parses special token strings in the input as special
    tokens. With ``escape_special`` they are encoded as plain text instead, which prevents special token injection.
    """

    definition: str = field(repr=False)
    size: int
    end_id: int
    escape_special: bool = False

    @classmethod
    def load(
        cls,
        path: str | None = None,
        end_id: int = END_OF_DOCUMENT,
        escape_special: bool = False,
    ) -> Vocabulary:
        """Load and validate a tokenizer file, defaulting to the one in ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "Only byte-level BPE without a normaliser or an added leading space is supported"
            )
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        max_id = max(
            end_id,
            *config["model"]["vocab"].values(),
            *(token["id"] for token in added_tokens),
        )
        return cls(definition, max_id + 1, end_id, escape_special)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its concatenated token ids and the token count of each text.

        ``end_id`` is appended to every text, so a null or empty text encodes to ``end_id`` alone.
        """
        encoder = _get_encoder(self.definition, self.escape_special)
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _ChunkEncoder:
    """Encoder that caches each text chunk's token ids by 64-bit hash, as a lookup is far faster than tokenizing."""

    def __init__(self, definition: str, escape_special: bool) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder().items()
        self._added = {
            token.content.encode(): token_id
            for token_id, token in added
            if not (escape_special and token.special)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_spellings = re.compile(b"|".join(map(re.escape, longest_first)))
        # The low bits of a hash select its cache slot, so the stored entry reuses them for the record offset.
        self._cells = np.zeros(_CACHE_SLOTS, np.int64)
        # Records are length-prefixed: a token count followed by the token ids.
        self._records = array("I")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        raw_texts = [
            text or b""
            for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ]
        data = b"".join(raw_texts)
        text_offsets = lengths_to_offsets([len(text) for text in raw_texts])
        boundaries = _find_chunk_boundaries(
            np.frombuffer(data, np.uint8),
            text_offsets,
            *self._added_spans(data, text_offsets),
        )
        record_offsets = self._places(data, boundaries[:-1], boundaries[1:])
        records = np.frombuffer(self._records, np.uint32)
        sizes = records.take(record_offsets).astype(np.int64)
        return (
            records.take(expand_ranges(record_offsets + 1, sizes)),
            lengths_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)],
        )

    def _added_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Find the start and end byte offsets of added tokens in the texts."""
        text_spans = (
            itertools.pairwise(text_offsets)
            if any(token in data for token in self._added)
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._added_spellings.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _places(self, data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return each chunk's record offset, tokenizing and caching the chunk on a cache miss."""
        if len(self._records) > REMEMBERED_IDS:
            self._cells[:], self._records = 0, array("I")
        hashes = hash_ranges(np.frombuffer(data, np.uint8), start, end)
        offsets = self._cells.take(hashes & (_CACHE_SLOTS - 1)) ^ (
            hashes & -REMEMBERED_IDS
        )
        misses = np.flatnonzero(offsets & -REMEMBERED_IDS)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(start[misses[first_idx]].tolist(), end[misses[first_idx]].tolist())
        new_offsets = np.array(
            [self._record(data[low:high]) for low, high in spans], np.int64
        )
        self._cells[new_hashes & (_CACHE_SLOTS - 1)] = (
            new_hashes & -REMEMBERED_IDS | new_offsets
        )
        offsets[misses] = new_offsets[inverse]
        return offsets

    def _record(self, chunk: bytes) -> int:
        offset, ids = len(self._records), self._ids(chunk)
        self._records.append(len(ids))
        self._records.fromlist(ids)
        return offset

    def _ids(self, chunk: bytes) -> list[int]:
        if chunk in self._added:
            return [self._added[chunk]]
        if _WORD_PATTERN.fullmatch(chunk):
            return [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(chunk, "strict", _BYTES_TO_UNICODE)[0]
                )
            ]
        return [
            token.id
            for word, _ in self._split(chunk.decode(errors="replace"))
            for token in self._merge(word)
        ]


def _find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Find the byte offsets where the byte-level pre-tokenizer starts a new word regardless of context.

    A boundary falls between an ASCII letter and an ASCII non-letter, and before a space whose next byte cannot
    start a whitespace character. Each added token, spanning ``start`` to ``end``, forms its own chunk, and the
    bytes before it are treated as the end of a text.
    """
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_non_space = np.arange(256) > ord(" ")
    is_non_space[_WHITE_SPACE_LEAD_BYTES] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[data[1:]]
    is_boundary[expand_ranges(start - 1, end - start + 1)] = False
    is_boundary[text_offsets] = is_boundary[start] = is_boundary[end] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, escape_special: bool) -> _ChunkEncoder:
    return _ChunkEncoder(definition, escape_special)

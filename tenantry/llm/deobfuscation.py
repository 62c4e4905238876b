"""Deobfuscation of words written with leetspeak, inserted separators or repeated letters.

Obfuscation is modeled as a noisy channel. Each observed character has a few candidate decodings, each with a cost,
which together form a lattice. The Viterbi algorithm finds the path that minimizes the channel cost plus the cost
under a character n-gram model of the corpus. Costs are negative natural log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantry.llm.arrays import parent_indices, expand_ranges, find_true_runs
from tenantry.llm.batches import Batch, map_partitions, slice_batches, select_texts
from tenantry.llm.text import DIGIT, LOWER, SPACE, TextBatch, to_code_points

# Maps each leetspeak character to the letters it can replace. An asterisk masks a vowel.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
_LOOK_ALIKE_COST = 0.5
# Cost of decoding a look-alike literally even though it is adjacent to a word.
_LITERAL_COST = 6.0
# Costs of keeping a separator between two characters, and of dropping it as obfuscation.
_REAL_GAP_COST, _FALSE_GAP_COST = 2.5, 0.5
# Cost of collapsing a double letter to a single one.
_DOUBLING_COST = 6.0

# The model predicts a character from the previous NGRAM_ORDER - 1 in the same word. Counts are hashed into a
# fixed number of buckets, so the model takes 16 MB regardless of corpus or script.
NGRAM_ORDER = 5
_BUCKET_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B1
_SMOOTHING = 4.0
_ESTIMATED_ALPHABET_SIZE = 64


def count_char_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the character n-grams of all unobfuscated words in the corpus, by hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        counts = np.zeros(2**_BUCKET_BITS, np.int64)
        for batch in slice_batches(batches):
            for buckets in _ngram_buckets(TextBatch.of(batch["text"])):
                np.add.at(counts, buckets, 1)
        yield {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}

    partial_counts_df = map_partitions(
        select_texts(docs).select("text"), count_partition, "cell int, grams long"
    )
    bucket_totals = partial_counts_df.groupBy("cell").sum("grams").toArrow()
    counts = np.zeros(2**_BUCKET_BITS, np.float32)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


class Deobfuscator:
    """Decodes obfuscated words using the counts from ``count_char_ngrams``, caching recent results."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = memoryview(counts)
        self._probability = lru_cache(2**17)(self._probability)
        self.decode = lru_cache(2**16)(self.decode)

    def restore(self, batch: TextBatch) -> tuple[list[str], np.ndarray]:
        """Return the texts with obfuscated words decoded to lowercase, and the number of replacements per text."""
        segments = [[] for _ in batch.texts]
        cursors = batch.bounds[:-1].tolist()
        starts, ends = find_obfuscated_spans(batch, self._unlikely_doubles(batch))
        for text_idx, start, end in zip(
            np.searchsorted(batch.bounds, starts, "right") - 1,
            starts.tolist(),
            ends.tolist(),
        ):
            observed = batch.joined[start:end].lower()
            if (decoded := self.decode(observed)) != observed:
                segments[text_idx] += [batch.joined[cursors[text_idx] : start], decoded]
                cursors[text_idx] = end
        tails = (
            batch.joined[cursor : stop - 1]
            for cursor, stop in zip(cursors, batch.bounds[1:])
        )
        return [
            "".join([*parts, tail]) for parts, tail in zip(segments, tails)
        ], np.array([len(parts) // 2 for parts in segments])

    def decode(self, observed: str) -> str:
        """Return the most likely decoding of a span of lowercase text."""
        # Maps each model state to its lowest cost and path. Paths are linked lists of backpointers.
        best_paths = {" ": (0.0, None)}
        for candidates in [*build_lattice(observed), [(" ", 0.0)]]:
            next_paths = {}
            for context, (cost, path) in best_paths.items():
                for candidate, channel_cost in candidates:
                    state, model_cost = self.advance(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = (total_cost, (path, candidate))
            best_paths = next_paths
        (path, _), backtrace = best_paths[" "][1], []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))

    def advance(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the model state after consuming ``candidate``, and its cost. Any non-letter ends the word."""
        cost = 0.0
        for character in candidate:
            if character.isalpha():
                cost -= log(self._probability(context, character))
                context = (context + character)[1 - NGRAM_ORDER :]
            elif context != " ":
                cost -= log(self._probability(context, " "))
                context = " "
        return context, cost

    def _unlikely_doubles(self, batch: TextBatch) -> np.ndarray:
        """Return the start offsets of words that are more likely with a double letter collapsed."""
        codes = batch.lowered
        is_letter = batch.classes >= LOWER
        is_doubled = is_letter & (codes == np.roll(codes, -1))
        starts, ends = _find_flagged_runs(is_letter, is_doubled)
        positions = expand_ranges(starts, ends - starts + 1)
        word_idx = parent_indices(ends - starts + 1)
        word_codes = np.where(is_letter[positions], codes[positions], ord(" "))
        keep = ~is_doubled[positions]
        gain = np.bincount(word_idx, self._costs(word_codes)) - np.bincount(
            word_idx[keep], self._costs(word_codes[keep])
        )
        # A word with one double letter has only these two candidates, so most words can skip the Viterbi search.
        needs_decoding = (gain > _DOUBLING_COST) | (np.bincount(word_idx[~keep]) > 1)
        starts, ends = starts[needs_decoding], ends[needs_decoding]
        words = (
            batch.joined[start:end].lower()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return starts[np.array([self.decode(word) != word for word in words], bool)]

    def _costs(self, codes: np.ndarray) -> np.ndarray:
        """Compute the per-character costs of ``advance``, vectorized over space-terminated words."""
        counts = np.asarray(self._counts)
        in_word = codes != ord(" ")
        hashes, valid = np.zeros(len(codes), np.uint32), np.ones(len(codes), bool)
        probability = np.full(len(codes), 1 / _ESTIMATED_ALPHABET_SIZE)
        for length in range(1, NGRAM_ORDER + 1):
            context_hashes = np.roll(hashes, 1)
            hashes = (context_hashes + codes) * np.uint32(_HASH_MULTIPLIER)
            if length > 2:
                valid = np.roll(valid & in_word, 1)
            context_counts, ngram_counts = (
                counts[h >> (32 - _BUCKET_BITS)].astype(float)
                for h in (context_hashes, hashes)
            )
            smoothed = (
                np.minimum(ngram_counts, context_counts) + _SMOOTHING * probability
            ) / (context_counts + _SMOOTHING)
            probability = np.where(valid, smoothed, probability)
        return -np.log(probability)

    def _probability(self, context: str, character: str) -> float:
        """Return P(character | context), smoothed towards the next lower-order estimate."""
        backoff = (
            self._probability(context[1:], character)
            if context
            else 1 / _ESTIMATED_ALPHABET_SIZE
        )
        context_count = self._counts[_hash_to_bucket(context)]
        return (
            min(self._counts[_hash_to_bucket(context + character)], context_count)
            + _SMOOTHING * backoff
        ) / (context_count + _SMOOTHING)


def build_lattice(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel costs for each run of identical characters."""
    runs = [(character, len(list(run))) for character, run in groupby(observed)]
    last_alnum_idx = max(
        (run_idx for run_idx, (character, _) in enumerate(runs) if character.isalnum()),
        default=0,
    )
    for run_idx, (character, length) in enumerate(runs):
        length_costs = (
            {1: 0.0}
            if length == 1
            else {2: 0.0, 1: _DOUBLING_COST if length == 2 else 0.0}
        )
        if character.isalpha():
            yield [
                (character * repeats, cost)
                for repeats, cost in ({length: 0.0} | length_costs).items()
            ]
        elif character in LOOK_ALIKES:
            choices = product(LOOK_ALIKES[character], length_costs.items())
            substitutions = [
                (letter * repeats, _LOOK_ALIKE_COST + cost)
                for letter, (repeats, cost) in choices
            ]
            ends_sentence = character == "!" and run_idx > last_alnum_idx
            yield [
                (character * length, 0.0 if ends_sentence else _LITERAL_COST),
                *substitutions,
            ]
        elif 0 < run_idx < last_alnum_idx:
            yield [(character * length, _REAL_GAP_COST), ("", _FALSE_GAP_COST * length)]
        else:
            yield [(character * length, 0.0)]


def find_obfuscated_spans(
    batch: TextBatch, flagged_positions: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words that look obfuscated. All other words are treated as literal.

    A word is flagged by a look-alike next to a letter, three identical letters in a row, or three consecutive isolated
    characters at any distance within a line. Words containing any of ``flagged_positions`` are also flagged.
    After a word, three identical symbols count as decoration and an exclamation mark counts as punctuation.
    """
    codes = batch.lowered
    is_letter = batch.classes >= LOWER
    is_look_alike = np.isin(codes, to_code_points("".join(LOOK_ALIKES)), kind="sort")
    is_tripled = (codes == np.roll(codes, -1)) & (codes == np.roll(codes, -2))
    after_word = np.roll(is_letter, 1) & (
        (batch.classes == DIGIT) | ~is_tripled & (codes != ord("!"))
    )
    flags = (
        is_look_alike & (np.roll(is_letter, -1) | after_word) | is_letter & is_tripled
    )

    is_word_char = is_letter | is_look_alike & (codes != ord("|"))
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    starts, ends = find_true_runs(~is_word_char & (codes != ord("\n")))
    between_isolated = is_isolated[starts - 1] & is_isolated[ends]
    starts = starts[between_isolated]
    ends = ends[between_isolated]
    is_chained = (starts == np.roll(ends, 1) + 1) | (ends + 1 == np.roll(starts, -1))
    is_separator = np.zeros(len(codes), bool)
    is_separator[expand_ranges(starts[is_chained], (ends - starts)[is_chained])] = True
    flags |= is_letter & (np.roll(is_separator, 1) | np.roll(is_separator, -1))
    if flagged_positions is not None:
        flags[flagged_positions] = True
    return _find_flagged_runs((batch.classes != SPACE) | is_separator, flags)


def _find_flagged_runs(
    mask: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the true runs in ``mask`` that contain a flag. Every flag must be in a run."""
    starts, ends = find_true_runs(mask)
    flagged_runs = np.unique(
        np.searchsorted(starts, np.flatnonzero(flags), "right") - 1
    )
    return starts[flagged_runs], ends[flagged_runs]


def _ngram_buckets(batch: TextBatch) -> Iterator[np.ndarray]:
    """For each n from 0 to NGRAM_ORDER, yield the buckets of all n-grams in the space-padded, unobfuscated words."""
    is_clean = batch.classes >= LOWER
    starts, ends = find_obfuscated_spans(batch)
    is_clean[expand_ranges(starts, ends - starts)] = False
    codes = np.where(is_clean, batch.lowered, ord(" "))[is_clean | np.roll(is_clean, 1)]
    in_word = codes != ord(" ")
    hashes = np.zeros(len(codes), np.uint32)
    valid = np.ones(len(codes), bool)
    yield hashes
    for length in range(1, NGRAM_ORDER + 1):
        hashes = (np.roll(hashes, 1) + codes) * np.uint32(_HASH_MULTIPLIER)
        if length > 2:
            valid = np.roll(valid & in_word, 1)
        yield hashes[valid] >> (32 - _BUCKET_BITS)


def _hash_to_bucket(ngram: str) -> int:
    hash_value = 0
    for character in ngram:
        hash_value = (hash_value + ord(character)) * _HASH_MULTIPLIER % 2**32
    return hash_value >> (32 - _BUCKET_BITS)

"""BM25 ranking of all documents for each query item, using exact integer arithmetic.

The corpus is scanned once and materialized as tiles, each with the term frequencies of a few hundred documents. A
fixed-size bit filter drops most terms that appear in no item. Items are also grouped into tiles, each with its own
compact vocabulary, so scoring a pair of tiles is a single dense matrix product. A term that occurs in every document
only adds one row per tile: postings are never shuffled or joined.

Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. They are
compared as bytes, never by hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id, size

from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    hash_ranges,
    find_true_runs,
)
from tenantry.llm.batches import Batch, map_partitions, slice_batches, select_texts
from tenantry.llm.searching import TopKMatches, merge_top_k, search_in_blocks
from tenantry.llm.tile_product import SparseTile, multiply_tiles
from tenantry.operators.joins import lookup_join
from tenantry.scratch import materialize

_ITEMS_SCHEMA = (
    "item_id long, terms array<struct<term: binary, bit: long, repeats: long>>"
)
# A tile's postings are grouped by term and stored as packed arrays of in-tile document indices and term frequencies.
_TILES_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<struct<term: binary, df: int>>, places binary, tfs binary"
_PLACE = np.dtype("<u2")
_FREQUENCY = np.dtype("<u4")
_FILTER_BITS = 2**24
_TILE_BYTES = 2**21


@dataclass(frozen=True)
class BM25Config:
    """BM25 parameters: k1 controls term frequency saturation, and b controls document length normalization."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def damping(self, doc_lengths: list[int], documents: int, terms: int) -> np.ndarray:
        """Return each document's length normalization term in the BM25 denominator, given the corpus totals."""
        norms = (
            100 - self.b_percent + self.b_percent * length * documents // terms
            for length in doc_lengths
        )
        return self.k1_tenths * np.fromiter(norms, np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Tile and block sizes, which never affect results. Items are broadcast ``terms_per_block`` terms at a time."""

    documents: int = 512
    items: int = 32
    terms_per_block: int = 2**19

    def __post_init__(self) -> None:
        if (
            not 1 <= self.documents <= np.iinfo(_PLACE).max
            or min(self.items, self.terms_per_block) < 1
        ):
            raise ValueError(
                "Tiles and blocks cannot be empty, and a tile holds at most 65,535 documents"
            )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    scoring: BM25Config = BM25Config(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents for each row of ``items``, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``. Each term occurrence in an item contributes its weight (inverse document
    frequency, in thousandths) times its impact (saturated term frequency, in millionths). Only positive scores are
    returned. Ties are broken by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms: such documents are not counted, and such items have no matches. Very long
    texts are scored in full. Duplicate rows are treated as separate documents or items. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    item_terms_df = materialize(_extract_item_terms(items))
    term_filter = docs.sparkSession.sparkContext.broadcast(
        _build_term_filter(item_terms_df)
    )
    tiles_df = materialize(_build_document_tiles(docs, term_filter, tiling.documents))
    term_filter.destroy()
    num_docs, total_terms = (
        tiles_df.selectExpr("explode(lengths) AS n")
        .selectExpr("count_if(n > 0)", "sum(n)")
        .first()
    )

    damping = partial(scoring.damping, documents=num_docs, terms=total_terms)
    search = partial(
        _search_partition, k=k, items_per_tile=tiling.items, damping=damping
    )
    queries_df = _build_weighted_items(item_terms_df, tiles_df, num_docs)
    schema = "query long, item_id long, doc_id long, score long"
    matches = search_in_blocks(
        queries_df, size("terms"), tiling.terms_per_block, tiles_df, search, schema
    )
    return merge_top_k(matches, "doc_id", k).select(
        "item_id", "rank", "doc_id", "score"
    )


class _EncodedTerms:
    """Tokenized texts, dictionary-encoded as ``codes`` into ``vocabulary``, with per-text term ``counts``."""

    def __init__(self, texts: pa.Array) -> None:
        text_bytes = [
            text or b""
            for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ]
        data = np.frombuffer(b" ".join(text_bytes).lower(), np.uint8)
        in_term = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        starts, ends = find_true_runs(in_term)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data[in_term]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.counts = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in text_bytes])
            )
        )

    def filter_bits(self) -> np.ndarray:
        """Return the filter bit index of each vocabulary term."""
        offsets = lengths_to_offsets(pc.binary_length(self.vocabulary).to_numpy())
        data = np.frombuffer(self.vocabulary.buffers()[2], np.uint8, offsets[-1])
        return hash_ranges(data, offsets[:-1], offsets[1:]) & _FILTER_BITS - 1


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return one row per distinct term of each item, with a surrogate key for the item in ``query``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for batch in slice_batches(batches):
            terms = _EncodedTerms(batch["text"])
            pairs, term_freqs = np.unique(
                parent_indices(terms.counts) << 32 | terms.codes, return_counts=True
            )
            item_idx, codes = np.divmod(pairs, 2**32)
            fields = [
                terms.vocabulary.take(codes).cast(pa.binary()),
                terms.filter_bits()[codes],
                term_freqs,
            ]
            entries = pa.StructArray.from_arrays(fields, ["term", "bit", "repeats"])
            yield {
                "item_id": batch["item_id"],
                "terms": to_list_array(
                    np.bincount(item_idx, minlength=len(batch)), entries
                ),
            }

    typed_df = items.select(col("item_id").cast("long"), col("text").cast("string"))
    keyed_df = map_partitions(typed_df, count_terms, _ITEMS_SCHEMA).withColumn(
        "query", monotonically_increasing_id()
    )
    return keyed_df.select("query", "item_id", inline("terms"))


def _build_term_filter(item_terms_df: DataFrame) -> np.ndarray:
    """Build a bit filter of all item terms. It takes 2 MB regardless of the number of terms."""
    bitmap_df = item_terms_df.groupBy(expr("bit div 64 AS word")).agg(
        *alias_columns(bits="bit_or(shiftleft(1L, int(bit % 64)))")
    )
    nonzero_words = bitmap_df.toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _build_document_tiles(
    docs: DataFrame, term_filter: Broadcast, docs_per_tile: int
) -> DataFrame:
    def build_tile(batch: pa.RecordBatch) -> Batch:
        terms = _EncodedTerms(batch["text"])
        bits = terms.filter_bits()
        in_filter = term_filter.value[bits >> 6] >> (bits & 63) & 1 == 1
        occurrences = (terms.codes << 32 | parent_indices(terms.counts))[
            in_filter[terms.codes]
        ]
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        codes, doc_idx = np.divmod(postings, 2**32)
        doc_freqs = np.bincount(codes, minlength=len(bits))[in_filter].astype(np.int32)
        vocabulary = terms.vocabulary.filter(in_filter).cast(pa.binary())
        term_stats = pa.StructArray.from_arrays([vocabulary, doc_freqs], ["term", "df"])
        return {
            "doc_ids": to_list_array([len(batch)], batch["doc_id"]),
            "lengths": to_list_array([len(batch)], terms.counts),
            "terms": to_list_array([len(term_stats)], term_stats),
            "places": [doc_idx.astype(_PLACE).tobytes()],
            "tfs": [term_freqs.astype(_FREQUENCY).tobytes()],
        }

    def build_partition_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for batch in slice_batches(batches, _TILE_BYTES):
            yield from (
                build_tile(batch.slice(offset, docs_per_tile))
                for offset in range(0, len(batch), docs_per_tile)
            )

    return map_partitions(
        select_texts(docs).select("doc_id", "text"),
        build_partition_tiles,
        _TILES_SCHEMA,
    )


def _build_weighted_items(
    item_terms_df: DataFrame, tiles_df: DataFrame, documents: int
) -> DataFrame:
    """Return each item with its ``terms`` that can contribute to a score, weighted by IDF times their count."""
    doc_freqs_df = (
        tiles_df.select(inline("terms"))
        .groupBy("term")
        .agg(*alias_columns(df="sum(df)"))
    )
    idf_df = derive_columns(
        doc_freqs_df,
        idf=f"floor(1000 * ln(double({2 * documents + 2}) / double(2 * df + 1)))",
    )
    matched_df = lookup_join(item_terms_df, idf_df.where("idf > 0"), ["term"], "inner")
    return matched_df.groupBy("query", "item_id").agg(
        *alias_columns(terms="collect_list(struct(term, idf * repeats AS weight))")
    )


class _ItemTile:
    """Term weights for a group of items, restricted to the terms they use, with their running top-k documents."""

    def __init__(
        self, items: pa.Table, codes: np.ndarray, weights: np.ndarray, k: int
    ) -> None:
        self._items, self._k = items, k
        self._codes, counts = np.unique(codes, return_counts=True)
        term_order = np.argsort(codes)
        item_idx = parent_indices(pc.list_value_length(items["terms"]).to_numpy())
        self._weights = SparseTile(
            len(items), counts, item_idx[term_order], weights[term_order]
        )
        self._leaders = TopKMatches(len(items), k, lowest=1)

    def score(
        self, impacts: SparseTile, code_to_row: np.ndarray, doc_ids: pa.Array
    ) -> None:
        """Score a document tile. All ties with its k-th best score are kept so they can be broken by id."""
        rows = code_to_row[self._codes]
        shared_terms = np.flatnonzero(rows >= 0)
        scores = multiply_tiles(
            self._weights, shared_terms, impacts, rows[shared_terms]
        )
        thresholds = self._leaders.bar
        if impacts.width > self._k:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        item_idx, doc_idx = np.nonzero(scores >= thresholds[:, None])
        self._leaders.offer(item_idx, scores[item_idx, doc_idx], doc_ids.take(doc_idx))

    def matches(self) -> Batch:
        """Return the top-k documents for each item."""
        items = {
            name: self._items[name].take(self._leaders.query).combine_chunks()
            for name in ("query", "item_id")
        }
        return items | {"doc_id": self._leaders.ids, "score": self._leaders.score}


def _search_partition(
    items: pa.Table,
    batches: Iterator[pa.RecordBatch],
    k: int,
    items_per_tile: int,
    damping: partial[np.ndarray],
) -> Iterator[Batch]:
    """Score every item tile in a block against every document tile in a partition."""
    terms, weights = items["terms"].combine_chunks().flatten().flatten()
    encoded = terms.dictionary_encode()
    offsets = lengths_to_offsets(pc.list_value_length(items["terms"]).to_numpy())
    item_tiles = []
    for start in range(0, len(items), items_per_tile):
        item_slice = items.slice(start, items_per_tile)
        entries = slice(offsets[start], offsets[start + len(item_slice)])
        item_tiles.append(
            _ItemTile(
                item_slice,
                encoded.indices[entries].to_numpy(),
                weights[entries].to_numpy(),
                k,
            )
        )

    for doc_tile in (tile for batch in batches for tile in batch.to_struct_array()):
        vocabulary, doc_freqs = doc_tile["terms"].values.flatten()
        doc_idx = np.frombuffer(doc_tile["places"].as_buffer(), _PLACE)
        term_freqs = np.frombuffer(doc_tile["tfs"].as_buffer(), _FREQUENCY).astype(
            np.int64
        )
        if not len(doc_idx):
            continue
        impacts = (
            10**9
            * term_freqs
            // (
                1000 * term_freqs
                + damping(doc_tile["lengths"].values.to_numpy().tolist())[doc_idx]
            )
        )
        impact_tile = SparseTile(
            len(doc_tile["doc_ids"]), doc_freqs.to_numpy(), doc_idx, impacts
        )
        code_to_row = (
            pc.index_in(encoded.dictionary, vocabulary).fill_null(-1).to_numpy()
        )
        for item_tile in item_tiles:
            item_tile.score(impact_tile, code_to_row, doc_tile["doc_ids"].values)
    return (item_tile.matches() for item_tile in item_tiles)

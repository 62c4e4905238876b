"""Redact personal identifiers (PII) and the terms that could be used to infer them.

Masking an address does little if its owner's name remains next to it. Following Sánchez and Batet, "C-sanitized:
a privacy model for document redaction and sanitization" (2016), such terms are detected from corpus co-occurrence.
An identifier in ``n(e)`` of ``N`` documents has information content ``log(N / n(e))``. Its pointwise mutual
information (PMI) with a term ``t`` is ``log(N n(e, t) / (n(e) n(t)))``. The term's disclosure score is the PMI
divided by the information content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tenantry.functions.columns import alias_columns
from tenantry.llm.arrays import (
    to_list_array,
    coverage_mask,
    parent_indices,
    duplicate_mask,
    count_hashes,
)
from tenantry.llm.batches import (
    Batch,
    join_doc_results,
    map_partitions,
    map_texts,
    slice_batches,
    select_texts,
    columns_with_text,
)
from tenantry.llm.identifiers import Identifier, find_identifiers
from tenantry.llm.near_duplicates import NearDuplicateConfig, group_near_duplicates
from tenantry.llm.text import DIGIT, TextBatch
from tenantry.operators.joins import join_group_members, lookup_join
from tenantry.operators.running import count, with_group_totals
from tenantry.scratch import materialize

REDACTION_MARKER = "[REMOVED]"
# A term is generalised to a prefix of this length followed by an asterisk.
STEM_LENGTH = 3
_VOCABULARIES_SCHEMA = (
    "text_hash long, in_text long, family long, terms array<long>, stems array<long>"
)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, replacement: string>>"
_CANDIDATES_TYPE = (
    "array<struct<term: long, stem: long, start: long, end: long, general: string>>"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for classifying a term as revealing.

    A term must co-occur with an identifier, at any distance, in at least ``min_texts`` independent texts and score
    at least ``min_disclosure``. Near duplicates under ``likeness`` count as one text; otherwise every rare word on a
    mirrored page would appear to reveal an address on that page. ``sieve_bytes`` limits the size of each Bloom filter
    used to drop irrelevant texts or terms before the shuffle. It affects performance only, not results.
    """

    min_disclosure: float = 0.9
    min_texts: int = 3
    sieve_bytes: int = 2**24
    likeness: NearDuplicateConfig = NearDuplicateConfig()


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and ``spans`` to redact (kind, start, end and replacement).

    Identifiers come first, in ``find_identifiers`` order, followed by revealing terms with kind ``term``.
    A term is generalised to its stem, or removed if the stem is also revealing. In a text with no identifiers, a
    single term may just be a namesake, so two distinct terms must reveal the same identifier.

    Null and empty texts have no spans. Each row gets the spans of its own text, regardless of id. Exact and
    near duplicates count as one text towards ``min_texts``. Long texts are not truncated. The disclosure threshold
    is inclusive, and a term that reveals two identifiers equally is assigned to the one with the larger
    hash. Empty input returns an empty DataFrame.
    """
    texts = select_texts(docs)
    revealing_terms = materialize(find_revealing_terms(docs, policy))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(revealing_terms, policy.sieve_bytes // 8)
    )
    schema = f"doc_id long, row_key long, identifiers {_SPANS_TYPE}, suspects {_CANDIDATES_TYPE}"
    scanned_docs = materialize(
        map_texts(
            texts,
            lambda rows, batch: _scan_for_candidates(rows, batch, bloom_filter.value),
            schema,
        )
    )
    spans = concat("identifiers", coalesce("terms", array()))
    doc_key = struct("doc_id", "row_key").alias("document")
    docs_with_terms = lookup_join(
        scanned_docs.select(doc_key, "identifiers"),
        _find_term_spans(scanned_docs, revealing_terms),
        ["document"],
    )
    return docs_with_terms.select("document.*", spans.alias("spans"))


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact every span found by ``find_personal_data``. Texts without spans, including nulls, are unchanged."""
    findings = (
        find_personal_data(docs, policy)
        .where("size(spans) > 0")
        .dropDuplicates(["doc_id", "row_key"])
    )

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(TextBatch.of(texts).texts, spans.to_pylist())
        return pa.array(
            [
                _replace_spans(text, text_spans) if text_spans else None
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    text_to_redact = when(col("found.spans").isNotNull(), col("doc.text"))
    text = coalesce(
        redact_texts(text_to_redact.cast("string"), "found.spans"), "doc.text"
    )
    return join_doc_results(docs, findings, "left").select(
        *columns_with_text(docs, text)
    )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the hash of each revealing ``term`` or stem, with its highest-scoring ``entity`` and ``disclosure``."""
    texts = select_texts(docs).select("text", xxhash64("text").alias("text_hash"))
    mentions = materialize(_find_recurring_mentions(texts, policy.min_texts))
    partial_counts = map_partitions(
        texts.select("text"), _count_document_frequencies, "term long, docs long"
    )
    doc_frequencies = (
        partial_counts.groupBy("term")
        .agg(F.sum("docs").alias("with_term"))
        .where(col("with_term") >= policy.min_texts)
    )
    texts_with_mentions = materialize(
        _get_texts_with_mentions(texts, mentions, policy.sieve_bytes // 8)
    )
    text_terms = lookup_join(
        _build_vocabularies(texts_with_mentions, policy.likeness),
        doc_frequencies,
        ["term"],
        "inner",
    )
    information_content = log(lit(float(docs.count())) / col("with_entity"))

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        return 1 + try_divide(
            log(cooccurrence_count / col("with_term")), information_content
        )

    # Prune pairs that would miss the threshold even at their maximum possible co-occurrence count.
    can_meet_threshold = (
        compute_disclosure(least("with_entity", "with_term")) >= policy.min_disclosure
    )
    pairs = join_group_members(
        text_terms, mentions, ["text_hash"], member="entity", size="in_text"
    )
    pairs = pairs.where(can_meet_threshold).groupBy(
        "entity", "term", "with_entity", "with_term"
    )
    pairs = pairs.agg(
        *alias_columns(together="sum(copies)", texts="count(DISTINCT family)")
    )
    scored_pairs = pairs.where(col("texts") >= policy.min_texts).withColumn(
        "disclosure", compute_disclosure(col("together"))
    )
    top_entity_aggs = alias_columns(
        entity="max_by(entity, struct(disclosure, entity))",
        disclosure="max(disclosure)",
    )
    return (
        scored_pairs.where(col("disclosure") >= policy.min_disclosure)
        .groupBy("term")
        .agg(*top_entity_aggs)
    )


def _find_batch_identifiers(
    batch: TextBatch,
) -> tuple[list[list[Identifier]], np.ndarray, np.ndarray, np.ndarray]:
    """Return the identifiers per text, plus flat arrays of their text indices and batch start and end offsets."""
    hint_counts = batch.count_where(
        (batch.classes == DIGIT) | (batch.codes == ord("@"))
    )
    identifiers = [
        find_identifiers(text) if hint_count else []
        for text, hint_count in zip(batch.texts, hint_counts)
    ]
    text_indices = parent_indices([len(matches) for matches in identifiers])
    spans = np.array(
        [(match.start, match.end) for matches in identifiers for match in matches],
        np.int64,
    ).reshape(-1, 2)
    return (
        identifiers,
        text_indices,
        spans[:, 0] + batch.bounds[text_indices],
        spans[:, 1] + batch.bounds[text_indices],
    )


def _extract_mentions(rows: pa.RecordBatch, batch: TextBatch) -> Batch:
    """Return identifier hashes, deduplicated within each document."""
    identifiers, text_indices, _, _ = _find_batch_identifiers(batch)
    entity_keys = (
        f"{match.kind}:{match.value}".encode()
        for matches in identifiers
        for match in matches
    )
    entity_hashes = np.frombuffer(
        b"".join(hashlib.blake2b(key, digest_size=8).digest() for key in entity_keys),
        np.int64,
    )
    is_first = ~duplicate_mask(text_indices, entity_hashes)
    return {
        "entity": entity_hashes[is_first],
        "text_hash": rows["text_hash"].take(text_indices[is_first]),
    }


def _find_recurring_mentions(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per ``entity`` and text, for entities found in at least ``min_texts`` distinct texts.

    ``copies`` is the text's row count, ``with_entity`` its sum per entity, and ``in_text`` the text's entity count.
    Identifiers that occur in exactly the same texts, such as directory entries, score the same for every term.
    Only the one with the largest hash is kept, since it would win every tie.
    """
    raw_mentions = map_texts(texts, _extract_mentions, "entity long, text_hash long")
    mentions = materialize(
        raw_mentions.groupBy("entity", "text_hash").agg(F.count("*").alias("copies"))
    )
    text_set_fingerprint = "struct(bit_xor(text_hash), bit_xor(xxhash64(text_hash)))"
    entity_stats = mentions.groupBy("entity").agg(
        *alias_columns(
            with_entity="sum(copies)", texts="count(*)", places=text_set_fingerprint
        )
    )
    equivalent_entities = entity_stats.where(col("texts") >= min_texts).groupBy(
        "places", "with_entity"
    )
    representative_mentions = lookup_join(
        mentions,
        equivalent_entities.agg(*alias_columns(entity="max(entity)")).drop("places"),
        ["entity"],
        "inner",
    )
    return with_group_totals(
        materialize(representative_mentions), "text_hash", in_text=count()
    )


def _get_texts_with_mentions(
    texts: DataFrame, mentions: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each distinct ``text`` that has a mention, with its ``text_hash`` and entity count (``in_text``)."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(mentions.selectExpr("text_hash AS term"), num_blocks)
    )

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            block_indices, bitmasks = _bloom_positions(
                rows["text_hash"].to_numpy(), num_blocks
            )
            yield rows.filter(bloom_filter.value[block_indices] & bitmasks == bitmasks)

    distinct_texts = map_partitions(
        texts, apply_bloom_filter, "text_hash long, text string"
    ).distinct()
    return distinct_texts.join(
        mentions.select("text_hash", "in_text").distinct(), "text_hash"
    )


def _build_vocabularies(texts: DataFrame, likeness: NearDuplicateConfig) -> DataFrame:
    """Return each text's distinct terms and stems as ``term``, with its near-duplicate cluster id (``family``)."""
    passthrough_columns = ["text_hash", "in_text", "family"]

    def extract_vocabulary(rows: pa.RecordBatch, batch: TextBatch) -> Batch:
        terms = batch.terms().distinct()
        stems = batch.stems(terms, STEM_LENGTH).distinct()
        list_columns = {
            "terms": to_list_array(terms.counts, terms.hashes),
            "stems": to_list_array(stems.counts, stems.hashes),
        }
        return {name: rows[name] for name in passthrough_columns} | list_columns

    clusters = group_near_duplicates(
        texts.selectExpr("text_hash AS doc_id", "text"), likeness
    )
    clustered_texts = texts.join(
        clusters.selectExpr("doc_id AS text_hash", "component_id AS family"),
        "text_hash",
    )
    vocabularies = map_texts(clustered_texts, extract_vocabulary, _VOCABULARIES_SCHEMA)
    return vocabularies.select(
        *passthrough_columns, explode(concat("terms", "stems")).alias("term")
    )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    def iter_distinct_hashes_per_doc() -> Iterator[np.ndarray]:
        for rows in slice_batches(batches):
            batch = TextBatch.of(rows["text"])
            terms = batch.terms().distinct()
            yield terms.hashes
            yield batch.stems(terms, STEM_LENGTH).distinct().hashes

    return (
        {"term": terms, "docs": counts}
        for terms, counts in count_hashes(iter_distinct_hashes_per_doc())
    )


def _bloom_positions(
    terms: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each term's 64-bit Bloom filter block and the mask of its three bits in that block."""
    one = np.int64(1)
    return (terms >> 18) % num_blocks, one << (terms & 63) | one << (
        terms >> 6 & 63
    ) | one << (terms >> 12 & 63)


def _build_bloom_filter(hashes: DataFrame, num_blocks: int) -> np.ndarray:
    def compute_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        return (
            dict(
                zip(
                    ["cell", "bits"],
                    _bloom_positions(rows["term"].to_numpy(), num_blocks),
                )
            )
            for rows in batches
        )

    block_masks = (
        map_partitions(hashes, compute_positions, "cell long, bits long")
        .groupBy("cell")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_blocks, np.int64)
    bloom_filter[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return bloom_filter


def _scan_for_candidates(
    rows: pa.RecordBatch, batch: TextBatch, bloom_filter: np.ndarray
) -> Batch:
    """Return each row's identifier spans and the terms outside those spans that pass the Bloom filter."""
    identifiers, _, starts, ends = _find_batch_identifiers(batch)
    terms = batch.terms()
    block_indices, bitmasks = _bloom_positions(terms.hashes, len(bloom_filter))
    overlaps_identifier = coverage_mask(
        len(terms),
        np.searchsorted(terms.end, starts, "right"),
        np.searchsorted(terms.start, ends),
    )
    terms = terms.where(
        (bloom_filter[block_indices] & bitmasks == bitmasks) & ~overlaps_identifier
    )
    stems = batch.stems(terms, STEM_LENGTH)
    text_offsets = batch.bounds[terms.owner]
    generalised_terms = pa.array(
        [f"{batch.joined[start:end]}*" for start, end in zip(stems.start, stems.end)],
        pa.string(),
    )
    candidates = pa.StructArray.from_arrays(
        [
            terms.hashes,
            stems.hashes,
            terms.start - text_offsets,
            terms.end - text_offsets,
            generalised_terms,
        ],
        ["term", "stem", "start", "end", "general"],
    )
    return {
        "doc_id": rows["doc_id"],
        "row_key": rows["row_key"],
        "identifiers": [
            [(kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in matches]
            for matches in identifiers
        ],
        "suspects": to_list_array(terms.counts, candidates),
    }


def _find_term_spans(scanned_docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return the spans of revealing terms per ``document``, omitting documents that have none."""
    has_identifiers = (size("identifiers") > 0).alias("exposed")
    candidates = scanned_docs.select(
        struct("doc_id", "row_key").alias("document"),
        has_identifiers,
        inline("suspects"),
    ).distinct()
    matches = lookup_join(candidates, revealing_terms, ["term"], "inner")
    matches = lookup_join(
        matches,
        revealing_terms.selectExpr("term AS stem", "true AS stem_reveals"),
        ["stem"],
    )
    entity_window = Window.partitionBy("document", "entity")
    has_multiple_terms = F.min("term").over(entity_window) != F.max("term").over(
        entity_window
    )
    replacement = when(
        expr(f"stem_reveals OR end - start <= {STEM_LENGTH}"), REDACTION_MARKER
    ).otherwise(col("general"))
    span = struct(
        lit("term").alias("kind"), "start", "end", replacement.alias("replacement")
    )
    confirmed_matches = matches.withColumn("several", has_multiple_terms).where(
        "exposed OR several"
    )
    return confirmed_matches.groupBy("document").agg(
        sort_array(collect_list(span)).alias("terms")
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            parts += [text[position : span["start"]], span["replacement"]]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])

"""Queries that run each operator on a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tenantry.functions.columns import alias_columns
from tenantry.llm import (
    decontamination,
    fill_in_middle,
    lexical_search,
    near_duplicates,
    nearest_neighbours,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_lines,
    sharding,
    toxicity,
    training_order,
)
from tenantry.llm.identifiers import IDENTIFIER_KINDS
from tenantry.llm.labels import in_fold
from tenantry.llm.tokens import Vocabulary
from tenantry.scratch import new_scratch_path

SQL_FOLDER = Path(__file__).with_name("sql")
# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = packing.pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer_file)
    )
    return packing.with_checksums(chunks_df).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("row_key")


def training_order_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "epoch-0",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as shuffled binary shards, by default to the shared scratch folder, and return their index."""
    docs = read_table(spark, data_dir, "documents")
    out_dir = out_dir or new_scratch_path(spark, "training-order")
    index_df = training_order.write_training_order(
        docs, Vocabulary.load(tokenizer_file), out_dir, key
    )
    return index_df.withColumn("folder", lit(out_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans (identifiers and sensitive terms) and their sanitised replacements."""
    pii_df = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(serialize_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_term"),
        col("spans.replacement").alias("replacements"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    return repeated_lines.remove_repeated_runs(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the labels are held out for evaluation."""
    is_held_out = in_fold(2, folds=4)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    return _select_predictions(
        toxicity.score_toxicity(read_table(spark, data_dir, "documents"), train_labels),
        is_held_out,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality. A fifth of the labels are held out for evaluation."""
    is_held_out = in_fold(0, folds=5)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    return _select_predictions(
        quality_classifier.score_quality(
            read_table(spark, data_dir, "documents"), train_labels
        ),
        is_held_out,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    quality_df = quality_rules.judge_quality(docs, labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by bytes and return each one's shard, slot and text checksum."""
    checksum = crc32(coalesce(col("text").cast("string"), lit("")))
    assignments_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), num_shards, payload=checksum
    )
    return assignments_df.selectExpr(
        "doc_id",
        "size",
        "payload AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
        "byte_offset",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.report_contamination(docs, benchmark)


def best_documents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` documents by lexical search score for each benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(docs, benchmark, k)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and restored text."""
    examples_df = fill_in_middle.apply_fim(read_table(spark, data_dir, "documents"))
    restored_text = fill_in_middle.restore(col("output"), col("form"))
    digest_cols = alias_columns(
        output_sha256=sha2("output", 256), restored_sha256=sha2(restored_text, 256)
    )
    return examples_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digest_cols
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the ``k`` nearest neighbours by inner product, excluding self-matches.

    Embeddings whose id is a multiple of ``query_stride`` are used as queries.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours.find_neighbours(
        embeddings_df, embeddings_df.where(col("vec_id") % query_stride == 0), k
    )


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    extra_cols = scored_df.drop("doc_id", "score").columns
    return scored_df.select(
        "doc_id",
        *alias_columns(held_out=is_held_out, score="score", predicted=predicted),
        *extra_cols,
    )

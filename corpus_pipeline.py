"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its output is materialized as
Parquet in the shared scratch directory before the next stage starts, so losing an executor recomputes at most one
stage. The stage's input and intermediate results are then released. All stages except the last preserve their input
columns, regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tenantry.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality_rules,
    repeated_lines,
)
from tenantry.llm.queries import read_table
from tenantry.llm.tokens import Vocabulary
from tenantry.scratch import ScratchFolders, materialize
from tenantry.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or anomalous.

    Null and empty texts count as too short, and long texts are scored without truncation. Duplicate rows are kept or
    dropped together. A score equal to the threshold passes.
    """
    return quality_rules.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and recompute ``n_chars``.

    A document is dropped if this leaves it too short for the quality rules, or if it is a near duplicate of the one
    where the lines first appeared. Null and empty texts pass through, and long texts are searched without truncation.
    Duplicate rows are trimmed identically. On ties, the document with the smallest id keeps its lines.
    """
    trimmed_df = repeated_lines.drop_repeated_runs(
        docs,
        near_copies=near_duplicates.NearDuplicateConfig(),
        min_words_left=quality_rules.MIN_WORDS,
    )
    if "n_chars" not in docs.columns:
        return trimmed_df
    return trimmed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null and empty texts are all kept, and long texts are compared without truncation. Exact duplicate rows are
    reduced to one. A similarity equal to the threshold counts as a match.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match, and long texts are searched without truncation. Duplicate rows are kept or
    dropped together. A similarity equal to the threshold counts as contamination.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields only the end-of-document token, and a long text spans several sequences. Duplicate
    rows are all packed, and chunks of equal length are placed in their original order.
    """
    return packing.with_checksums(packing.pack_documents(docs, Vocabulary.load()))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    stage_scratch = ScratchFolders()
    for _, stage in STAGES:
        with stage_scratch.recording():
            result_df = stage(spark, docs, sf_dir)
        output_scratch = ScratchFolders()
        with output_scratch.recording():
            docs = materialize(result_df)
        stage_scratch.release()
        stage_scratch = output_scratch
    return docs


def main() -> None:
    """Run the pipeline from the command line or from spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()

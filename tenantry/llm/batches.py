"""Run NumPy code over documents in size-limited batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantry.llm.text import TextBatch
from tenantry.scratch import new_scratch_path
from tenantry.sources import paths

# Intermediate arrays take tens of bytes per character, so slices are kept small for CPU cache locality.
SLICE_BYTES = 2**19
_CODE_ARCHIVE_NAME = "tenantry-code.zip"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps column names to Arrow-convertible values.
Batch = Mapping[str, object]


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``row_key`` to avoid name collisions with other columns."""
    return docs_df.select(
        doc_id().alias("doc_id"),
        col("text").cast("string").alias("text"),
        row_key().alias("row_key"),
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long")


def row_key() -> Column:
    """Return a non-null hash of id and text, which distinguishes texts that have a duplicate or null id."""
    return xxhash64(doc_id(), col("text").cast("string"))


def join_doc_results(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents (aliased ``doc``) to at most one result (aliased ``found``) per ``doc_id`` and ``row_key``."""
    id_col = col("doc.doc_id").cast("long")
    text_col = col("doc.text").cast("string")
    condition = (
        xxhash64(id_col, text_col) == col("found.row_key")
    ) & id_col.eqNullSafe(col("found.doc_id"))
    return docs_df.alias("doc").join(results_df.alias("found"), condition, how)


def columns_with_text(docs_df: DataFrame, text: Column) -> list[Column]:
    """Return the original document columns to select after ``join_doc_results``, with ``text`` replaced."""
    escaped = {name: name.replace("`", "``") for name in docs_df.columns}
    return [
        text.alias(name) if name.lower() == "text" else col(f"doc.`{escaped[name]}`")
        for name in docs_df.columns
    ]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Batch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to the types in ``schema``."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(apply_and_cast, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, TextBatch], Batch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of rows and its texts. A text is never split, regardless of its length."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        return (
            func(batch, TextBatch.of(batch["text"])) for batch in slice_batches(batches)
        )

    return map_partitions(df, map_slices, schema)


def filter_texts(
    docs_df: DataFrame,
    compute_metrics: Callable[[TextBatch], Batch],
    predicate: Callable[[Batch], np.ndarray],
) -> DataFrame:
    """Keep documents whose metrics satisfy ``predicate``. The UDF receives only the text and returns a boolean."""
    prepare_session(docs_df.sparkSession)

    @arrow_udf("boolean")
    def passes_filter(text: pa.Array) -> pa.Array:
        parts = [
            compute_metrics(TextBatch.of(batch["text"]))
            for batch in slice_batches([pa.record_batch({"text": text})])
        ]
        return pa.array(
            predicate(
                {
                    name: np.concatenate([part[name] for part in parts])
                    for name in parts[0]
                }
            )
        )

    return docs_df.where(passes_filter(col("text").cast("string")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in slices of less than ``target_bytes`` of text plus one document."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, and distribute the library to the executors.

    Spark's default allows text batches of up to 64 MB, and the JVM and the Python worker each hold several copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * SLICE_BYTES)
    if not any(
        file.endswith(_CODE_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
    ):
        _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_CODE_ARCHIVE_NAME}"
    paths.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(paths.qualify_path(spark, path))

"""Training label cleanup and fold assignment for holdout evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tenantry.llm.batches import doc_id


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, non-binary values and ids with conflicting labels."""
    typed_df = labels.select(
        doc_id().alias("doc_id"), col(label_col).cast("int").alias("label")
    )
    valid_df = typed_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.where("label = highest").drop("highest")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(doc_id().cast("string")) % folds).eqNullSafe(fold)

"""Compact the small files left by appends into fewer files, without changing the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tenantry.functions.columns import alias_columns
from tenantry.functions.dates import month_label
from tenantry.scratch import materialize
from tenantry.sources.table import PartitionValue, StoredTable, partition_named

TARGET_FILE_BYTES = 128 * 2**20
# Each multi-file partition needs its own exchange for sorting, so limit how many are rewritten per job.
_LARGE_PARTITIONS_PER_JOB = 32


def compact(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES, everything: bool = False
) -> DataFrame:
    """Compact partitions to the target file size, and return each one's file count and bytes before and after.

    Partitions that are already compact are skipped, so a second run is a no-op. Set ``everything`` to rewrite them
    too, which refreshes their sort order and computed columns. Old files are replaced only once all new files are
    written, and each run first recovers any interrupted rewrite.
    """
    if target_bytes < 1:
        raise ValueError("The target file size must be positive")
    table.recover()
    before_df = sizes_df = materialize(table.sizes())
    # Compaction shrinks the data, so a partition may then need even fewer files. The count decreases on every pass.
    while file_counts := _plan_file_counts(
        sizes_df, target_bytes, everything and sizes_df is before_df
    ):
        single_file = {
            partition: 1
            for partition, num_files in file_counts.items()
            if num_files == 1
        }
        multi_file = [
            (partition, num_files)
            for partition, num_files in file_counts.items()
            if num_files > 1
        ]
        offsets = range(0, len(multi_file), _LARGE_PARTITIONS_PER_JOB)
        for batch in filter(
            None,
            [
                single_file,
                *(dict(multi_file[start : start + offsets.step]) for start in offsets),
            ],
        ):
            table.rewrite(batch)
        sizes_df = materialize(table.sizes())
    after_df = sizes_df.selectExpr(
        "partition", "files AS files_after", "bytes AS bytes_after"
    )
    return before_df.selectExpr(
        "partition", "files AS files_before", "bytes AS bytes_before"
    ).join(after_df, "partition")


def build_login_manifest(
    table: StoredTable, compaction_stats_df: DataFrame
) -> DataFrame:
    """Compute monthly control totals from the app login table's files and join them to the ``compact`` statistics."""
    login_month = coalesce(month_label("event_month"), lit("unknown"))
    monthly_totals_df = (
        table.read()
        .groupBy(*alias_columns(partition=table.home_sql, login_month=login_month))
        .agg(
            *alias_columns(
                row_count="count(*)",
                min_login_id="min(login_id)",
                max_login_id="max(login_id)",
                users="count(DISTINCT user_uid)",
                source_folders="count(DISTINCT source_dt)",
            )
        )
    )
    return monthly_totals_df.join(compaction_stats_df, "partition").drop(
        "partition", "bytes_after"
    )


def _plan_file_counts(
    sizes_df: DataFrame, target_bytes: int, everything: bool
) -> dict[PartitionValue, int]:
    """Return the target file count for each partition to be rewritten."""
    file_counts_df = sizes_df.selectExpr(
        "partition",
        "files",
        f"(bytes + {target_bytes - 1}) div {target_bytes} AS needed",
    )
    to_rewrite_df = (
        file_counts_df if everything else file_counts_df.where("files > needed")
    )
    # Collects at most one row per partition to the driver, regardless of the number of files.
    return {
        partition_named(row.partition): row.needed for row in to_rewrite_df.collect()
    }

"""Load daily account snapshots into their date-partitioned tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.operators.sizing import BUCKET_COLUMN, BucketPartitioner
from tenantry.sources import paths
from tenantry.sources.landing import UploadSource, validate_dt_range
from tenantry.sources.run_log import EMPTY, SUCCESS, LogEntry
from tenantry.sources.schemas import SnapshotFeed
from tenantry.sources.snapshots import conform_snapshots
from tenantry.sources.table import StoredTable
from tenantry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_UPSERT_KEY = ("company_code", "snapshot_date")
# For each key, keep the row that sorts highest on these columns. Reloading a full folder replaces its earlier rows.
FOLDER_PRECEDENCE = ("source_dt", "delivered", "sequence_id")
# A stream may receive a folder one file at a time, so a stored row with a higher sequence_id takes precedence.
FILE_PRECEDENCE = ("source_dt", "sequence_id", "delivered")


@dataclass(frozen=True)
class SnapshotLoadResult:
    """A load's log entry, the timestamp set on upserted rows, and the rows rejected for a null ``company_code``."""

    entry: LogEntry
    loaded_at: datetime
    rejected: DataFrame


def load_snapshots(
    warehouse: Warehouse,
    uploads: UploadSource,
    feed: SnapshotFeed,
    first_dt: date,
    last_dt: date | None = None,
) -> SnapshotLoadResult:
    """Load one upload date, or backfill an inclusive date range in a single run.

    The result does not depend on how folders are batched or ordered, so reloading an old folder never
    overwrites a later correction. The run is logged as EMPTY if the table still has no rows for the last date.
    """
    first_dt, last_dt = validate_dt_range(first_dt, last_dt)
    with warehouse.run_log.logging_failure(last_dt, "load_snapshots", feed.table_name):
        return upsert_snapshots(
            warehouse,
            uploads.read(feed, first_dt, last_dt),
            feed,
            "load_snapshots",
            last_dt,
        )


def upsert_snapshots(
    warehouse: Warehouse,
    landing_df: DataFrame,
    feed: SnapshotFeed,
    job_name: str,
    target_date: date | None = None,
    precedence: Sequence[str] = FOLDER_PRECEDENCE,
) -> SnapshotLoadResult:
    """Upsert landing rows by date and account, rewriting only the affected partitions, and log the result.

    ``target_date`` is the date expected to have data after the load. It defaults to the input's latest upload date.
    """
    table = warehouse.snapshot_table(feed)
    loaded_at = datetime.now(UTC)
    # Safe to collect: one row per calendar day, regardless of the number of accounts.
    daily_stats = (
        landing_df.groupBy(col("snapshot_date").cast("string").alias("day"))
        .agg(
            *alias_columns(
                keyed="count(company_code)",
                rejected="count_if(company_code IS NULL)",
                last_dt="max(dt)",
            )
        )
        .collect()
    )
    days = {row.day for row in daily_stats if row.keyed}
    rejected = sum(row.rejected for row in daily_stats)
    target_date = target_date or max(
        (row.last_dt for row in daily_stats if row.last_dt), default=None
    )
    if rejected:
        logger.warning(
            "%d rows of feed %s have no company_code; see rejected_snapshot_rows",
            rejected,
            feed.name,
        )

    inserted = updated = 0
    paths.ensure_dir(warehouse.spark, table.path)
    if days:
        inserted, updated = _upsert(
            table, conform_snapshots(landing_df, feed), days, loaded_at, precedence
        )
    status = (
        SUCCESS
        if str(target_date) in days or str(target_date) in table.partitions()
        else EMPTY
    )
    entry = LogEntry(
        target_date, job_name, table.name, status, inserted, updated, rejected
    )
    warehouse.run_log.append(entry)
    return SnapshotLoadResult(
        entry, loaded_at, landing_df.where("company_code IS NULL")
    )


def _upsert(
    table: StoredTable,
    incoming_df: DataFrame,
    days: set[str | None],
    loaded_at: datetime,
    precedence: Sequence[str],
) -> tuple[int, int]:
    """Merge incoming rows into the given date partitions and return the inserted and updated key counts.

    Rows are shuffled once, by date, so the same task deduplicates and writes them.
    """
    table.recover()
    load_ts = lit(loaded_at)
    combined_df = derive_columns(
        incoming_df, first_loaded_at=load_ts, loaded_at=load_ts, delivered="true"
    ).unionByName(
        derive_columns(table.read(days).drop(*table.computed), delivered="false")
    )
    value_columns = [
        name
        for name in table.columns
        if name not in (*_UPSERT_KEY, *precedence, "first_loaded_at")
    ]
    bucketed_df = BucketPartitioner.counting(
        combined_df, "unix_date(snapshot_date)", "company_code"
    ).deal(combined_df)
    merged_df = (
        derive_columns(
            bucketed_df, row=f"struct({', '.join([*precedence, *value_columns])})"
        )
        .groupBy(*_UPSERT_KEY, BUCKET_COLUMN)
        .agg(
            *alias_columns(
                row="max(row)",
                first_loaded_at="min(first_loaded_at)",
                touched="bool_or(delivered)",
                is_new="bool_and(delivered)",
            )
        )
        .selectExpr(*_UPSERT_KEY, "row.*", "first_loaded_at", "touched", "is_new")
        .withColumn(
            "loaded_at", when(col("touched"), load_ts).otherwise(col("loaded_at"))
        )
    )
    counts = table.replace(
        days,
        merged_df,
        dealt=True,
        inserted="count_if(is_new)",
        updated="count_if(touched AND NOT is_new)",
    )
    return counts["inserted"], counts["updated"]


def count_changes_by_day(
    warehouse: Warehouse, feed: SnapshotFeed, load_result: SnapshotLoadResult
) -> DataFrame:
    """Count the rows inserted and updated by the feed's latest load per snapshot date, using load timestamps."""
    load_ts = lit(load_result.loaded_at)
    is_new = col("first_loaded_at") == load_ts
    return (
        warehouse.snapshot_table(feed)
        .read()
        .groupBy("snapshot_date")
        .agg(
            *alias_columns(
                rows_before=count_if(~is_new),
                inserted_rows=count_if(is_new),
                updated_rows=count_if(~is_new & (col("loaded_at") == load_ts)),
                rows_after="count(*)",
                vehicles_after="coalesce(sum(vehicle_count), 0)",
            )
        )
    )

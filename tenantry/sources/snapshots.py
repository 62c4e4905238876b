"""Conform raw account snapshots to the target schema and deduplicate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tenantry.functions.columns import derive_columns
from tenantry.functions.dates import parse_time
from tenantry.operators.ranking import first_row_per_key
from tenantry.sources.schemas import SNAPSHOT_TIME_COLUMNS, SnapshotFeed


def conform_snapshots(raw_df: DataFrame, feed: SnapshotFeed) -> DataFrame:
    """Cast and rename landing columns to match the target schema, without deduplicating.

    Rows with a null ``company_code`` have no key and are dropped. ``source_dt`` holds the upload date.
    """
    valid_df = raw_df.where("company_code IS NOT NULL")
    typed_df = derive_columns(
        valid_df,
        **{name: parse_time(name) for name in SNAPSHOT_TIME_COLUMNS},
        **feed.conversions,
    )
    return typed_df.withColumnsRenamed({**feed.renames, "dt": "source_dt"})


def get_latest_snapshots(
    snapshots_df: DataFrame, *extra_keys: str | Column
) -> DataFrame:
    """Return the latest row per account, or per account and ``extra_keys`` if given.

    Ties on snapshot date are broken by the latest upload date, then by the highest sequence ID.
    """
    newest_first = [desc("snapshot_date"), desc("source_dt"), desc("sequence_id")]
    return first_row_per_key(snapshots_df, ["company_code", *extra_keys], newest_first)


def daily(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per account per day, matching the contents of a loaded snapshot table."""
    return get_latest_snapshots(snapshots_df, "snapshot_date")

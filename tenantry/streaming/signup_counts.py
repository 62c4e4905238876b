"""Streaming count of account signups per business week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.functions.dates import week_start
from tenantry.scratch import materialize, temporary_steps
from tenantry.sources.landing import LandingZone
from tenantry.sources.schemas import RECENT_FEED, Columns, parse_columns
from tenantry.sources.snapshots import conform_snapshots
from tenantry.sources.table import PartitionSpec, StoredTable
from tenantry.sources.warehouse import Warehouse
from tenantry.streaming.pacing import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    use_rocksdb_state_store,
)

_NAME = "weekly_signup_counts"
_COLUMNS = parse_columns(
    "week_start date, accounts bigint, first_signup timestamp_ntz, last_signup timestamp_ntz"
)
_SIGNUP_COLUMNS = parse_columns(
    "week_start date, company_code string, signup_date timestamp_ntz"
)
_AGGREGATIONS = {
    "accounts": "count(DISTINCT company_code)",
    "first_signup": "min(signup_date)",
    "last_signup": "max(signup_date)",
}


def start_weekly_signup_stream(
    warehouse: Warehouse,
    landing: LandingZone,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update the weekly signup counts from the 90-day feed.

    The stream deduplicates on account and signup time, so accounts repeated in every daily snapshot add no
    downstream work. Each micro-batch merges new signups into their weekly partitions and recomputes only
    those weeks, so replaying a batch is idempotent.

    Rows may arrive arbitrarily late, so state is never evicted. It is therefore kept on disk, not on the heap.
    """
    snapshots_df = conform_snapshots(
        landing.stream(RECENT_FEED, trigger_config.files_per_batch), RECENT_FEED
    )
    signups_df = (
        snapshots_df.where("signup_date IS NOT NULL")
        .select("company_code", "signup_date")
        .distinct()
    )
    signups_table = _get_weekly_table(
        warehouse, "weekly_signup_accounts", _SIGNUP_COLUMNS
    )
    counts_table = _get_weekly_table(warehouse, _NAME, _COLUMNS)

    @temporary_steps()
    def update_counts(batch_df: DataFrame, _batch_id: int) -> None:
        new_signups_df = materialize(
            derive_columns(batch_df, week_start=week_start("signup_date"))
        )
        # Collects only one row per calendar week to the driver.
        if weeks := [
            str(row.week_start)
            for row in new_signups_df.select("week_start").distinct().collect()
        ]:
            signups_table.recover()
            signups_table.replace(
                weeks, signups_table.read(weeks).unionByName(new_signups_df).distinct()
            )
            counts_table.replace(
                weeks,
                signups_table.read(weeks)
                .groupBy("week_start")
                .agg(*alias_columns(**_AGGREGATIONS)),
            )

    with use_rocksdb_state_store(landing.spark, state_partitions):
        return start(signups_df, update_counts, warehouse, _NAME, trigger_config)


def read_weekly_signup_counts(warehouse: Warehouse) -> DataFrame:
    """Return the weekly signup counts as of the last completed micro-batch."""
    return _get_weekly_table(warehouse, _NAME, _COLUMNS).read()


def _get_weekly_table(warehouse: Warehouse, name: str, columns: Columns) -> StoredTable:
    partition_spec = PartitionSpec("week_start", "date", "week_start")
    return StoredTable(
        warehouse.spark, name, warehouse.table_path(name), columns, [partition_spec], []
    )

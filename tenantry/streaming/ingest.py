"""Streaming snapshot loads and change merges that reuse the batch job logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantry.jobs.change_merge import merge_landed
from tenantry.jobs.snapshot_load import FILE_PRECEDENCE, upsert_snapshots
from tenantry.operators.joins import union_with_label
from tenantry.sources.landing import LandingZone
from tenantry.sources.schemas import ChangeTable, SnapshotFeed
from tenantry.sources.warehouse import Warehouse
from tenantry.streaming.pacing import AVAILABLE_NOW, TriggerConfig, start


def ingest_snapshots(
    warehouse: Warehouse,
    landing: LandingZone,
    feed: SnapshotFeed,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each micro-batch of snapshot files and record it in the run log. Files may arrive in any order."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with warehouse.run_log.logging_failure(
            None, "ingest_snapshots", feed.table_name
        ):
            upsert_snapshots(
                warehouse,
                batch_df,
                feed,
                "ingest_snapshots",
                precedence=FILE_PRECEDENCE,
            )

    return start(
        landing.stream(feed, trigger_config.files_per_batch),
        upsert_batch,
        warehouse,
        feed.table_name,
        trigger_config,
    )


def ingest_changes(
    warehouse: Warehouse,
    landing: LandingZone,
    tables: Sequence[ChangeTable],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge each micro-batch of change files and record it in the run log. Files may arrive in any order.

    Arrival order matters only for append-only tables, which keep the first version of a row they receive.
    Ingest trips and their tombstones in the same stream, since both write to the trip table.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with warehouse.run_log.logging_failure(None, "ingest_changes", None):
            changes_by_table = {
                table: batch_df.where(f"feed = '{table.name}'").select(
                    *table.columns, "dt"
                )
                for table in tables
            }
            merge_landed(
                warehouse,
                landing,
                changes_by_table,
                "ingest_changes",
                batch_df.agg(F.max("dt")).first()[0],
            )

    changes_df = union_with_label(
        "feed",
        {
            table.name: landing.stream(table, trigger_config.files_per_batch)
            for table in tables
        },
    )
    return start(
        changes_df,
        merge_batch,
        warehouse,
        "-".join(table.name for table in tables),
        trigger_config,
    )

"""Merge change data capture (CDC) feeds into the warehouse copies of operational tables.

Daily changes are small relative to the target table, so the merge scans only for the matching ids and their
versions, and rewrites only the partitions that actually change.

Rows are repartitioned by id block. This single shuffle co-locates both the versions of an id and the rows of a
table partition, and it bounds the number of rows that each task has to sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tenantry.concurrency import run_concurrently
from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.operators.joins import union_by_name, union_with_label
from tenantry.operators.sizing import (
    BUCKET_COLUMN,
    BucketPartitioner,
    semi_join_by_bucket,
)
from tenantry.operators.versions import (
    UpsertPolicy,
    select_upsert_candidates,
    current_rows,
    current_rows_in_place,
)
from tenantry.scratch import materialize_and_observe, temporary_steps
from tenantry.sources.landing import UploadSource, validate_dt_range, empty_landing_df
from tenantry.sources.run_log import EMPTY, SUCCESS, LogEntry, log_entries_to_df
from tenantry.sources.schemas import (
    CORE_TABLES,
    HISTORY_TABLES,
    TRIP,
    TRIP_DELETED,
    ChangeTable,
    change_table,
)
from tenantry.sources.source import apply_tombstones
from tenantry.sources.table import PartitionValue, StoredTable
from tenantry.sources.warehouse import Warehouse, id_block_partition_spec

# Conditions under which an incoming row replaces the stored row.
_REPLACE_CONDITIONS = {
    UpsertPolicy.NEWEST: """challenger.updated_at > stored_version
        OR challenger.updated_at = stored_version AND challenger.source_dt < stored_dt""",
    UpsertPolicy.LAST: "challenger.source_dt >= stored_dt",
}
# A row with a null version is kept only if it arrived first. A late folder may change that order or just be a replay.
_AMBIGUOUS_CONDITIONS = {
    UpsertPolicy.NEWEST: "first_dt < stored_dt AND (stored_version IS NULL OR standing.updated_at IS NULL)",
    UpsertPolicy.LAST: "false",
}
# Maximum number of id range predicates used to scan a table that is not partitioned by id block.
_MAX_ID_RANGES = 16


def merge_changes(
    warehouse: Warehouse,
    uploads: UploadSource,
    first_dt: date,
    last_dt: date | None = None,
    tables: Sequence[ChangeTable] | None = None,
) -> list[LogEntry]:
    """Merge one upload date, or an inclusive date range, into each table, and log one entry per table.

    Defaults to the core tables plus every history table that has landed data. A failure is logged once, without
    a table name, and re-raised; rerunning the merge completes the remaining work.
    """
    first_dt, last_dt = validate_dt_range(first_dt, last_dt)
    with warehouse.run_log.logging_failure(last_dt, "merge_changes", None):
        if tables is None:
            tables = [*CORE_TABLES, *filter(uploads.has, HISTORY_TABLES)]
        landed = {table: uploads.read(table, first_dt, last_dt) for table in tables}
        return merge_landed(warehouse, uploads, landed, "merge_changes", last_dt)


@temporary_steps()
def merge_landed(
    warehouse: Warehouse,
    uploads: UploadSource,
    landed: Mapping[ChangeTable, DataFrame],
    job_name: str,
    target_date: date | None,
) -> list[LogEntry]:
    """Merge each table's landed rows as if the folders were applied in order. Unchanged tables are logged as EMPTY.

    ``uploads`` is the source of the rows. It is re-read only for ids whose arrival order is ambiguous.
    Scratch data is cleaned up afterwards, so it does not accumulate across streaming micro-batches.
    """

    def get_landed_df(table: ChangeTable) -> DataFrame:
        return (
            landed[table]
            if table in landed
            else empty_landing_df(warehouse.spark, table)
        )

    def merge_table(
        table: ChangeTable, tombstones: _Tombstones | None = None
    ) -> list[LogEntry]:
        incoming_df = get_landed_df(table).withColumnRenamed("dt", "source_dt")
        inserted, updated = _TableMerge(
            table, warehouse.change_table(table), uploads, incoming_df, tombstones
        ).run()
        status = SUCCESS if inserted or updated else EMPTY
        return [LogEntry(target_date, job_name, table.name, status, inserted, updated)]

    def merge_trips() -> list[LogEntry]:
        # Tombstones apply to the merged trips. Store them first so that one rewrite covers upserts and soft deletes.
        tombstone_logs = merge_table(TRIP_DELETED)
        return tombstone_logs + merge_table(
            TRIP,
            _Tombstones(warehouse.current(TRIP_DELETED), get_landed_df(TRIP_DELETED)),
        )

    jobs = [merge_trips] if TRIP in landed or TRIP_DELETED in landed else []
    jobs += [
        partial(merge_table, table)
        for table in landed
        if table not in (TRIP, TRIP_DELETED)
    ]
    entries = [
        entry
        for job_entries in run_concurrently(warehouse.spark, *jobs)
        for entry in job_entries
    ]
    warehouse.run_log.append(*entries)
    return entries


def build_merge_report(warehouse: Warehouse, entries: Sequence[LogEntry]) -> DataFrame:
    """Return each table's merge result with its post-merge row count and latest ``updated_at``."""
    versions = {
        entry.table_name: warehouse.current(
            change_table(entry.table_name), "updated_at"
        )
        for entry in entries
    }
    stats_df = (
        union_with_label("table_name", versions)
        .groupBy("table_name")
        .agg(*alias_columns(rows_after="count(*)", last_updated_at="max(updated_at)"))
    )
    results_df = log_entries_to_df(warehouse.spark, entries).select(
        "table_name", "status", "inserted_rows", "updated_rows"
    )
    return results_df.join(stats_df, "table_name", "left").fillna({"rows_after": 0})


@dataclass(frozen=True)
class _Tombstones:
    """Tombstones for a merge: all ``known`` ones apply to incoming trips, only ``arriving`` ones to stored trips."""

    known: DataFrame
    arriving: DataFrame


@dataclass(frozen=True)
class _TableMerge:
    """A merge of one batch of incoming rows into a target table."""

    table: ChangeTable
    stored: StoredTable
    uploads: UploadSource
    deliveries: DataFrame
    tombstones: _Tombstones | None

    def run(self) -> tuple[int, int]:
        """Run the merge and return the inserted and updated row counts."""
        self.stored.recover()
        partitioner = self._delivered_shares
        # Deduplicate skewed input, or heavy duplication in one block would prevent repartitioning of all blocks.
        merge = (
            self
            if partitioner.are_even
            else replace(self, deliveries=partitioner.without_copies(self.deliveries))
        )
        if self.table.keep is UpsertPolicy.FIRST or not self.stored.partitions():
            return merge._append_unseen(), 0
        return merge._upsert()

    def _append_unseen(self) -> int:
        key = self.table.key
        partitioner = self._delivered_shares
        deduplicate = current_rows_in_place if partitioner.are_even else current_rows
        new_df = deduplicate(
            partitioner.deal(self.deliveries),
            key,
            self.table.keep,
            within=[BUCKET_COLUMN],
        )
        if self.stored.partitions():
            existing_keys_df = self._met(self.stored.read(), self.deliveries).select(
                key
            )
            new_df = new_df.join(
                partitioner.deal(existing_keys_df), [key, BUCKET_COLUMN], "left_anti"
            )
        return self.stored.append(
            self._ready_to_store(new_df), self._suits_writing(partitioner)
        )["rows"]

    def _upsert(self) -> tuple[int, int]:
        """Rewrite the partitions affected by inserted, updated, moved or soft-deleted rows."""
        target = self.stored
        target_df = self.stored.read()
        changes_df = self._settled_changes(target_df)
        partitions_expr = f"posexplode(array_prepend(leaves, {target.destination_sql})) AS (place, partition)"
        affected_df = changes_df.selectExpr("is_new", partitions_expr)
        if self.tombstones:
            to_delete_df = self._met(
                target_df.where("NOT is_deleted"), self.tombstones.arriving
            )
            affected_df = union_by_name(
                affected_df, to_delete_df.selectExpr(f"{target.home_sql} AS partition")
            )
        # Collects only one row per partition to the driver, regardless of how many rows change.
        partition_counts = (
            affected_df.groupBy("partition")
            .agg(
                *alias_columns(
                    inserted="count_if(place = 0 AND is_new)",
                    updated="count_if(place = 0 AND NOT is_new)",
                )
            )
            .collect()
        )

        if affected_partitions := {row.partition for row in partition_counts}:
            self._rewrite(
                affected_partitions,
                target.only(target_df, affected_partitions),
                changes_df,
            )
        return sum(row.inserted for row in partition_counts), sum(
            row.updated for row in partition_counts
        )

    def _rewrite(
        self,
        partitions: set[PartitionValue],
        existing_df: DataFrame,
        changes_df: DataFrame,
    ) -> None:
        """Overwrite the partitions with the changes plus their unchanged rows, applying any new tombstones."""
        key, columns = self.table.key, self.stored.columns
        dfs = [
            existing_df.selectExpr(*columns, "false AS _is_change"),
            changes_df.selectExpr(*columns, "true AS _is_change"),
        ]
        combined_df = union_by_name(*dfs)
        sizing_df = (
            union_by_name(combined_df, self.tombstones.arriving.select(key))
            if self.tombstones
            else combined_df
        )
        partitioner = BucketPartitioner.counting(
            sizing_df, id_block_partition_spec(self.table).expression, key
        )

        def bucket_keys(df: DataFrame) -> DataFrame:
            # Bucket sizing included these ids, so they fit in a hash table. A hash join avoids sorting the wide rows.
            return partitioner.deal(df.select(key)).hint("shuffle_hash")

        joined_df = partitioner.deal(combined_df).join(
            derive_columns(bucket_keys(changes_df), _has_change="true"),
            [key, BUCKET_COLUMN],
            "left",
        )
        merged_df = joined_df.where("_is_change OR _has_change IS NULL")
        if self.tombstones:
            merged_df = apply_tombstones(
                merged_df, bucket_keys(self.tombstones.arriving), [BUCKET_COLUMN]
            )
        self.stored.replace(
            partitions, merged_df.selectExpr(*columns), self._suits_writing(partitioner)
        )

    def _settled_changes(
        self, target_df: DataFrame, consult_history: bool = True
    ) -> DataFrame:
        """Materialize ``_changes``, resolving any ambiguous ids from their full upload history."""
        candidates_df = self._ready_to_store(self._changes(target_df)).drop(
            BUCKET_COLUMN
        )
        changes_df, ambiguous_count = materialize_and_observe(
            candidates_df, "count_if(in_doubt)"
        )
        if not (ambiguous_count and consult_history):
            return changes_df
        history_df = self.uploads.read(
            self.table, date.min, date.max
        ).withColumnRenamed("dt", "source_dt")
        ambiguous_history_df = history_df.join(
            changes_df.where("in_doubt"), self.table.key, "left_semi"
        )
        merge_with_history = replace(
            self, deliveries=union_by_name(self.deliveries, ambiguous_history_df)
        )
        return merge_with_history._settled_changes(target_df, consult_history=False)

    def _changes(self, target_df: DataFrame) -> DataFrame:
        """Return the incoming rows to upsert, with ``is_new`` and each id's current partitions in ``leaves``.

        If an interrupted run left an id in two month partitions, the older copy triggers another update,
        which removes the duplicate.
        """
        key = self.table.key
        partitioner = self._delivered_shares
        partitions_expr = f"collect_list({self.stored.home_sql})"
        matched_df = (
            partitioner.deal(self._met(target_df, self.deliveries))
            .groupBy(key, BUCKET_COLUMN)
            .agg(
                *alias_columns(
                    stored_version="min(updated_at)",
                    stored_dt="min(source_dt)",
                    homes=partitions_expr,
                )
            )
        )
        columns = [name for name in self.deliveries.columns if name != key]
        upserts_df = (
            select_upsert_candidates(
                partitioner.deal(self.deliveries),
                key,
                self.table.keep,
                columns,
                [BUCKET_COLUMN],
            )
            .join(matched_df, [key, BUCKET_COLUMN], "left")
            .withColumn("in_doubt", expr(_AMBIGUOUS_CONDITIONS[self.table.keep]))
            .where(
                f"homes IS NULL OR in_doubt OR {_REPLACE_CONDITIONS[self.table.keep]}"
            )
        )
        return derive_columns(
            upserts_df, row="if(homes IS NULL OR in_doubt, standing, challenger)"
        ).selectExpr(
            key,
            BUCKET_COLUMN,
            *(f"row.`{name}`" for name in columns),
            "homes IS NULL AS is_new",
            "in_doubt",
            "coalesce(homes, array()) AS leaves",
        )

    def _met(self, target_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the target rows whose ids appear in ``incoming_df``.

        Rows are matched by id rather than date, because an update may have moved a row to another month. The scan
        is pruned to the id blocks of the incoming rows, and the number of blocks per table is bounded. Tables not
        partitioned by id block are sorted by id, so range predicates skip row groups instead.
        """
        key = self.table.key
        block_spec = id_block_partition_spec(self.table)
        block_stats = (
            incoming_df.groupBy(expr(block_spec.expression))
            .agg(F.min(key), F.max(key), count(key))
            .dropna()
            .collect()
        )
        if block_spec in self.stored.partitioning:
            pruned_df = target_df.where(
                col(block_spec.column).isin([row[0] for row in block_stats])
            )
        else:
            predicates = [
                f"{key} >= {low} AND {key} <= {high}"
                for low, high in _coalesce_ranges([row[1:3] for row in block_stats])
            ]
            pruned_df = target_df.where(" OR ".join(predicates) or "false")
        return semi_join_by_bucket(
            pruned_df,
            incoming_df,
            block_spec.expression,
            key,
            at_most=sum(row[3] for row in block_stats),
        )

    @cached_property
    def _delivered_shares(self) -> BucketPartitioner:
        return BucketPartitioner.counting(
            self.deliveries,
            id_block_partition_spec(self.table).expression,
            self.table.key,
            ["source_dt"],
        )

    def _suits_writing(self, partitioner: BucketPartitioner) -> bool:
        """Return whether the buckets are balanced, align with the table partitions and use at least half the cores."""
        cores = self.stored.spark.sparkContext.defaultParallelism
        return (
            partitioner.are_even
            and id_block_partition_spec(self.table) in self.stored.partitioning
            and 2 * partitioner.tasks >= cores
        )

    def _ready_to_store(self, bucketed_df: DataFrame) -> DataFrame:
        timestamped_df = derive_columns(bucketed_df, loaded_at="current_timestamp()")
        if not self.tombstones:
            return timestamped_df
        return apply_tombstones(
            timestamped_df,
            self._delivered_shares.deal_matching(self.tombstones.known),
            [BUCKET_COLUMN],
        )


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most ``_MAX_ID_RANGES`` covering ranges, excluding the widest gaps."""
    if not ranges:
        return []
    lows, highs = (sorted(bounds) for bounds in zip(*ranges))
    gaps = [(high, low) for high, low in zip(highs, lows[1:]) if high < low]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_ID_RANGES - 1]
    bounds = [lows[0], *chain(*sorted(widest_gaps)), highs[-1]]
    return list(zip(bounds[::2], bounds[1::2]))

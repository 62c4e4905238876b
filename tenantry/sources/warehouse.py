"""Warehouse tables, written by load jobs and read by reports at full scale."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tenantry.functions.dates import in_date_range
from tenantry.functions.text import fold
from tenantry.operators.versions import UpsertPolicy
from tenantry.scratch import new_scratch_path
from tenantry.sources import paths
from tenantry.sources.archive import Archive
from tenantry.sources.bucketed import BucketedTables
from tenantry.sources.landing import LandingZone, empty_landing_df
from tenantry.sources.records import VersionedRecord
from tenantry.sources.run_log import RunLog
from tenantry.sources.schemas import (
    CHANGE_TABLES,
    DAILY_FEEDS,
    TRIP,
    ChangeTable,
    Columns,
    Feed,
    SnapshotFeed,
)
from tenantry.sources.snapshots import conform_snapshots
from tenantry.sources.source import MissingDataError, Source, resolve_columns
from tenantry.sources.spellings import NameVariantTable
from tenantry.sources.table import PartitionSpec, VersionedTable, StoredTable

logger = logging.getLogger(__name__)

_AUDIT_COLUMNS = {"first_loaded_at": "timestamp", "loaded_at": "timestamp"}
_DAILY_PARTITIONING = [PartitionSpec("snapshot_date", "date", "snapshot_date")]
# Operational tables are partitioned by ID range, so updates and daily inserts touch few files.
IDS_PER_BLOCK = 2**18
_MAX_ID_BLOCKS = 4096
# Unicode normalization is slow and prevents predicate pushdown, so names are normalized once, at write time.
_NORMALIZED_NAME_COLUMN = {"folded_name": partial(fold, "company_name")}
# Rows per Parquet row group and page in clustered tables. These set the granularity of statistics-based data skipping.
ROWS_PER_ROW_GROUP = 2**15
_ROWS_PER_PAGE = 2**12


def id_block_partition_spec(table: ChangeTable) -> PartitionSpec:
    """Build the spec that partitions a table by ID range, with a fixed maximum number of blocks."""
    return PartitionSpec(
        "id_block",
        "int",
        f"cast(pmod({table.key} div {IDS_PER_BLOCK}, {_MAX_ID_BLOCKS}) AS int)",
    )


class Warehouse(Source):
    """A root directory containing ``landing``, ``tables``, ``views``, ``run_log``, ``reports`` and ``checkpoints``."""

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, or a new, empty one in shared scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    @property
    def landing(self) -> LandingZone:
        """The warehouse's landing zone."""
        return LandingZone(self.spark, f"{self.root}/landing")

    @property
    def run_log(self) -> RunLog:
        """The log of all loads into this warehouse."""
        return RunLog(self.spark, f"{self.root}/run_log")

    def table_path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/tables/{name}"

    def daily_table(self, name: str, columns: Columns, sort_key: str) -> StoredTable:
        """Return a table partitioned by ``snapshot_date`` and sorted by ``sort_key``."""
        return StoredTable(
            self.spark,
            name,
            self.table_path(name),
            columns,
            _DAILY_PARTITIONING,
            [sort_key],
        )

    def snapshot_table(self, feed: SnapshotFeed) -> StoredTable:
        """Return a feed's conformed snapshot table, with audit columns for each row's first and last load time."""
        conformed_df = conform_snapshots(empty_landing_df(self.spark, feed), feed)
        name = feed.table_name
        columns = dict(conformed_df.dtypes) | _AUDIT_COLUMNS
        computed = _NORMALIZED_NAME_COLUMN if feed in DAILY_FEEDS else {}
        return StoredTable(
            self.spark,
            name,
            self.table_path(name),
            columns,
            _DAILY_PARTITIONING,
            ["company_code"],
            computed,
        )

    def change_table(self, table: ChangeTable) -> StoredTable:
        """Return the warehouse copy of an operational table, with each row's upload date and load time.

        Partitioning by month and ID block matches how changes arrive, while files are sorted by the lookup columns.
        Merges never rewrite files in an append-only table, so it does not need ID blocks.
        """
        month_spec = PartitionSpec(
            "event_month", "date", f"trunc({table.event_time}, 'month')"
        )
        time_specs = [month_spec] if table.event_time else []
        return StoredTable(
            self.spark,
            table.name,
            self.table_path(table.name),
            columns={**table.columns, "source_dt": "date", "loaded_at": "timestamp"},
            partitioning=(
                time_specs
                if time_specs and table.keep is UpsertPolicy.FIRST
                else [*time_specs, id_block_partition_spec(table)]
            ),
            cluster_by=[*table.cluster_by, table.key],
            computed=_NORMALIZED_NAME_COLUMN if "company_name" in table.columns else {},
            parquet_options=(
                _data_skipping_options(table.cluster_by[0]) if table.cluster_by else {}
            ),
        )

    def loaded_table(self, table: ChangeTable) -> StoredTable:
        """Return ``change_table(table)``, or raise ``MissingDataError`` if it has never been loaded."""
        return self._loaded(self.change_table(table))

    def tables(self) -> dict[str, StoredTable]:
        """Return the target tables for daily ingestion, keyed by name."""
        feed_tables = [
            *map(self.snapshot_table, DAILY_FEEDS),
            *map(self.change_table, CHANGE_TABLES.values()),
        ]
        return {table.name: table for table in [*feed_tables, self.spellings.table]}

    @property
    def spellings(self) -> NameVariantTable:
        """The lookup table of company name variants in the landing zone."""
        name = "name_spellings"
        columns = {"company_name": "string", "source_dt": "date"}
        partitioning = [
            PartitionSpec("source_month", "date", "trunc(source_dt, 'month')")
        ]
        table = StoredTable(
            self.spark,
            name,
            self.table_path(name),
            columns,
            partitioning,
            ["company_name"],
            _NORMALIZED_NAME_COLUMN,
        )
        return NameVariantTable(self.landing, table)

    @property
    def rollup_tables(self) -> BucketedTables:
        """The materialized rollup tables, each with one row per company."""
        return BucketedTables(
            self.spark, self.table_path("company_rollups"), "company_seq"
        )

    @property
    def view_definitions(self) -> VersionedRecord:
        """The definitions of the deployed views."""
        return VersionedRecord(self.spark, f"{self.root}/views")

    @property
    def override_table(self) -> VersionedTable:
        """The synced manual overrides."""
        return VersionedTable(self.spark, self.table_path("manual_override"))

    @property
    def history_table(self) -> VersionedTable:
        """The plan and contract history of each company."""
        return VersionedTable(self.spark, self.table_path("company_state_history"))

    def uploads(self, feed: Feed) -> DataFrame:
        return self.landing.read(feed, date.min, date.max)

    def snapshots(self, feed: SnapshotFeed) -> DataFrame:
        return _require_normalized_name(
            self._loaded(self.snapshot_table(feed)).read()
        ).drop(*_AUDIT_COLUMNS)

    def deliveries(self, feed: SnapshotFeed) -> DataFrame:
        return self.snapshots(feed)

    def current(
        self, table: ChangeTable, *columns: str, since: date | None = None
    ) -> DataFrame:
        df = _require_normalized_name(self.loaded_table(table).read())
        selected_columns = resolve_columns(table, columns, since)
        if since:
            df = df.where(
                (col("event_month") >= since.replace(day=1))
                & (col(table.event_time) >= since)
            )
        return df.selectExpr(
            *selected_columns,
            *(_NORMALIZED_NAME_COLUMN if "company_name" in selected_columns else ()),
        )

    def company_names(self) -> DataFrame:
        return self.spellings.read()

    def side_table(self, name: str) -> DataFrame:
        if not paths.exists(self.spark, self.dataset_path(name)):
            raise MissingDataError(f"{self.root} has no table {name}")
        return super().side_table(name)

    def overrides(self) -> DataFrame:
        """Read the synced override table, falling back to ``account_rulings`` before the first sync."""
        synced_df = self.override_table.read()
        return super().overrides() if synced_df is None else synced_df

    def _trips_on_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read trips in a date range, listing only its month partitions. A company filter then skips most row groups."""
        years = range(start_date.year, end_date.year + 1)
        month_starts = (
            date(year, month, 1) for year in years for month in range(1, 13)
        )
        months = {
            str(month_start)
            for month_start in month_starts
            if start_date.replace(day=1) <= month_start <= end_date
        }
        trips_df = self.loaded_table(TRIP).read_below(months, depth=1)
        return trips_df.where(in_date_range("trip_date", start_date, end_date)).select(
            *TRIP.columns
        )

    def _lacks_day(self, feed: SnapshotFeed, snapshot_date: date) -> bool:
        partition_dates = self.snapshot_table(feed).partitions()
        return bool(partition_dates) and str(snapshot_date) not in partition_dates

    def _day(self, feed: SnapshotFeed, snapshot_date: date) -> DataFrame:
        """Read a single date partition without listing the files in other partitions."""
        return _require_normalized_name(
            self._loaded(self.snapshot_table(feed)).read([str(snapshot_date)])
        ).drop(*_AUDIT_COLUMNS)

    def _loaded(self, table: StoredTable) -> StoredTable:
        """Return the table, or raise ``MissingDataError`` if it has never been loaded. An empty load counts."""
        if not paths.exists(self.spark, table.path):
            raise MissingDataError(
                f"The table {table.name} has never been loaded into {self.root}"
            )
        return table


def open_source(spark: SparkSession, data_dir: str) -> Source:
    """Open ``data_dir`` as a warehouse if load jobs have created one there, otherwise as a raw archive."""
    is_warehouse = paths.exists(spark, f"{data_dir}/tables")
    return Warehouse(spark, data_dir) if is_warehouse else Archive(spark, data_dir)


def resolve_results_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse for report results, preferring ``warehouse_dir``, then the source warehouse, then scratch space."""
    source = open_source(spark, data_dir)
    warehouse = (
        source
        if isinstance(source, Warehouse) and not warehouse_dir
        else Warehouse.at(spark, warehouse_dir)
    )
    logger.info("Results are stored in %s", warehouse.root)
    return warehouse


def _data_skipping_options(column: str) -> dict[str, object]:
    """Return Parquet options: small row groups and pages for min/max skipping, and a Bloom filter for in-range values."""
    return {
        "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
        "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": ROWS_PER_ROW_GROUP,
    }


def _require_normalized_name(df: DataFrame) -> DataFrame:
    """Fail queries that use ``folded_name`` from files written without it, instead of silently reading nulls."""
    if "folded_name" not in df.columns:
        return df
    error_sql = "raise_error('A table was written without folded names; run compact --everything on it')"
    return df.withColumn(
        "folded_name",
        expr(f"coalesce(folded_name, if(company_name IS NULL, NULL, {error_sql}))"),
    )

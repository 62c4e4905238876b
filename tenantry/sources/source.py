"""Common interface that reports use to read from the raw archive or the warehouse tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantry.functions.columns import derive_columns
from tenantry.functions.dates import in_date_range
from tenantry.operators.joins import union_by_name
from tenantry.sources.rulings import get_latest_overrides
from tenantry.sources.schemas import (
    DAILY_FEEDS,
    SIDE_TABLES,
    TRIP,
    ChangeTable,
    Feed,
    SnapshotFeed,
    to_ddl,
)

logger = logging.getLogger(__name__)


class MissingDataError(LookupError):
    """Raised when a report needs data that was never loaded and would otherwise show zeros."""


class Source(ABC):
    """A data source rooted at a directory. Side tables are stored in it as ``<name>.parquet``.

    If the source stores a normalized ``company_name``, reads also return it as ``folded_name``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def uploads(self, feed: Feed) -> DataFrame:
        """Return all uploaded rows for the feed, with its declared columns and the upload date ``dt``."""

    @abstractmethod
    def snapshots(self, feed: SnapshotFeed) -> DataFrame:
        """Return the feed's conformed snapshots, with one row per account per day."""

    @abstractmethod
    def deliveries(self, feed: SnapshotFeed) -> DataFrame:
        """Return snapshots that may include superseded rows. Avoids a shuffle when the caller deduplicates anyway."""

    @abstractmethod
    def current(
        self, table: ChangeTable, *columns: str, since: date | None = None
    ) -> DataFrame:
        """Return the table's current rows with the primary key and the requested columns (all by default).

        For trips and logins, ``since`` filters to events on or after that date and adds the event time column.
        """

    def snapshot_of(
        self, feed: SnapshotFeed, snapshot_date: date, required: bool = False
    ) -> DataFrame:
        """Return one date's snapshot. If a non-empty feed lacks that date, log a warning, or raise if ``required``."""
        if self._lacks_day(feed, snapshot_date):
            message = f"The {feed.name} feed has no snapshot of {snapshot_date}"
            if required:
                raise MissingDataError(message)
            logger.warning("%s; reports on that day show no accounts", message)
        return self._day(feed, snapshot_date)

    def company_trips(
        self, company_seq: int, start_date: date, end_date: date
    ) -> DataFrame:
        """Return a company's current trips in a date range. The range is required to prevent accidental full scans."""
        if not (start_date and end_date and start_date <= end_date):
            raise ValueError(
                "Looking up trips needs a first day and a last day that is not before it"
            )
        return self._trips_on_days(start_date, end_date).where(
            col("company_seq") == company_seq
        )

    def company_names(self) -> DataFrame:
        """Return every ``company_name`` uploaded in any snapshot, possibly with duplicates."""
        return union_by_name(
            *(self.uploads(feed).select("company_name") for feed in DAILY_FEEDS)
        )

    def side_table(self, name: str) -> DataFrame:
        """Read a manually maintained reference table or an export from another system."""
        return self.spark.read.schema(to_ddl(SIDE_TABLES[name])).parquet(
            self.dataset_path(name)
        )

    def dataset_path(self, name: str) -> str:
        """Return the path of the named Parquet file or directory."""
        return f"{self.root}/{name}.parquet"

    def overrides(self) -> DataFrame:
        """Return the latest manual override for each account that has one."""
        return get_latest_overrides(self.side_table("account_rulings"))

    def _trips_on_days(self, start_date: date, end_date: date) -> DataFrame:
        return self.current(TRIP).where(
            in_date_range("trip_date", start_date, end_date)
        )

    def _lacks_day(self, feed: SnapshotFeed, snapshot_date: date) -> bool:
        valid_df = self.uploads(feed).where("company_code IS NOT NULL")
        return (
            valid_df.where(col("snapshot_date") == snapshot_date).isEmpty()
            and not valid_df.isEmpty()
        )

    def _day(self, feed: SnapshotFeed, snapshot_date: date) -> DataFrame:
        return self.snapshots(feed).where(col("snapshot_date") == snapshot_date)


def resolve_columns(
    table: ChangeTable, columns: tuple[str, ...], since: date | None
) -> list[str]:
    """Return the column names that ``Source.current`` selects."""
    event_time_columns = [table.event_time] if since else []
    return list(
        dict.fromkeys([table.key, *(columns or table.columns), *event_time_columns])
    )


def apply_tombstones(
    trips_df: DataFrame, tombstones_df: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Soft-delete trips that have a tombstone. No rows are dropped, and a null ``is_deleted`` stays null.

    ``partition_keys`` are extra join keys derived from the trip ID, by which both sides are already partitioned.
    """
    deleted_keys_df = tombstones_df.selectExpr(
        "trip_id", *partition_keys, "true AS _removed"
    ).distinct()
    joined_df = trips_df.join(deleted_keys_df, ["trip_id", *partition_keys], "left")
    return derive_columns(
        joined_df, is_deleted="if(_removed AND NOT is_deleted, true, is_deleted)"
    ).drop("_removed")

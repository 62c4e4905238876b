"""The raw archive: the full upload history, stored as one Parquet dataset per group of related feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantry.operators.versions import current_rows
from tenantry.sources import schemas, snapshots
from tenantry.sources.landing import validate_dt_range
from tenantry.sources.literals import create_empty_df
from tenantry.sources.projection import DERIVED_COLUMNS, project_to_schema
from tenantry.sources.schemas import (
    COMPANY,
    TRIP,
    TRIP_DELETED,
    ChangeTable,
    Columns,
    Feed,
    SnapshotFeed,
    to_ddl,
)
from tenantry.sources.source import Source, apply_tombstones, resolve_columns

# Feeds stored in each dataset. Datasets with multiple feeds use `feed` as the discriminator column.
DATASETS = {
    "account_snapshots": (schemas.RECENT_FEED, schemas.FULL_FEED),
    "company_feed": (COMPANY,),
    "pay_state_feed": (schemas.PAY_STATE,),
    "user_feed": (schemas.USER,),
    "setup_feed": (schemas.PURPOSE, schemas.DEPARTMENT),
    "trip_feed": (TRIP, TRIP_DELETED),
    "login_feed": (schemas.LOGIN_ADMIN, schemas.LOGIN_APP),
    "payment_feed": (schemas.PAYMENT, schemas.PAY_SCHEDULE),
}
_DATASET_BY_FEED = {
    feed.name: dataset for dataset, feeds in DATASETS.items() for feed in feeds
}

# Companies are archived with the source schema, before PII is redacted.
_RAW_COMPANY_COLUMNS = {
    **{
        name: data_type
        for name, data_type in COMPANY.columns.items()
        if name not in DERIVED_COLUMNS
    },
    "email": "string",
    "address": "string",
}


class Archive(Source):
    """A report source that reconstructs the load jobs' output directly from raw uploads.

    Set ``as_of`` for a point-in-time view that includes only uploads on or before that date.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: date | None = None
    ) -> None:
        super().__init__(spark, root)
        self.as_of = as_of

    def uploads(self, feed: Feed) -> DataFrame:
        raw_df = self._raw(feed)
        return project_to_schema(raw_df, feed, "dt") if feed is COMPANY else raw_df

    def read(
        self, feed: Feed, first_dt: date, last_dt: date | None = None
    ) -> DataFrame:
        """Read one upload date or an inclusive date range, so that load jobs can replay the archive."""
        first_dt, last_dt = validate_dt_range(first_dt, last_dt)
        return self.uploads(feed).where(
            f"dt BETWEEN DATE '{first_dt}' AND DATE '{last_dt}'"
        )

    def has(self, feed: Feed) -> bool:
        """Return whether the feed maps to an archive dataset."""
        return feed.name in _DATASET_BY_FEED

    def deliveries(self, feed: SnapshotFeed) -> DataFrame:
        return snapshots.conform_snapshots(self.uploads(feed), feed)

    def snapshots(self, feed: SnapshotFeed) -> DataFrame:
        return snapshots.daily(self.deliveries(feed))

    def current(
        self, table: ChangeTable, *columns: str, since: date | None = None
    ) -> DataFrame:
        output_columns = resolve_columns(table, columns, since)
        changes_df = self.uploads(table).selectExpr(
            *dict.fromkeys([*output_columns, "updated_at"]), "dt AS source_dt"
        )
        current_df = current_rows(changes_df, table.key, table.keep, output_columns)
        if since:
            current_df = current_df.where(col(table.event_time) >= since)
        if table is TRIP and "is_deleted" in output_columns:
            current_df = apply_tombstones(current_df, self.uploads(TRIP_DELETED))
        return current_df

    def company_names(self) -> DataFrame:
        return self._dataset("account_snapshots", {"company_name": "string"}).select(
            "company_name"
        )

    def operational_table(self, table: ChangeTable) -> DataFrame:
        """Reconstruct the operational table so that extracts can run without a database connection."""
        changes_df = self._raw(table).withColumnRenamed("dt", "source_dt")
        return current_rows(changes_df, table.key, table.keep).drop("source_dt")

    def _raw(self, feed: Feed) -> DataFrame:
        if not self.has(feed):
            raise ValueError(f"The archive does not hold the feed {feed.name!r}")
        dataset = _DATASET_BY_FEED[feed.name]
        df = self._dataset(
            dataset, _RAW_COMPANY_COLUMNS if feed is COMPANY else feed.columns
        )
        return (
            df.where(f"feed = '{feed.name}'") if len(DATASETS[dataset]) > 1 else df
        ).drop("feed")

    def _dataset(self, name: str, columns: Columns) -> DataFrame:
        schema = to_ddl({**columns, "dt": "date", "feed": "string"})
        df = self.spark.read.schema(schema).parquet(self.dataset_path(name))
        return df.where(col("dt") <= self.as_of) if self.as_of else df


class EmptyArchive(Archive):
    """An archive of empty tables with their declared schemas, for building query plans without data."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, "")

    def side_table(self, name: str) -> DataFrame:
        return create_empty_df(self.spark, schemas.SIDE_TABLES[name])

    def _dataset(self, name: str, columns: Columns) -> DataFrame:
        return create_empty_df(self.spark, {**columns, "dt": "date", "feed": "string"})

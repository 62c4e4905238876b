"""The landing zone: Parquet files under ``<root>/<feed>/dt=<upload date>/``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.columns import alias_columns
from tenantry.operators.sizing import get_shuffle_partitions
from tenantry.sources import paths
from tenantry.sources.literals import create_empty_df
from tenantry.sources.schemas import Feed, to_ddl

# Parse dt from the file path so that partitions can contain subdirectories, such as a full extract split by year.
_DT_FROM_PATH_SQL = (
    "cast(left(substring_index(_metadata.file_path, '/dt=', -1), 10) AS date) AS dt"
)


class UploadSource(Protocol):
    """Interface that load jobs use to read a feed's uploads."""

    def read(
        self, feed: Feed, first_dt: date, last_dt: date | None = None
    ) -> DataFrame:
        """Read the feed's declared columns and ``dt`` for one upload date or an inclusive date range."""

    def has(self, feed: Feed) -> bool:
        """Return whether this source has any uploads for the feed."""


def validate_dt_range(first_dt: date | None, last_dt: date | None) -> tuple[date, date]:
    """Validate an upload date range. The start date is required to prevent accidental full-history scans."""
    if first_dt is None:
        raise ValueError("Reading landing files needs a dt or a range of dts")
    if last_dt is not None and last_dt < first_dt:
        raise ValueError(f"The dt range {first_dt} to {last_dt} ends before it starts")
    return first_dt, last_dt or first_dt


def empty_landing_df(spark: SparkSession, feed: Feed) -> DataFrame:
    """Return an empty DataFrame with the feed's landing schema, for dates with no upload."""
    return create_empty_df(spark, {**feed.columns, "dt": "date"})


class LandingZone:
    """Daily uploads partitioned by ``dt``, which is the upload date rather than the event date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def folder(self, feed: Feed, dt: date | None = None) -> str:
        """Return the feed's directory, or its partition directory if ``dt`` is given."""
        return f"{self.root}/{feed.name}" + (f"/dt={dt}" if dt else "")

    def days(self, feed: Feed) -> list[date]:
        """List the feed's partition dates in ascending order."""
        return [
            date.fromisoformat(day)
            for day in paths.list_partition_values(self.spark, self.folder(feed), "dt")
        ]

    def has(self, feed: Feed) -> bool:
        """Return whether the feed has any partitions."""
        return bool(self.days(feed))

    def read(
        self, feed: Feed, first_dt: date, last_dt: date | None = None
    ) -> DataFrame:
        """Read one upload date or an inclusive date range without listing files in other partitions."""
        first_dt, last_dt = validate_dt_range(first_dt, last_dt)
        return self.read_days(
            feed, (day for day in self.days(feed) if first_dt <= day <= last_dt)
        )

    def read_days(self, feed: Feed, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given upload dates. Each partition must exist."""
        partition_dirs = [self.folder(feed, day) for day in days]
        if not partition_dirs:
            return empty_landing_df(self.spark, feed)
        df = (
            self.spark.read.schema(to_ddl(feed.columns))
            .option("recursiveFileLookup", True)
            .parquet(*partition_dirs)
        )
        return df.selectExpr("*", _DT_FROM_PATH_SQL)

    def fingerprints(self, feed: Feed) -> dict[date, int]:
        """Hash the file names, sizes and modification times of each non-empty partition without opening any files."""
        partition_dirs = [self.folder(feed, day) for day in self.days(feed)]
        if not partition_dirs:
            return {}
        files_df = self.spark.read.option("recursiveFileLookup", True).load(
            partition_dirs, "binaryFile"
        )
        hash_expr = "xxhash64(substring_index(path, '/dt=', -1), length, modificationTime) AS file"
        hashes_df = files_df.selectExpr(_DT_FROM_PATH_SQL, hash_expr).coalesce(
            get_shuffle_partitions(files_df)
        )
        return dict(
            hashes_df.groupBy("dt")
            .agg(*alias_columns(fingerprint="bit_xor(file)"))
            .collect()
        )

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a streaming DataFrame, oldest files first."""
        paths.ensure_dir(self.spark, self.folder(feed))
        reader = self.spark.readStream.schema(to_ddl(feed.columns)).option(
            "recursiveFileLookup", True
        )
        # By default Spark ignores files a week older than the newest one, which would drop late-arriving uploads.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.folder(feed)).selectExpr("*", _DT_FROM_PATH_SQL)

    def write(self, feed: Feed, rows: DataFrame, dt: date) -> None:
        """Overwrite the ``dt`` partition, leaving other partitions unchanged."""
        rows.select(*feed.columns).write.mode("overwrite").parquet(
            self.folder(feed, dt)
        )

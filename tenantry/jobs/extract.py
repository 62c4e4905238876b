"""Extract operational tables into the landing zone, keeping only their declared columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tenantry.concurrency import run_concurrently
from tenantry.functions.columns import alias_columns
from tenantry.functions.dates import in_date_range
from tenantry.operators.joins import union_with_label
from tenantry.operators.sizing import cluster_for_writing
from tenantry.sources import paths
from tenantry.sources.landing import LandingZone
from tenantry.sources.projection import project_to_schema
from tenantry.sources.schemas import TRIP, TRIP_DELETED, ChangeTable, change_table

# Partition value for rows with a null trip date in a full extract.
_UNDATED = "undated"


class OperationalSource(Protocol):
    """A source for extracts: the operational database, or an archive used in its place."""

    def operational_table(self, table: ChangeTable) -> DataFrame:
        """Return the table's current rows, before column projection."""


def extract_changes(
    source: OperationalSource,
    landing: LandingZone,
    table_names: Sequence[str],
    dt: date,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Overwrite each table's ``dt`` partition with rows changed in the date range, by default the day before ``dt``.

    Rows are filtered by their last-modified time, since refunds and deletions update old rows.
    """
    tables = [change_table(name) for name in table_names]
    last_day = last_day or dt - timedelta(days=1)
    first_day = first_day or last_day

    def extract_table(table: ChangeTable) -> None:
        changed_df = source.operational_table(table).where(
            in_date_range(table.changed_at, first_day, last_day)
        )
        landing.write(table, project_to_schema(changed_df, table), dt)

    run_concurrently(
        landing.spark, *(partial(extract_table, table) for table in tables)
    )


def extract_full(
    source: OperationalSource,
    landing: LandingZone,
    table_names: Sequence[str],
    dt: date,
    year: int | None = None,
) -> None:
    """Write a full extract of each table to its ``dt`` partition.

    Trips and tombstones are partitioned by trip year, and ``year`` restricts them to a single year. A year
    partition becomes visible only when complete, and existing ones are skipped, so an interrupted extract
    resumes without duplicating or losing rows.
    """
    tables = [change_table(name) for name in table_names]

    def extract_table(table: ChangeTable) -> None:
        df = project_to_schema(source.operational_table(table), table)
        if "trip_date" not in table.columns:
            landing.write(table, df, dt)
            return
        if year is not None:
            df = df.where(
                in_date_range("trip_date", date(year, 1, 1), date(year, 12, 31))
            )
        output_path = landing.folder(table, dt)
        completed_years = paths.list_partition_values(
            landing.spark, output_path, "year"
        )
        with_year_df = df.withColumn(
            "year", coalesce(F.year("trip_date").cast("string"), lit(_UNDATED))
        )
        pending_df = cluster_for_writing(
            with_year_df.where(~col("year").isin(*completed_years)), "year"
        )
        # No existing partition is overwritten; dynamic mode is used because it commits each year atomically.
        writer = pending_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("year").parquet(output_path)

    run_concurrently(
        landing.spark, *(partial(extract_table, table) for table in tables)
    )


def build_trip_manifest(landing: LandingZone, dt: date) -> DataFrame:
    """Compute control totals per feed and year from the files of a full extract of trips and tombstones."""
    extracted_df = union_with_label(
        "feed", {table.name: landing.read(table, dt) for table in (TRIP, TRIP_DELETED)}
    )
    return extracted_df.groupBy("feed", F.year("trip_date").alias("trip_year")).agg(
        *alias_columns(
            row_count="count(*)",
            min_trip_id="min(trip_id)",
            max_trip_id="max(trip_id)",
            companies="count(DISTINCT company_seq)",
            distance_total="coalesce(sum(distance), 0)",
            last_updated_at="max(updated_at)",
        )
    )

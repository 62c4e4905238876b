"""Extracts from an archive into a landing zone. ``tenantry.jobs.extract`` does the same from a database."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenantry.jobs import extract
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.archive import Archive
from tenantry.sources.schemas import COMPANY, TRIP, TRIP_DELETED
from tenantry.sources.warehouse import Warehouse


def extract_company_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Extract companies changed from ``first_day`` through yesterday to the landing zone, minimizing personal data.

    The period defaults to month to date. Returns the run date's partition, read back from the landing zone.
    """
    landing = Warehouse.at(spark, warehouse_dir).landing
    first_day = first_day or settings.yesterday.replace(day=1)
    extract.extract_changes(
        Archive(spark, data_dir), landing, [COMPANY.name], settings.run_date, first_day
    )
    return landing.read(COMPANY, settings.run_date)


def extract_trip_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    year: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Extract trips and tombstones to the landing zone for each year, or only ``year``, and return the file manifest."""
    landing = Warehouse.at(spark, warehouse_dir).landing
    extract.extract_full(
        Archive(spark, data_dir),
        landing,
        [TRIP.name, TRIP_DELETED.name],
        settings.run_date,
        year,
    )
    return extract.build_trip_manifest(landing, settings.run_date)

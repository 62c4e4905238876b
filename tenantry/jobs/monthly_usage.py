"""Incrementally refresh the monthly usage table after merges, overwriting only the affected months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantry.functions.columns import alias_columns
from tenantry.functions.usage import is_countable
from tenantry.plans.events import PURPOSE_KEY, PURPOSE_LABELS, purpose_labels
from tenantry.plans.monthly_usage import MEASURES, usage_by_month
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.derived import DerivedTable
from tenantry.sources.schemas import PURPOSE, TRIP, parse_columns
from tenantry.sources.table import PartitionValue
from tenantry.sources.warehouse import Warehouse

USAGE_COLUMNS = {
    "company_seq": "bigint",
    "trip_month": "string",
    **dict.fromkeys(MEASURES, "bigint"),
}
_PURPOSES_IN_USE = parse_columns("company_seq bigint, purpose_code string")


def refresh_monthly_usage(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> set[PartitionValue]:
    """Build or incrementally refresh the monthly usage table, and return the months that were computed.

    A month is stale if its trips have changed, or if a purpose that they use was reclassified to or from business.
    """
    start_date = settings.event_history_start
    purposes_df = warehouse.current(PURPOSE, *PURPOSE_KEY, *PURPOSE_LABELS)
    fingerprints = _fingerprint_purposes_by_month(warehouse, purposes_df)
    return _usage_table(warehouse).refresh(
        lambda trips_df: usage_by_month(trips_df, purposes_df, start_date),
        lambda month: f"{start_date}/{fingerprints.get(month)}",
    )


def read_monthly_usage(warehouse: Warehouse) -> DataFrame:
    """Read the monthly usage table as of its last refresh."""
    return _usage_table(warehouse).table.read().select(*USAGE_COLUMNS)


def _usage_table(warehouse: Warehouse) -> DerivedTable:
    trip_table = warehouse.loaded_table(TRIP)
    return DerivedTable(
        warehouse,
        "company_monthly_usage",
        USAGE_COLUMNS,
        ["company_seq"],
        trip_table,
        depth=1,
    )


def _fingerprint_purposes_by_month(
    warehouse: Warehouse, purposes_df: DataFrame
) -> dict[PartitionValue, int]:
    """Return a fingerprint of the business purposes used by each month's trips.

    The purposes in use are kept in a derived table, refreshed only where trips changed, to avoid rescanning old trips.
    """
    trip_table = warehouse.loaded_table(TRIP)
    used_purposes = DerivedTable(
        warehouse, "purposes_in_use", _PURPOSES_IN_USE, PURPOSE_KEY, trip_table, depth=1
    )
    used_purposes.refresh(
        lambda df: df.where(is_countable())
        .select("event_month", *PURPOSE_KEY)
        .dropna()
        .distinct()
    )
    business_df = used_purposes.table.read().join(
        purpose_labels(purposes_df).where("is_general_business"),
        PURPOSE_KEY,
        "left_semi",
    )
    fingerprint = alias_columns(
        fingerprint="bit_xor(xxhash64(company_seq, purpose_code))"
    )
    # Collects only one row per calendar month to the driver.
    return dict(
        business_df.groupBy(*alias_columns(month="string(event_month)"))
        .agg(*fingerprint)
        .collect()
    )

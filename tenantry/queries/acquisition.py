"""Acquisition and activation reports. Each also publishes the related views for ad hoc SQL queries.

The account views also rank duplicates, which requires extra scans. The reports do not output a rank, so they skip it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantry.jobs.views import Views
from tenantry.plans import accounts, acquisition, duplicates, identity
from tenantry.plans.layers import AccountLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import FULL_FEED
from tenantry.sources.warehouse import open_source


def signups_by_channel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count deduplicated signups, first trips and payments per month, channel and source."""
    layers = AccountLayers.open(spark, data_dir, settings)
    Views(layers.source, settings).publish(
        ["accounts_latest", "accounts_by_day", "accounts_monthly"]
    )
    return acquisition.summarize_by_channel(
        duplicates.flag_duplicates_by_name(
            layers.account_lifecycles(), settings, ranking=None
        )
    )


def time_to_first_trip(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Summarize first-trip counts and time to first trip for deduplicated accounts by signup month, across all years.

    ``snapshot_date`` defaults to the day before the run. The result is empty if that date has no snapshot.
    """
    source = open_source(spark, data_dir)
    Views(source, settings).publish(["all_accounts", "all_accounts_judged"])
    snapshot = source.snapshots(FULL_FEED).where(
        col("snapshot_date") == (snapshot_date or settings.yesterday)
    )
    non_test_accounts = identity.with_identity(
        accounts.with_plan(snapshot), settings
    ).where("NOT is_test")
    flagged_accounts = duplicates.flag_duplicates_by_key(
        non_test_accounts, settings, ranking=None
    )
    return acquisition.summarize_first_trips(
        accounts.with_durations(accounts.with_signup_calendar(flagged_accounts))
    )


def adoption_followup_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List multi-seat companies with no member trips yet, and their possible blockers, for the customer team.

    Only known test, withdrawn and single-seat companies are excluded; those with unknown seats or status are kept.
    """
    views = Views(open_source(spark, data_dir), settings)
    views.publish(["company_details", "company_users", "company_adoption"])
    followup_companies = views.company_adoption.where(
        "NOT (has_expanded OR is_single_seat OR is_test OR is_withdrawn IS TRUE)"
    )
    return followup_companies.select(
        "company_seq",
        "company_code",
        "company_name",
        "plan_name",
        "license_count",
        "is_auto_pay",
        "contract_end_date",
        "days_to_contract_end",
        "has_restricted_logging",
        "stage",
        "days_stuck",
        "is_stalled",
        "invited_but_no_trip",
        "last_trip_date",
        "first_payment_date",
        "users_pending",
        "seat_fill_rate",
        "is_blocked",
        "has_department",
    )

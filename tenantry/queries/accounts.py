"""Reports with one row per account, or per account and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.dates import month_label
from tenantry.jobs import views
from tenantry.plans import accounts
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import FULL_FEED, RECENT_FEED
from tenantry.sources.snapshots import get_latest_snapshots
from tenantry.sources.warehouse import open_source


def account_plan_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the plan, seats, contract terms and test status per account and day in the 90-day feed."""
    source = open_source(spark, data_dir)
    return accounts.with_contract(
        accounts.with_status(
            source.snapshots(RECENT_FEED), source.overrides(), settings
        )
    ).select(
        "snapshot_date",
        "company_code",
        "plan_detail",
        "is_paid",
        "seats",
        "subscribe_status",
        "contract_term",
        "is_prepaid",
        "is_withdrawn",
        "manual_override",
        "is_test",
    )


def signup_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signup source, channel, search keyword and device for each account in the 90-day feed."""
    return accounts.with_attribution(
        get_latest_snapshots(open_source(spark, data_dir).deliveries(RECENT_FEED))
    ).select(
        "company_code",
        "signup_source",
        "signup_channel",
        "signup_keyword",
        "device_class",
    )


def account_usage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distance, usage ratios, days inactive and activity flags for each account in the 90-day feed."""
    return accounts.with_usage(
        open_source(spark, data_dir).snapshots(RECENT_FEED)
    ).select(
        "snapshot_date",
        "company_code",
        "distance_delta",
        "avg_distance_first_5",
        "avg_distance_per_trip",
        "avg_distance_per_user",
        "days_to_first_trip",
        "days_since_signup",
        "days_since_last_trip",
        "days_since_last_login",
        "has_distance",
        "has_first_trip",
        "is_repeat",
        "app_login_flag",
        "trial_flag",
    )


def account_lifecycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first app login, first payment and churn dates, flagging churn before the first trip."""
    return accounts.summarize_lifecycle(
        accounts.with_plan(open_source(spark, data_dir).snapshots(RECENT_FEED))
    ).select(
        "company_code",
        "first_signup",
        month_label("first_signup").alias("signup_month"),
        "first_app_login_date",
        "first_paid_date",
        "churn_date",
        "last_seen_date",
        "days_to_app_login",
        "days_to_paid",
        "days_to_churn",
        "churn_before_activation",
    )


def account_size_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size segments by vehicles, users, trips and distance per account and day in the 90-day feed."""
    segmented = accounts.with_segments(
        open_source(spark, data_dir).snapshots(RECENT_FEED)
    )
    return segmented.select("snapshot_date", "company_code", *accounts.SEGMENTS)


def trailing_trip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's trailing 1-, 7- and 30-day trip counts and 7- and 30-day distance.

    Values are derived from running totals because the feed's daily count misses late-evening trips.
    """
    return accounts.with_trailing_activity(
        open_source(spark, data_dir).snapshots(FULL_FEED)
    ).select(
        "snapshot_date",
        "company_code",
        "trips_1d",
        "trips_7d",
        "trips_30d",
        "distance_7d",
        "distance_30d",
    )


def account_daily_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the dashboard table: all source and derived columns per account and day in the 90-day feed."""
    source = open_source(spark, data_dir)
    return accounts.build_daily_view(
        source.snapshots(RECENT_FEED), source.overrides(), settings
    )


def publish_account_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the 90-day feed's layers as SQL views and return the accounts with a scheduled charge."""
    views.Views(open_source(spark, data_dir), settings).publish(views.ACCOUNT_VIEWS)
    return views.look_up_accounts(spark, booked=True).select(
        "company_code",
        "snapshot_date",
        "is_booking_date",
        "plan_detail",
        "is_test",
        "manual_override",
        "is_excluded",
        "admin_url",
    )

"""Monthly reports on the 90-day feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tenantry.functions.sql import publish
from tenantry.plans import monthly
from tenantry.plans.layers import AccountLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import RECENT_FEED
from tenantry.sources.warehouse import open_source


def month_end_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's state at each month end, with a one-day grace period for signups late on that day."""
    return monthly.month_end_accounts(
        open_source(spark, data_dir).deliveries(RECENT_FEED)
    ).select(
        "ref_month",
        "company_code",
        "ref_date",
        "snapshot_date",
        "is_grace",
        "signup_date",
        "pricing_plan",
        "vehicle_count",
        "user_count",
    )


def monthly_account_base(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each account at each month end as counted or excluded (test, withdrawn, manual or duplicate)."""
    return (
        AccountLayers.open(spark, data_dir, settings)
        .monthly_base()
        .select(
            "ref_month",
            "company_code",
            "signup_month",
            "name_norm",
            "plan_detail",
            "seats",
            "vehicle_count",
            "user_count",
            "group_size",
            "keep_rank",
            "exclude_reason",
            "is_counted",
        )
    )


def monthly_signup_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize counted signups per month and the share paying at month end, and register the result as a view."""
    summary = monthly.signup_summary(
        AccountLayers.open(spark, data_dir, settings).monthly_base(ranked=False)
    )
    return publish(summary.orderBy(desc("ref_month")), "monthly_signup_summary")


def monthly_signups_by_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the monthly summary's signup totals by month-end plan, and register the result as a view."""
    by_plan = monthly.signups_by_plan(
        AccountLayers.open(spark, data_dir, settings).monthly_base(ranked=False)
    )
    return publish(
        by_plan.orderBy(desc("ref_month"), "plan_order"), "monthly_signups_by_plan"
    )


def monthly_excluded_signups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the signups excluded from each monthly report, with a reason and a row number for manual review."""
    return monthly.excluded_signups(
        AccountLayers.open(spark, data_dir, settings).monthly_base()
    )

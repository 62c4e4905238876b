"""Acquisition channel and time-to-first-trip metrics for deduplicated signup cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantry.functions.columns import derive_columns, alias_columns


def summarize_by_channel(latest_accounts: DataFrame) -> DataFrame:
    """Aggregate signups, first trips and paid conversions by signup month, channel and source.

    Expects rows shaped like ``accounts_latest``. Withdrawn accounts are included to avoid survivorship bias.
    """
    eligible_df = latest_accounts.where(
        "signup_date IS NOT NULL AND NOT is_test AND NOT is_excluded"
    )
    attribution_columns = ["signup_channel", "signup_source"]
    return (
        eligible_df.fillna("unknown", attribution_columns)
        .groupBy("signup_month", *attribution_columns)
        .agg(
            *alias_columns(
                signups="count(*)",
                withdrawn="count_if(is_withdrawn)",
                activated="count(first_trip_date_start)",
                paying="count_if(is_paid)",
                ever_paid="count(first_paid_date)",
                paid_seats="sum(if(is_paid, coalesce(seats, 0), 0))",
                conversion_rate="count(first_paid_date) / count(*)",
                avg_days_to_paid="avg(days_to_paid)",
            )
        )
    )


def summarize_first_trips(accounts: DataFrame) -> DataFrame:
    """Aggregate first-trip counts and time to first trip by signup month.

    ``accounts`` is a single day's snapshot with exclusions flagged by company key. The 30-day rate covers only
    accounts at least 30 days old. The exact median keeps one count per distinct number of days, so its
    aggregation state does not grow with the number of accounts.
    """
    eligible_df = accounts.where("signup_date IS NOT NULL AND is_excluded IS NOT TRUE")
    monthly_df = eligible_df.groupBy("signup_month").agg(
        *alias_columns(
            accounts="count(*)",
            without_trip="count_if(days_to_first_trip IS NULL)",
            trip_before_signup="count_if(days_to_first_trip < 0)",
            with_trip="count_if(days_to_first_trip >= 0)",
            median_days="median(if(days_to_first_trip >= 0, days_to_first_trip, NULL))",
            observed_30d="count_if(days_since_signup >= 30)",
            reached_30d="count_if(days_since_signup >= 30 AND days_to_first_trip BETWEEN 0 AND 30)",
        )
    )
    return derive_columns(monthly_df, rate_30d="try_divide(reached_30d, observed_30d)")

"""Monthly signup metrics based on account state at each month end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    trunc,
)

from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.dates import month_label
from tenantry.operators.running import Scan, count, scan_groups
from tenantry.operators.segmented import scan_segments
from tenantry.plans import accounts, duplicates
from tenantry.settings import Settings
from tenantry.sources.snapshots import get_latest_snapshots

# Display order of plans in reports.
PLAN_ORDER = ("premium", "plus", "free", "trial")


def month_end_accounts(deliveries: DataFrame) -> DataFrame:
    """Return each account's row as of ``ref_date``, the last snapshot date of each month.

    Accounts that have left the feed are carried forward. The feed is collected before midnight, so an account
    that signs up late on ``ref_date`` first appears the next day. That row is used and flagged ``is_grace``.

    To avoid joining the full history to the months, it is first reduced to each account's first-day and
    latest rows per month. Each candidate row is then exploded to the month ends for which it is valid.
    """
    month = trunc("snapshot_date", "month")
    # The collected list stays small: one date per calendar month, regardless of feed size.
    ref_dates = (
        deliveries.groupBy(month)
        .agg(F.max("snapshot_date").alias("day"))
        .agg(collect_list("day"))
    )
    candidates = derive_columns(
        get_latest_snapshots(deliveries, month, expr("day(snapshot_date) = 1")),
        _next_date=lead("snapshot_date").over(accounts.account_history_window()),
        _previous_date=lag("snapshot_date").over(accounts.account_history_window()),
    )
    is_effective = "snapshot_date <= day AND (_next_date IS NULL OR day < _next_date)"
    in_grace_period = (
        "_previous_date IS NULL AND snapshot_date = date_add(day, 1)"
        " AND trunc(signup_date, 'month') = trunc(day, 'month')"
    )
    month_ends = derive_columns(
        derive_columns(candidates, _ref_dates=ref_dates.scalar()),
        ref_date=f"explode(filter(_ref_dates, day -> ({is_effective}) OR ({in_grace_period})))",
    ).drop("_next_date", "_previous_date", "_ref_dates")
    return derive_columns(
        month_ends,
        ref_month=month_label("ref_date"),
        is_grace="snapshot_date > ref_date",
    )


def build_account_base(
    month_ends: DataFrame, settings: Settings, ranking: Scan | None = scan_groups
) -> DataFrame:
    """Add ``is_counted`` and the first matching ``exclude_reason`` to month-end rows that have status columns."""
    flagged = duplicates.flag_duplicates_by_name(
        month_ends, settings, "ref_month", ranking=ranking
    )
    exclusion_rules = [
        ("is_test", "test"),
        ("is_withdrawn", "withdrawn"),
        ("manual_override = 'exclude'", "manual"),
        ("is_excluded", "duplicate"),
    ]
    classified = derive_columns(
        flagged,
        signup_month=month_label("signup_date"),
        exclude_reason=first_match(exclusion_rules),
    )
    return derive_columns(classified, is_counted="exclude_reason IS NULL")


def signup_summary(account_base: DataFrame) -> DataFrame:
    """Aggregate counted signups by month, with their paid conversion rate, seats and vehicles."""
    return (
        _filter_signup_month(account_base, counted=True)
        .groupBy("ref_month")
        .agg(
            *alias_columns(
                signup_count="count(*)",
                paid_conversion_rate="count_if(is_paid) / count(*)",
                avg_license_paid="try_divide(sum(if(is_paid, seats, 0)), count_if(is_paid))",
                avg_license_all="sum(seats) / count(*)",
                paid_count="count_if(is_paid)",
                license_total="sum(seats)",
                vehicle_count="sum(vehicle_count)",
            )
        )
    )


def signups_by_plan(account_base: DataFrame) -> DataFrame:
    """Aggregate the accounts in ``signup_summary`` by month and month-end plan."""
    plan_order = array_position(lit(list(PLAN_ORDER)), col("plan_detail")).cast("int")
    return (
        _filter_signup_month(account_base, counted=True)
        .groupBy("ref_month", "plan_detail", plan_order.alias("plan_order"))
        .agg(
            *alias_columns(
                company_count="count(*)",
                license_total="sum(seats)",
                avg_license="sum(seats) / count(*)",
                vehicle_count="sum(vehicle_count)",
                user_count="sum(user_count)",
            )
        )
    )


def excluded_signups(account_base: DataFrame) -> DataFrame:
    """Return the signups excluded from ``signup_summary``, numbered to keep a company's accounts adjacent."""
    output_columns = [
        "company_code",
        "company_name",
        "name_norm",
        "exclude_reason",
        "plan_detail",
        "group_size",
        "keep_rank",
    ]
    excluded = _filter_signup_month(account_base, counted=False).select(
        "ref_month", *output_columns
    )
    sort_columns = ["exclude_reason", "name_norm", "keep_rank"]
    numbered = scan_segments(
        excluded, ["ref_month"], sort_columns, {"list_position": count()}
    )
    return numbered.select("ref_month", "list_position", *output_columns)


def _filter_signup_month(account_base: DataFrame, counted: bool) -> DataFrame:
    """Return the counted or excluded accounts at the end of their signup month.

    Filtering after deduplication allows a new account to be excluded as a duplicate of an older one.
    """
    return account_base.where(f"signup_month = ref_month AND is_counted = {counted}")

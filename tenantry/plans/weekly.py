"""Weekly reports on signups, trials and payments. Null means unknown; 0 means none occurred."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, median, when

from tenantry.functions.columns import (
    derive_columns,
    first_match,
    to_int_flag,
    alias_columns,
)
from tenantry.functions.dates import in_date_range, get_week_start, week_start
from tenantry.operators.calendars import sum_by_week
from tenantry.plans.signups import new_signups
from tenantry.settings import Settings

COHORT_HORIZONS = (7, 14, 28, 56)
CONVERSION_WINDOWS = (14, 30)


def first_signups(
    latest_accounts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count companies, deduplicated by normalized name, by the week of their first signup.

    The date filter is applied after finding the earliest signup; otherwise existing companies would count as new.
    """
    return (
        latest_accounts.where("NOT is_test")
        .groupBy(F.expr("coalesce(nullif(name_norm, ''), company_code)"))
        .agg(*alias_columns(first_signup="min(signup_date)"))
        .where(in_date_range("first_signup", first_day, last_day))
        .groupBy(week_start("first_signup").alias("week_start"))
        .count()
        .selectExpr(
            "week_start",
            "date_add(week_start, 6) AS week_end",
            "count AS new_companies",
        )
    )


def build_funnel(
    companies: DataFrame,
    fleets: DataFrame,
    payments: DataFrame,
    ledger_weeks: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate new signups, trial starts and first payments by the week in which each event occurred.

    ``fleets`` provides vehicle counts for new accounts. ``payments`` must be reconciled and include trial columns.
    """
    signups = _with_vehicle_count(new_signups(companies), fleets).select(
        *alias_columns(
            day="to_date(signup_date)", new_accounts="1", new_vehicles="vehicle_count"
        )
    )
    # Repeat signups on or before the feed's start were classified from its first snapshot, not the day before signup.
    substituted_signups = (
        companies.where("signup_date > first_signup")
        .select(*alias_columns(day="to_date(signup_date)", substituted="1"))
        .where(col("day") <= settings.full_feed_start)
    )
    trials_and_payments = derive_columns(
        payments, is_trial="explode(array(true, false))"
    ).select(
        *alias_columns(
            day="if(is_trial, trial_date, paid_date)",
            trial_accounts=to_int_flag("is_trial"),
            trial_vehicles="if(is_trial, trial_vehicles, 0)",
            paid_accounts=to_int_flag("NOT is_trial"),
            paid_vehicles="if(is_trial, 0, paid_vehicles)",
            trials_converted=to_int_flag("is_trial AND paid_date >= trial_date"),
        )
    )
    weekly_totals = sum_by_week(
        *_funnel_weeks(settings),
        signups,
        trials_and_payments,
        substituted_signups,
        _ledger_coverage_markers(ledger_weeks),
    )
    return derive_columns(
        weekly_totals,
        conversion_rate="try_divide(trials_converted, trial_accounts)",
        is_immature=datediff(lit(settings.report_date), "week_start")
        < settings.funnel_maturity_days,
        is_ledger_week="ledger_marks > 0",
        state_substituted="substituted > 0",
    ).drop("ledger_marks", "substituted")


def build_cohorts(
    companies: DataFrame,
    fleets: DataFrame,
    payments: DataFrame,
    settings: Settings,
    horizons: Sequence[int] = COHORT_HORIZONS,
) -> DataFrame:
    """Aggregate first payments by weekly signup cohort. A horizon is null until it has elapsed for the whole cohort."""
    first_week, last_week = _funnel_weeks(settings)
    signups = new_signups(companies).where(col("signup_date") >= first_week)
    signup_payments = derive_columns(
        _with_vehicle_count(signups, fleets).join(payments, "company_code", "left"),
        day="to_date(signup_date)",
        lag="if(paid_date >= to_date(signup_date), datediff(paid_date, signup_date), NULL)",
    )
    horizon_metrics = {
        f"{metric}_{days}d": (f"if(lag <= {days}, {expr}, 0)", days)
        for days in horizons
        for metric, expr in (("paid", "1"), ("vehicles", "paid_vehicles"))
    }
    events = signup_payments.select(
        "day",
        *alias_columns(accounts="1", vehicles="vehicle_count"),
        *alias_columns(
            **{name: expr for name, (expr, _) in horizon_metrics.items()},
            paid_total=to_int_flag("lag IS NOT NULL"),
        ),
        "lag",
    )
    # An exact median is cheap here: it keeps one counter per distinct lag, and lags are whole days.
    weekly_totals = sum_by_week(
        first_week, last_week, events, lag=median("lag").alias("median_lag_days")
    )
    observed_days = datediff(lit(settings.report_date), "week_start") - 6
    return derive_columns(
        weekly_totals,
        **{
            name: when(observed_days >= days, col(name))
            for name, (_, days) in horizon_metrics.items()
        },
    )


def year_to_date(
    companies: DataFrame,
    payments: DataFrame,
    expansion: DataFrame,
    ledger_weeks: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return weekly metrics for the year to date. A metric is null before the first full week of its source feed.

    ``payments`` must be reconciled for the ``recent`` and ``all`` scopes and include ``bundled_date``.
    """
    signups = new_signups(companies).select(
        *alias_columns(
            day="to_date(signup_date)", new_accounts="1", new_vehicles="vehicle_count"
        )
    )
    recent_feed_metrics = {
        "recent_paid_accounts": to_int_flag("event = 'recent'"),
        "recent_paid_vehicles": "if(event = 'recent', paid_vehicles, 0)",
        "bundled_accounts": to_int_flag("event = 'bundled'"),
    }
    full_feed_metrics = {
        "all_paid_accounts": to_int_flag("event = 'all'"),
        "all_paid_vehicles": "if(event = 'all', paid_vehicles, 0)",
    }
    first_payments = derive_columns(
        payments, event="explode(array(scope, 'bundled'))"
    ).select(
        *alias_columns(
            day="if(event = 'bundled', bundled_date, paid_date)",
            **recent_feed_metrics,
            **full_feed_metrics,
        )
    )
    growth_columns = ("growing_accounts", "vehicles_added", "vehicles_removed")
    weekly_totals = sum_by_week(
        get_week_start(settings.year_start),
        settings.report_week,
        signups,
        first_payments,
        expansion.selectExpr("week_start AS day", *growth_columns),
        _ledger_coverage_markers(ledger_weeks),
    )

    week = col("week_start")
    feed_starts = dict.fromkeys(recent_feed_metrics, settings.recent_feed_start)
    feed_starts |= dict.fromkeys(
        [*full_feed_metrics, *growth_columns], settings.full_feed_start
    )
    outage_ranges = [
        *settings.trial_flag_outages,
        *((day, day) for day in settings.skipped_days),
    ]
    return derive_columns(
        weekly_totals,
        **{name: when(week > start, col(name)) for name, start in feed_starts.items()},
        is_ledger_week="ledger_marks > 0",
        state_substituted=week < get_week_start(settings.full_feed_start),
        is_estimated=first_match(
            [
                (week.between(get_week_start(first_day), last_day), True)
                for first_day, last_day in outage_ranges
            ],
            False,
        ),
    ).drop("ledger_marks")


def fixed_window_conversion(
    lifecycles: DataFrame,
    snapshot_dates: DataFrame,
    windows: Sequence[int] = CONVERSION_WINDOWS,
) -> DataFrame:
    """Compute paid conversion per signup week within fixed windows, to avoid a bias toward older cohorts."""
    paid_count_exprs = {
        f"paid_{days}d": f"count_if(days_to_paid BETWEEN 0 AND {days})"
        for days in windows
    }
    weekly_totals = (
        lifecycles.where("first_signup IS NOT NULL AND NOT is_test")
        .groupBy(week_start("first_signup").alias("week_start"))
        .agg(
            *alias_columns(
                accounts="count(*)",
                ever_paid="count(first_paid_date)",
                **paid_count_exprs,
            )
        )
    )
    latest_snapshot_date = snapshot_dates.agg(F.max("snapshot_date")).scalar()
    return derive_columns(
        weekly_totals, observed_days=datediff(latest_snapshot_date, "week_start") - 6
    ).selectExpr(
        "week_start",
        "accounts",
        "ever_paid",
        "observed_days",
        *(
            f"if(observed_days >= {days}, paid_{days}d, NULL) AS paid_{days}d"
            for days in windows
        ),
        *(
            f"if(observed_days >= {days}, paid_{days}d / accounts, NULL) AS rate_{days}d"
            for days in windows
        ),
    )


def traffic_and_signups(
    impressions: DataFrame, companies: DataFrame, last_week: date, num_weeks: int = 8
) -> DataFrame:
    """Return weekly site visits (measured as search clicks) and new signups through ``last_week``."""
    visits = impressions.select(*alias_columns(day="data_date", visits="clicks"))
    signups = new_signups(companies).select(
        *alias_columns(day="to_date(signup_date)", new_signups="1")
    )
    weekly_totals = sum_by_week(
        last_week - timedelta(weeks=num_weeks - 1), last_week, visits, signups
    )
    return derive_columns(weekly_totals, is_latest=col("week_start") == last_week)


def _funnel_weeks(settings: Settings) -> tuple[date, date]:
    return (
        settings.report_week - timedelta(weeks=settings.funnel_weeks - 1),
        settings.report_week,
    )


def _with_vehicle_count(accounts: DataFrame, fleets: DataFrame) -> DataFrame:
    signups = accounts.select("company_code", "signup_date")
    return signups.join(
        fleets.select("company_code", "vehicle_count"), "company_code", "left"
    )


def _ledger_coverage_markers(ledger_weeks: DataFrame) -> DataFrame:
    return ledger_weeks.select(*alias_columns(day="week_start", ledger_marks="1"))

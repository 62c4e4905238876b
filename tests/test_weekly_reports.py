"""Tests for the funnel, year-to-date and fixed-window reports, using synthetic accounts and hand-computed results."""

from __future__ import annotations

import pytest

from tenantry import Settings
from tenantry.plans import weekly
from tests.helpers import day, make_df, values

WEEKS = ["2023-12-28", "2024-01-04", "2024-01-11", "2024-01-18"]
SETTINGS = Settings(
    report_date=day("2024-01-24"),
    funnel_weeks=4,
    recent_feed_start=day("2024-01-02"),
    full_feed_start=day("2024-01-09"),
    skipped_days=(day("2024-01-17"),),
    trial_flag_outages=(),
)


@pytest.fixture
def companies(spark):
    """A and B sign up on either side of a week boundary, C duplicates A, and D predates the reporting period."""
    wednesday = "2024-01-03T23:59:59"
    thursday = "2024-01-04T00:00:00"
    old_ts = "2023-01-01T00:00:00"
    rows = [
        ("A", wednesday, wednesday, 2),
        ("B", thursday, thursday, None),
        ("C", thursday, wednesday, 9),
    ]
    schema = "company_code string, signup_date timestamp_ntz, first_signup timestamp_ntz, vehicle_count bigint"
    return make_df(spark, schema, [*rows, ("D", old_ts, old_ts, 9)])


@pytest.fixture
def ledger_weeks(spark):
    return make_df(spark, "week_start date", [(WEEKS[2],)])


def test_funnel_assigns_events_to_weeks_by_event_date(spark, companies, ledger_weeks):
    fleets_df = make_df(spark, "company_code string, vehicle_count bigint", [("A", 3)])
    payments_df = make_df(
        spark,
        "trial_date date, trial_vehicles bigint, paid_date date, paid_vehicles bigint",
        [
            ("2024-01-04", 1, "2024-01-17", 4),
            ("2024-01-10", 2, "2024-01-09", 5),
            (None, None, "2024-01-11", 1),
        ],
    )
    count_columns = "new_accounts new_vehicles trial_accounts trial_vehicles paid_accounts paid_vehicles".split()
    rate_and_flag_columns = (
        "conversion_rate",
        "is_immature",
        "is_ledger_week",
        "state_substituted",
    )
    funnel_df = weekly.build_funnel(
        companies, fleets_df, payments_df, ledger_weeks, SETTINGS
    )
    assert values(funnel_df, "week_start", *count_columns, *rate_and_flag_columns) == [
        (WEEKS[0], 1, 3, 0, 0, 0, 0, None, False, False, False),
        (WEEKS[1], 1, 0, 2, 3, 1, 5, 0.5, True, False, True),
        (WEEKS[2], 0, 0, 0, 0, 2, 5, None, True, True, False),
        (WEEKS[3], 0, 0, 0, 0, 0, 0, None, True, False, False),
    ]


def test_year_to_date_metric_is_null_until_feed_covers_full_week(
    spark, companies, ledger_weeks
):
    payments_df = make_df(
        spark,
        "scope string, paid_date date, paid_vehicles bigint, bundled_date date",
        [
            ("recent", "2024-01-03", 9, None),
            ("recent", "2024-01-05", 2, None),
            ("recent", None, None, "2024-01-24"),
        ]
        + [("all", "2024-01-10", 9, None), ("all", "2024-01-11", 4, None)],
    )
    growth_schema = "week_start date, growing_accounts bigint, vehicles_added bigint, vehicles_removed bigint"
    ytd_df = weekly.year_to_date(
        companies,
        payments_df,
        make_df(spark, growth_schema, [(WEEKS[3], 1, 6, 0)]),
        ledger_weeks,
        SETTINGS,
    )
    metric_columns = "new_vehicles recent_paid_vehicles bundled_accounts all_paid_vehicles vehicles_added".split()
    assert values(
        ytd_df,
        "week_start",
        *metric_columns,
        "is_ledger_week",
        "state_substituted",
        "is_estimated",
    ) == [
        (WEEKS[0], 2, None, None, None, None, False, True, False),
        (WEEKS[1], 0, 2, 0, None, None, False, False, False),
        (WEEKS[2], 0, 0, 0, 4, 0, True, False, True),
        (WEEKS[3], 0, 0, 1, 0, 6, False, False, False),
    ]


def test_conversion_is_reported_only_after_window_closes_for_entire_cohort(spark):
    schema = (
        "first_signup date, is_test boolean, first_paid_date date, days_to_paid int"
    )
    accounts = [
        (WEEKS[1], False, "2024-01-18", 14),
        (WEEKS[1], False, "2024-01-19", 15),
        (WEEKS[1], False, None, None),
    ]
    accounts += [
        (WEEKS[1], False, "2024-01-03", -1),
        (WEEKS[1], True, WEEKS[1], 0),
        (WEEKS[2], False, WEEKS[2], 0),
    ]
    snapshot_dates_df = make_df(spark, "snapshot_date date", [("2024-01-24",)])
    assert values(
        weekly.fixed_window_conversion(
            make_df(spark, schema, accounts), snapshot_dates_df
        )
    ) == [
        (WEEKS[1], 4, 3, 14, 1, None, 0.25, None),
        (WEEKS[2], 1, 1, 7, None, None, None, None),
    ]

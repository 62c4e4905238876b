"""Tests for account metrics, deduplication and month-end snapshots using synthetic accounts."""

from __future__ import annotations

from tenantry import DEFAULTS
from tenantry.plans import accounts, duplicates, identity, monthly
from tenantry.queries import accounts as account_reports
from tenantry.queries import plain_sql
from tenantry.sources.rulings import get_latest_overrides
from tests.helpers import (
    assert_same_table,
    collect_by_key,
    make_loaded_snapshots,
    run_duckdb_sql,
    side_table,
    make_snapshot,
    values,
)

DAY = "2024-01-31"


def overrides(spark, *override_rows):
    rulings = [
        {"company_code": code, "verdict": verdict} for code, verdict in override_rows
    ]
    return get_latest_overrides(side_table(spark, "account_rulings", rulings))


def collect_name_exclusions(spark, rows, *override_rows):
    status_df = accounts.with_status(
        make_loaded_snapshots(spark, rows), overrides(spark, *override_rows), DEFAULTS
    )
    return collect_by_key(
        duplicates.flag_duplicates_by_name(status_df, DEFAULTS),
        "company_code",
        "is_excluded",
    )


def make_same_name_snapshot(code, **fields):
    return make_snapshot(
        code, DAY, **{"company_name": "Acme", "user_count": 1, **fields}
    )


def test_distance_delta_ignores_date_gaps_and_is_never_negative(spark):
    totals = {"01": 10, "02": 25, "05": 20, "06": None, "07": 40}
    rows = [
        make_snapshot("A", f"2024-01-{date}", total_distance=total)
        for date, total in totals.items()
    ]
    deltas = collect_by_key(
        accounts.with_usage(make_loaded_snapshots(spark, rows)),
        "snapshot_date",
        "distance_delta",
    )
    assert list(deltas.values()) == [None, 15, 0, None, None]


def test_first_five_average_is_null_for_zero_or_null_trip_count(spark):
    trip_counts = {"A": 2, "B": 10, "C": 0, "D": None}
    rows = [
        make_snapshot(code, DAY, first_5_trips_distance=100, trip_count_total=count)
        for code, count in trip_counts.items()
    ]
    averages = collect_by_key(
        accounts.with_usage(make_loaded_snapshots(spark, rows)),
        "company_code",
        "avg_distance_first_5",
    )
    assert averages == {"A": 50, "B": 20, "C": None, "D": None}


def test_group_with_two_paid_accounts_has_no_exclusions(spark):
    rows = [
        make_same_name_snapshot("A", pricing_plan="PLUS"),
        make_same_name_snapshot("B", pricing_plan="PREMIUM"),
        make_same_name_snapshot("C"),
    ]
    assert collect_name_exclusions(spark, rows) == {"A": False, "B": False, "C": False}


def test_group_with_one_paid_account_excludes_inactive_free_accounts(spark):
    rows = [
        make_same_name_snapshot("A", pricing_plan="PLUS"),
        make_same_name_snapshot("B", trip_count_recent_2w=14),
    ]
    rows += [
        make_same_name_snapshot("C", trip_count_recent_2w=13),
        make_same_name_snapshot("D"),
    ]
    assert collect_name_exclusions(spark, rows) == {
        "A": False,
        "B": False,
        "C": True,
        "D": True,
    }
    keyed_df = identity.with_identity(
        accounts.with_plan(make_loaded_snapshots(spark, rows)), DEFAULTS
    )
    flagged_df = duplicates.flag_duplicates_by_key(keyed_df, DEFAULTS)
    assert collect_by_key(flagged_df, "company_code", "is_excluded") == {
        "A": False,
        "B": False,
        "C": True,
        "D": None,
    }


def test_dedup_breaks_ties_by_lowest_code_and_applies_latest_override(spark):
    rows = [
        make_same_name_snapshot("C"),
        make_same_name_snapshot("B"),
        make_same_name_snapshot("A"),
    ]
    assert collect_name_exclusions(spark, rows, ("B", "exclude"), ("B", "keep")) == {
        "A": False,
        "B": False,
        "C": True,
    }


def test_accounts_with_null_company_key_are_not_grouped(spark):
    rows = [
        make_same_name_snapshot("A", company_name="none", pricing_plan="PLUS"),
        make_same_name_snapshot("B", company_name="none"),
    ]
    flagged_df = duplicates.flag_duplicates_by_key(
        identity.with_identity(
            accounts.with_plan(make_loaded_snapshots(spark, rows)), DEFAULTS
        ),
        DEFAULTS,
    )
    assert (
        values(flagged_df, "group_size", "paid_accounts", "keep_rank", "is_excluded")
        == [(1, 0, 1, False)] * 2
    )


def test_month_end_forward_fills_snapshots_with_one_day_grace_period(spark):
    rows = [
        make_snapshot("late", "2024-02-01", signup_date="2024-01-31 22:30:00"),
        make_snapshot("late", "2024-02-10", signup_date="2024-01-31 22:30:00"),
        make_snapshot("next", "2024-02-01", signup_date="2024-02-01 09:00:00"),
        make_snapshot("gone", "2024-01-10"),
        make_snapshot("both", "2024-01-31", signup_date="2024-01-05 09:00:00"),
        make_snapshot("both", "2024-02-01", signup_date="2024-01-05 09:00:00"),
    ]
    month_end_df = monthly.month_end_accounts(make_loaded_snapshots(spark, rows))
    assert values(
        month_end_df, "ref_date", "company_code", "snapshot_date", "is_grace"
    ) == [
        ("2024-01-31", "both", "2024-01-31", False),
        ("2024-01-31", "gone", "2024-01-10", False),
        ("2024-01-31", "late", "2024-02-01", True),
        ("2024-02-10", "both", "2024-02-01", False),
        ("2024-02-10", "gone", "2024-01-10", False),
        ("2024-02-10", "late", "2024-02-10", False),
        ("2024-02-10", "next", "2024-02-01", False),
    ]


def test_signups_exclude_duplicates_of_old_accounts_and_test_accounts_marked_keep(
    spark,
):
    january_signup = {"signup_date": "2024-01-20 09:00:00"}
    rows = [
        make_same_name_snapshot(
            "old", signup_date="2023-12-01 09:00:00", vehicle_count=9
        ),
        make_same_name_snapshot("new", vehicle_count=1, **january_signup),
        make_same_name_snapshot("test", company_name="테스트", **january_signup),
        make_same_name_snapshot(
            "paid",
            company_name="Bolt",
            pricing_plan="PLUS",
            license_type=6,
            **january_signup,
        ),
        make_same_name_snapshot(
            "free", company_name="Cog", license_type=100, **january_signup
        ),
    ]
    month_end_df = monthly.month_end_accounts(make_loaded_snapshots(spark, rows))
    base_df = monthly.build_account_base(
        accounts.with_status(
            month_end_df, overrides(spark, ("test", "keep")), DEFAULTS
        ),
        DEFAULTS,
    )
    assert values(
        monthly.excluded_signups(base_df),
        "list_position",
        "company_code",
        "exclude_reason",
    ) == [
        (1, "new", "duplicate"),
        (2, "test", "test"),
    ]
    assert values(monthly.signup_summary(base_df)) == [
        ("2024-01", 2, 0.5, 6.0, 3.0, 1, 6, None)
    ]


def test_daily_view_matches_individual_reports(spark, rough_archive):
    daily_view = account_reports.account_daily_view(spark, rough_archive).toArrow()
    latest_rows = daily_view.filter(daily_view["is_latest"])
    rows_by_report = {
        "account_plan_history": daily_view,
        "account_usage_metrics": daily_view,
        "signup_attribution": latest_rows,
    }
    for name, rows in rows_by_report.items():
        expected = run_duckdb_sql(plain_sql.statement(name), rough_archive)
        assert_same_table(rows.select(expected.column_names), expected)
    # Skip signup_month: the view derives it per row, while the lifecycle report uses the earliest signup time.
    lifecycle = run_duckdb_sql(
        plain_sql.statement("account_lifecycle_dates"), rough_archive
    ).drop_columns("signup_month")
    assert_same_table(latest_rows.select(lifecycle.column_names), lifecycle)

"""Tests for trials, first payments and weekly reports, using hand-built account histories."""

from __future__ import annotations

from tenantry import Settings
from tenantry.plans import conversion, search, weekly
from tests.helpers import (
    collect_by_key,
    day,
    make_df,
    make_loaded_snapshots,
    side_table,
    make_snapshot,
    values,
)

START = day("2024-01-04")
SETTINGS = Settings(
    report_date=day("2024-01-24"),
    recent_feed_start=START,
    full_feed_start=START,
    funnel_weeks=3,
)


def make_plan_history(code, plans_by_day, **fields):
    return [
        make_snapshot(code, f"2024-01-{day_of_month:02}", pricing_plan=plan, **fields)
        for day_of_month, plan in plans_by_day.items()
    ]


def empty_test_accounts(spark):
    return make_df(spark, "company_code string", [])


def ledger(spark, *rows):
    defaults = {"status": "Complete", "is_new": "Y", "amount": "10"}
    return conversion.validate_ledger(
        side_table(spark, "payment_ledger", [defaults | row for row in rows])
    )


def test_new_payment_definitions_differ_on_gaps_and_plan_changes(spark):
    rows = make_plan_history(
        "flicker", {4: "PLUS", 5: "FREE", 6: "PLUS"}
    ) + make_plan_history("gap", {4: "FREE", 6: "PLUS"})
    rows += make_plan_history(
        "partner", {6: "PLUS"}, contract_type="계좌", signup_date="2024-01-06 09:00:00"
    )
    snapshots = make_loaded_snapshots(spark, rows)

    new_payments = conversion.new_payments(
        snapshots, day("2024-01-05"), day("2024-01-10"), SETTINGS
    )
    assert collect_by_key(new_payments, "company_code", "previous_plan") == {
        "flicker": "free",
        "gap": "free",
        "partner": "none",
    }
    assert values(conversion.daily_changes(snapshots, SETTINGS), "company_code") == [
        "flicker"
    ]
    repaired_history = conversion.repair_plan_history(
        snapshots, empty_test_accounts(spark), SETTINGS
    )
    assert collect_by_key(
        conversion.first_trial_and_payment(repaired_history, {START}),
        "company_code",
        "paid_kind",
    ) == {
        "flicker": None,
        "gap": "conversion",
        "partner": "bundled",
    }


def test_paid_status_is_inferred_from_account_age_during_trial_flag_outage(spark):
    outage_settings = SETTINGS.using(
        skipped_days=(day("2024-01-16"),),
        trial_flag_outages=((day("2024-01-14"), day("2024-01-15")),),
    )
    rows = make_plan_history(
        "A",
        dict.fromkeys([13, 14, 15, 16], "PREMIUM"),
        signup_date="2024-01-01 23:00:00",
        is_trial_active=True,
    )
    repaired_history = conversion.repair_plan_history(
        make_loaded_snapshots(spark, rows), empty_test_accounts(spark), outage_settings
    )
    assert collect_by_key(repaired_history, "snapshot_date", "in_trial", "is_paid") == {
        "2024-01-13": (True, False),
        "2024-01-14": (None, False),
        "2024-01-15": (None, True),
    }


def test_ledger_overrides_snapshots_in_covered_weeks(spark):
    validated_ledger = ledger(
        spark,
        *(
            {"company_code": code, "pay_date": "2024-01-06"}
            for code in ("B", "C", "old", "unknown")
        ),
        {"company_code": "D", "pay_date": "2024-01-19", "status": "Cancel"},
        {"company_code": "B", "pay_date": "2024-01-12", "amount": "n/a"},
    )
    snapshot_paid_dates = {"A": "2024-01-05", "B": "2024-01-12", "D": "2024-01-20"}
    inferred_payments = make_df(
        spark,
        "scope string, company_code string, paid_date date, paid_vehicles bigint",
        [
            ("young", code, paid_date, 1)
            for code, paid_date in snapshot_paid_dates.items()
        ],
    )
    signup_rows = [*((code, "2024-01-01") for code in "ABCD"), ("old", "2023-10-08")]
    accounts = make_df(spark, "company_code string, signup_date date", signup_rows)
    ledger_payments = conversion.ledger_first_payments(
        validated_ledger, empty_test_accounts(spark), SETTINGS
    )
    reconciled = conversion.reconcile_first_payments(
        inferred_payments,
        ledger_payments,
        conversion.covered_weeks(validated_ledger),
        accounts,
        {"young": 90},
    )
    assert collect_by_key(
        reconciled.where("origin IS NOT NULL"), "company_code", "paid_date", "origin"
    ) == {
        "B": ("2024-01-12", "snapshot"),
        "C": ("2024-01-06", "ledger"),
    }
    assert values(
        conversion.rejected_ledger_lines(validated_ledger), "line_no", "rejection"
    ) == [(6, "bad amount")]


def test_weekly_expansion_reports_gross_fleet_changes(spark):
    fleet_sizes = {4: 5, 5: 8, 6: 6}
    rows = [
        make_snapshot(
            "A", f"2024-01-0{day_of_month}", pricing_plan="PLUS", vehicle_count=size
        )
        for day_of_month, size in fleet_sizes.items()
    ]
    expansion = conversion.weekly_expansion(
        conversion.daily_changes(make_loaded_snapshots(spark, rows), SETTINGS)
    )
    assert values(
        expansion, "growing_accounts", "vehicles_added", "vehicles_removed"
    ) == [(1, 3, 2)]


def test_cohort_metrics_are_null_for_incomplete_windows_and_zero_for_empty_weeks(spark):
    companies = make_df(
        spark,
        "company_code string, signup_date date, first_signup date",
        [(code, START, START) for code in "ABC"],
    )
    payment_rows = [
        ("A", "2024-01-11", 2),
        ("B", "2024-01-18", 3),
        ("C", "2024-01-03", 9),
    ]
    payments = make_df(
        spark, "company_code string, paid_date date, paid_vehicles bigint", payment_rows
    )
    fleets = make_df(spark, "company_code string, vehicle_count bigint", [("A", 4)])
    metric_columns = (
        "accounts",
        "vehicles",
        "paid_7d",
        "paid_14d",
        "vehicles_14d",
        "paid_28d",
        "median_lag_days",
    )
    assert collect_by_key(
        weekly.build_cohorts(companies, fleets, payments, SETTINGS),
        "week_start",
        *metric_columns,
    ) == {
        "2024-01-04": (3, 4, 1, 2, 5, None, 10.5),
        "2024-01-11": (0, 0, 0, None, None, None, None),
        "2024-01-18": (0, 0, None, None, None, None, None),
    }


def test_search_ctr_is_ratio_of_sums_and_yoy_handles_missing_months(spark):
    rows = [
        ("2022-03-05", 9, 9),
        ("2023-02-01", 2, 50),
        ("2024-02-01", 1, 10),
        ("2024-02-29", 0, 90),
        ("2024-03-01", 1, 0),
    ]
    impressions = make_df(
        spark,
        "data_date date, clicks bigint, impressions bigint",
        [*rows, (None, 1, 1)],
    )
    monthly_metrics = search.year_over_year(
        impressions.selectExpr("*", "0 AS sum_position")
    )
    assert collect_by_key(monthly_metrics, "year_month", "ctr", "clicks_yoy") == {
        None: (1.0, None),
        "2022-03": (1.0, None),
        "2023-02": (0.04, None),
        "2024-02": (0.01, -0.5),
        "2024-03": (None, None),
    }

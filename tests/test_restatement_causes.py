"""Tests for attributing differences between published and recomputed signup reports to their causes."""

from __future__ import annotations

from collections import Counter

from tenantry.plans.signups import restatement_causes
from tenantry.queries import signups
from tests.helpers import collect_by_key, list_data_files, day, make_df, values

COLUMNS = "company_code string, company_key string, signup_date date, first_trip_date_start date, is_test boolean"
MEASURES = {
    "new": "new_companies",
    "returning": "returning_accounts",
    "duplicate": "duplicate_accounts",
}


def make_account(code, key=None, signup="2024-01-05", **fields):
    return {
        "company_code": code,
        "company_key": key,
        "signup_date": signup,
        "is_test": False,
        **fields,
    }


def test_identifies_each_cause_and_omits_unchanged_accounts(spark):
    unchanged = [make_account("steady"), make_account("elder", "K", "2023-01-01")]
    published = [
        *unchanged,
        make_account("gone"),
        make_account("staff"),
        make_account("moved"),
        make_account("linked"),
        make_account("renamed", "X"),
        make_account("idle", "L", "2023-01-01"),
        make_account("later", "L"),
    ]
    recomputed = [
        *unchanged,
        make_account("late"),
        make_account("staff", "K", is_test=True),
        make_account("moved", "Z", "2024-01-11"),
        make_account("linked", "K"),
        make_account("renamed", "Y"),
        make_account("later", "L"),
        make_account("idle", "L", "2023-01-01", first_trip_date_start="2023-06-01"),
        make_account("newer", signup="2024-02-01"),
    ]
    input_dfs = (make_df(spark, COLUMNS, rows) for rows in (published, recomputed))
    causes_df = restatement_causes(*input_dfs, day("2024-01-04"), day("2024-01-31"))
    assert collect_by_key(causes_df, *causes_df.columns) == {
        "gone": ("2024-01-04", "new", None, None, "removed"),
        "late": (None, None, "2024-01-04", "new", "appeared"),
        "staff": ("2024-01-04", "new", None, None, "test_changed"),
        "moved": ("2024-01-04", "new", "2024-01-11", "new", "signup_changed"),
        "linked": ("2024-01-04", "new", "2024-01-04", "duplicate", "key_changed"),
        "later": (
            "2024-01-04",
            "duplicate",
            "2024-01-04",
            "returning",
            "priors_changed",
        ),
    }


def test_causes_reconcile_with_report_diff_and_preserve_published_files(
    spark, rough_archive, warehouse
):
    diff_df = signups.frozen_report_diff(
        spark, rough_archive, warehouse_dir=warehouse.root
    ).fillna(0)
    files_before = list_data_files(warehouse.root)
    causes_df = signups.signup_restatement_causes(
        spark, rough_archive, warehouse_dir=warehouse.root
    )
    net_changes = Counter()
    for side, sign in (("published", -1), ("recomputed", 1)):
        for week, signup_class in values(
            causes_df.dropna(subset=f"{side}_week"), f"{side}_week", f"{side}_class"
        ):
            net_changes.update(
                {(week, "accounts"): sign, (week, MEASURES[signup_class]): sign}
            )
    expected = values(
        diff_df, "week_start", "measure", "recomputed_value - published_value"
    )
    assert (
        net_changes
        == Counter({(week, measure): change for week, measure, change in expected})
        != Counter()
    )
    assert files_before < list_data_files(warehouse.root)

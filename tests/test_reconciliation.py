"""Tests for cross-source reconciliation and column profiling against hand-computed results."""

from __future__ import annotations

import pytest

from tenantry.operators.profiling import profile_columns
from tenantry.plans import reconciliation
from tenantry.queries.feed_checks import snapshot_column_profile
from tenantry.sources.schemas import COMPANY, TRIP, USER
from tests.helpers import day, make_df, make_loaded_snapshots, make_snapshot, values

FIRST, SECOND = "2024-05-02", "2024-05-03"


def make_trip(company_seq, trip_date, **fields):
    return {
        "company_seq": company_seq,
        "trip_date": trip_date,
        "distance": 10,
        "is_deleted": False,
        **fields,
    }


def test_trip_totals_accumulate_across_companies_sharing_a_code(spark):
    companies = [
        (1, "A", "2020-01-01"),
        (2, "A", "2030-01-01"),
        (3, "B", f"{SECOND} 23:00:00"),
        (4, "C", None),
    ]
    trips = [
        make_trip(1, "2021-01-01"),
        make_trip(2, SECOND),
        make_trip(1, "2024-05-04"),
        make_trip(1, FIRST, is_deleted=None, merge_parent_seq=7),
        make_trip(1, SECOND, merge_parent_seq=7, overlap_state="REJECT"),
        make_trip(1, SECOND, merge_parent_seq=0, overlap_state="REJECT"),
    ]
    snapshots = [
        make_snapshot("A", FIRST, trip_count_total=1, total_distance=10),
        make_snapshot("A", SECOND, trip_count_total=5),
        make_snapshot("C", SECOND, trip_count_total=0),
        make_snapshot("D", FIRST, trip_count_total=0, total_distance=0),
    ]
    comparison_df = reconciliation.compare_trip_totals(
        make_df(
            spark,
            "company_seq bigint, company_code string, signup_date timestamp_ntz",
            companies,
        ),
        make_df(spark, TRIP.columns, trips),
        make_loaded_snapshots(spark, snapshots),
        day(FIRST),
        day(SECOND),
    )
    assert values(comparison_df) == [
        (FIRST, "A", 2, 1, 10, 1, 0, 0, 1, 10, 0, 0, "match"),
        (FIRST, "D", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "snapshot_only"),
        (SECOND, "A", 2, 2, 20, 1, 1, 1, 5, None, -3, None, "differs"),
        (SECOND, "B", 1, 0, 0, 0, 0, 0, None, None, None, None, "source_only"),
        (SECOND, "C", 1, 0, 0, 0, 0, 0, 0, None, 0, None, "unknown"),
    ]


def test_payments_match_only_within_a_covered_week(spark):
    plan_changes = [
        ("A", "2024-05-03", 2),
        ("A", "2024-05-06", 3),
        ("B", "2024-05-08", 1),
        ("C", "2024-05-16", 1),
    ]
    changes_df = make_df(
        spark, "company_code string, snapshot_date date, vehicles bigint", plan_changes
    )
    ledger_rows = [("A", "2024-05-04", 70, 4), ("B", "2024-05-09", 30, 1)]
    paid_snapshots = [
        make_snapshot(code, snapshot_date, pricing_plan="PLUS")
        for code, snapshot_date, _ in plan_changes
    ]
    comparison_df = reconciliation.compare_inferred_payments(
        changes_df.selectExpr("*", "'new_paid' AS change_type"),
        make_df(
            spark,
            "company_code string, paid_date date, amount bigint, vehicles bigint",
            ledger_rows,
        ),
        make_df(spark, "week_start date", [("2024-05-02",), ("2024-05-09",)]),
        make_loaded_snapshots(spark, paid_snapshots),
    )
    assert values(comparison_df) == [
        ("2024-05-02", "A", "both", "2024-05-03", 2, "2024-05-04", 4, 70, -1, False),
        (
            "2024-05-02",
            "B",
            "snapshot_only",
            "2024-05-08",
            1,
            None,
            None,
            None,
            None,
            False,
        ),
        ("2024-05-09", "B", "ledger_only", None, None, "2024-05-09", 1, 30, None, True),
    ]


def test_referential_integrity_counts_rows_once_with_duplicate_parent_keys(spark):
    rows_by_table = {
        USER: [{"user_uid": uid} for uid in ("shared", "shared", "own", None)],
        TRIP: [{"user_uid": uid} for uid in ("shared", "own", "Own", "", "", None)],
    }
    checked_tables = (COMPANY, *reconciliation.REFERENCES)
    table_dfs = {
        table: make_df(spark, table.columns, rows_by_table.get(table, []))
        for table in checked_tables
    }
    results = {
        row[:2]: row[2:]
        for row in values(reconciliation.check_referential_integrity(table_dfs))
    }
    assert len(results) == 14
    assert results["trip", "user_uid"] == (6, 1, 2, 3, 2, 1)
    assert results["payment", "company_seq"] == (0, 0, 0, 0, 0, 0)


def test_column_profile_uses_native_type_ordering(spark):
    rows = [
        (1, 9, "a", True, "0987-01-02 03:04:05", None),
        (1, 10, "B", False, "2024-01-01 00:00:00", None),
        (1, None, "　", None, None, None),
        (1, None, "", None, None, None),
    ]
    df = make_df(
        spark,
        "day int, seats bigint, name string, trial boolean, seen timestamp_ntz, gone string",
        rows,
    )
    assert {row[1]: row[2:] for row in values(profile_columns(df, ["day"]))} == {
        "seats": (4, 2, 0, 2, "9", "10", "9", 1),
        "name": (4, 0, 2, 4, "", "　", "", 1),
        "trial": (4, 2, 0, 2, "false", "true", "false", 1),
        "seen": (
            4,
            2,
            0,
            2,
            "0987-01-02 03:04:05",
            "2024-01-01 00:00:00",
            "0987-01-02 03:04:05",
            1,
        ),
        "gone": (4, 4, 0, 0, None, None, None, 0),
    }
    with pytest.raises(TypeError, match="rate"):
        profile_columns(df.selectExpr("day", "0.5D AS rate"), ["day"])


def test_snapshot_profile_filters_by_feed_and_date_range(spark, sample_archive):
    profile_df = snapshot_column_profile(
        spark, sample_archive, ["recent"], day("2026-11-17"), day("2026-11-18")
    )
    column_counts_df = profile_df.groupBy("feed", "snapshot_date").count()
    assert values(column_counts_df) == [
        ("recent", "2026-11-17", 36),
        ("recent", "2026-11-18", 36),
    ]
    with pytest.raises(ValueError, match="feeds"):
        snapshot_column_profile(spark, sample_archive, ["weekly"])

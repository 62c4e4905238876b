"""Tests for snapshot feed data quality checks, using synthetic rows and hand-computed expected values."""

from __future__ import annotations

from tenantry import DEFAULTS
from tenantry.plans import feed_checks as checks
from tenantry.plans.accounts import with_trailing_activity
from tests.helpers import make_df, make_loaded_snapshots, make_snapshot, values


def january_date(day_of_month):
    return f"2024-01-{day_of_month:02}"


def make_full_feed_df(spark, rows):
    return make_loaded_snapshots(spark, rows).selectExpr("*", "'full' AS feed")


def make_counter_snapshot(
    code, day_of_month, total_trips, trips_today=None, distance=None
):
    return make_snapshot(
        code,
        january_date(day_of_month),
        trip_count_total=total_trips,
        trip_count_today=trips_today,
        total_distance=distance,
    )


def test_counters_are_compared_only_with_previous_calendar_day(spark):
    rows = [
        make_counter_snapshot("A", 1, 10, 0, 50),
        make_counter_snapshot("A", 2, 15, 3, 40),
        make_counter_snapshot("A", 4, 1, 1, 1),
    ]
    rows += [
        make_counter_snapshot("B", 1, 9),
        make_counter_snapshot("B", 2, 8, 0, 5),
        make_counter_snapshot("C", 1, 1),
        make_counter_snapshot("C", 2, 99),
    ]
    assert values(checks.audit_counters(make_full_feed_df(spark, rows))) == [
        ("full", january_date(2), 3, 1, 1, 4, 3, 1)
    ]


def test_trailing_activity_is_null_when_lookback_date_is_missing(spark):
    rows = [
        make_counter_snapshot("A", 1, 10, distance=5),
        make_counter_snapshot("A", 2, 8),
        make_counter_snapshot("A", 8, 20, distance=9),
    ]
    rows.append(make_counter_snapshot("A", 10, 30))
    activity = with_trailing_activity(make_loaded_snapshots(spark, rows))
    assert values(activity, "snapshot_date", "trips_1d", "trips_7d", "distance_7d") == [
        (january_date(1), None, None, None),
        (january_date(2), -2, None, None),
        (january_date(8), None, 10, 4),
        (january_date(10), None, None, None),
    ]


def test_completeness_status_precedence_is_missing_then_thin_then_late(spark):
    codes_by_batch = {
        (1, 1): "ABCDD",
        (2, 3): "AB",
        (4, 5): ["A", None],
        (5, 5): "AB",
        (5, 6): "C",
    }
    rows = [
        ("full", january_date(snapshot_day), january_date(upload_day), code)
        for (snapshot_day, upload_day), codes in codes_by_batch.items()
        for code in codes
    ]
    completeness = checks.check_completeness(
        make_df(
            spark, "feed string, snapshot_date date, dt date, company_code string", rows
        )
    )
    assert values(completeness.drop("feed")) == [
        (january_date(1), 5, 4, 0, None, 2, "ok"),
        (january_date(2), 2, 2, 2, 4, 0, "late"),
        (january_date(3), 0, 0, 0, 2, 1, "missing"),
        (january_date(4), 2, 1, 2, 0, 3, "thin"),
        (january_date(5), 3, 3, 1, 1, None, "ok"),
    ]


def test_population_changes_skip_days_without_snapshots(spark):
    days_by_code = {"stays": (1, 2, 4), "returns": (1, 4), "테스트": (2,)}
    snapshots = make_loaded_snapshots(
        spark,
        [
            make_snapshot(code, january_date(day))
            for code, days in days_by_code.items()
            for day in days
        ],
    )
    assert values(checks.population_change(snapshots, snapshots, DEFAULTS)) == [
        (january_date(2), "returns", january_date(1), "vanished", False),
        (january_date(2), "테스트", january_date(1), "appeared", True),
        (january_date(4), "returns", january_date(2), "appeared", False),
        (january_date(4), "테스트", january_date(2), "vanished", True),
    ]


def test_counts_each_row_once_per_anomaly_and_ignores_nulls(spark):
    epoch_time = "1970-01-01 23:59:59"
    signup_time = "2024-01-01 09:00:00"
    rows = [
        make_snapshot(
            "A",
            january_date(2),
            signup_date=signup_time,
            first_trip_date_start=epoch_time,
            last_trip_date_start=epoch_time,
        ),
        make_snapshot(
            "B",
            january_date(2),
            signup_date=signup_time,
            first_trip_date_start=signup_time,
            total_distance=999_999_999,
        ),
        make_snapshot(
            "C",
            january_date(2),
            last_trip_date_start="2024-01-03 00:00:00",
            first_trip_distance=-1,
            total_distance=-1,
        ),
        make_snapshot(
            "D",
            january_date(2),
            last_trip_date_start="2024-01-02 23:59:59",
            last_trip_day_distance=10**9,
        ),
        make_snapshot("E", january_date(2)),
    ]
    assert values(checks.count_value_anomalies(make_full_feed_df(spark, rows))) == [
        ("full", january_date(2), 5, 1, 1, 1, 1, 1)
    ]

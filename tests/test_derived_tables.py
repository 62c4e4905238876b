"""Tests that aggregates and monthly usage match a full recompute and only changed partitions are rebuilt."""

from __future__ import annotations

import pytest

from tenantry import DEFAULTS
from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.monthly_usage import (
    USAGE_COLUMNS,
    read_monthly_usage,
    refresh_monthly_usage,
)
from tenantry.jobs.tallies import AggregateStore
from tenantry.plans.company_daily import AGGREGATE_RULES, merge_aggregates, tally
from tenantry.plans.monthly_usage import usage_by_month
from tenantry.sources.schemas import LOGIN_ADMIN, LOGIN_APP, PURPOSE, TRIP, TRIP_DELETED
from tenantry.sources.table import StoredTable
from tenantry.sources.warehouse import IDS_PER_BLOCK
from tests.helpers import (
    collect_by_key,
    list_data_files,
    day,
    write_landing_rows,
    values,
)

JANUARY, FEBRUARY, MARCH, APRIL = (f"2024-0{month}-01" for month in range(1, 5))


def trip(key, trip_date, company=1, purpose="work", **fields):
    base_fields = {
        "trip_id": key,
        "company_seq": company,
        "trip_date": trip_date,
        "purpose_code": purpose,
    }
    return {
        **base_fields,
        "distance": key % 100,
        "is_deleted": False,
        "is_admin_created": key % 2 == 0,
        **fields,
    }


def make_purpose(key, code, is_business, **fields):
    return {
        "setup_id": key,
        "company_seq": 1,
        "purpose_code": code,
        "is_general_business": is_business,
        **fields,
    }


@pytest.fixture
def merge(warehouse):
    """Return a function that writes rows to the next landing partition as newer versions and merges them."""
    upload_dates = (f"2024-05-{day_of_month:02}" for day_of_month in range(1, 32))

    def land_and_merge(changes):
        upload_date = next(upload_dates)
        for table, rows in changes.items():
            write_landing_rows(
                warehouse,
                table,
                upload_date,
                [{**row, "updated_at": f"{upload_date} 00:00:00"} for row in rows],
            )
        merge_changes(
            warehouse, warehouse.landing, day(upload_date), tables=list(changes)
        )

    return land_and_merge


def test_aggregate_refresh_reads_only_partitions_with_late_moved_or_deleted_trips(
    warehouse, merge, stored_steps
):
    def assert_matches_full_recompute(start_date, end_date):
        expected_df = tally(warehouse.current(TRIP)).where(
            f"trip_date BETWEEN '{start_date}' AND '{end_date}'"
        )
        stored_df = store.covering(day(start_date), [day(end_date)])
        assert (
            values(merge_aggregates(stored_df))
            == values(merge_aggregates(expected_df))
            != []
        )
        assert not any("/tables/trip/" in file for file in stored_df.inputFiles())

    trip_dates = {
        1: "2024-01-05",
        2: "2024-01-20",
        3: "2024-02-10",
        4: "2024-03-10",
        5: "2024-04-02",
        6: "2024-04-20",
    }
    merge(
        {
            TRIP: [
                *map(trip, trip_dates, trip_dates.values()),
                trip(7, None),
                trip(IDS_PER_BLOCK, "2024-03-11", company=2),
            ]
        }
    )
    store = AggregateStore(warehouse, TRIP)
    assert len(store.refresh()) == 6
    assert store.refresh() == set()

    merge({TRIP: [trip(3, "2024-04-01"), trip(8, "2024-04-03", company=2)]})
    merge({TRIP_DELETED: [{"trip_id": IDS_PER_BLOCK}]})
    stored_steps.clear()
    changed_partitions = {f"{FEBRUARY}/0", f"{MARCH}/1", f"{APRIL}/0"}
    assert store.refresh() == changed_partitions
    scanned_files = {
        file.split("/tables/trip/")[1]
        for step in stored_steps
        for file in step.inputFiles()
        if "/trip/" in file
    }
    assert {
        "/".join(segment.split("=")[1] for segment in file.split("/")[:2])
        for file in scanned_files
    } == changed_partitions

    assert_matches_full_recompute("2016-01-01", "2024-04-03")
    assert_matches_full_recompute("2024-01-10", "2024-06-30")


def collect_login_totals(store, table, start_date, end_date):
    stored_df = store.covering(day(start_date), [day(end_date)])
    assert not any(f"/tables/{table.name}/" in file for file in stored_df.inputFiles())
    totals = merge_aggregates(
        stored_df, columns=AGGREGATE_RULES[table].columns
    ).collect()
    return {
        group_key: (str(first_login), str(last_login), login_count)
        for group_key, first_login, last_login, login_count in totals
    }


def test_console_login_aggregates_reflect_corrected_and_moved_attempts(
    warehouse, merge
):
    def make_login_attempt(key, created_at, is_success=True, company=1):
        return {
            "login_id": key,
            "company_seq": company,
            "created_at": created_at,
            "is_success": is_success,
        }

    timestamps = [
        "2024-01-05 08:00:00",
        "2024-02-05 08:00:00",
        "2024-03-05 23:59:59",
        "2024-03-06 00:00:00",
        None,
    ]
    failed_attempts = [
        make_login_attempt(5, timestamps[0], False),
        make_login_attempt(6, timestamps[0], None, company=2),
    ]
    merge(
        {
            LOGIN_ADMIN: [
                *map(make_login_attempt, range(5), timestamps),
                *failed_attempts,
            ]
        }
    )
    store = AggregateStore(warehouse, LOGIN_ADMIN)
    store.refresh()
    assert collect_login_totals(store, LOGIN_ADMIN, "2016-01-01", "2024-03-05") == {
        1: ("2024-01-05", "2024-03-05", 3)
    }

    merge(
        {
            LOGIN_ADMIN: [
                make_login_attempt(1, "2024-04-01 00:00:00", company=2),
                make_login_attempt(3, timestamps[3], False),
            ]
        }
    )
    assert store.refresh() == {f"{FEBRUARY}/0", f"{MARCH}/0", f"{APRIL}/0"}
    assert collect_login_totals(store, LOGIN_ADMIN, "2024-01-06", "2024-05-01") == {
        1: ("2024-03-05", "2024-03-05", 1),
        2: ("2024-04-01", "2024-04-01", 1),
    }


def test_app_login_aggregates_refresh_only_months_with_late_arrivals(warehouse, merge):
    def make_login(key, login_date, uid="kim"):
        return {
            "login_id": key,
            "user_uid": uid,
            "created_at": login_date and f"{login_date} 12:00:00",
        }

    merge(
        {
            LOGIN_APP: [
                make_login(1, "2024-01-05"),
                make_login(2, "2024-01-05"),
                make_login(3, "2024-03-09"),
                make_login(4, None),
            ]
        }
    )
    store = AggregateStore(warehouse, LOGIN_APP)
    assert store.refresh() == {JANUARY, MARCH, None}

    merge(
        {
            LOGIN_APP: [
                make_login(3, "2024-04-01"),
                make_login(5, "2024-01-02"),
                make_login(6, "2024-01-31", "lee"),
            ]
        }
    )
    assert store.refresh() == {JANUARY}
    assert store.refresh() == set()
    assert collect_login_totals(store, LOGIN_APP, "2016-01-01", "2024-03-09") == {
        "kim": ("2024-01-02", "2024-03-09", 4),
        "lee": ("2024-01-31", "2024-01-31", 1),
    }


def test_usage_refresh_overwrites_only_months_affected_by_trip_or_purpose_changes(
    warehouse, merge
):
    initial_trips = [
        trip(1, "2024-01-05"),
        trip(2, "2024-02-05", purpose="errand"),
        trip(3, "2024-03-05"),
    ]
    merge(
        {
            TRIP: initial_trips,
            PURPOSE: [make_purpose(1, "work", True), make_purpose(2, "errand", False)],
        }
    )
    assert refresh_monthly_usage(warehouse) == {JANUARY, FEBRUARY, MARCH}
    january_path = (
        f"{warehouse.table_path('company_monthly_usage')}/event_month={JANUARY}"
    )
    january_files = list_data_files(january_path)

    merge(
        {
            TRIP: [trip(3, "2024-04-05")],
            PURPOSE: [make_purpose(1, "work", True, purpose_name="renamed")],
        }
    )
    assert refresh_monthly_usage(warehouse) == {MARCH, APRIL}
    merge({PURPOSE: [make_purpose(3, "errand", True), make_purpose(4, "unused", True)]})
    assert refresh_monthly_usage(warehouse) == {FEBRUARY}
    assert refresh_monthly_usage(warehouse) == set()

    business_distances = collect_by_key(
        read_monthly_usage(warehouse), "trip_month", "business_distance"
    )
    assert business_distances == {"2024-01": 1, "2024-02": 2, "2024-04": 3}
    assert january_files and list_data_files(january_path) == january_files
    refresh_monthly_usage(
        warehouse, DEFAULTS.using(event_history_start=day("2024-02-06"))
    )
    assert values(read_monthly_usage(warehouse), "trip_month") == ["2024-04"]


def test_month_written_by_interrupted_refresh_is_rebuilt_after_change_is_reverted(
    warehouse, merge, monkeypatch
):
    def fail_after_write(table, *args):
        original_replace(table, *args)
        raise OSError("stopped on purpose")

    original_replace = StoredTable.replace
    merge({TRIP: [trip(1, "2024-01-05")], PURPOSE: [make_purpose(1, "work", True)]})
    refresh_monthly_usage(warehouse)
    merge({PURPOSE: [make_purpose(1, "work", False)]})
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "replace", fail_after_write)
        refresh_monthly_usage(warehouse)
    assert values(read_monthly_usage(warehouse), "business_distance") == [0]

    merge({PURPOSE: [make_purpose(1, "work", True)]})
    refresh_monthly_usage(warehouse)
    assert values(read_monthly_usage(warehouse), "business_distance") == [1]


def test_computes_monthly_usage_metrics(warehouse, merge):
    trips = [
        trip(
            1,
            "2024-01-31",
            user_uid="kim",
            vehicle_seq=1,
            oil_amount=5,
            gps_distance=1,
            approval_status="N",
        ),
        trip(
            2,
            "2024-01-31",
            user_uid="kim",
            toll_amount=-2,
            driving_type="beacon",
            connected_car_save="H",
        ),
        trip(
            3,
            "2024-01-01",
            purpose=None,
            user_uid="lee",
            vehicle_seq=1,
            distance=-10,
            is_admin_created=None,
        ),
        trip(4, "2024-01-02", merge_parent_seq=1),
        trip(5, "2024-01-02", company=None),
        trip(6, "2015-12-31"),
    ]
    merge({TRIP: trips, PURPOSE: [make_purpose(1, "work", True)]})
    usage = usage_by_month(
        warehouse.current(TRIP), warehouse.current(PURPOSE), day("2016-01-01")
    )
    assert values(usage, *USAGE_COLUMNS) == [
        (1, "2024-01", 3, 2, 2, 1, -7, 3, 3, 1, 1, 1, 1, 1, 1)
    ]

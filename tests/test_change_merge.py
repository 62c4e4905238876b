"""Tests for change feed merges: versioning, cross-partition updates, tombstones, reruns and failures."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from tenantry.jobs.change_merge import merge_changes, build_merge_report
from tenantry.sources.schemas import (
    CHANGE_TABLES,
    LOGIN_APP,
    PAYMENT,
    TRIP,
    TRIP_DELETED,
    USER,
)
from tenantry.sources.warehouse import IDS_PER_BLOCK
from tests.helpers import (
    collect_by_key,
    list_data_files,
    day,
    make_df,
    write_landing_rows,
    get_shuffle_partitionings,
    values,
)

FIRST = "2024-05-01"
SECOND = "2024-05-02"
THIRD = "2024-05-03"
TRIP_TABLES = (TRIP, TRIP_DELETED)


def version(hour):
    return hour and f"2024-04-30T{hour:02}:00:00"


def make_trip(trip_id, trip_date, hour=1, is_deleted=False):
    return {
        "trip_id": trip_id,
        "trip_date": trip_date,
        "updated_at": version(hour),
        "is_deleted": is_deleted,
    }


def run_merge(warehouse, tables, start_dt, end_dt=None):
    entries = merge_changes(
        warehouse, warehouse.landing, day(start_dt), end_dt and day(end_dt), tables
    )
    return {
        entry.table_name: (entry.status, entry.inserted_rows, entry.updated_rows)
        for entry in entries
    }


@pytest.mark.parametrize(
    "batches",
    [
        [(FIRST, THIRD)],
        [(FIRST, FIRST), (SECOND, THIRD)],
        [(FIRST, SECOND), (THIRD, THIRD), (FIRST, THIRD)],
    ],
    ids=["at once", "first folder apart", "replayed"],
)
def test_upsert_requires_strictly_newer_version_regardless_of_batching(
    warehouse, batches
):
    versions = {
        1: (5, 4, 4),
        2: (5, 5, 5),
        3: (5, None, 6),
        4: (None, 6, 7),
        5: (5, 7, 7),
    }
    for upload_index, dt in enumerate((FIRST, SECOND, THIRD)):
        rows = [
            {
                "payment_id": key,
                "amount": upload_index,
                "updated_at": version(hours[upload_index]),
            }
            for key, hours in versions.items()
        ]
        write_landing_rows(warehouse, PAYMENT, dt, rows * 2)
    for start_dt, end_dt in batches:
        run_merge(warehouse, [PAYMENT], start_dt, end_dt)
    assert collect_by_key(warehouse.current(PAYMENT), "payment_id", "amount") == {
        1: 0,
        2: 0,
        3: 2,
        4: 0,
        5: 1,
    }


@pytest.mark.parametrize(
    "arrival", [(THIRD, SECOND, FIRST), (SECOND, THIRD, FIRST), (FIRST, THIRD, SECOND)]
)
def test_tied_and_null_versions_resolve_independently_of_arrival_order(
    warehouse, arrival
):
    histories = list(product([None, 5, 6], repeat=3))
    for upload_index, dt in enumerate((FIRST, SECOND, THIRD)):
        rows = [
            {
                "payment_id": key,
                "amount": upload_index,
                "updated_at": version(hours[upload_index]),
            }
            for key, hours in enumerate(histories)
        ]
        write_landing_rows(warehouse, PAYMENT, dt, rows)
    for dt in arrival:
        run_merge(warehouse, [PAYMENT], dt)
    expected_amounts = [
        hours.index(max(filter(None, hours))) if hours[0] else 0 for hours in histories
    ]
    assert collect_by_key(warehouse.current(PAYMENT), "payment_id", "amount") == dict(
        enumerate(expected_amounts)
    )


def test_one_update_per_month_rewrites_only_affected_files(warehouse):
    months = (1, 2, 3)
    trips = [
        make_trip(block * IDS_PER_BLOCK + month, f"2024-0{month}-15")
        for block in range(5)
        for month in months
    ]
    write_landing_rows(warehouse, TRIP, FIRST, trips)
    write_landing_rows(
        warehouse,
        TRIP,
        SECOND,
        [
            make_trip(month * IDS_PER_BLOCK + month, f"2024-0{month}-16", 2)
            for month in months
        ],
    )
    run_merge(warehouse, TRIP_TABLES, FIRST)
    files_before = list_data_files(warehouse.change_table(TRIP).path)
    assert run_merge(warehouse, TRIP_TABLES, SECOND)["trip"] == ("SUCCESS", 0, 3)
    assert (
        len(files_before),
        len(files_before & list_data_files(warehouse.change_table(TRIP).path)),
    ) == (15, 12)
    assert warehouse.current(TRIP).count() == 15


def test_moves_trip_between_partitions_without_rewriting_others(warehouse):
    write_landing_rows(
        warehouse,
        TRIP,
        FIRST,
        [
            make_trip(1, "2024-01-15"),
            make_trip(2, "2024-02-15"),
            make_trip(3, None),
            make_trip(4, "2024-03-15"),
        ],
    )
    write_landing_rows(
        warehouse,
        TRIP,
        SECOND,
        [
            make_trip(1, "2024-03-01", 2),
            make_trip(2, "2024-04-01", 1),
            make_trip(3, "2024-03-02", 2),
        ],
    )
    run_merge(warehouse, TRIP_TABLES, FIRST)
    february_path = f"{warehouse.change_table(TRIP).path}/event_month=2024-02-01"
    files_before = list_data_files(february_path)

    assert run_merge(warehouse, TRIP_TABLES, SECOND)["trip"] == ("SUCCESS", 0, 2)
    assert run_merge(warehouse, TRIP_TABLES, SECOND)["trip"] == ("EMPTY", 0, 0)
    assert run_merge(warehouse, TRIP_TABLES, THIRD)["trip"] == ("EMPTY", 0, 0)
    expected_dates = {
        1: "2024-03-01",
        2: "2024-02-15",
        3: "2024-03-02",
        4: "2024-03-15",
    }
    assert (
        collect_by_key(warehouse.current(TRIP), "trip_id", "trip_date")
        == expected_dates
    )
    assert files_before and list_data_files(february_path) == files_before


def test_tombstones_soft_delete_trips_regardless_of_arrival_order(warehouse):
    write_landing_rows(
        warehouse,
        TRIP,
        FIRST,
        [
            make_trip(1, "2024-01-15"),
            make_trip(2, "2024-02-15", is_deleted=None),
            make_trip(5, "2024-02-15"),
        ],
    )
    write_landing_rows(
        warehouse,
        TRIP_DELETED,
        SECOND,
        [{"trip_id": trip_id} for trip_id in (1, 2, 3, 4)],
    )
    write_landing_rows(
        warehouse,
        TRIP,
        THIRD,
        [make_trip(1, "2024-01-15", 2), make_trip(3, "2024-03-15")],
    )
    run_merge(warehouse, TRIP_TABLES, FIRST)
    assert run_merge(warehouse, [TRIP_DELETED], SECOND) == {
        "trip_deleted": ("SUCCESS", 4, 0),
        "trip": ("EMPTY", 0, 0),
    }
    assert collect_by_key(warehouse.current(TRIP), "trip_id", "is_deleted") == {
        1: True,
        2: None,
        5: False,
    }
    run_merge(warehouse, TRIP_TABLES, THIRD)
    assert collect_by_key(warehouse.current(TRIP), "trip_id", "is_deleted") == {
        1: True,
        2: None,
        3: True,
        5: False,
    }


def test_rerun_deduplicates_trip_across_partitions(spark, warehouse):
    write_landing_rows(warehouse, TRIP, FIRST, [make_trip(1, "2024-01-15")])
    write_landing_rows(warehouse, TRIP, SECOND, [make_trip(1, "2024-02-15", 2)])
    run_merge(warehouse, TRIP_TABLES, FIRST)
    table = warehouse.change_table(TRIP)
    table.append(make_df(spark, table.columns, [make_trip(1, "2024-02-15", 2)]))
    run_merge(warehouse, TRIP_TABLES, SECOND)
    assert values(warehouse.current(TRIP), "trip_date") == ["2024-02-15"]


def test_app_logins_are_append_only(warehouse):
    write_landing_rows(
        warehouse,
        LOGIN_APP,
        FIRST,
        [{"login_id": 1, "device_id": "first", "created_at": version(1)}],
    )
    write_landing_rows(
        warehouse,
        LOGIN_APP,
        SECOND,
        [
            {"login_id": 1, "device_id": "edit", "updated_at": version(9)},
            {"login_id": 2},
        ],
    )
    run_merge(warehouse, [LOGIN_APP], FIRST)
    files_before = list_data_files(warehouse.change_table(LOGIN_APP).path)
    assert run_merge(warehouse, [LOGIN_APP], SECOND) == {"login_app": ("SUCCESS", 1, 0)}
    assert run_merge(warehouse, [LOGIN_APP], FIRST, SECOND) == {
        "login_app": ("EMPTY", 0, 0)
    }
    assert collect_by_key(warehouse.current(LOGIN_APP), "login_id", "device_id") == {
        1: "first",
        2: None,
    }
    assert files_before < list_data_files(warehouse.change_table(LOGIN_APP).path)


def test_missing_landing_partitions_report_empty_for_every_table(warehouse):
    entries = merge_changes(
        warehouse, warehouse.landing, day(FIRST), tables=list(CHANGE_TABLES.values())
    )
    assert values(build_merge_report(warehouse, entries)) == [
        (name, "EMPTY", 0, 0, 0, None) for name in sorted(CHANGE_TABLES)
    ]
    assert warehouse.run_log.read().count() == len(CHANGE_TABLES)


def test_failure_is_logged_once_without_table_name(warehouse):
    write_landing_rows(warehouse, PAYMENT, FIRST, [{"payment_id": 1}])
    # Write a corrupt Parquet file to force a read failure.
    corrupt_dir = Path(warehouse.landing.folder(USER, day(FIRST)))
    corrupt_dir.mkdir(parents=True)
    (corrupt_dir / "part.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="part.parquet"):
        run_merge(warehouse, [USER, PAYMENT], FIRST)
    assert values(warehouse.run_log.read(), "status", "table_name") == [("FAIL", None)]

    write_landing_rows(warehouse, USER, FIRST, [{"user_id": 1}])
    run_merge(warehouse, [USER, PAYMENT], FIRST)
    assert [warehouse.current(table).count() for table in (USER, PAYMENT)] == [1, 1]


def make_trips_in_blocks(offsets, trip_date, hour=1):
    return [
        make_trip(block * IDS_PER_BLOCK + offset, trip_date, hour)
        for block in range(5)
        for offset in offsets
    ]


def test_rewrite_uses_one_shuffle_and_writes_one_file_per_partition(
    large_warehouse, stored_steps
):
    table = large_warehouse.change_table(TRIP)
    table.append(
        make_df(
            table.spark,
            table.columns,
            [*make_trips_in_blocks(range(4), "2024-01-15"), make_trip(None, None)],
        )
    )
    write_landing_rows(
        large_warehouse, TRIP, SECOND, make_trips_in_blocks([0, 4], "2024-02-15", 2)
    )
    write_landing_rows(
        large_warehouse,
        TRIP_DELETED,
        SECOND,
        [{"trip_id": IDS_PER_BLOCK + offset} for offset in (0, 1, 9)],
    )
    assert run_merge(large_warehouse, TRIP_TABLES, SECOND)["trip"] == ("SUCCESS", 5, 5)

    rewrite_df = [
        df
        for df in stored_steps
        if {"event_month", "is_merge_parent"} <= set(df.columns)
    ][-1]
    assert len(get_shuffle_partitionings(rewrite_df, "company_seq")) == 1
    assert values(
        large_warehouse.current(TRIP).groupBy("trip_date", "is_deleted").count()
    ) == [
        (None, False, 1),
        ("2024-01-15", False, 14),
        ("2024-01-15", True, 1),
        ("2024-02-15", False, 9),
        ("2024-02-15", True, 1),
    ]
    assert len(list_data_files(table.path)) == 11

"""Tests for snapshot feed loads: row counts, reruns, corrections and failures."""

from __future__ import annotations

from pathlib import Path

import pytest

from tenantry.jobs import legacy
from tenantry.jobs.snapshot_load import count_changes_by_day, load_snapshots
from tenantry.sources.schemas import (
    FULL_FEED,
    LEGACY_FEED,
    LEGACY_DETAIL_COLUMNS,
    RECENT_FEED,
)
from tests.helpers import (
    collect_by_key,
    list_data_files,
    day,
    make_df,
    write_landing_rows,
    get_shuffle_partitionings,
    make_snapshot,
    values,
)

FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-01-03"


def load(warehouse, start_date, end_date=None, feed=RECENT_FEED):
    return load_snapshots(
        warehouse, warehouse.landing, feed, day(start_date), end_date and day(end_date)
    )


def get_load_outcome(result):
    return (
        result.entry.status,
        result.entry.inserted_rows,
        result.entry.updated_rows,
        result.entry.rejected_rows,
    )


def collect_vehicle_counts(warehouse):
    return values(
        warehouse.snapshots(RECENT_FEED),
        "snapshot_date",
        "company_code",
        "vehicle_count",
    )


def test_later_landing_partition_upserts_without_deleting(warehouse):
    write_landing_rows(
        warehouse,
        RECENT_FEED,
        FIRST,
        [
            make_snapshot("A", FIRST, vehicle_count=1),
            make_snapshot("B", FIRST, vehicle_count=2),
        ],
    )
    write_landing_rows(
        warehouse,
        RECENT_FEED,
        SECOND,
        [*(make_snapshot(code, FIRST) for code in "BCC"), make_snapshot(None, SECOND)],
    )
    assert get_load_outcome(load(warehouse, FIRST)) == ("SUCCESS", 2, 0, 0)

    correction = load(warehouse, SECOND)
    assert get_load_outcome(correction) == ("EMPTY", 1, 1, 1)
    assert values(correction.rejected, "snapshot_date") == [SECOND]
    assert values(count_changes_by_day(warehouse, RECENT_FEED, correction)) == [
        (FIRST, 2, 1, 1, 3, 1)
    ]

    assert get_load_outcome(load(warehouse, FIRST)) == ("SUCCESS", 0, 2, 0)
    assert collect_vehicle_counts(warehouse) == [
        (FIRST, "A", 1),
        (FIRST, "B", None),
        (FIRST, "C", None),
    ]


def test_reloading_corrected_partition_overwrites_previous_rows(warehouse):
    for sequence_id, count in (("9", 1), ("10", 7)):
        write_landing_rows(
            warehouse,
            RECENT_FEED,
            FIRST,
            [make_snapshot("A", FIRST, sequence_id=sequence_id, vehicle_count=count)],
        )
        load(warehouse, FIRST)
    assert collect_vehicle_counts(warehouse) == [(FIRST, "A", 7)]


def test_load_reads_only_partitions_in_range_and_leaves_others_untouched(warehouse):
    for upload_date in (FIRST, SECOND):
        write_landing_rows(
            warehouse, RECENT_FEED, upload_date, [make_snapshot("A", upload_date)]
        )
    # Write a deliberately corrupt file. Only a load that covers its date should read it.
    corrupt_dir = Path(warehouse.landing.folder(RECENT_FEED, day(THIRD)))
    corrupt_dir.mkdir()
    (corrupt_dir / "part.parquet").write_text("not parquet")

    load(warehouse, FIRST)
    files_before = list_data_files(warehouse.snapshot_table(RECENT_FEED).path)
    assert get_load_outcome(load(warehouse, SECOND)) == ("SUCCESS", 1, 0, 0)
    assert files_before < list_data_files(warehouse.snapshot_table(RECENT_FEED).path)

    with pytest.raises(Exception, match="part.parquet"):
        load(warehouse, FIRST, THIRD)
    assert get_load_outcome(load(warehouse, "2024-01-04")) == ("EMPTY", 0, 0, 0)
    recent_runs = warehouse.run_log.recent(day("2024-01-08")).collect()
    assert [(str(row.target_date), row.status) for row in recent_runs] == [
        ("2024-01-04", "EMPTY"),
        (THIRD, "FAIL"),
        (SECOND, "SUCCESS"),
    ]
    assert "part.parquet" in recent_runs[1].error_message
    assert len(collect_vehicle_counts(warehouse)) == 2


def test_load_rejects_missing_dt_and_reversed_range(warehouse):
    with pytest.raises(ValueError, match="needs a dt"):
        load_snapshots(warehouse, warehouse.landing, RECENT_FEED, None)
    with pytest.raises(ValueError, match="ends before"):
        load(warehouse, SECOND, FIRST)


def test_load_applies_feed_schema_and_keeps_lexicographic_max_sequence_id(warehouse):
    rows = [
        make_snapshot("A", FIRST, sequence_id="10"),
        make_snapshot("A", FIRST, sequence_id="9", is_churned=2, signup_date="bad"),
    ]
    for feed, expected_churned in ((RECENT_FEED, True), (FULL_FEED, 2)):
        write_landing_rows(warehouse, feed, FIRST, rows)
        load(warehouse, FIRST, feed=feed)
        stored_df = warehouse.snapshot_table(feed).read().where("loaded_at IS NOT NULL")
        assert values(stored_df, "sequence_id", "is_churned", "signup_date") == [
            ("9", expected_churned, None)
        ]


def test_next_load_recovers_interrupted_partition_swap_once(spark, warehouse):
    write_landing_rows(warehouse, RECENT_FEED, SECOND, [make_snapshot("A", SECOND)])
    load(warehouse, SECOND)
    # Simulate a job killed mid-commit: the first partition is already deleted and the second not yet replaced.
    table = warehouse.snapshot_table(RECENT_FEED)
    staged_df = make_df(
        spark,
        table.columns,
        [
            make_snapshot("A", FIRST),
            make_snapshot("A", SECOND),
            make_snapshot("B", SECOND),
        ],
    )
    staged_df.write.partitionBy("snapshot_date").parquet(
        f"{table.path}/.spark-staging-killed"
    )

    for upload_date, code in ((THIRD, "C"), ("2024-01-04", "D")):
        write_landing_rows(
            warehouse, RECENT_FEED, upload_date, [make_snapshot(code, FIRST)]
        )
        load(warehouse, upload_date)
    stored_rows = values(
        warehouse.snapshots(RECENT_FEED), "snapshot_date", "company_code"
    )
    assert stored_rows == [
        (FIRST, "A"),
        (FIRST, "C"),
        (FIRST, "D"),
        (SECOND, "A"),
        (SECOND, "B"),
    ]


def test_yearly_load_is_idempotent_and_applies_legacy_rules(spark, warehouse, tmp_path):
    rows = [
        make_snapshot(
            "A",
            FIRST,
            total_distance="90",
            user_count=3,
            is_churned=1.0,
            contract_type="계좌",
            company_name="테 스트",
        ),
        make_snapshot(
            "B",
            FIRST,
            total_distance="n/a",
            user_count=3,
            is_churned=2.0,
            company_name="테스트",
        ),
    ]
    path = str(tmp_path / "year.parquet")
    make_df(spark, LEGACY_FEED.columns, rows).write.parquet(path)
    for _ in range(2):
        legacy.load_legacy_year(warehouse, path)
    columns = (
        "avg_distance_per_user",
        "is_churned",
        "subscribe_status",
        "contract_term",
        "is_test",
    )
    assert collect_by_key(spark.table("legacy_accounts"), "company_code", *columns) == {
        "A": (30.0, True, "transfer", "free", False),
        "B": (None, False, None, "free", True),
    }


def test_legacy_detail_load_overwrites_table_and_casts_invalid_values_to_null(
    spark, warehouse, tmp_path
):
    string_schema = dict.fromkeys(LEGACY_DETAIL_COLUMNS, "string")
    valid_row = {
        "signup_date": "2024-01-01 09:00:00",
        "sequence_id": " 7",
        "admin_has_auto_trip_used": "true",
    }
    invalid_row = {
        "signup_date": "2024",
        "sequence_id": "7.5",
        "admin_has_auto_trip_used": "n/a",
    }
    for name, rows in (
        ("earlier", [valid_row]),
        ("later", [valid_row, valid_row, invalid_row]),
    ):
        make_df(spark, string_schema, rows).write.parquet(str(tmp_path / name))
        typed_df = legacy.load_legacy_detail(warehouse, str(tmp_path / name))
    assert dict(typed_df.dtypes) == LEGACY_DETAIL_COLUMNS
    assert values(typed_df, *valid_row) == [
        (None, None, None),
        *[("2024-01-01 09:00:00", 7, True)] * 2,
    ]


def test_backfill_shuffles_once_and_writes_one_file_per_partition(
    large_warehouse, stored_steps
):
    write_landing_rows(
        large_warehouse,
        RECENT_FEED,
        FIRST,
        [make_snapshot(code, FIRST, vehicle_count=1) for code in "ABC"],
    )
    second_batch = [
        make_snapshot(code, snapshot_date, vehicle_count=2)
        for snapshot_date in (FIRST, SECOND, None)
        for code in "BCDD"
    ]
    write_landing_rows(large_warehouse, RECENT_FEED, SECOND, second_batch)
    load(large_warehouse, FIRST)
    backfill = load(large_warehouse, FIRST, SECOND)

    written_dfs = [df for df in stored_steps if "first_loaded_at" in df.columns]
    assert [
        len(get_shuffle_partitionings(df, "company_code")) for df in written_dfs
    ] == [1, 1]
    assert values(count_changes_by_day(large_warehouse, RECENT_FEED, backfill)) == [
        (None, 0, 3, 0, 3, 6),
        (FIRST, 3, 1, 3, 4, 7),
        (SECOND, 0, 3, 0, 3, 6),
    ]
    assert len(list_data_files(large_warehouse.snapshot_table(RECENT_FEED).path)) == 3

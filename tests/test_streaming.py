"""Streaming tests covering late-arriving files, restarts and replayed micro-batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tenantry.sources.run_log import RunLog
from tenantry.sources.schemas import (
    FULL_FEED,
    PAY_SCHEDULE,
    PAYMENT,
    RECENT_FEED,
    TRIP,
    TRIP_DELETED,
)
from tenantry.streaming import ingest, signup_counts
from tenantry.streaming.pacing import TriggerConfig
from tests.helpers import (
    collect_by_key,
    list_data_files,
    write_landing_rows,
    make_snapshot,
    values,
)

FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-01-03"


def test_late_snapshot_file_does_not_overwrite_correction(warehouse):
    def run_stream():
        ingest.ingest_snapshots(
            warehouse, warehouse.landing, FULL_FEED, TriggerConfig(files_per_batch=1)
        ).awaitTermination()

    write_landing_rows(
        warehouse,
        FULL_FEED,
        THIRD,
        [make_snapshot("A", FIRST, vehicle_count=3), make_snapshot(None, THIRD)],
    )
    write_landing_rows(
        warehouse, FULL_FEED, SECOND, [make_snapshot("A", SECOND, vehicle_count=2)]
    )
    run_stream()
    write_landing_rows(
        warehouse,
        FULL_FEED,
        FIRST,
        [make_snapshot("A", FIRST, vehicle_count=1), make_snapshot("B", FIRST)],
    )
    run_stream()
    run_stream()

    assert values(
        warehouse.snapshots(FULL_FEED),
        "snapshot_date",
        "company_code",
        "vehicle_count",
        "source_dt",
    ) == [
        (FIRST, "A", 3, THIRD),
        (FIRST, "B", None, FIRST),
        (SECOND, "A", 2, SECOND),
    ]
    assert collect_by_key(warehouse.run_log.read(), "target_date", "rejected_rows") == {
        FIRST: 0,
        SECOND: 0,
        THIRD: 1,
    }


def test_batch_replay_is_idempotent_after_post_write_failure(warehouse, monkeypatch):
    def run_stream():
        ingest.ingest_changes(
            warehouse, warehouse.landing, [PAYMENT, PAY_SCHEDULE]
        ).awaitTermination()

    def failing_append(*_entries):
        raise OSError("stopped on purpose")

    for table in (PAYMENT, PAY_SCHEDULE):
        write_landing_rows(
            warehouse,
            table,
            FIRST,
            [{"payment_id": 1, "amount": 10, "updated_at": "2023-12-31T09:00:00"}],
        )
    run_stream()
    update = {"amount": 7, "updated_at": "2024-01-01T09:00:00"}
    write_landing_rows(
        warehouse, PAYMENT, SECOND, [{"payment_id": key, **update} for key in (1, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(RunLog, "append", failing_append)
        run_stream()
    run_stream()

    assert collect_by_key(warehouse.current(PAYMENT), "payment_id", "amount") == {
        1: 7,
        2: 7,
    }
    assert collect_by_key(warehouse.current(PAY_SCHEDULE), "payment_id", "amount") == {
        1: 10
    }
    assert set(
        values(warehouse.run_log.read().where(f"target_date = '{SECOND}'"), "status")
    ) == {"EMPTY"}


def test_stream_starts_before_feed_directory_exists(warehouse):
    def run_stream():
        ingest.ingest_changes(
            warehouse, warehouse.landing, [TRIP, TRIP_DELETED]
        ).awaitTermination()

    write_landing_rows(
        warehouse,
        TRIP,
        FIRST,
        [{"trip_id": 1, "trip_date": FIRST, "is_deleted": False}],
    )
    run_stream()
    write_landing_rows(warehouse, TRIP_DELETED, SECOND, [{"trip_id": 1}])
    run_stream()
    assert values(warehouse.current(TRIP), "is_deleted") == [True]


def test_weekly_counts_deduplicate_accounts_across_restarts(warehouse):
    wednesday = "2024-01-03 23:59:59"
    thursday = "2024-01-04 00:00:00"
    uploads = {
        FIRST: [("A", wednesday), ("A", wednesday), (None, wednesday), ("B", "n/a")],
        SECOND: [("A", wednesday), ("A", thursday), ("B", "2023-12-28 00:00:00")],
    }
    for upload_date, rows in uploads.items():
        write_landing_rows(
            warehouse,
            RECENT_FEED,
            upload_date,
            [make_snapshot(code, upload_date, signup_date=ts) for code, ts in rows],
        )
        signup_counts.start_weekly_signup_stream(
            warehouse, warehouse.landing
        ).awaitTermination()
    assert values(signup_counts.read_weekly_signup_counts(warehouse)) == [
        ("2023-12-28", 2, "2023-12-28 00:00:00", wednesday),
        ("2024-01-04", 1, thursday, thursday),
    ]


def test_signup_state_uses_rocksdb_and_recovers_from_changelog(spark, warehouse):
    def ingest_signups(upload_date, **signups):
        write_landing_rows(
            warehouse,
            RECENT_FEED,
            upload_date,
            [
                make_snapshot(code, upload_date, signup_date=ts)
                for code, ts in signups.items()
            ],
        )
        stream = signup_counts.start_weekly_signup_stream(
            warehouse, warehouse.landing, state_partitions=2
        )
        stream.awaitTermination()
        return stream.lastProgress.stateOperators[0]

    original_conf = spark.conf.getAll
    recent_ts = "2024-01-02 09:00:00"
    late_ts = "2015-01-01 09:00:00"
    first_progress = ingest_signups(SECOND, A=recent_ts)
    assert (
        first_progress.numShufflePartitions == 2
        and "rocksdbPutCount" in first_progress.customMetrics
    )
    assert {
        file.suffixes[0]
        for file in Path(warehouse.root).glob("checkpoints/*/state/0/*/1.*")
    } == {".changelog"}
    assert spark.conf.getAll == original_conf

    # Close all state stores to simulate losing every executor.
    spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()
    second_progress = ingest_signups(FIRST, A=recent_ts, B=late_ts)
    assert (second_progress.numRowsTotal, second_progress.numRowsUpdated) == (2, 1)
    counts_df = signup_counts.read_weekly_signup_counts(warehouse)
    assert collect_by_key(counts_df, "week_start", "accounts") == {
        "2015-01-01": 1,
        "2023-12-28": 1,
    }


def test_batch_rewrites_only_weeks_with_new_signups(warehouse):
    def ingest_signups(upload_date, **signups):
        write_landing_rows(
            warehouse,
            RECENT_FEED,
            upload_date,
            [
                make_snapshot(code, upload_date, signup_date=ts)
                for code, ts in signups.items()
            ],
        )
        signup_counts.start_weekly_signup_stream(
            warehouse, warehouse.landing
        ).awaitTermination()
        return list_data_files(f"{warehouse.root}/tables")

    old_ts = "2023-12-01 09:00:00"
    assert ingest_signups(FIRST, A=old_ts) < ingest_signups(
        SECOND, A=old_ts, B="2024-01-02 09:00:00"
    )


def test_running_stream_ingests_new_files(warehouse):
    stream = ingest.ingest_snapshots(
        warehouse, warehouse.landing, FULL_FEED, TriggerConfig(every="200 milliseconds")
    )
    try:
        write_landing_rows(warehouse, FULL_FEED, FIRST, [make_snapshot("A", FIRST)])
        stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert values(warehouse.snapshots(FULL_FEED), "company_code") == ["A"]

"""Tests that compaction preserves all rows, reduces the file count and recovers from interruptions."""

from __future__ import annotations

import dataclasses
from pathlib import Path

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql.functions import expr, trunc

from tenantry.cli import main
from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.compaction import compact, build_login_manifest
from tenantry.sources.schemas import LOGIN_APP
from tests.helpers import (
    collect_by_key,
    list_data_files,
    make_df,
    write_landing_rows,
    values,
)

NUM_APPENDS = 100


@pytest.fixture
def logins(spark, warehouse):
    """Return a login table simulating 100 appends to the May partition, two with a null date and one to April."""
    table = warehouse.change_table(LOGIN_APP)
    may_df = spark.range(50 * NUM_APPENDS, numPartitions=NUM_APPENDS).selectExpr(
        "(id * 7) % 5000 AS login_id",
        "'user' || id % 9 AS user_uid",
        "sha2(string(id), 256) AS device_id",
        "TIMESTAMP_NTZ '2024-05-15 09:00:00' AS created_at",
        "date_add(DATE '2024-05-16', spark_partition_id()) AS source_dt",
    )
    may_df.write.parquet(f"{table.path}/event_month=2024-05-01")
    for key, created_at in ((-1, None), (-2, None), (-3, "2024-04-30 23:59:59")):
        table.append(
            make_df(
                spark,
                table.columns,
                [
                    {
                        "login_id": key,
                        "created_at": created_at,
                        "source_dt": "2024-05-01",
                    }
                ],
            )
        )
    return table


def test_compacts_each_partition_to_one_file_and_preserves_rows(warehouse, logins):
    rows = values(logins.read())
    april_files = list_data_files(f"{logins.path}/event_month=2024-04-01")
    manifest_df = build_login_manifest(logins, compact(logins))
    assert values(manifest_df.drop("bytes_before")) == [
        ("2024-04", 1, -3, -3, 0, 1, 1, 1),
        ("2024-05", 5000, 0, 4999, 9, NUM_APPENDS, NUM_APPENDS, 1),
        ("unknown", 2, -2, -1, 0, 1, 2, 1),
    ]
    assert values(logins.read()) == rows
    assert list_data_files(f"{logins.path}/event_month=2024-04-01") == april_files

    compacted_files = list_data_files(logins.path)
    main(["compact", "--data", warehouse.root])
    replay_dt = write_landing_rows(
        warehouse, LOGIN_APP, "2024-05-16", [{"login_id": 7}, {"login_id": -1}]
    )
    merge_changes(warehouse, warehouse.landing, replay_dt, tables=[LOGIN_APP])
    assert list_data_files(logins.path) == compacted_files
    assert collect_by_key(warehouse.run_log.read(), "job_name", "status") == {
        "compact": "EMPTY",
        "merge_changes": "EMPTY",
    }


def test_splits_large_partition_by_id_range_and_is_idempotent(logins):
    rows = values(logins.read())
    target_bytes = 100_000
    may_stats = compact(logins, target_bytes).where("partition = '2024-05-01'").first()
    assert (
        1
        < may_stats.files_after
        <= -(-may_stats.bytes_after // target_bytes)
        < -(-may_stats.bytes_before // target_bytes)
    )
    files = sorted(Path(logins.path, "event_month=2024-05-01").glob("*.parquet"))
    assert [
        key
        for file in files
        for key in ParquetFile(file).read()["login_id"].to_pylist()
    ] == list(range(5000))
    assert values(logins.read()) == rows

    compacted_files = list_data_files(logins.path)
    compact(logins, target_bytes)
    assert list_data_files(logins.path) == compacted_files


def test_write_failure_leaves_data_files_unchanged(logins):
    files_before = list_data_files(logins.path)
    failing_expr = expr("if(login_id = 4000, raise_error('stopped on purpose'), '')")
    with pytest.raises(Exception, match="stopped on purpose"):
        compact(dataclasses.replace(logins, computed={"failing": lambda: failing_expr}))
    assert {
        file for file in list_data_files(logins.path) if not file.startswith(".")
    } == files_before


def test_rerun_completes_interrupted_partition_swap(spark, warehouse):
    # Simulate a job killed mid-swap: April's old files are deleted, May's remain, and new files for both are staged.
    table = warehouse.change_table(LOGIN_APP)
    rows = [
        {"login_id": key, "created_at": f"2024-0{month}-15 09:00:00"}
        for key, month in enumerate((4, 4, 5, 5))
    ]
    for row in rows[2:]:
        table.append(make_df(spark, table.columns, [row]))
    staged_df = make_df(spark, table.columns, rows).withColumn(
        "event_month", trunc("created_at", "month")
    )
    staged_df.write.partitionBy("event_month").parquet(
        f"{table.path}/.spark-staging-killed"
    )

    assert values(compact(table), "files_after") == [1, 1]
    assert values(table.read(), "login_id") == [0, 1, 2, 3]


def test_handles_empty_table_and_rejects_unknown_table(warehouse):
    table = warehouse.change_table(LOGIN_APP)
    assert build_login_manifest(table, compact(table)).isEmpty()
    with pytest.raises(ValueError, match="Unknown tables"):
        main(["compact", "--tables", "logins", "--data", warehouse.root])

"""Tests for write-time optimizations that speed up reads: name normalization and clustering trips by company."""

from __future__ import annotations

import dataclasses
import re

import pytest
from pyarrow.parquet import ParquetFile

from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.compaction import compact
from tenantry.jobs.snapshot_load import load_snapshots
from tenantry.jobs.views import Views
from tenantry.queries import catalog
from tenantry.sources.schemas import COMPANY, FULL_FEED, LOGIN_APP, TRIP
from tenantry.sources.warehouse import IDS_PER_BLOCK, Warehouse
from tests.helpers import (
    collect_by_key,
    list_data_files,
    day,
    make_df,
    write_landing_rows,
    plan_of,
    make_snapshot,
    values,
)

FIRST, SECOND = "2024-05-01", "2024-05-02"
NORMALIZATION_PLAN_PATTERN = r"reflect\(|EvalPython"


def make_company(key, name, upload_date):
    return {
        "company_seq": key,
        "company_name": name,
        "updated_at": f"{upload_date} 00:00:00",
    }


def test_normalized_names_reflect_renames_and_corrections(warehouse):
    for upload_date, names in (
        (FIRST, {1: "ＡＣＭＥ", 2: "㈜Old", 3: None}),
        (SECOND, {2: "㈜New"}),
    ):
        dt = write_landing_rows(
            warehouse,
            COMPANY,
            upload_date,
            [make_company(key, name, upload_date) for key, name in names.items()],
        )
        write_landing_rows(
            warehouse,
            FULL_FEED,
            upload_date,
            [
                make_snapshot(str(key), FIRST, company_name=name)
                for key, name in names.items()
            ],
        )
        merge_changes(warehouse, warehouse.landing, dt, tables=[COMPANY])
        load_snapshots(warehouse, warehouse.landing, FULL_FEED, dt)
    for stored_df in (
        warehouse.current(COMPANY, "company_name"),
        warehouse.snapshots(FULL_FEED),
    ):
        assert values(stored_df, "folded_name") == [None, "(주)new", "acme"]


def test_reading_table_without_normalized_names_fails_until_rewritten(spark, warehouse):
    table = warehouse.change_table(COMPANY)
    dataclasses.replace(table, computed={}).append(
        make_df(spark, table.columns, [make_company(1, "ＡＣＭＥ", FIRST)])
    )
    with pytest.raises(Exception, match="without folded names"):
        values(warehouse.current(COMPANY), "folded_name")
    compact(table, everything=True)
    assert values(warehouse.current(COMPANY), "folded_name") == ["acme"]


def test_warehouse_views_do_not_normalize_names_at_read_time(spark, filled):
    views = Views(Warehouse(spark, filled))
    assert [
        name
        for name in views.descriptions()
        if re.search(NORMALIZATION_PLAN_PATTERN, plan_of(views.shown(name)))
    ] == []


def count_scanned_rows(df):
    """Execute a shuffle-free plan and return the number of rows scanned after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_company_lookup_skips_most_row_groups_after_merge(spark, warehouse):
    def merge_trips(upload_date, ids_df, company_expr):
        trips_df = ids_df.selectExpr(
            "id AS trip_id",
            f"{company_expr} AS company_seq",
            f"date_add(if(id < {IDS_PER_BLOCK}, DATE '2024-03-01', DATE '2024-04-01'), int(id % 30)) AS trip_date",
            f"TIMESTAMP_NTZ '{upload_date}' AS updated_at",
        )
        warehouse.landing.write(
            TRIP,
            trips_df.unionByName(make_df(spark, TRIP.columns, []), True),
            day(upload_date),
        )
        merge_changes(warehouse, warehouse.landing, day(upload_date), tables=[TRIP])
        return list_data_files(warehouse.change_table(TRIP).path)

    files_before = merge_trips(FIRST, spark.range(IDS_PER_BLOCK + 1000), "id % 1009")
    files_after = merge_trips(SECOND, spark.range(3), "7L")
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        2,
        2,
        1,
    )

    result_df = warehouse.company_trips(7, day("2024-03-02"), day("2024-03-31"))
    expected = [key for key in (1, 2, *range(7, IDS_PER_BLOCK, 1009)) if key % 30]
    assert values(result_df, "trip_id") == expected
    assert count_scanned_rows(result_df) < IDS_PER_BLOCK / 20
    (input_file,) = result_df.inputFiles()
    footer = ParquetFile(input_file.removeprefix("file://")).metadata
    row_group_stats = [
        footer.row_group(group).column(1).statistics
        for group in range(footer.num_row_groups)
    ]
    assert (
        len(row_group_stats) >= 8
        and sum(stats.min <= 7 <= stats.max for stats in row_group_stats) == 1
    )


def test_trip_lookup_requires_valid_date_range(warehouse):
    for date_range in (
        (None, day(FIRST)),
        (day(FIRST), None),
        (day(SECOND), day(FIRST)),
    ):
        with pytest.raises(ValueError, match="first day"):
            warehouse.company_trips(7, *date_range)


def test_append_skips_existing_ids_across_sparse_key_range(warehouse):
    ids = [-(2**63), -1, 0, 2**63 - 1, *(3**power for power in range(10, 39))]
    for upload_date, keys in ((FIRST, ids), (SECOND, [*ids, 5, 3**20 + 1])):
        dt = write_landing_rows(
            warehouse,
            LOGIN_APP,
            upload_date,
            [{"login_id": key, "device_id": upload_date} for key in keys],
        )
        merge_changes(warehouse, warehouse.landing, dt, tables=[LOGIN_APP])
    expected = dict.fromkeys(ids, FIRST) | {5: SECOND, 3**20 + 1: SECOND}
    assert (
        collect_by_key(warehouse.current(LOGIN_APP), "login_id", "device_id")
        == expected
    )

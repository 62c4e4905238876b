"""Tests for jobs that persist results: overrides, daily company state, frozen reports and views."""

from __future__ import annotations

import pytest

from tenantry.jobs import company_daily, views
from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.frozen_reports import FrozenReport
from tenantry.jobs.overrides import sync_overrides
from tenantry.plans.company_daily import tally
from tenantry.plans.layers import CompanyLayers
from tenantry.sources.archive import Archive
from tenantry.sources.schemas import COMPANY, TRIP
from tenantry.sources.warehouse import Warehouse
from tests.helpers import (
    collect_by_key,
    list_data_files,
    day,
    make_df,
    write_landing_rows,
    values,
)

FIRST = day("2024-05-01")
SECOND = day("2024-05-02")


def make_ruling(code, verdict="test", reason="checked by hand"):
    return {
        "company_code": code,
        "verdict": verdict,
        "reason": reason,
        "decided_on": FIRST,
    }


def test_sync_overrides_inserts_updates_and_deletes_to_match_rulings(warehouse):
    sync_overrides(warehouse, [make_ruling("A"), make_ruling("B")])
    updated_rulings = [
        make_ruling("B"),
        make_ruling("B", "keep"),
        make_ruling("C"),
        make_ruling("D", reason=None),
        make_ruling("E", "same"),
    ]
    result = sync_overrides(warehouse, updated_rulings)
    assert collect_by_key(result.actions, "company_code", "action") == {
        "A": "delete",
        "B": "update",
        "C": "insert",
    }
    assert values(result.rejected, "company_code") == ["D"]
    assert values(sync_overrides(warehouse, updated_rulings).actions, "action") == [
        "update",
        "update",
    ]
    assert collect_by_key(warehouse.overrides(), "company_code", "override") == {
        "B": "keep",
        "C": "test",
    }

    sync_overrides(warehouse, [])
    assert warehouse.overrides().isEmpty()


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    table = warehouse.override_table
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            spark.range(5).selectExpr(
                "if(id < 4, id, raise_error('stopped on purpose')) AS id"
            )
        )
    assert values(table.read()) == [0, 1]
    table.replace(spark.range(1))
    assert values(table.read()) == [0]


def test_company_daily_overwrites_only_target_partition_even_with_empty_input(
    spark, warehouse, tmp_path
):
    merge_changes(
        warehouse,
        warehouse.landing,
        write_landing_rows(warehouse, COMPANY, "2024-05-01", [{"company_seq": 1}]),
    )
    for snapshot_date in (FIRST, SECOND):
        company_daily.store_company_day(
            warehouse, CompanyLayers(warehouse), snapshot_date
        )
    table = company_daily.company_daily_table(warehouse)
    first_partition_files = list_data_files(f"{table.path}/snapshot_date={FIRST}")

    empty_warehouse = Warehouse(spark, str(tmp_path / "empty"))
    merge_changes(empty_warehouse, empty_warehouse.landing, FIRST)
    assert company_daily.store_company_day(
        warehouse, CompanyLayers(empty_warehouse), SECOND
    ).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        company_daily.store_company_day(
            warehouse, CompanyLayers(Archive(spark, str(tmp_path / "missing"))), FIRST
        )

    assert values(table.read(), "snapshot_date", "company_seq", "trip_count_total") == [
        (str(FIRST), 1, 0)
    ]
    assert (
        list_data_files(f"{table.path}/snapshot_date={FIRST}") == first_partition_files
    )
    log_entries = values(
        warehouse.run_log.read().where("table_name = 'company_daily'"),
        "status",
        "inserted_rows",
    )
    assert log_entries == [("EMPTY", 0), ("FAIL", None), ("SUCCESS", 1), ("SUCCESS", 1)]


def test_restatement_applies_late_arriving_trips_only_to_requested_dates(
    spark, warehouse
):
    def make_trip_totals(*dates):
        base_trip = {"company_seq": 1, "distance": 5, "is_deleted": False}
        return tally(
            make_df(
                spark,
                TRIP.columns,
                [{**base_trip, "trip_date": trip_date} for trip_date in dates],
            )
        )

    companies = make_df(spark, "company_seq bigint", [(1,), (2,)])
    company_daily.write_trip_totals(
        warehouse, companies, make_trip_totals("2024-05-02"), [FIRST, SECOND]
    )
    latest_totals = make_trip_totals("2024-05-02", "2020-01-01", "2024-05-03")
    changes_df = company_daily.restate_trip_totals(
        warehouse, companies, latest_totals, [SECOND]
    )
    assert values(changes_df) == [(str(SECOND), 1, 1, 2, 5, 10)]
    assert company_daily.restate_trip_totals(
        warehouse, companies, latest_totals, [SECOND]
    ).isEmpty()
    stored_df = company_daily.trip_totals_table(warehouse).read()
    assert collect_by_key(
        stored_df.where("company_seq = 1"), "snapshot_date", "trips"
    ) == {str(FIRST): 0, str(SECOND): 2}


def test_published_report_is_never_overwritten(spark, warehouse):
    report = FrozenReport(warehouse, "signups", "usage", FIRST, keys=("week",))
    recomputed_df = make_df(spark, "week int, accounts int", [(1, 4)])
    report.publish(make_df(spark, "week int, accounts int", [(1, 5)]))
    with pytest.raises(FileExistsError):
        report.publish(recomputed_df)
    assert values(report.record_differences(recomputed_df, SECOND)) == [
        (1, "accounts", 5, 4, -1)
    ]
    assert values(report.read(), "accounts", "policy", "snapshot_date") == [
        (5, "usage", str(FIRST))
    ]


def test_published_views_support_lookups(spark, sample_archive):
    views.Views(Archive(spark, sample_archive)).publish(views.ACCOUNT_VIEWS)
    assert all(spark.catalog.tableExists(name) for name in views.ACCOUNT_VIEWS)

    upload_date = day("2026-11-18")
    assert set(values(views.look_up_landing(spark, upload_date), "dt")) == {
        str(upload_date)
    }
    (code,) = values(
        views.look_up_accounts(
            spark, "accounts_loaded", snapshot_date=upload_date, limit=1
        ),
        "company_code",
    )
    account_df = views.look_up_accounts(
        spark, "accounts_derived", snapshot_date=upload_date, company_code=code
    )
    assert values(account_df, "snapshot_date", "company_code") == [
        (str(upload_date), code)
    ]
    assert views.look_up_accounts(
        spark, "accounts_loaded", company_code="' OR true --"
    ).isEmpty()
    with pytest.raises(ValueError, match="needs a dt"):
        views.look_up_landing(spark, None)
    with pytest.raises(ValueError, match="by dt"):
        views.look_up_accounts(spark, "accounts_landing")


def test_views_expose_columns_required_by_analysts(spark, sample_archive):
    archive_views = views.Views(Archive(spark, sample_archive))
    for view_df in (
        archive_views.accounts_latest,
        archive_views.accounts_by_day,
        archive_views.accounts_monthly,
    ):
        assert set(archive_views.accounts_derived.columns) < set(view_df.columns)
    assert {"days_since_signup", "days_to_first_trip"} < set(
        archive_views.all_accounts.columns
    )
    assert {"plan_name", "contract_end_date", "has_department"} < set(
        archive_views.company_adoption.columns
    )

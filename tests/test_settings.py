"""Tests that reports respect non-default settings. Names and logins are synthetic."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from tenantry import DEFAULTS
from tenantry.cli import main
from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.snapshot_load import load_snapshots
from tenantry.queries import catalog, companies, identity, plain_sql
from tenantry.sources.schemas import COMPANY, FULL_FEED
from tenantry.sources.source import MissingDataError
from tests.helpers import (
    assert_same_table,
    collect_by_key,
    day,
    write_landing_rows,
    run_duckdb_sql,
    side_table,
    make_snapshot,
    values,
)

WEEK = timedelta(weeks=1)


@pytest.mark.parametrize(
    "name",
    ["weekly_signup_report", "weekly_new_payments", "weekly_funnel", "signup_cohorts"],
)
def test_previous_week_report_matches_sql_with_shifted_dates(
    spark, sample_archive, name
):
    date_pattern = r"2026-(11-\d\d|08-27)"
    previous_week_sql = re.sub(
        date_pattern, lambda match: str(day(match[0]) - WEEK), plain_sql.statement(name)
    )
    report = catalog()[name](
        spark, sample_archive, DEFAULTS.using(report_date=DEFAULTS.report_date - WEEK)
    )
    assert_same_table(
        report.toArrow(), run_duckdb_sql(previous_week_sql, sample_archive)
    )


@pytest.fixture
def three_accounts(spark, warehouse) -> str:
    """Return the root of a warehouse where accounts A and B share a generic name and a login, and C is unrelated."""
    today = str(DEFAULTS.report_date)
    names = {"A": "개인택시", "B": "개인택시", "C": "Acme"}
    rows = [
        make_snapshot(code, today, company_name=name, signup_date=f"{today} 09:00:00")
        for code, name in names.items()
    ]
    load_snapshots(
        warehouse,
        warehouse.landing,
        FULL_FEED,
        write_landing_rows(warehouse, FULL_FEED, today, rows),
    )
    logins = [{"company_code": code, "login_id": "kim"} for code in "AB"]
    for table, table_rows in (("account_export", logins), ("account_rulings", [])):
        side_table(spark, table, table_rows).write.parquet(
            warehouse.dataset_path(table)
        )
    return warehouse.root


def test_identity_resolution_respects_test_codes_generic_names_and_verdict_files(
    spark, three_accounts, tmp_path
):
    def resolve_company_ids(**overrides):
        resolved_df = identity.resolve_companies(
            spark, three_accounts, DEFAULTS.using(**overrides)
        )
        return collect_by_key(resolved_df, "company_code", "company_id")

    verdict_file = tmp_path / "answers.csv"
    verdict_file.write_text("new_code,prior_code,answer\nC,B,same\n")
    assert resolve_company_ids() == {"A": "A", "B": "A", "C": "C"}
    assert resolve_company_ids(match_generic_names=False) == {
        "A": "A",
        "B": "B",
        "C": "C",
    }
    assert resolve_company_ids(
        test_codes=("A",), verdict_files=[str(verdict_file)]
    ) == {"B": "B", "C": "B"}


def test_missing_snapshot_raises_when_required(spark, three_accounts, sample_archive):
    strict_settings = DEFAULTS.using(
        report_date=day("2027-01-06"), require_snapshots=True
    )
    for data_dir in (three_accounts, sample_archive):
        with pytest.raises(MissingDataError, match="no snapshot of 2027-01-06"):
            identity.resolve_companies(spark, data_dir, strict_settings)
        with pytest.raises(MissingDataError, match="no snapshot of 2027-01-06"):
            main(
                [
                    "report",
                    "resolve_companies",
                    "--data",
                    data_dir,
                    "--run-date",
                    "2027-01-07",
                ]
            )


@pytest.mark.parametrize(
    ("name", "lines"), [("weekly_signup_report", 10), ("weekly_funnel", 12)]
)
def test_missing_snapshot_warns_and_keeps_report_rows_by_default(
    spark, sample_archive, caplog, name, lines
):
    assert (
        catalog()[name](
            spark, sample_archive, DEFAULTS.using(report_date=day("2026-11-25"))
        ).count()
        == lines
    )
    assert "no snapshot of 2026-11-25" in caplog.text


def test_never_loaded_table_raises_but_empty_table_does_not(spark, warehouse):
    upload_date = write_landing_rows(
        warehouse, COMPANY, "2024-01-01", [{"company_seq": 1}]
    )
    merge_changes(warehouse, warehouse.landing, upload_date, tables=[COMPANY])
    with pytest.raises(MissingDataError, match="never been loaded"):
        companies.adoption_stages(spark, warehouse.root)
    merge_changes(warehouse, warehouse.landing, upload_date)
    assert values(companies.adoption_stages(spark, warehouse.root), "stage") == [0]
    load_snapshots(warehouse, warehouse.landing, FULL_FEED, upload_date)
    assert warehouse.snapshot_of(FULL_FEED, upload_date, required=True).isEmpty()


@pytest.mark.parametrize("name", ["weekly_first_signups", "signup_trend_report"])
def test_weekly_series_handle_year_boundary(spark, sample_archive, name):
    report = catalog()[name](
        spark, sample_archive, DEFAULTS.using(report_date=day("2027-01-06"))
    )
    assert_same_table(
        report.toArrow(), run_duckdb_sql(plain_sql.statement(name), sample_archive)
    )
    with pytest.raises(ValueError, match="ends before it starts"):
        catalog()[name](
            spark, sample_archive, DEFAULTS.using(weekly_series_start=day("2027-01-01"))
        )


def test_adoption_stages_reject_past_as_of_date(spark, sample_archive):
    with pytest.raises(ValueError, match="earlier day"):
        companies.adoption_stages(spark, sample_archive, as_of=day("2026-03-01"))


def test_days_since_login_can_be_null_for_companies_without_logins(
    spark, sample_archive
):
    summary = companies.company_login_summary(
        spark, sample_archive, DEFAULTS.using(idle_since_epoch=False)
    )
    cases = set(
        values(summary, "admin_logins + app_logins = 0", "days_since_login IS NULL")
    )
    assert cases == {(False, False), (True, True)}

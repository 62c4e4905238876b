"""Tests that a warehouse loaded and queried through the CLI produces the same reports as the raw archive."""

from __future__ import annotations

import pytest

from tenantry import Settings
from tenantry.cli import main
from tenantry.jobs.company_daily import company_daily_table
from tenantry.queries import catalog
from tenantry.sources.schemas import LEGACY_FEED, RECENT_FEED, USER
from tenantry.sources.warehouse import Warehouse
from tenantry.streaming.signup_counts import read_weekly_signup_counts
from tests.helpers import (
    day,
    make_df,
    write_landing_rows,
    run_duckdb_sql,
    make_snapshot,
    values,
)

RUN_DATE_ARGS = ["--run-date", "2026-11-21"]


def test_daily_jobs_are_recorded_in_run_log(filled, capsys):
    for command in (
        ["sync-overrides"],
        ["store-day", "2026-11-20"],
        ["restate", "2026-11-20"],
        ["recent-loads"],
    ):
        main([*command, "--data", filled, *RUN_DATE_ARGS])
    stdout = capsys.readouterr().out
    assert all(
        job in stdout
        for job in (
            "load_snapshots",
            "merge_changes",
            "store_company_day",
            "restate_trip_totals",
        )
    )
    assert "FAIL" not in stdout


def test_restatement_is_exported_in_full_and_persisted(spark, filled, tmp_path):
    main(
        ["restate", "2026-11-01", "--data", filled, "--save", str(tmp_path / "changes")]
    )
    saved_rows = values(spark.read.parquet(str(tmp_path / "changes")))
    assert len(saved_rows) > 50
    assert (
        values(spark.read.parquet(f"{filled}/reports/restatements/2026-11-01-*"))
        == saved_rows
    )


def test_reports_write_results_to_source_warehouse(spark, filled):
    main(
        [
            "report",
            "company_daily_snapshot",
            "--snapshot-date",
            "2026-11-19",
            "--data",
            filled,
            *RUN_DATE_ARGS,
        ]
    )
    assert (
        not company_daily_table(Warehouse(spark, filled)).read(["2026-11-19"]).isEmpty()
    )


def test_company_trips_match_between_warehouse_and_archive(
    spark, filled, sample_archive, tmp_path
):
    (top_company_seq,) = run_duckdb_sql(
        "SELECT mode(company_seq) FROM trip_feed", sample_archive
    )[0].to_pylist()
    date_range_args = ["--first-day", "2026-09-15", "--last-day", "2026-11-02"]
    for name, data_dir in (("stored", filled), ("raw", sample_archive)):
        main(
            [
                "trips",
                str(top_company_seq),
                *date_range_args,
                "--data",
                data_dir,
                "--save",
                str(tmp_path / name),
            ]
        )
    assert values(spark.read.parquet(str(tmp_path / "stored"))) == values(
        spark.read.parquet(str(tmp_path / "raw"))
    )
    assert set(values(spark.read.parquet(str(tmp_path / "stored")), "company_seq")) == {
        top_company_seq
    }


def test_report_requires_explicit_run_date(spark, sample_archive):
    with pytest.raises(SystemExit, match="--run-date"):
        main(["report", "adoption_stages", "--data", sample_archive])


def test_sql_command_exposes_views_and_rule_functions(spark, filled, tmp_path):
    statement = "SELECT count_if(plan_name(plan_level) <=> plan_name) = count(*) AS agrees FROM company_details"
    main(
        [
            "sql",
            statement,
            "--data",
            filled,
            *RUN_DATE_ARGS,
            "--save",
            str(tmp_path / "answer"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == [True]


def test_streams_and_legacy_loads_populate_target_tables(spark, warehouse, tmp_path):
    row = make_snapshot("A", "2024-01-01", signup_date="2024-01-01 09:00:00")
    write_landing_rows(warehouse, RECENT_FEED, "2024-01-01", [row])
    write_landing_rows(warehouse, USER, "2024-01-01", [{"user_id": 1}])
    make_df(spark, LEGACY_FEED.columns, [row]).write.parquet(str(tmp_path / "year"))
    stream_commands = [
        ["stream", "recent"],
        ["stream", "signup-counts"],
        ["stream", "changes", "--tables", "user"],
    ]
    for command in [*stream_commands, ["load-legacy", "year", str(tmp_path / "year")]]:
        main([*command, "--data", warehouse.root])
    tables = [
        warehouse.snapshots(RECENT_FEED),
        read_weekly_signup_counts(warehouse),
        warehouse.current(USER),
    ]
    assert [table.count() for table in (*tables, warehouse.snapshots(LEGACY_FEED))] == [
        1
    ] * 4


def test_list_command_prints_every_report(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog())


def test_rejects_unsupported_report_option(spark, sample_archive):
    with pytest.raises(SystemExit, match="--week"):
        main(
            [
                "report",
                "search_page_daily",
                "--data",
                sample_archive,
                "--week",
                "2026-11-12",
            ]
        )


def test_loads_settings_from_toml(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "report_date = 2027-01-06\ntrial_flag_outages = [[2026-12-01, 2026-12-03]]\n"
    )
    settings = Settings.from_toml(config_path)
    assert settings.report_week == day("2026-12-31")
    assert settings.trial_flag_outages == ((day("2026-12-01"), day("2026-12-03")),)

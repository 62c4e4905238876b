"""Tests that bucketed rollups produce identical reports without a shuffle and are never used when stale."""

from __future__ import annotations

import re

import pytest

from tenantry import DEFAULTS
from tenantry.cli import main
from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.rollups import refresh_rollups
from tenantry.plans.layers import ROLLUPS, CompanyLayers
from tenantry.queries import catalog, plain_sql
from tenantry.sources.schemas import PAY_STATE
from tenantry.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_table,
    write_landing_rows,
    plan_of,
    run_duckdb_sql,
    values,
)

RETENTION_REPORTS = [
    "stage_distribution",
    "expansion_vs_churn",
    "activation_comparison",
    "activation_threshold_sweep",
    "expansion_payment_order",
    "seat_user_crosstab",
    "segment_churn",
]


@pytest.fixture(scope="module")
def refreshed(spark, filled) -> Warehouse:
    main(["refresh", "--buckets", "3", "--data", filled])
    return Warehouse(spark, filled)


def get_scanned_tables(df):
    return {
        re.search(r"/tables/(?:company_rollups/(\w+)|(\w+))/", file)[0]
        for file in df.inputFiles()
    }


def get_rollup_paths(*names):
    return {f"/tables/company_rollups/{name}/" for name in names}


@pytest.mark.parametrize("name", ["adoption_stages", *RETENTION_REPORTS])
def test_reports_scan_only_rollups_and_match_reference_sql(
    spark, refreshed, sample_archive, name
):
    report_df = catalog()[name](spark, refreshed.root)
    assert get_scanned_tables(report_df) <= get_rollup_paths(*ROLLUPS)
    assert_same_table(
        report_df.toArrow(), run_duckdb_sql(plain_sql.statement(name), sample_archive)
    )


@pytest.mark.parametrize("name", ["company_daily_snapshot", "company_monthly_usage"])
def test_daily_and_monthly_reports_do_not_scan_trips_after_refresh(
    spark, refreshed, sample_archive, stored_steps, name
):
    report_df = catalog()[name](spark, refreshed.root)
    assert not any(
        "/tables/trip/" in file
        for df in (report_df, *stored_steps)
        for file in df.inputFiles()
    )
    assert_same_table(
        report_df.toArrow(), run_duckdb_sql(plain_sql.statement(name), sample_archive)
    )


def test_unused_rollups_are_not_scanned(spark, refreshed):
    assert get_scanned_tables(
        catalog()["expansion_payment_order"](spark, refreshed.root)
    ) == get_rollup_paths("marks", "trips", "payments")


def test_rollups_join_without_shuffle_when_catalog_is_empty(as_if_large, refreshed):
    for name in values(as_if_large.sql("SHOW TABLES LIKE 'bucketed_*'"), "tableName"):
        as_if_large.sql(f"DROP TABLE {name}")
    layers = CompanyLayers.open(as_if_large, refreshed.root)
    stages_df = layers.with_nth_trips(layers.stages())
    assert "Exchange" not in plan_of(stages_df) and plan_of(stages_df).count(
        "Bucketed: true"
    ) == len(ROLLUPS)
    lazy_layers = CompanyLayers(refreshed, lazy=True)
    assert values(stages_df) == values(lazy_layers.with_nth_trips(lazy_layers.stages()))


def test_rollup_is_invalidated_by_source_table_or_settings_change(refreshed):
    def get_seats_and_sources():
        stages_df = (
            CompanyLayers(refreshed)
            .stages()
            .select("license_count")
            .where(f"company_seq = {company_seq}")
        )
        return values(stages_df), get_scanned_tables(stages_df) - get_rollup_paths(
            "marks"
        )

    assert refresh_rollups(refreshed) == []
    reconfigured_layers = CompanyLayers(
        refreshed, DEFAULTS.using(test_keywords=("demo",))
    )
    assert get_scanned_tables(reconfigured_layers.marked_companies()) == {
        "/tables/company/"
    }

    company_seq = values(CompanyLayers(refreshed).companies())[0]
    new_pay_state = {
        "pay_state_id": 10**9,
        "company_seq": company_seq,
        "license_count": 777,
    }
    merge_changes(
        refreshed,
        refreshed.landing,
        write_landing_rows(refreshed, PAY_STATE, "2026-11-22", [new_pay_state]),
        tables=[PAY_STATE],
    )
    assert get_seats_and_sources() == ([777], {"/tables/company_pay_state/"})
    assert refresh_rollups(refreshed) == ["seats"]
    assert get_seats_and_sources() == ([777], get_rollup_paths("seats"))
    assert {
        version.buckets for version in refreshed.rollup_tables.editions().values()
    } == {3}

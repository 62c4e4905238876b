"""Tests for querying deployed views from new sessions and processes."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import tenantry
from tenantry import DEFAULTS
from tenantry.cli import main
from tenantry.jobs.change_merge import merge_changes
from tenantry.jobs.deployment import Deployment, deploy
from tenantry.jobs.views import Views
from tenantry.sources.schemas import COMPANY, PAY_STATE
from tenantry.sources.source import MissingDataError
from tests.helpers import list_data_files, day, write_landing_rows, values

DEMO_SETTINGS = DEFAULTS.using(test_keywords=("demo",), run_date=day("2024-05-01"))


def merge_company(warehouse, key, name):
    upload_date = f"2024-05-0{key}"
    write_landing_rows(
        warehouse,
        COMPANY,
        upload_date,
        [{"company_seq": key, "company_name": name, "plan_level": key}],
    )
    write_landing_rows(
        warehouse,
        PAY_STATE,
        upload_date,
        [{"pay_state_id": key, "company_seq": key, "contract_end_date": "2024-05-31"}],
    )
    merge_changes(
        warehouse, warehouse.landing, day(upload_date), tables=[COMPANY, PAY_STATE]
    )


def test_views_deployed_before_initial_load_reflect_later_loads(spark, warehouse):
    with pytest.raises(MissingDataError, match="No views"):
        Deployment(spark, warehouse.root)
    deploy_order = deploy(warehouse, DEMO_SETTINGS)
    assert sorted(deploy_order) == sorted(Views.descriptions())
    assert (
        deploy_order.index("accounts_loaded")
        < deploy_order.index("accounts_monthly")
        < deploy_order.index("signups_monthly")
    )

    session = spark.newSession()
    deployment = Deployment(session, warehouse.root)
    assert deployment.settings == DEMO_SETTINGS
    merge_company(warehouse, 1, "Acme")
    assert deployment.attach() == ["accounts_landing", "company_details"]
    assert values(
        session.sql("SELECT days_to_contract_end, is_admin(0) FROM company_details")
    ) == [(30, True)]

    merge_company(warehouse, 2, "ＤＥＭＯ")
    assert values(
        deployment.sql("SELECT plan_name(plan_level), is_test FROM company_details")
    ) == [("free", False), ("plus", True)]
    next_day_deployment = Deployment(
        session, warehouse.root, run_date=day("2024-05-02")
    )
    assert values(
        next_day_deployment.sql("SELECT days_to_contract_end FROM company_details")
    ) == [29, 29]


def test_separate_process_reads_latest_deployed_definitions(spark, warehouse, tmp_path):
    merge_company(warehouse, 2, "demo")
    files_before = list_data_files(warehouse.root)
    deploy(warehouse)
    deploy(warehouse, DEMO_SETTINGS)
    assert list_data_files(warehouse.root) == files_before

    query_args = [
        "sql",
        "SELECT plan_name(plan_level) AS plan, is_test FROM company_details",
    ]
    options = [
        "--data",
        warehouse.root,
        "--local",
        "1",
        "--save",
        str(tmp_path / "answer"),
    ]
    install_dir = Path(tenantry.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "tenantry", *query_args, *options],
        cwd=install_dir,
        check=True,
        timeout=300,
    )
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == [("plus", True)]


@pytest.fixture(scope="module")
def dashboard(spark, filled):
    """Return a new session with the populated warehouse's views attached."""
    main(["deploy", "--data", filled, "--run-date", "2026-11-21"])
    session = spark.newSession()
    assert len(Deployment(session, filled).attach()) == len(Views.descriptions())
    return session

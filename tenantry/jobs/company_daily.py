"""Write daily snapshots of company state, which the source overwrites and so cannot be backfilled."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from tenantry.concurrency import run_concurrently
from tenantry.jobs.tallies import tallies_for
from tenantry.plans.companies import with_departments, with_user_counts
from tenantry.plans.company_daily import cumulative_trip_totals, with_totals
from tenantry.plans.layers import CompanyLayers
from tenantry.scratch import materialize, temporary_steps
from tenantry.sources.run_log import EMPTY, SUCCESS, LogEntry
from tenantry.sources.schemas import (
    DEPARTMENT,
    LOGIN_ADMIN,
    LOGIN_APP,
    PAYMENT,
    TRIP,
    parse_columns,
)
from tenantry.sources.table import StoredTable
from tenantry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

COMPANY_DAILY_COLUMNS = parse_columns(
    """snapshot_date date, company_seq bigint, company_code string, company_name string, name_norm string,
    number_norm string, business_type string, plan_level bigint, plan_name string, enabled_state string,
    is_withdrawn boolean, is_test boolean, license_count bigint, pay_method string, is_auto_pay boolean,
    pay_cycle string, contract_begin_date date, contract_end_date date, days_to_contract_end int,
    is_trial_active boolean, trial_end_date date, trial_cancel_date date, setting_save_map_point string,
    setting_privacy_mode string, has_restricted_logging boolean, users_total bigint, users_active bigint,
    users_pending bigint, users_withdrawn bigint, admins bigint, members_active bigint, departments bigint,
    trip_count_total bigint, trip_distance_total bigint, admin_trip_count_total bigint,
    member_trip_count_total bigint, first_trip_date date, last_trip_date date, admin_login_count_total bigint,
    app_login_count_total bigint, admin_first_login_date date, admin_last_login_date date,
    app_first_login_date date, app_last_login_date date, payment_count_total bigint,
    payment_amount_total bigint, first_payment_date date, last_payment_date date"""
)
TRIP_TOTALS_COLUMNS = parse_columns(
    "snapshot_date date, company_seq bigint, trips bigint, distance bigint"
)


def company_daily_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of each company's state and running totals per day."""
    return warehouse.daily_table("company_daily", COMPANY_DAILY_COLUMNS, "company_seq")


def trip_totals_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of running trip totals per company and day. Unlike company state, these can be backfilled."""
    return warehouse.daily_table(
        "company_trip_totals", TRIP_TOTALS_COLUMNS, "company_seq"
    )


def store_company_day(
    warehouse: Warehouse, layers: CompanyLayers, day: date
) -> DataFrame:
    """Overwrite one partition of the daily company table, even if the result is empty, and return it as stored.

    Totals are as of ``day``, but state and user counts are current values, so run this right after the merge.
    For trips and logins stored in a warehouse, only partitions that changed since the last run are read.
    """
    table = company_daily_table(warehouse)
    with warehouse.run_log.logging_failure(day, "store_company_day", table.name):
        departments_df = layers.source.current(DEPARTMENT, "company_seq", "depth")
        refresh_jobs = [
            partial(tallies_for, warehouse, layers, [day], feed)
            for feed in (TRIP, LOGIN_ADMIN, LOGIN_APP)
        ]
        trips_df, admin_logins_df, app_logins_df = run_concurrently(
            warehouse.spark, *refresh_jobs
        )
        snapshot_df = with_totals(
            with_departments(
                with_user_counts(layers.profile(day), layers.users), departments_df
            ),
            trips=trips_df,
            users=layers.users,
            admin_logins=admin_logins_df,
            app_logins=app_logins_df,
            payments=layers.source.current(
                PAYMENT, "company_seq", "state", "amount", "refund_amount", "created_at"
            ),
            day=day,
        )
        _overwrite_days(warehouse, table, snapshot_df, [day], "store_company_day")
    return table.read([str(day)])


def write_trip_totals(
    warehouse: Warehouse, companies: DataFrame, tallies: DataFrame, days: Sequence[date]
) -> None:
    """Write running trip totals for the given days, using the aggregates that ``tallies_for`` returns for them."""
    table = trip_totals_table(warehouse)
    with warehouse.run_log.logging_failure(max(days), "store_trip_totals", table.name):
        _overwrite_days(
            warehouse,
            table,
            cumulative_trip_totals(companies, tallies, days),
            days,
            "store_trip_totals",
        )


@temporary_steps()
def restate_trip_totals(
    warehouse: Warehouse, companies: DataFrame, tallies: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Recompute only the given days from the current aggregates of all trips, and return the totals that changed.

    A company previously missing from a day is treated as having had zero trips. A rerun finds no changes,
    so the diff is also saved under ``reports/restatements`` before the partitions are overwritten.
    """
    table = trip_totals_table(warehouse)
    join_keys = ["snapshot_date", "company_seq"]
    with warehouse.run_log.logging_failure(
        max(days), "restate_trip_totals", table.name
    ):
        table.recover()
        before_df = table.read([str(day) for day in days]).toDF(
            *join_keys, "trips_before", "distance_before"
        )
        after_df = cumulative_trip_totals(companies, tallies, days).toDF(
            *join_keys, "trips_after", "distance_after"
        )
        comparison_df = materialize(before_df.join(after_df, join_keys, "full"))
        changed_df = comparison_df.fillna(0).where(
            "trips_before != trips_after OR distance_before != distance_after"
        )
        diff_df = changed_df.select(
            *join_keys,
            "trips_before",
            "trips_after",
            "distance_before",
            "distance_after",
        )
        diff_path = f"{warehouse.root}/reports/restatements/{max(days)}-{uuid4().hex}"
        diff_df.write.parquet(diff_path)
        logger.info("The changed totals are in %s", diff_path)
        restated_df = (
            comparison_df.where("trips_after IS NOT NULL")
            .select(*after_df.columns)
            .toDF(*table.columns)
        )
        _overwrite_days(warehouse, table, restated_df, days, "restate_trip_totals")
    return warehouse.spark.read.schema(diff_df.schema).parquet(diff_path)


def _overwrite_days(
    warehouse: Warehouse,
    table: StoredTable,
    df: DataFrame,
    days: Sequence[date],
    job_name: str,
) -> None:
    inserted = table.replace([str(day) for day in days], df)["rows"]
    warehouse.run_log.append(
        LogEntry(
            max(days), job_name, table.name, SUCCESS if inserted else EMPTY, inserted
        )
    )

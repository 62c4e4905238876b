"""Persist view definitions across Spark sessions, without a metastore or any other server.

Deploying saves each view's name and columns, the SQL of the rule functions, and the settings that the rules depend
on to the warehouse. A later session needs only the warehouse location to recreate them as temporary views. The views
are planned against the tables as they are at that time, so data loads never require a redeployment.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantry.concurrency import run_concurrently
from tenantry.functions.sql import SQL_FUNCTIONS, register_functions
from tenantry.jobs.views import Views, extract_sql_identifiers
from tenantry.operators.joins import union_with_label
from tenantry.scratch import materialize
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.archive import EmptyArchive
from tenantry.sources.source import MissingDataError
from tenantry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each report used by dashboards to its backing view and the predicate for its flagged rows.
LAYERS = {
    "account_daily_view": ("accounts_derived", "is_paid"),
    "dedup_latest_accounts": ("accounts_latest", "is_excluded"),
    "dedup_by_snapshot": ("accounts_by_day", "is_excluded"),
    "dedup_by_company_key": ("all_accounts_judged", "is_excluded"),
    "monthly_account_base": ("accounts_monthly", "is_counted"),
    "monthly_signup_summary": ("signups_monthly", "paid_count > 0"),
    "monthly_signups_by_plan": ("signups_monthly_by_plan", "plan_detail = 'trial'"),
    "account_identity_keys": ("all_accounts", "is_test"),
    "payment_events": ("payment_details", "result = 'success'"),
    "company_profile": ("company_details", "is_withdrawn"),
    "enrich_trips": ("trip_details", "is_countable"),
    "company_user_summary": ("company_users", "has_member"),
    "adoption_stages": ("company_adoption", "has_expanded"),
    "company_login_summary": ("company_logins", "has_app_login"),
}


def deploy(warehouse: Warehouse, settings: Settings = DEFAULTS) -> list[str]:
    """Atomically replace the warehouse's view definitions, and return the view names in dependency order.

    Views are planned against the declared schemas only, so stored tables are not accessed and need not exist yet.
    If planning fails for any view, the previous deployment stays active.
    """
    views = Views(EmptyArchive(warehouse.spark), settings)
    view_columns = {
        name: views.shown(name).columns for name in views.in_dependency_order()
    }
    warehouse.view_definitions.write(
        {
            "settings": asdict(settings),
            "functions": SQL_FUNCTIONS,
            "views": view_columns,
        }
    )
    return list(view_columns)


class Deployment:
    """Session-scoped access to a warehouse's deployed views. ``run_date`` overrides the deployed run date."""

    def __init__(
        self, spark: SparkSession, location: str, run_date: date | None = None
    ) -> None:
        self._warehouse = Warehouse(spark, location)
        definitions = self._warehouse.view_definitions.read()
        if not definitions:
            raise MissingDataError(f"No views have been deployed to {location}")
        self._functions = definitions["functions"]
        self._columns = definitions["views"]
        settings = Settings.from_values(definitions["settings"])
        self.settings = settings.on_day(run_date) if run_date else settings

    def attach(self) -> list[str]:
        """Register the SQL functions and every view whose tables have been loaded, and return those view names.

        Spark lists a table's files when a view is defined, so a long-running session must attach again after a load.
        """
        views, attached = self._prepare(), []
        for name in self._columns:
            try:
                self._define(views, [name])
            except MissingDataError as error:
                logger.warning("The view %s is left out: %s", name, error)
            else:
                attached.append(name)
        return attached

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the current tables, registering only the views that it references."""
        self._define(
            self._prepare(), self._columns.keys() & extract_sql_identifiers(statement)
        )
        return self._warehouse.spark.sql(statement)

    def _prepare(self) -> Views:
        register_functions(self._warehouse.spark, self._functions)
        return Views(self._warehouse, self.settings)

    def _define(self, views: Views, names: Iterable[str]) -> None:
        for name in names:
            views.shown(name).select(self._columns[name]).createOrReplaceTempView(name)


def count_layer_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return ``row_count`` and ``flagged_rows`` for each deployed layer, queried as a dashboard would."""
    Deployment(spark, location).attach()

    def count_rows(view: str, condition: str) -> DataFrame:
        return materialize(
            spark.sql(
                f"SELECT count(*) row_count, count_if({condition}) flagged_rows FROM {view}"
            )
        )

    counts = run_concurrently(
        spark, *(partial(count_rows, *layer) for layer in LAYERS.values())
    )
    return union_with_label("layer", dict(zip(LAYERS, counts)))

"""Named views exposing every layer with all of its columns, plus lookup helpers for SQL users."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.columns import derive_columns
from tenantry.functions.names import with_pushdown_safe_name
from tenantry.functions.sql import register_functions
from tenantry.functions.usage import seat_fill_rate
from tenantry.plans import (
    accounts,
    companies,
    duplicates,
    events,
    identity,
    monthly,
    search,
)
from tenantry.plans.layers import CompanyLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.landing import validate_dt_range
from tenantry.sources.schemas import (
    COMPANY,
    DEPARTMENT,
    FULL_FEED,
    PAY_SCHEDULE,
    PAY_STATE,
    PAYMENT,
    PURPOSE,
    RECENT_FEED,
    TRIP,
)
from tenantry.sources.snapshots import get_latest_snapshots
from tenantry.sources.source import Source

# The layers of the 90-day feed, from raw to reporting.
ACCOUNT_VIEWS = (
    "accounts_landing",
    "accounts_loaded",
    "accounts_derived",
    "accounts_latest",
    "accounts_monthly",
)


class Views:
    """SQL views over a source. Each cached property defines a view whose plan is built lazily, when published."""

    def __init__(self, source: Source, settings: Settings = DEFAULTS) -> None:
        self.source = source
        self.settings = settings
        self._companies = CompanyLayers(source, settings, lazy=True)

    @classmethod
    def descriptions(cls) -> dict[str, str]:
        """Map each view name to its description, taken from the property's docstring."""
        return {
            name: view.__doc__
            for name, view in vars(cls).items()
            if isinstance(view, cached_property)
        }

    def in_dependency_order(self) -> list[str]:
        """Build every view's plan and return the view names in topological order."""
        for name in self.descriptions():
            getattr(self, name)
        # A view is cached only after its dependencies, so insertion order is dependency order.
        return [name for name in vars(self) if name in self.descriptions()]

    def shown(self, name: str) -> DataFrame:
        """Return the named view without the internal ``folded_name`` column."""
        return getattr(self, name).drop("folded_name")

    def publish(self, names: Iterable[str]) -> None:
        """Register the named views as temporary views in this session."""
        for name in names:
            self.shown(name).createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement after registering the rule functions and the views it references."""
        register_functions(self.source.spark)
        self.publish(self.descriptions().keys() & extract_sql_identifiers(statement))
        return self.source.spark.sql(statement)

    @cached_property
    def accounts_landing(self) -> DataFrame:
        """The 90-day feed as it was uploaded."""
        return self.source.uploads(RECENT_FEED)

    @cached_property
    def accounts_loaded(self) -> DataFrame:
        """The 90-day feed, typed, with one row per account and day."""
        return self.source.snapshots(RECENT_FEED)

    @cached_property
    def accounts_derived(self) -> DataFrame:
        """The loaded 90-day feed with plan, attribution, usage and lifecycle columns."""
        return accounts.build_daily_view(
            self.accounts_loaded, self.source.overrides(), self.settings
        )

    @cached_property
    def accounts_latest(self) -> DataFrame:
        """Each account's newest row, with the derived columns and its duplicate verdict."""
        latest_df = self._with_status(
            get_latest_snapshots(self.source.deliveries(RECENT_FEED))
        )
        return self._with_derived(
            duplicates.flag_duplicates_by_name(latest_df, self.settings)
        )

    @cached_property
    def accounts_by_day(self) -> DataFrame:
        """Every account and day, with the derived columns and that day's duplicate verdict."""
        daily_df = self._with_status(self.accounts_loaded)
        return self._with_derived(
            duplicates.flag_duplicates_by_name(daily_df, self.settings, "snapshot_date")
        )

    @cached_property
    def accounts_monthly(self) -> DataFrame:
        """Every account at every month end, with the derived columns, counted or excluded."""
        month_end_df = self._with_status(
            monthly.month_end_accounts(self.source.deliveries(RECENT_FEED))
        )
        return self._with_derived(
            monthly.build_account_base(month_end_df, self.settings)
        )

    @cached_property
    def signups_monthly(self) -> DataFrame:
        """Per month, the real companies that signed up, the share of them paying, and their seats."""
        return monthly.signup_summary(self.accounts_monthly)

    @cached_property
    def signups_monthly_by_plan(self) -> DataFrame:
        """Each month's real signups by their plan at its end."""
        return monthly.signups_by_plan(self.accounts_monthly)

    @cached_property
    def all_accounts(self) -> DataFrame:
        """The all-accounts feed with plans, durations, company keys and test marks."""
        plans_df = accounts.with_plan(
            with_pushdown_safe_name(self.source.snapshots(FULL_FEED))
        )
        return identity.with_identity(
            accounts.with_durations(accounts.with_signup_calendar(plans_df)),
            self.settings,
        )

    @cached_property
    def all_accounts_judged(self) -> DataFrame:
        """The real accounts of the all-accounts feed with each day's duplicate verdict."""
        return duplicates.flag_duplicates_by_key(
            self.all_accounts.where("NOT is_test"), self.settings
        )

    @cached_property
    def company_details(self) -> DataFrame:
        """Each company with its whole pay state and its churn signals."""
        read_current = self.source.current
        pay_states_df = read_current(PAY_STATE).drop("created_at", "updated_at")
        companies_df = with_pushdown_safe_name(read_current(COMPANY))
        return companies.profile(
            companies_df, pay_states_df, self.settings.run_date, self.settings
        )

    @cached_property
    def company_users(self) -> DataFrame:
        """Each company's users by state and role, its mail domains, its departments and its use of seats."""
        return self._companies.user_summary()

    @cached_property
    def company_logins(self) -> DataFrame:
        """Each company's console and app logins, and whether it uses the app, is admin-only or is locked out."""
        return self._companies.with_logins(
            self._companies.companies("company_code", "company_name")
        )

    @cached_property
    def company_adoption(self) -> DataFrame:
        """Each company with its plan, users, departments, logins, milestones, n-th trips and adoption stage."""
        layers = self._companies
        departments_df = self.source.current(DEPARTMENT, "company_seq", "depth")
        stages_df = layers.with_stages(
            companies.with_departments(self.company_details, departments_df)
        )
        adoption_df = layers.with_logins(layers.with_nth_trips(stages_df))
        return derive_columns(adoption_df, seat_fill_rate=seat_fill_rate())

    @cached_property
    def trip_details(self) -> DataFrame:
        """Every trip with its purpose, whether it counts, and the features that it used."""
        return events.enrich_trips(
            self.source.current(TRIP), self.source.current(PURPOSE)
        )

    @cached_property
    def payment_details(self) -> DataFrame:
        """Every payment and scheduled charge, classified."""
        return events.payment_events(
            self.source.current(PAYMENT), self.source.current(PAY_SCHEDULE)
        )

    @cached_property
    def search_traffic(self) -> DataFrame:
        """Daily page traffic with the site's year-over-year figures."""
        return search.build_dashboard(self.source.side_table("search_impressions"))

    def _with_status(self, snapshots_df: DataFrame) -> DataFrame:
        return accounts.with_status(
            with_pushdown_safe_name(snapshots_df),
            self.source.overrides(),
            self.settings,
        )

    def _with_derived(self, flagged_df: DataFrame) -> DataFrame:
        return accounts.with_daily_columns(
            flagged_df, self.accounts_loaded, self.settings
        )


def extract_sql_identifiers(statement: str) -> set[str]:
    """Return the lowercased tokens of a SQL statement that could be view names."""
    return set(re.findall(r"\w+", statement.lower()))


def look_up_landing(
    spark: SparkSession, dt: date, limit: int | None = None
) -> DataFrame:
    """Return the landing rows for one upload date. ``dt`` is required."""
    dt, _ = validate_dt_range(dt, None)
    return _query_view(spark, "accounts_landing", {"dt": dt}, [], limit)


def look_up_accounts(
    spark: SparkSession,
    view: str = "accounts_latest",
    snapshot_date: date | None = None,
    company_code: str | None = None,
    booked: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Query a published view, filtering by any combination of snapshot date, account and having a booked charge."""
    if view == "accounts_landing":
        raise ValueError("Landed rows are looked up by dt; use look_up_landing")
    optional_filters = {"snapshot_date": snapshot_date, "company_code": company_code}
    filters = {
        column: value for column, value in optional_filters.items() if value is not None
    }
    return _query_view(
        spark, view, filters, ["is_booking_date IS NOT NULL"] if booked else [], limit
    )


def _query_view(
    spark: SparkSession,
    view: str,
    filters: dict,
    conditions: list[str],
    limit: int | None,
) -> DataFrame:
    predicate = (
        " AND ".join([*(f"{column} = :{column}" for column in filters), *conditions])
        or "true"
    )
    df = spark.sql(
        f"SELECT * FROM IDENTIFIER(:view) WHERE {predicate}",
        args={"view": view, **filters},
    )
    return df if limit is None else df.limit(limit)

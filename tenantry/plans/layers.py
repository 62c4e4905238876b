"""Shared transformation layers between a data source and the reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tenantry.concurrency import run_concurrently
from tenantry.functions.columns import derive_columns
from tenantry.functions.names import get_name_columns
from tenantry.functions.usage import COUNTABLE_COLUMNS
from tenantry.operators.joins import union_by_name
from tenantry.operators.segmented import scan_segments
from tenantry.plans import (
    accounts,
    adoption,
    companies,
    conversion,
    identity,
    monthly,
    revenue,
    signups,
)
from tenantry.plans.companies import Rollup
from tenantry.plans.duplicates import RULE_COLUMNS, USAGE_MEASURES
from tenantry.scratch import materialize, unstored
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources import csv_files, schemas
from tenantry.sources.schemas import FULL_FEED, RECENT_FEED, ChangeTable, SnapshotFeed
from tenantry.sources.snapshots import get_latest_snapshots
from tenantry.sources.source import Source
from tenantry.sources.warehouse import Warehouse, open_source

logger = logging.getLogger(__name__)

# Snapshot columns needed to classify and deduplicate accounts, in addition to the name columns.
_DEDUP_COLUMNS = (
    "snapshot_date",
    "source_dt",
    "sequence_id",
    "company_code",
    "signup_date",
    "pricing_plan",
    "is_trial_active",
    "license_count",
    "trip_count_recent_2w",
    *USAGE_MEASURES,
)


def _select_dedup_columns(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    return snapshots.select(
        *_DEDUP_COLUMNS, *get_name_columns(snapshots), *extra_columns
    )


@dataclass
class _BaseLayers:
    source: Source
    settings: Settings = DEFAULTS

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Self:
        """Create layers backed by the archive or warehouse in ``data_dir``."""
        return cls(open_source(spark, data_dir), settings)


class AccountLayers(_BaseLayers):
    """Layers built on the daily snapshot feeds."""

    def daily_accounts(self) -> DataFrame:
        """Return one row per account and day in the 90-day feed, with plan and status."""
        return self._with_status(
            _select_dedup_columns(self.source.snapshots(RECENT_FEED))
        )

    def latest_accounts(self) -> DataFrame:
        """Return the latest row per account in the 90-day feed, with plan and status."""
        return self._with_status(
            get_latest_snapshots(
                _select_dedup_columns(self.source.deliveries(RECENT_FEED))
            )
        )

    def account_lifecycles(self) -> DataFrame:
        """Return ``latest_accounts`` with attribution and lifecycle, materialized to avoid rescanning all history."""
        snapshots_with_plan = accounts.with_plan(self.source.snapshots(RECENT_FEED))
        lifecycles = accounts.summarize_lifecycle(
            snapshots_with_plan,
            *get_name_columns(snapshots_with_plan),
            "signup_device",
            "pricing_plan",
            "is_trial_active",
            "license_count",
            "trip_count_recent_2w",
            *USAGE_MEASURES,
        )
        return materialize(
            accounts.with_signup_calendar(
                accounts.with_attribution(self._with_status(lifecycles))
            )
        )

    def monthly_base(self, ranked: bool = True) -> DataFrame:
        """Return each account at each month end, flagged as counted or excluded.

        If ``ranked``, also rank accounts that share a name. The month-end rows are much smaller than the
        source history, so both modes materialize them before applying the exclusion rules.
        """
        month_ends = monthly.month_end_accounts(
            _select_dedup_columns(self.source.deliveries(RECENT_FEED))
        )
        df = self._with_status(month_ends).select(
            "ref_month",
            "company_name",
            "name_norm",
            "signup_date",
            "plan_detail",
            "seats",
            "is_test",
            "is_withdrawn",
            "manual_override",
            *RULE_COLUMNS,
        )
        if ranked:
            return monthly.build_account_base(df, self.settings, ranking=scan_segments)
        return monthly.build_account_base(materialize(df), self.settings, ranking=None)

    def identities(self, snapshot_date: date | None = None) -> DataFrame:
        """Return the full feed, or a single snapshot of it, with plans, company keys and test flags."""
        snapshots = (
            self._snapshot_of(FULL_FEED, snapshot_date)
            if snapshot_date
            else self.source.snapshots(FULL_FEED)
        )
        projected = _select_dedup_columns(
            snapshots, "corporate_number", "signup_device", "first_trip_date_start"
        )
        return identity.with_identity(accounts.with_plan(projected), self.settings)

    def classified_by_usage(
        self, snapshot_date: date, key_corrections: DataFrame | None = None
    ) -> DataFrame:
        """Classify the eligible accounts in one snapshot under the usage policy."""
        return signups.classify_by_usage(
            signups.filter_eligible_signups(self.identities(snapshot_date)),
            key_corrections,
        )

    def usage_accounts(self, snapshot_date: date) -> DataFrame:
        """Materialize all accounts in one snapshot with their test flag and the usage policy's input columns."""
        return materialize(
            self.identities(snapshot_date).select("is_test", *signups.USAGE_COLUMNS)
        )

    @cached_property
    def report_accounts(self) -> DataFrame:
        """Signed-up accounts as of the report date, including test accounts. Materialized for reuse across layers."""
        columns = (
            "company_code",
            "company_name",
            "name_norm",
            "number_norm",
            "is_generic",
            "is_test",
            "signup_date",
            "signup_device",
            "plan_detail",
            "vehicle_count",
            "trip_count_total",
        )
        return materialize(self._signed_up.select(*columns))

    @cached_property
    def test_accounts(self) -> DataFrame:
        """Codes of the signed-up accounts flagged as test accounts on the report date."""
        return self._signed_up.where("is_test").select("company_code")

    @cached_property
    def logins(self) -> DataFrame:
        """Each account's login and signup type."""
        if export_file := self.settings.export_file:
            return identity.account_logins(
                csv_files.read_account_export(self.source.spark, export_file)
            )
        return identity.account_logins(self.source.side_table("account_export"))

    @cached_property
    def rulings(self) -> DataFrame:
        """Manual review decisions, including any additional verdicts from CSV files."""
        stored_rulings = self.source.side_table("account_rulings")
        files = self.settings.verdict_files
        return (
            union_by_name(
                stored_rulings, csv_files.read_pair_verdicts(self.source.spark, files)
            )
            if files
            else stored_rulings
        )

    @cached_property
    def companies(self) -> DataFrame:
        """Non-test accounts as of the report date, resolved to companies. Materialized for reuse across layers."""
        non_test_accounts = self.report_accounts.where("NOT is_test")
        if not self.settings.match_generic_names:
            non_test_accounts = derive_columns(
                non_test_accounts, name_norm="if(is_generic, NULL, name_norm)"
            )
        return materialize(
            identity.resolve_companies(non_test_accounts, self.logins, self.rulings)
        )

    def classified(self, start_date: date, end_date: date) -> DataFrame:
        """Classify signups in the date range under the current policy."""
        return signups.classify_signups(
            self.companies,
            self.source.deliveries(FULL_FEED),
            start_date,
            end_date,
            self.settings,
        )

    def prior_accounts(self, start_date: date, end_date: date) -> DataFrame:
        """Return repeat signups in the date range with the state of each earlier account in the same company."""
        deliveries = self.source.deliveries(FULL_FEED)
        return signups.prior_account_detail(
            self.companies, deliveries, start_date, end_date, self.settings
        )

    def review_queue(self, start_date: date, end_date: date) -> DataFrame:
        """Return the account pairs that need manual review for signups in the date range."""
        return identity.review_queue(self.companies, self.rulings, start_date, end_date)

    def review_sheet(self, start_date: date, end_date: date) -> DataFrame:
        """Return ``review_queue`` with both accounts' raw names and logins for the reviewer."""
        companies_with_logins = self.companies.join(
            self.logins.select("company_code", "login_id"), "company_code", "left"
        )
        return identity.review_queue(
            companies_with_logins,
            self.rulings,
            start_date,
            end_date,
            ["company_name", "login_id"],
        )

    def prior_states(self, start_date: date, end_date: date) -> DataFrame:
        """Return the state of a company's accounts on the day before each repeat signup in the date range."""
        return signups.prior_states(
            self.companies,
            self.source.deliveries(FULL_FEED),
            start_date,
            end_date,
            self.settings,
        )

    def recent_fleets(self) -> DataFrame:
        """Return the 90-day feed's snapshot for the report date."""
        return self._snapshot_of(RECENT_FEED, self.settings.report_date)

    def repaired_history(self) -> DataFrame:
        """Return daily trial and paid states from the 90-day feed, with known data quality issues corrected."""
        return conversion.repair_plan_history(
            self.source.snapshots(RECENT_FEED), self.test_accounts, self.settings
        )

    @cached_property
    def daily_changes(self) -> DataFrame:
        """Day-over-day changes in paid status and fleet size.

        Materialized because the result is small and requires a scan of the full feed.
        """
        return materialize(
            conversion.daily_changes(self.source.snapshots(FULL_FEED), self.settings)
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """Parsed and validated payment ledger records."""
        if files := self.settings.ledger_files:
            return conversion.validate_ledger(
                csv_files.read_payment_ledger(self.source.spark, files)
            )
        return conversion.validate_ledger(self.source.side_table("payment_ledger"))

    def ledger_payments(self) -> DataFrame:
        """Return each account's first payment using only the ledger."""
        return conversion.ledger_first_payments(
            self.ledger, self.test_accounts, self.settings
        )

    def first_payments(self, *scopes: str) -> DataFrame:
        """Reconcile first payments between the snapshots and the ledger for the given scopes.

        ``funnel`` and ``recent`` cover new accounts in the 90-day feed, from the funnel observation start and the
        feed start respectively. Their rows also include trial and bundling columns. ``all`` covers every account.
        """
        settings = self.settings
        start_dates = {
            "funnel": settings.funnel_observation_start,
            "recent": settings.recent_feed_start,
        }
        if unknown_scopes := set(scopes) - {*start_dates, "all"}:
            raise ValueError(f"Unknown scopes {sorted(unknown_scopes)}")
        recent_feed_scopes = {
            scope: start_date
            for scope, start_date in start_dates.items()
            if scope in scopes
        }
        inferred_payments = (
            [
                conversion.conversions_by_scope(
                    self.repaired_history(), recent_feed_scopes
                )
            ]
            if recent_feed_scopes
            else []
        )
        if "all" in scopes:
            inferred_payments.append(
                derive_columns(
                    conversion.first_paid_changes(self.daily_changes), scope="'all'"
                )
            )
        return conversion.reconcile_first_payments(
            union_by_name(*inferred_payments),
            self.ledger_payments(),
            conversion.covered_weeks(self.ledger),
            self.report_accounts.where("NOT is_test"),
            max_ages={
                scope: (
                    settings.recent_feed_days if scope in recent_feed_scopes else None
                )
                for scope in scopes
            },
        )

    def companies_and_payments(self, *scopes: str) -> list[DataFrame]:
        """Compute ``companies`` and ``first_payments`` concurrently after materializing their shared input."""
        spark = self.report_accounts.sparkSession
        return run_concurrently(
            spark,
            lambda: self.companies,
            lambda: materialize(self.first_payments(*scopes)),
        )

    @cached_property
    def _signed_up(self) -> DataFrame:
        return self.identities(self.settings.report_date).where(
            "signup_date IS NOT NULL"
        )

    def _snapshot_of(self, feed: SnapshotFeed, snapshot_date: date) -> DataFrame:
        return self.source.snapshot_of(
            feed, snapshot_date, self.settings.require_snapshots
        )

    def _with_status(self, snapshots: DataFrame) -> DataFrame:
        return accounts.with_status(snapshots, self.source.overrides(), self.settings)


@dataclass
class CompanyLayers(_BaseLayers):
    """Layers built on the operational tables. Each reads only the columns it needs."""

    # Lazy layers trigger no Spark jobs and read only the base tables, as required for views.
    lazy: bool = False
    _fingerprints: dict[ChangeTable, str] = field(
        default_factory=dict, init=False, repr=False
    )

    def rollup(self, name: str) -> Rollup:
        """Read one of the ``ROLLUPS`` from the warehouse if it is up to date; otherwise compute it from its tables."""
        if isinstance(self.source, Warehouse) and not self.lazy:
            tables = self.source.rollup_tables
            if stored_rollup := tables.editions().get(name):
                if stored_rollup.version == self.rollup_version(name):
                    return Rollup(tables.read(stored_rollup), stored_rollup.counts)
                logger.info("The stored rollup %s is out of date and is not used", name)
        return ROLLUPS[name].compute(self)

    def rollup_version(self, name: str) -> str:
        """Build a warehouse rollup's version from its source file fingerprints and the two settings it depends on."""
        for table in set(ROLLUPS[name].tables) - self._fingerprints.keys():
            self._fingerprints[table] = str(
                sum(self.source.change_table(table).fingerprints(depth=0).values())
            )
        fingerprints = map(self._fingerprints.get, ROLLUPS[name].tables)
        return "/".join(
            [
                *fingerprints,
                str(self.settings.event_history_start),
                *map(repr, self.settings.test_keywords),
            ]
        )

    def with_rollups(self, df: DataFrame, *names: str) -> DataFrame:
        """Join rollups to companies. The file listings for their freshness checks run concurrently."""
        for rollup in run_concurrently(
            self.source.spark, *(partial(self.rollup, name) for name in names)
        ):
            df = rollup.onto(df)
        return df

    def events(self, table: ChangeTable, *columns: str) -> DataFrame:
        """Return current trip or login records since the start of reliable history, excluding undated events."""
        return self.source.current(
            table, table.key, *columns, since=self.settings.event_history_start
        )

    def companies(self, *columns: str) -> DataFrame:
        """Return all current companies."""
        return self.source.current(schemas.COMPANY, "company_seq", *columns)

    def marked_companies(self) -> DataFrame:
        """Return all current companies with their signup time and their test and withdrawn flags."""
        return self.rollup("marks").rows

    def with_pay_state(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given pay state columns to companies."""
        return companies.with_pay_state(
            df, self.source.current(schemas.PAY_STATE, "company_seq", *columns)
        )

    def profile(self, as_of: date) -> DataFrame:
        """Return each company with its contract, identity keys and churn signals."""
        companies_df = self.companies(
            "company_code",
            "company_name",
            "company_number",
            "business_type",
            "plan_level",
            "enabled_state",
            "is_withdrawn",
            "signup_date",
            "setting_save_map_point",
            "setting_privacy_mode",
        )
        pay_states = self.source.current(
            schemas.PAY_STATE,
            "company_seq",
            "license_count",
            "pay_method",
            "is_auto_pay",
            "pay_cycle",
            "contract_begin_date",
            "contract_end_date",
            "is_trial_active",
            "trial_end_date",
            "trial_cancel_date",
        )
        return companies.profile(companies_df, pay_states, as_of, self.settings)

    @cached_property
    def users(self) -> DataFrame:
        """Current users with their company, uid, role, state and creation time."""
        return self.source.current(
            schemas.USER,
            "company_seq",
            "user_uid",
            "role_seq",
            "enabled_state",
            "created_at",
        )

    def user_summary(self) -> DataFrame:
        """Summarize seats, users, email domains and departments for every company."""
        return companies.user_summary(
            self.with_pay_state(self.companies(), "license_count"),
            self.source.current(
                schemas.USER,
                "company_seq",
                "role_seq",
                "enabled_state",
                "email_domain",
                "created_at",
            ),
            self.source.current(schemas.DEPARTMENT, "company_seq", "depth"),
            self.settings,
        )

    def with_logins(self, df: DataFrame) -> DataFrame:
        """Add a summary of console and app logins as of the run date to companies."""
        return companies.with_login_summary(
            df,
            admin_logins=self.events(
                schemas.LOGIN_ADMIN,
                "company_seq",
                "admin_cid",
                "is_success",
                "error_message",
            ),
            app_logins=self.events(
                schemas.LOGIN_APP, "user_uid", "device_id", "os_type", "app_version"
            ),
            users=self.source.current(schemas.USER, "company_seq", "user_uid"),
            settings=self.settings,
            store=unstored if self.lazy else materialize,
        )

    def trips(self, *columns: str) -> DataFrame:
        """Return dated trips with their company and the columns that determine whether they are countable."""
        return self.events(schemas.TRIP, "company_seq", *COUNTABLE_COLUMNS, *columns)

    @cached_property
    def trips_by_actor(self) -> DataFrame:
        """``trips`` with the user uid and the admin-created flag."""
        return self.trips("is_admin_created", "user_uid")

    def with_milestones(self, df: DataFrame) -> DataFrame:
        """Add the adoption milestones to companies."""
        return self.with_rollups(df, "console_logins", "trips", "members", "payments")

    def with_nth_trips(self, df: DataFrame) -> DataFrame:
        """Add each company's n-th trip dates and the days taken to reach them. ``df`` must include signup time."""
        return adoption.with_days_to_trips(self.with_rollups(df, "nth_trips"))

    def stages(self) -> DataFrame:
        """Return every company with its seats, users, milestones and adoption stage as of the run date."""
        return self.with_stages(self.with_rollups(self.marked_companies(), "seats"))

    def with_stages(self, df: DataFrame) -> DataFrame:
        """Add users, milestones and the adoption stage to companies. ``df`` must include signup time and seats."""
        return adoption.with_stage(
            self.with_milestones(self.with_rollups(df, "users")), self.settings.run_date
        )

    def real_stages(self) -> DataFrame:
        """Return ``stages`` without test companies."""
        return self.stages().where("NOT is_test")

    def ended_terms(self) -> DataFrame:
        """Return non-test companies' paid terms that ended before the run date, with their outcome and activity."""
        grace_days = self.settings.renewal_grace_days
        payments = self.source.current(
            schemas.PAYMENT,
            "company_seq",
            "contract_type",
            "state",
            "refund_amount",
            "license_count",
            "contract_begin_date",
            "contract_end_date",
        )
        charges = self.source.current(
            schemas.PAY_SCHEDULE, "company_seq", "status", "pay_date"
        )
        non_test_companies = self.marked_companies().where("NOT is_test")
        terms = revenue.ended_terms(
            payments, non_test_companies, self.settings.yesterday, grace_days
        )
        return revenue.with_term_activity(
            terms, self.trips("is_admin_created"), charges, grace_days
        )


@dataclass(frozen=True)
class RollupRule:
    """A rollup's source tables and the function that computes it."""

    tables: Sequence[ChangeTable]
    compute: Callable[[CompanyLayers], Rollup]


def _test_flag_rollup(layers: CompanyLayers) -> Rollup:
    companies_df = layers.companies(
        "company_code", "company_name", "signup_date", "is_withdrawn"
    )
    return Rollup(companies.with_test_flag(companies_df, layers.settings))


def _seat_rollup(layers: CompanyLayers) -> Rollup:
    pay_states = layers.source.current(
        schemas.PAY_STATE, "company_seq", "license_count", "is_auto_pay"
    )
    return companies.latest_pay_states(pay_states)


def _console_login_rollup(layers: CompanyLayers) -> Rollup:
    return adoption.console_milestones(
        layers.events(schemas.LOGIN_ADMIN, "company_seq", "is_success")
    )


def _member_rollup(layers: CompanyLayers) -> Rollup:
    return adoption.member_milestones(
        layers.users, layers.events(schemas.LOGIN_APP, "user_uid")
    )


def _payment_rollup(layers: CompanyLayers) -> Rollup:
    payments = layers.source.current(
        schemas.PAYMENT, "company_seq", "state", "refund_amount", "created_at"
    )
    return adoption.payment_milestones(payments)


# Per-company rollups used to derive adoption stages. They can be persisted in a warehouse.
ROLLUPS = {
    "marks": RollupRule([schemas.COMPANY], _test_flag_rollup),
    "seats": RollupRule([schemas.PAY_STATE], _seat_rollup),
    "users": RollupRule(
        [schemas.USER], lambda layers: companies.user_counts(layers.users)
    ),
    "console_logins": RollupRule([schemas.LOGIN_ADMIN], _console_login_rollup),
    "trips": RollupRule(
        [schemas.TRIP], lambda layers: adoption.trip_milestones(layers.trips_by_actor)
    ),
    "nth_trips": RollupRule(
        [schemas.TRIP], lambda layers: adoption.nth_trips(layers.trips_by_actor)
    ),
    "members": RollupRule([schemas.USER, schemas.LOGIN_APP], _member_rollup),
    "payments": RollupRule([schemas.PAYMENT], _payment_rollup),
}

"""Reports on trials, first payments and growth. Weekly reports are also written as CSV to ``out_dir``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.dates import get_week_bounds
from tenantry.functions.names import get_name_columns
from tenantry.plans import accounts, conversion, weekly
from tenantry.plans.layers import AccountLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.csv_files import Paths, resolve_report_dir, write_report
from tenantry.sources.schemas import FULL_FEED, RECENT_FEED
from tenantry.sources.warehouse import open_source

logger = logging.getLogger(__name__)


def repair_plan_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily trial and paid states from the 90-day feed, dropping bad days and imputing missing trial flags."""
    return AccountLayers.open(spark, data_dir, settings).repaired_history()


def first_trial_and_payment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's trial start and first payment for both the feed and funnel observation periods."""
    history = repair_plan_history(spark, data_dir, settings)
    return conversion.first_trial_and_payment(
        history, {settings.recent_feed_start, settings.funnel_observation_start}
    )


def ledger_first_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ledger_files: Paths | None = None,
) -> DataFrame:
    """Return each account's first valid new payment in the ledger. Log a warning with the count of malformed lines."""
    layers = AccountLayers.open(
        spark, data_dir, settings.using(ledger_files=ledger_files)
    )
    if rejected_count := conversion.rejected_ledger_lines(layers.ledger).count():
        logger.warning(
            "%d ledger lines are unreadable; the report rejected_ledger_lines lists them",
            rejected_count,
        )
    return layers.ledger_payments()


def rejected_ledger_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ledger_files: Paths | None = None,
) -> DataFrame:
    """Return ledger lines whose date or numbers cannot be parsed, for the billing team to correct."""
    layers = AccountLayers.open(
        spark, data_dir, settings.using(ledger_files=ledger_files)
    )
    return conversion.rejected_ledger_lines(layers.ledger)


def reconciled_first_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ledger_files: Paths | None = None,
) -> DataFrame:
    """Return each account's first payment per report scope. The ledger overrides snapshots in the weeks it covers."""
    layers = AccountLayers.open(
        spark, data_dir, settings.using(ledger_files=ledger_files)
    )
    reconciled = layers.first_payments("funnel", "recent", "all").where(
        "origin IS NOT NULL"
    )
    return reconciled.selectExpr(
        "scope", "company_code", "paid_date", "paid_vehicles AS vehicles", "origin"
    )


def daily_account_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect day-over-day conversions to paid plans and fleet size changes in paying accounts."""
    return conversion.daily_changes(
        open_source(spark, data_dir).snapshots(FULL_FEED), settings
    )


def weekly_expansion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly totals of first payments across all accounts and vehicles added or removed by paying accounts."""
    return conversion.weekly_expansion(daily_account_changes(spark, data_dir, settings))


def weekly_new_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    week: date | None = None,
) -> DataFrame:
    """Return accounts that converted to paid in ``week`` (identified by its Thursday), with their previous plan."""
    first_day, last_day = get_week_bounds(week or settings.report_week)
    return conversion.new_payments(
        open_source(spark, data_dir).snapshots(FULL_FEED), first_day, last_day, settings
    )


def fixed_window_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return 14- and 30-day paid conversion per signup week, with the number of days observed."""
    source = open_source(spark, data_dir)
    plan_history = accounts.with_plan(source.snapshots(RECENT_FEED))
    lifecycles = accounts.summarize_lifecycle(
        plan_history, *get_name_columns(plan_history)
    )
    flagged_lifecycles = accounts.with_test_flag(
        lifecycles, source.overrides(), settings
    )
    return weekly.fixed_window_conversion(
        flagged_lifecycles, source.deliveries(RECENT_FEED)
    )


def weekly_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_date: date | None = None,
    ledger_files: Paths | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report twelve weeks of new signups, trial starts and first payments, with trial-to-paid conversion."""
    settings = settings.using(report_date=report_date, ledger_files=ledger_files)
    layers = AccountLayers.open(spark, data_dir, settings)
    companies, payments = layers.companies_and_payments("funnel")
    funnel = weekly.build_funnel(
        companies,
        layers.recent_fleets(),
        payments,
        conversion.covered_weeks(layers.ledger),
        settings,
    )
    return write_report(
        funnel, f"{resolve_report_dir(spark, out_dir)}/funnel", "week_start"
    )


def signup_cohorts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_date: date | None = None,
    ledger_files: Paths | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report first payments within 7, 14, 28 and 56 days for each weekly signup cohort."""
    settings = settings.using(report_date=report_date, ledger_files=ledger_files)
    layers = AccountLayers.open(spark, data_dir, settings)
    companies, payments = layers.companies_and_payments("funnel")
    cohorts = weekly.build_cohorts(
        companies, layers.recent_fleets(), payments, settings
    )
    return write_report(
        cohorts, f"{resolve_report_dir(spark, out_dir)}/cohorts", "week_start"
    )


def weekly_year_to_date(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_date: date | None = None,
    ledger_files: Paths | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report weekly new signups, first payments (both feeds and the ledger) and fleet growth for the year to date."""
    settings = settings.using(report_date=report_date, ledger_files=ledger_files)
    layers = AccountLayers.open(spark, data_dir, settings)
    weekly_totals = weekly.year_to_date(
        *layers.companies_and_payments("recent", "all"),
        conversion.weekly_expansion(layers.daily_changes),
        conversion.covered_weeks(layers.ledger),
        settings,
    )
    return write_report(
        weekly_totals,
        f"{resolve_report_dir(spark, out_dir)}/year_to_date",
        "week_start",
    )

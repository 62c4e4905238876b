"""Reports on new, returning and duplicate signups."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenantry.concurrency import run_concurrently
from tenantry.functions.columns import derive_columns
from tenantry.functions.dates import get_week_bounds, get_week_start
from tenantry.jobs.frozen_reports import FrozenReport
from tenantry.plans import signups, weekly
from tenantry.plans.layers import AccountLayers
from tenantry.scratch import materialize
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.csv_files import (
    resolve_report_dir,
    write_pair_report,
    write_report,
)
from tenantry.sources.warehouse import Warehouse, resolve_results_warehouse


def weekly_first_signups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count companies by week of first signup, matching them by name in the 90-day feed.

    By default this covers the weekly series up to the first complete week of the more detailed full feed.
    """
    first_day = first_day or settings.weekly_series_start
    last_day = last_day or get_week_bounds(get_week_start(settings.full_feed_start))[1]
    _validate_period(first_day, last_day)
    return weekly.first_signups(
        AccountLayers.open(spark, data_dir, settings).latest_accounts(),
        first_day,
        last_day,
    )


def classify_signups_by_usage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Classify signups as new, returning or duplicate, based on whether a prior account of the company had trips."""
    return AccountLayers.open(spark, data_dir, settings).classified_by_usage(
        snapshot_date or settings.trend_date
    )


def signup_trend_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Count accounts and new companies per month and per week from a single snapshot, using the usage policy."""
    snapshot_date = snapshot_date or settings.trend_date
    _validate_period(settings.weekly_series_start, snapshot_date)
    accounts = AccountLayers.open(spark, data_dir, settings).usage_accounts(
        snapshot_date
    )
    return signups.signup_trend(
        signups.usage_classes(signups.filter_eligible_signups(accounts)),
        settings.weekly_series_start,
    )


def frozen_report_diff(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Diff the weekly trend published on the trend date against the same weeks recomputed as of the report date.

    The frozen report is published first if it is not yet in the warehouse. Once published, it is immutable.
    """

    def get_completed_weeks(snapshot_date: date) -> DataFrame:
        trend = signup_trend_report(spark, data_dir, settings, snapshot_date)
        weekly_trend = (
            trend.where("grain = 'week'")
            .drop("grain")
            .withColumnRenamed("period_start", "week_start")
        )
        return weekly_trend.where(
            col("week_start") < get_week_start(settings.trend_date)
        )

    frozen_report = _frozen_trend_report(
        resolve_results_warehouse(spark, data_dir, warehouse_dir), settings.trend_date
    )
    if not frozen_report.is_published():
        frozen_report.publish(get_completed_weeks(settings.trend_date))
    return frozen_report.record_differences(
        get_completed_weeks(settings.report_date), settings.report_date
    )


def signup_restatement_causes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    published_date: date | None = None,
    snapshot_date: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Attribute differences between the published and recomputed weekly trend to accounts, with a cause for each.

    ``published_date`` defaults to the trend date and ``snapshot_date`` to the report date. The causes are stored
    alongside the frozen report, which is not modified.
    """
    settings = settings.using(trend_date=published_date, report_date=snapshot_date)
    layers = AccountLayers.open(spark, data_dir, settings)
    snapshot_dates = (settings.trend_date, settings.report_date)
    published, recomputed = run_concurrently(
        spark, *(partial(layers.usage_accounts, day) for day in snapshot_dates)
    )
    last_day = get_week_start(settings.trend_date) - timedelta(days=1)
    causes = signups.restatement_causes(
        published, recomputed, settings.weekly_series_start, last_day
    )
    frozen_report = _frozen_trend_report(
        resolve_results_warehouse(spark, data_dir, warehouse_dir), settings.trend_date
    )
    return frozen_report.record("causes", causes, settings.report_date)


def classify_signups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify year-to-date signups as new, returning or duplicate, using prior account states just before signup."""
    return AccountLayers.open(spark, data_dir, settings).classified(
        settings.year_start, settings.report_date
    )


def prior_account_detail(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
) -> DataFrame:
    """Return the state of a company's prior accounts on the day before each repeat signup, by default year to date."""
    layers = AccountLayers.open(spark, data_dir, settings)
    return layers.prior_accounts(first_day or settings.year_start, settings.report_date)


def weekly_repeat_signups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    week: date | None = None,
) -> DataFrame:
    """List the week's returning and duplicate signups, grouped with their company's prior accounts."""
    week, last_day = settings.reported_days(week)
    layers = AccountLayers.open(spark, data_dir, settings)
    return signups.repeat_signups(
        layers.companies, layers.classified(week, last_day), week
    )


def weekly_signup_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    snapshot_date: date | None = None,
    week: date | None = None,
    export_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the official week-over-week signup metrics for ``week``, which is identified by its Thursday.

    Writes four CSV reports to ``out_dir``:

    - ``figures``: the metrics, tagged with their source snapshot and export.
    - ``repeat_signups``: repeat signups and their prior accounts.
    - ``prior_states``: the plan and activity of those accounts on the day before each repeat signup.
    - ``open_pairs``: unresolved pairs that need manual review.
    """
    settings = settings.using(report_date=snapshot_date, export_file=export_file)
    week, last_day = settings.reported_days(week)
    layers = AccountLayers.open(spark, data_dir, settings)
    date_range = (week - timedelta(weeks=1), last_day)
    classified = materialize(layers.classified(*date_range))
    metrics = derive_columns(
        signups.week_over_week(classified, layers.logins, week),
        snapshot_date=lit(settings.report_date),
        export=lit(
            settings.export_file or layers.source.dataset_path("account_export")
        ),
    )
    repeat_signups = signups.repeat_signups(layers.companies, classified, week)
    prior_states = layers.prior_states(week, last_day)
    report_dir = resolve_report_dir(spark, out_dir)
    written_metrics, *_ = run_concurrently(
        spark,
        lambda: write_report(metrics, f"{report_dir}/figures", "line"),
        lambda: write_report(
            repeat_signups,
            f"{report_dir}/repeat_signups",
            "company_id",
            "signup_date",
            "company_code",
        ),
        lambda: write_pair_report(
            prior_states,
            f"{report_dir}/prior_states",
            "company_id",
            "state_date",
            "signup_date",
        ),
        lambda: write_pair_report(
            layers.review_sheet(*date_range),
            f"{report_dir}/open_pairs",
            "company_code",
            "prior_code",
        ),
    )
    return written_metrics.select("item", "this_week", "last_week", "difference")


def weekly_signup_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    snapshot_date: date | None = None,
    week: date | None = None,
    export_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """List the week's signups with their classification and prior accounts, for the customer team.

    The list is also written to ``out_dir`` as CSV.
    """
    settings = settings.using(report_date=snapshot_date, export_file=export_file)
    week, last_day = settings.reported_days(week)
    layers = AccountLayers.open(spark, data_dir, settings)
    signup_list = signups.signup_list(
        layers.report_accounts,
        layers.companies,
        layers.classified(week, last_day),
        week,
    )
    return write_report(
        signup_list,
        f"{resolve_report_dir(spark, out_dir)}/signup_list",
        "list_position",
    )


def _frozen_trend_report(warehouse: Warehouse, snapshot_date: date) -> FrozenReport:
    return FrozenReport(
        warehouse, "weekly_signup_trend", "usage", snapshot_date, keys=("week_start",)
    )


def _validate_period(first_day: date, last_day: date) -> None:
    if last_day < first_day:
        raise ValueError(f"The period {first_day} to {last_day} ends before it starts")

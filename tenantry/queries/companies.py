"""Reports on the operational tables: companies, their users, logins, trips, payments and adoption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.sql import publish, register_functions
from tenantry.jobs.company_daily import store_company_day
from tenantry.jobs.monthly_usage import (
    USAGE_COLUMNS,
    read_monthly_usage,
    refresh_monthly_usage,
)
from tenantry.plans import adoption, companies, events, lockouts
from tenantry.plans.layers import CompanyLayers
from tenantry.plans.monthly_usage import usage_by_month
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import LOGIN_ADMIN, PAY_SCHEDULE, PAYMENT, PURPOSE, TRIP
from tenantry.sources.warehouse import Warehouse, open_source, resolve_results_warehouse


def company_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company with its current contract, identity keys, test flag and churn signals."""
    return (
        CompanyLayers.open(spark, data_dir, settings)
        .profile(settings.run_date)
        .select(
            "company_seq",
            "company_code",
            "company_name",
            "name_norm",
            "number_norm",
            "business_type",
            "plan_level",
            "plan_name",
            "enabled_state",
            "is_withdrawn",
            "is_test",
            "signup_date",
            "license_count",
            "pay_method",
            "is_auto_pay",
            "pay_cycle",
            "contract_begin_date",
            "contract_end_date",
            "is_trial_active",
            "trial_end_date",
            "trial_cancel_date",
            "days_to_contract_end",
            "has_cancelled_trial",
            "setting_save_map_point",
            "setting_privacy_mode",
            "has_restricted_logging",
        )
    )


def company_login_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize console and app logins per company, flagging admin-only usage and lockouts."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return layers.with_logins(layers.companies()).select(
        "company_seq",
        "admin_first_at",
        "admin_last_at",
        "admin_logins",
        "admin_logins_30d",
        "admin_accounts",
        "admin_failures",
        "last_attempt_success",
        "last_error",
        "app_first_at",
        "app_last_at",
        "app_logins",
        "app_logins_30d",
        "app_users",
        "app_devices",
        "app_version",
        "ios_logins",
        "android_logins",
        "is_admin_only",
        "is_blocked",
        "days_since_login",
    )


def login_failure_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each streak of two or more failed console logins, with the company's next successful login, if any."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    attempts = layers.events(LOGIN_ADMIN, "company_seq", "is_success", "error_message")
    return lockouts.find_failure_streaks(attempts, layers.companies("is_withdrawn"))


def company_user_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize users, email domains, departments and seat utilization per company.

    Also publishes the result as a view and registers the ``is_admin`` SQL function.
    """
    summary = (
        CompanyLayers.open(spark, data_dir, settings)
        .user_summary()
        .select(
            "company_seq",
            "users_total",
            *companies.USER_STATES,
            "admins",
            "members",
            "members_active",
            "first_user_at",
            "last_user_at",
            "users_added_90d",
            "email_domains",
            "free_mail_users",
            "is_free_mail_only",
            "has_member",
            "departments",
            "max_depth",
            "seat_fill_rate",
            "members_per_admin",
            "pending_rate",
        )
    )
    register_functions(spark)
    return publish(summary, "company_user_summary")


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and classify payments and scheduled charges.

    Also publishes the result as a view and registers the ``plan_name`` SQL function.
    """
    source = open_source(spark, data_dir)
    common_columns = ("company_seq", "plan_level", "license_count", "amount")
    classified_events = events.payment_events(
        source.current(
            PAYMENT,
            *common_columns,
            "contract_type",
            "state",
            "refund_amount",
            "created_at",
        ),
        source.current(
            PAY_SCHEDULE, *common_columns, "status", "pay_date", "error_message"
        ),
    ).select(
        "feed",
        "payment_id",
        "company_seq",
        "event_date",
        "attempt_type",
        "result",
        "raw_type",
        "plan_name",
        "license_count",
        "amount",
        "refund_amount",
        "net_amount",
        "error_message",
    )
    register_functions(spark)
    return publish(classified_events, "payment_events")


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its company-defined purpose name, ``is_countable`` and feature usage flags."""
    source = open_source(spark, data_dir)
    trip_columns = ("trip_id", "company_seq", "trip_date", "distance", "purpose_code")
    trips = source.current(TRIP, *trip_columns, *events.ENRICHMENT_INPUT_COLUMNS)
    purposes = source.current(PURPOSE, *events.PURPOSE_KEY, *events.PURPOSE_LABELS)
    return events.enrich_trips(trips, purposes).select(
        *trip_columns,
        *events.PURPOSE_LABELS,
        "is_countable",
        "actor",
        "is_gps_trip",
        "has_auto_trigger",
        "has_cost_entry",
        "is_in_approval_flow",
        "is_connected_car",
    )


def company_monthly_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trips, business mileage, costs and feature usage per company and month.

    A warehouse materializes this as a table and refreshes it incrementally, recomputing only months affected by merges.
    """
    source = open_source(spark, data_dir)
    if isinstance(source, Warehouse):
        refresh_monthly_usage(source, settings)
        return read_monthly_usage(source)
    trips = source.current(
        TRIP,
        "trip_date",
        "user_uid",
        "vehicle_seq",
        "distance",
        *events.ENRICHMENT_INPUT_COLUMNS,
    )
    purposes = source.current(PURPOSE, *events.PURPOSE_KEY, *events.PURPOSE_LABELS)
    return usage_by_month(trips, purposes, settings.event_history_start).select(
        *USAGE_COLUMNS
    )


def nth_trip_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dates of each company's 1st, 3rd, 5th and 10th countable trips, as candidate activation milestones."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    trip_milestones = layers.with_nth_trips(layers.companies("signup_date"))
    return trip_milestones.drop("signup_date").selectExpr(
        "*", "trip_5_date IS NOT NULL AS reached_five"
    )


def company_milestones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each company's adoption milestones from logins, trips, users and payments, split by admin and member."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return layers.with_milestones(layers.companies()).select(
        "company_seq",
        *(f"{name}_date" for name in adoption.STAGES),
        "last_trip_date",
        "first_payment_date",
        "admin_trips",
        "member_trips",
        "members_driving",
        "members_logged_in",
    )


def adoption_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each company's adoption stage (signup through member trips) and time in stage, and publish it as a view.

    An ``as_of`` before the run date raises ``ValueError``, because the tables hold only current users and seats.
    """
    if as_of and as_of < settings.run_date:
        raise ValueError(
            f"The tables of {settings.run_date} cannot show the stages of the earlier day {as_of}"
        )
    stages = (
        CompanyLayers.open(spark, data_dir, settings.using(run_date=as_of))
        .stages()
        .select(
            "company_seq",
            "stage",
            "stage_group",
            *(f"days_to_{name}" for name in adoption.STAGES),
            "days_to_first_payment",
            "days_admin_to_member_trip",
            "days_stuck",
            "has_expanded",
            "invited_but_no_trip",
            "is_single_seat",
            "admin_only",
            "is_stalled",
            "member_activation_rate",
            "expanded_before_payment",
        )
    )
    return publish(stages, "adoption_stages")


def company_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    snapshot_date: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return a snapshot of each company's state and running totals, by default for the day before the run."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    warehouse = resolve_results_warehouse(spark, data_dir, warehouse_dir)
    return store_company_day(warehouse, layers, snapshot_date or settings.yesterday)

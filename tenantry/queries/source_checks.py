"""Data quality and profiling checks to run after loading the operational tables, before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantry.plans import source_checks as checks
from tenantry.plans.companies import with_user_counts
from tenantry.plans.layers import CompanyLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import (
    COMPANY,
    DEPARTMENT,
    LOGIN_ADMIN,
    LOGIN_APP,
    PAY_SCHEDULE,
    PAYMENT,
    PURPOSE,
    RECENT_FEED,
    TRIP,
)
from tenantry.sources.snapshots import get_latest_snapshots
from tenantry.sources.warehouse import open_source


def trip_duplication_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count trips at risk of double counting: merge children, merge parents, orphans and overlaps."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return checks.trip_duplication(
        layers.events(TRIP, "merge_parent_seq", "is_merge_parent", "overlap_state")
    )


def gps_coverage_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count GPS-measured and manually entered trips per year."""
    return checks.gps_coverage(
        CompanyLayers.open(spark, data_dir, settings).events(
            TRIP, "gps_distance", "distance"
        )
    )


def driving_type_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile trip start methods and how often each is flagged as automatic."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return checks.driving_types(layers.events(TRIP, "driving_type", "is_auto_start"))


def purpose_key_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the trips that match a purpose on each of four candidate join keys."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    purposes = layers.source.current(
        PURPOSE, "company_seq", "purpose_code", "purpose_type", "purpose_name"
    )
    return checks.purpose_key_match(
        layers.events(TRIP, "company_seq", "purpose_code"), purposes
    )


def purpose_code_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 40 most frequent trip purpose codes, with the number of companies using each."""
    trips = CompanyLayers.open(spark, data_dir, settings).events(
        TRIP, "company_seq", "purpose_code"
    )
    return checks.most_frequent_values(trips, "purpose_code", k=40)


def ambiguous_purpose_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 purpose codes with the most distinct names across companies."""
    purposes = open_source(spark, data_dir).current(
        PURPOSE, "company_seq", "purpose_code", "purpose_name"
    )
    return checks.ambiguous_purpose_codes(purposes)


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile department usage and hierarchy depth across companies."""
    return checks.department_profile(
        open_source(spark, data_dir).current(DEPARTMENT, "company_seq", "depth")
    )


def plan_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trials, payment methods and seats by plan level."""
    layers = CompanyLayers.open(spark, data_dir)
    contracts = layers.with_pay_state(
        layers.companies("plan_level"), "is_trial_active", "pay_method", "license_count"
    )
    return checks.plan_consistency(contracts)


def registration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of companies with a registration number, by signup year."""
    return checks.registration_coverage(
        open_source(spark, data_dir).current(COMPANY, "signup_date", "company_number")
    )


def activity_by_company_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile logins, idle time and contracts by company state."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    contracts = layers.with_pay_state(
        layers.companies("enabled_state"), "contract_end_date", "is_auto_pay"
    )
    return checks.activity_by_state(layers.with_logins(contracts), settings.run_date)


def payment_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent error messages for failed scheduled charges."""
    return checks.charge_failure_reasons(
        open_source(spark, data_dir).current(PAY_SCHEDULE, "status", "error_message")
    )


def payment_creation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 days with the most payments created, to detect migrations that distort creation timestamps."""
    return checks.creation_spikes(
        open_source(spark, data_dir).current(
            PAYMENT, "created_at", "contract_begin_date"
        )
    )


def referer_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 30 referring sites for console logins, with counts of URLs that may leak personal data."""
    return checks.referer_audit(
        CompanyLayers.open(spark, data_dir, settings).events(LOGIN_ADMIN, "referer")
    )


def login_volume_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count console and app logins per year to show each table's historical coverage."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return checks.login_volume(layers.events(LOGIN_ADMIN), layers.events(LOGIN_APP))


def login_failure_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 30 most frequent console login errors, with the number of companies affected."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    failures = layers.events(
        LOGIN_ADMIN, "company_seq", "is_success", "error_message"
    ).where("NOT is_success")
    return checks.most_frequent_values(failures, "error_message", k=30)


def user_uid_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether console logins, app logins and trips use the same user identifiers."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return checks.uid_overlap(
        *(layers.events(table, "user_uid") for table in (LOGIN_ADMIN, LOGIN_APP, TRIP))
    )


def role_login_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check which user roles actually log in to the admin console."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return checks.role_logins(
        layers.users, layers.events(LOGIN_ADMIN, "user_uid", "is_success")
    )


def admin_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies with zero, one or multiple admins, and those without an active member."""
    layers = CompanyLayers.open(spark, data_dir)
    return checks.admin_counts(with_user_counts(layers.companies(), layers.users))


def reconcile_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 accounts whose user counts differ most between the operational tables and the 90-day feed."""
    layers = CompanyLayers.open(spark, data_dir)
    user_counts = with_user_counts(layers.companies("company_code"), layers.users)
    return checks.user_count_mismatches(
        user_counts, get_latest_snapshots(layers.source.deliveries(RECENT_FEED))
    )

"""Reports on account entity resolution and deduplication."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tenantry.operators.segmented import scan_segments
from tenantry.plans import duplicates, identity
from tenantry.plans.layers import AccountLayers
from tenantry.scratch import materialize
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.warehouse import open_source

_NAME_DEDUP_COLUMNS = (
    "name_norm",
    "group_size",
    "paid_accounts",
    "keep_rank",
    "is_kept",
    "is_excluded",
    "is_duplicate_company",
)


def normalize_company_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize every company name variant ever uploaded, flagging placeholder and test names."""
    return identity.name_forms(open_source(spark, data_dir).company_names(), settings)


def account_identity_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registration number, company key, test flag and plan per account and day in the full feed."""
    return (
        AccountLayers.open(spark, data_dir, settings)
        .identities()
        .select(
            "snapshot_date",
            "company_code",
            "number_norm",
            "name_norm",
            "is_generic",
            "is_test",
            "company_key",
            "key_source",
            "plan_detail",
            "seats",
        )
    )


def dedup_latest_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag duplicate accounts by normalized name, using each account's latest state."""
    latest_accounts = AccountLayers.open(spark, data_dir, settings).latest_accounts()
    return _rank_by_name(latest_accounts, settings).select(
        "company_code", "snapshot_date", *_NAME_DEDUP_COLUMNS
    )


def dedup_by_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag duplicate accounts by normalized name, evaluating each daily snapshot independently."""
    daily_accounts = AccountLayers.open(spark, data_dir, settings).daily_accounts()
    return _rank_by_name(daily_accounts, settings, "snapshot_date").select(
        "snapshot_date", "company_code", *_NAME_DEDUP_COLUMNS
    )


def dedup_by_company_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag duplicate non-test accounts in each full-feed snapshot by registration number, falling back to name."""
    non_test_accounts = (
        AccountLayers.open(spark, data_dir, settings).identities().where("NOT is_test")
    )
    candidates = non_test_accounts.select(
        "snapshot_date", "company_key", *duplicates.RULE_COLUMNS
    )
    return duplicates.flag_duplicates_by_key(
        candidates, settings, ranking=scan_segments
    ).select(
        "snapshot_date",
        "company_code",
        "company_key",
        "group_size",
        "paid_accounts",
        "keep_rank",
        "is_excluded",
    )


def compare_identity_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare deduplication by registration number with name-only deduplication on the report date."""
    non_test_accounts = (
        AccountLayers.open(spark, data_dir, settings)
        .identities(settings.report_date)
        .where("NOT is_test")
    )
    keys = ("snapshot_date", "company_key", "key_source", "name_norm", "number_norm")
    return duplicates.compare_dedup_rules(
        materialize(non_test_accounts.select(*keys, *duplicates.RULE_COLUMNS)), settings
    )


def account_logins(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    export_file: str | None = None,
) -> DataFrame:
    """Return one cleaned login and signup type per account from the admin console export."""
    return AccountLayers.open(
        spark, data_dir, settings.using(export_file=export_file)
    ).logins


def resolve_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each non-test account to a company.

    Accounts are linked transitively by registration number, by name and login, and by manual review decisions.
    """
    return AccountLayers.open(spark, data_dir, settings).companies.select(
        "company_code", "company_id", "account_count"
    )


def match_review_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unreviewed same-name pairs that no rule resolves, for signups in the report week and the week before."""
    layers = AccountLayers.open(spark, data_dir, settings)
    return layers.review_queue(
        settings.report_week - timedelta(weeks=1), settings.report_date
    )


def _rank_by_name(accounts: DataFrame, settings: Settings, *within: str) -> DataFrame:
    candidates = accounts.select(
        "snapshot_date", "name_norm", "manual_override", *duplicates.RULE_COLUMNS
    )
    return duplicates.flag_duplicates_by_name(
        candidates, settings, *within, ranking=scan_segments
    )

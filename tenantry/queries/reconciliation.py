"""Reconciliation checks between data sources."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tenantry.plans import conversion, reconciliation
from tenantry.plans.layers import AccountLayers, CompanyLayers
from tenantry.scratch import materialize
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.csv_files import Paths, resolve_report_dir, write_report
from tenantry.sources.schemas import COMPANY, FULL_FEED
from tenantry.sources.warehouse import open_source


def reconcile_trip_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
    last_day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile trip counts and distance per account and day between the operational tables and the snapshot feed.

    Defaults to the two weeks before the run date. Daily account counts per status are written to ``out_dir``.
    """
    layers = CompanyLayers.open(spark, data_dir, settings)
    last_day = last_day or settings.yesterday
    comparison = reconciliation.compare_trip_totals(
        layers.companies("company_code", "signup_date"),
        layers.trips("distance"),
        layers.source.snapshots(FULL_FEED),
        first_day or last_day - timedelta(days=13),
        last_day,
    )
    materialized = materialize(comparison)
    report_dir = f"{resolve_report_dir(spark, out_dir)}/accounts_per_status"
    write_report(
        reconciliation.accounts_per_status(materialized),
        report_dir,
        "snapshot_date",
        "status",
    )
    return materialized


def payment_inference_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ledger_files: Paths | None = None,
) -> DataFrame:
    """Check new payments inferred from snapshots against the ledger for false positives and false negatives.

    Only weeks covered by the ledger are compared.
    """
    layers = AccountLayers.open(
        spark, data_dir, settings.using(ledger_files=ledger_files)
    )
    return reconciliation.compare_inferred_payments(
        layers.daily_changes,
        layers.ledger_payments(),
        conversion.covered_weeks(layers.ledger),
        layers.source.snapshots(FULL_FEED),
    )


def source_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for orphaned company, user or department references, which drop rows from its metrics."""
    read_current = open_source(spark, data_dir).current
    tables = (COMPANY, *reconciliation.REFERENCES)
    return reconciliation.check_referential_integrity(
        {
            table: read_current(table, *reconciliation.reference_columns(table))
            for table in tables
        }
    )

"""Detect consecutive console login failures to distinguish locked-out companies from disengaged ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantry.functions.columns import alias_columns
from tenantry.operators.joins import lookup_join
from tenantry.operators.running import count, max_measure
from tenantry.operators.segmented import scan_segments


def find_failure_streaks(
    attempts: DataFrame, companies: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Return login failure streaks for known companies, with the surrounding success times and company columns.

    Attempts from all of a company's admins are combined, and those with a null outcome are ignored. Streaks are
    grouped as gaps and islands: a streak's failures and the success that ends it share the same count of prior
    successes. A segmented scan computes that count, which spreads very large companies across tasks to avoid skew.
    """
    valid_attempts = attempts.where(
        "company_seq IS NOT NULL AND is_success IS NOT NULL"
    )
    running_measures = {
        "successes": count("is_success"),
        "succeeded_at": max_measure("if(is_success, created_at, NULL)"),
    }
    scanned = scan_segments(
        valid_attempts, ["company_seq"], ["created_at", "login_id"], running_measures
    )
    sort_key = "struct(created_at, login_id)"
    streaks = scanned.groupBy(
        "company_seq", *alias_columns(run="successes - int(is_success)")
    ).agg(
        *alias_columns(
            first_login_id=f"min({sort_key}).login_id",
            first_failure_at="min(created_at)",
            last_failure_at="max(if(is_success, NULL, created_at))",
            failures="count_if(NOT is_success)",
            last_error=f"max_by(error_message, if(is_success OR error_message IS NULL, NULL, {sort_key}))",
            last_success_at="max(if(is_success, NULL, succeeded_at))",
            recovered_at="max(if(is_success, created_at, NULL))",
        )
    )
    return lookup_join(
        streaks.where(f"failures >= {min_failures}").drop("run"),
        companies,
        ["company_seq"],
        "inner",
    )

"""Reconcile snapshots against trips and the payment ledger, and check referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from tenantry.functions import usage
from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.dates import in_date_range, week_start
from tenantry.operators.joins import union_by_name, union_with_label
from tenantry.plans.accounts import account_history_window, with_plan
from tenantry.sources import schemas
from tenantry.sources.literals import create_literal_df
from tenantry.sources.schemas import ChangeTable

# Foreign key columns of each table.
REFERENCES = {
    schemas.PAY_STATE: ("company_seq",),
    schemas.USER: ("company_seq", "department_seq"),
    schemas.PURPOSE: ("company_seq",),
    schemas.DEPARTMENT: ("company_seq", "parent_department_seq"),
    schemas.TRIP: ("company_seq", "user_uid", "department_seq"),
    schemas.LOGIN_ADMIN: ("company_seq", "user_uid"),
    schemas.LOGIN_APP: ("user_uid",),
    schemas.PAYMENT: ("company_seq",),
    schemas.PAY_SCHEDULE: ("company_seq",),
}
# The table and column referenced by each foreign key.
REFERENCE_TARGETS = {
    "company_seq": (schemas.COMPANY, "company_seq"),
    "user_uid": (schemas.USER, "user_uid"),
    "department_seq": (schemas.DEPARTMENT, "setup_id"),
    "parent_department_seq": (schemas.DEPARTMENT, "setup_id"),
}

_TRIP_TOTAL_AGGS = {
    "source_trips": "count_if(fate = 'counted')",
    "source_distance": "sum(if(fate = 'counted', distance, 0))",
    "deleted_trips": "count_if(fate = 'deleted')",
    "merged_trips": "count_if(fate = 'merged')",
    "rejected_trips": "count_if(fate = 'rejected')",
}


def compare_trip_totals(
    companies: DataFrame,
    trips: DataFrame,
    snapshots: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compare the trip table's running totals with snapshot totals per day and account, and assign a ``status``.

    Excluded trips are counted by exclusion reason, since they may explain a mismatch. Trips before the date
    range are aggregated into ``start_date``, which avoids exploding trips across the compared dates.
    """
    if start_date > end_date:
        raise ValueError(f"The first day, {start_date}, is after the last, {end_date}")
    companies_with_code = companies.where("company_code IS NOT NULL")
    date_spine = (
        companies_with_code.groupBy("company_code")
        .agg(
            *alias_columns(companies="count(*)", signup_day="to_date(min(signup_date))")
        )
        .withColumn("snapshot_date", explode(sequence(lit(start_date), lit(end_date))))
    )
    trip_category_rules = [
        (usage.is_countable(), "counted"),
        ("is_deleted IS NOT FALSE", "deleted"),
        ("merge_parent_seq != 0", "merged"),
    ]
    source_totals = (
        derive_columns(
            trips.where(col("trip_date") <= end_date),
            fate=first_match(trip_category_rules, "rejected"),
        )
        .groupBy(
            "company_seq", greatest("trip_date", lit(start_date)).alias("snapshot_date")
        )
        .agg(*alias_columns(**_TRIP_TOTAL_AGGS))
        .join(companies_with_code.select("company_seq", "company_code"), "company_seq")
    )
    snapshot_totals = snapshots.where(
        in_date_range("snapshot_date", start_date, end_date)
    ).selectExpr(
        "snapshot_date",
        "company_code",
        "trip_count_total",
        "total_distance",
        "true AS has_snapshot",
    )
    daily_totals = (
        union_by_name(date_spine, source_totals, snapshot_totals)
        .groupBy("snapshot_date", "company_code")
        .agg(
            *alias_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("companies", *_TRIP_TOTAL_AGGS)
                },
                snapshot_trips="max(trip_count_total)",
                snapshot_distance="max(total_distance)",
                has_snapshot="count(has_snapshot) > 0",
                signup_day="min(signup_day)",
            )
        )
    )
    running_totals = derive_columns(
        daily_totals,
        **{
            name: F.sum(name).over(account_history_window())
            for name in _TRIP_TOTAL_AGGS
        },
    )
    comparison = derive_columns(
        running_totals.where("has_snapshot OR signup_day <= snapshot_date"),
        trip_difference="source_trips - snapshot_trips",
        distance_difference="source_distance - snapshot_distance",
    )
    status_rules = [
        ("NOT has_snapshot", "source_only"),
        ("companies = 0", "snapshot_only"),
        ("trip_difference != 0 OR distance_difference != 0", "differs"),
        ("trip_difference IS NULL OR distance_difference IS NULL", "unknown"),
    ]
    return derive_columns(comparison, status=first_match(status_rules, "match")).drop(
        "has_snapshot", "signup_day"
    )


def accounts_per_status(comparison: DataFrame) -> DataFrame:
    """Count accounts by day and status in the output of ``compare_trip_totals``."""
    return comparison.groupBy("snapshot_date", "status").agg(
        *alias_columns(accounts="count(*)")
    )


def compare_inferred_payments(
    changes: DataFrame,
    ledger_payments: DataFrame,
    covered_weeks: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Compare paid conversions in ``changes`` with the ledger's first payments, for the weeks the ledger covers.

    ``was_paid_before`` flags the most common false positive: a paying account reported as free for a day.
    """
    inferred_payments = (
        changes.where("change_type = 'new_paid'")
        .groupBy(week_start("snapshot_date").alias("week_start"), "company_code")
        .agg(
            *alias_columns(
                snapshot_date="min(snapshot_date)",
                snapshot_vehicles="min_by(vehicles, snapshot_date)",
            )
        )
        .join(covered_weeks, "week_start", "left_semi")
    )
    ledger = derive_columns(
        ledger_payments,
        week_start=week_start("paid_date"),
        ledger_date="paid_date",
        ledger_vehicles="vehicles",
    )
    first_paid_dates = (
        with_plan(snapshots)
        .where("is_paid")
        .groupBy("company_code")
        .agg(*alias_columns(since="min(snapshot_date)"))
    )
    status_rules = [
        ("ledger_date IS NULL", "snapshot_only"),
        ("snapshot_date IS NULL", "ledger_only"),
    ]
    return (
        inferred_payments.join(ledger, ["week_start", "company_code"], "full")
        .join(first_paid_dates, "company_code", "left")
        .withColumn("status", first_match(status_rules, "both"))
        .selectExpr(
            "week_start",
            "company_code",
            "status",
            "snapshot_date",
            "snapshot_vehicles",
            "ledger_date",
            "ledger_vehicles",
            "amount",
            "datediff(snapshot_date, ledger_date) AS lag_days",
            "(since < least(snapshot_date, ledger_date)) IS TRUE AS was_paid_before",
        )
    )


def reference_columns(table: ChangeTable) -> list[str]:
    """Return the columns of ``table`` required by ``check_referential_integrity``."""
    return [
        *REFERENCES.get(table, ()),
        *(column for target, column in REFERENCE_TARGETS.values() if target is table),
    ]


def check_referential_integrity(tables: Mapping[ChangeTable, DataFrame]) -> DataFrame:
    """Count null, matched, orphaned and ambiguous rows for each foreign key in ``REFERENCES``, even on empty tables.

    Both sides are aggregated by key value before the join, so a skewed key contributes only one row.
    """
    group_keys = ["table_name", "column_name"]
    foreign_keys = {
        table.name: _unpivot_values(tables[table].select(*columns))
        for table, columns in REFERENCES.items()
    }
    foreign_key_counts = (
        union_with_label("table_name", foreign_keys)
        .groupBy(*group_keys, "value")
        .agg(*alias_columns(uses="count(*)"))
    )
    target_keys = [
        _unpivot_values(tables[table].select(col(column).alias(name)))
        for name, (table, column) in REFERENCE_TARGETS.items()
    ]
    target_key_counts = (
        union_by_name(*target_keys)
        .groupBy("column_name", "value")
        .agg(*alias_columns(targets="count(*)"))
    )
    declared_references = [
        dict(zip(group_keys, (table.name, column)))
        for table, columns in REFERENCES.items()
        for column in columns
    ]
    key_counts = union_by_name(
        foreign_key_counts.join(target_key_counts, ["column_name", "value"], "left"),
        create_literal_df(
            foreign_key_counts.sparkSession,
            declared_references,
            dict.fromkeys(group_keys, "string"),
        ),
    )
    is_orphan = "value IS NOT NULL AND targets IS NULL"
    agg_exprs = alias_columns(
        total_rows="sum(uses)",
        null_rows="sum(uses) FILTER (WHERE value IS NULL)",
        matched_rows="sum(uses) FILTER (WHERE targets > 0)",
        orphan_rows=f"sum(uses) FILTER (WHERE {is_orphan})",
        orphan_values=f"count_if({is_orphan})",
        ambiguous_rows="sum(uses) FILTER (WHERE targets > 1)",
    )
    return key_counts.groupBy(*group_keys).agg(*agg_exprs).fillna(0)


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot all columns into ``column_name`` and a string ``value``, so ids and uids share one shuffle."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    return string_df.unpivot([], df.columns, "column_name", "value")

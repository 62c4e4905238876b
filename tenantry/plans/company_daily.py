"""Daily company state and running totals.

Totals are recomputed from all events rather than incrementally, so late-arriving, updated and deleted events are
always reflected on the correct date. Trips and logins are supplied as partial aggregates per entity, covering one event,
day or month. App logins are keyed by uid, so their aggregates remain valid when a user moves to another company.
Payments are not pre-aggregated, since a company makes about one a month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnotnull, lit

from tenantry.functions import billing, usage
from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.operators.joins import lookup_join
from tenantry.plans.companies import with_rollup
from tenantry.plans.events import successful_payments
from tenantry.sources.schemas import (
    LOGIN_ADMIN,
    LOGIN_APP,
    TRIP,
    Columns,
    parse_columns,
)

TRIP_AGGREGATE_COLUMNS = parse_columns(
    """company_seq bigint, first_date date, last_date date, trips bigint, distance bigint, admin_trips bigint,
    member_trips bigint"""
)
_LOGIN_AGGREGATE_SCHEMA = "first_date date, last_date date, logins bigint"


def tally(trips: DataFrame) -> DataFrame:
    """Convert each countable trip with a date to a partial aggregate, preserving its other columns."""
    return derive_columns(
        trips.where(usage.is_countable() & isnotnull("trip_date")),
        first_date="trip_date",
        last_date="trip_date",
        trips="1L",
        admin_trips="bigint(is_admin_created)",
        member_trips="bigint(NOT is_admin_created)",
    )


def tally_logins(logins: DataFrame) -> DataFrame:
    """Convert each login with a timestamp to a partial aggregate, preserving its other columns."""
    dated_logins = logins.where("created_at IS NOT NULL")
    return derive_columns(
        dated_logins,
        first_date="to_date(created_at)",
        last_date="to_date(created_at)",
        logins="1L",
    )


@dataclass(frozen=True)
class AggregateRule:
    """Defines how a table's events are converted to partial aggregates.

    ``columns`` is the aggregate schema with the entity key first, ``tally`` is the transformation, and ``reads`` lists
    its input columns.
    """

    columns: Columns
    tally: Callable[[DataFrame], DataFrame]
    reads: Sequence[str]


AGGREGATE_RULES = {
    TRIP: AggregateRule(
        TRIP_AGGREGATE_COLUMNS,
        tally,
        ["company_seq", *usage.COUNTABLE_COLUMNS, "distance", "is_admin_created"],
    ),
    LOGIN_ADMIN: AggregateRule(
        parse_columns(f"company_seq bigint, {_LOGIN_AGGREGATE_SCHEMA}"),
        lambda attempts: tally_logins(attempts.where("is_success")),
        ["company_seq", "is_success"],
    ),
    LOGIN_APP: AggregateRule(
        parse_columns(f"user_uid string, {_LOGIN_AGGREGATE_SCHEMA}"),
        tally_logins,
        ["user_uid"],
    ),
}


def merge_aggregates(
    aggregates: DataFrame,
    *keys: str | Column,
    columns: Columns = TRIP_AGGREGATE_COLUMNS,
) -> DataFrame:
    """Merge partial aggregates, grouping by the entity key and any additional ``keys``."""
    entity_key, *measures = columns
    date_aggs = {"first_date": "min(first_date)", "last_date": "max(last_date)"}
    return aggregates.groupBy(entity_key, *keys).agg(
        *alias_columns(
            **{name: date_aggs.get(name, f"sum({name})") for name in measures}
        )
    )


def with_totals(
    companies: DataFrame,
    trips: DataFrame,
    users: DataFrame,
    admin_logins: DataFrame,
    app_logins: DataFrame,
    payments: DataFrame,
    day: date,
) -> DataFrame:
    """Add ``snapshot_date`` and the totals and first and last dates of trips, logins and payments as of ``day``.

    ``trips``, ``admin_logins`` and ``app_logins`` are partial aggregates. No aggregate may span the cutoff at the end
    of ``day``.
    """
    within_cutoff = col("last_date") <= day
    totals = with_rollup(
        companies.withColumn("snapshot_date", lit(day)),
        trips.where(within_cutoff),
        counts={
            "trip_count_total": "sum(trips)",
            "trip_distance_total": "sum(distance)",
            "admin_trip_count_total": "sum(admin_trips)",
            "member_trip_count_total": "sum(member_trips)",
        },
        first_trip_date="min(first_date)",
        last_trip_date="max(last_date)",
    )
    totals = with_rollup(
        totals,
        admin_logins.where(within_cutoff),
        counts={"admin_login_count_total": "sum(logins)"},
        admin_first_login_date="min(first_date)",
        admin_last_login_date="max(last_date)",
    )
    per_uid = merge_aggregates(
        app_logins.where(within_cutoff), columns=AGGREGATE_RULES[LOGIN_APP].columns
    )
    totals = with_rollup(
        totals,
        lookup_join(users, per_uid, ["user_uid"], "inner"),
        counts={"app_login_count_total": "sum(logins)"},
        app_first_login_date="min(first_date)",
        app_last_login_date="max(last_date)",
    )
    return with_rollup(
        totals,
        successful_payments(payments).where(
            col("created_at") < day + timedelta(days=1)
        ),
        counts={
            "payment_count_total": "count(*)",
            "payment_amount_total": F.sum(billing.net_amount()),
        },
        first_payment_date="to_date(min(created_at))",
        last_payment_date="to_date(max(created_at))",
    )


def cumulative_trip_totals(
    companies: DataFrame, aggregates: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute cumulative ``trips`` and ``distance`` per company and snapshot date in one pass over the aggregates.

    History before the first date is collapsed into one increment, so a company has at most one increment per day.
    Dates are exploded only after the final aggregation, so no task has to hold a row per company and date.
    """
    start_date = lit(min(snapshot_dates))
    increments = (
        aggregates.where(col("last_date") <= max(snapshot_dates))
        .groupBy("company_seq", greatest("last_date", start_date).alias("counts_from"))
        .agg(*alias_columns(trips="sum(trips)", distance="sum(distance)"))
    )
    joined = companies.select("company_seq").join(increments, "company_seq", "left")
    per_company = joined.groupBy("company_seq").agg(
        *alias_columns(steps="collect_list(struct(counts_from, trips, distance))")
    )
    daily = derive_columns(
        per_company, snapshot_date=explode(lit(sorted(set(snapshot_dates))))
    )
    increments_to_date = "filter(steps, step -> step.counts_from <= snapshot_date)"
    totals = {
        name: f"aggregate({increments_to_date}, 0L, (total, step) -> total + coalesce(step.{name}, 0))"
        for name in ("trips", "distance")
    }
    return daily.select("snapshot_date", "company_seq", *alias_columns(**totals))

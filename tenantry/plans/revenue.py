"""Revenue and contract renewal reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tenantry.functions import billing, usage
from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.dates import month_label
from tenantry.operators.joins import union_by_name
from tenantry.plans.events import successful_payments

# Minimum number of trips for a company to count as activated.
ACTIVATION_TRIPS = 5

# Maps each revenue measure to the feed and result to filter on, and the expression to sum.
_REVENUE_MEASURES = {
    "payments": ("payment", "success", "1"),
    "revenue": ("payment", "success", "net_amount"),
    "refunds": ("payment", "refund", "1"),
    "refunded_amount": ("payment", "refund", "refund_amount"),
    "refund_remainder": ("payment", "refund", "net_amount"),
    "cancelled_amount": ("payment", "cancel", "amount"),
    "pending_amount": ("payment", "pending", "amount"),
    "failed_charges": ("pay_schedule", "fail", "1"),
    "failed_amount": ("pay_schedule", "fail", "amount"),
    "reserved_amount": ("pay_schedule", "reserved", "amount"),
}


def summarize_by_month(events: DataFrame, test_companies: DataFrame) -> DataFrame:
    """Aggregate ``payment_events`` by month, plan and attempt type, including events from unknown companies.

    Scheduled charges are excluded from revenue because successful ones also appear as payments. Pre-aggregating
    by company avoids join skew from large companies and a distinct count of paying companies.
    """
    keys = ["event_month", "plan_name", "attempt_type"]
    labelled = derive_columns(events, event_month=month_label("event_date")).fillna(
        "unknown", ["event_month", "plan_name"]
    )
    company_aggs = {
        name: f"sum(if(feed = '{feed}' AND result = '{result}', coalesce({value}, 0), 0))"
        for name, (feed, result, value) in _REVENUE_MEASURES.items()
    }
    per_company = labelled.groupBy(*keys, "company_seq").agg(
        *alias_columns(**company_aggs)
    )
    payments_agg, *other_aggs = alias_columns(
        **{name: f"sum({name})" for name in _REVENUE_MEASURES}
    )
    return (
        per_company.join(test_companies, "company_seq", "left_anti")
        .groupBy(*keys)
        .agg(
            payments_agg,
            *alias_columns(
                paying_companies="count_if(payments > 0 AND company_seq IS NOT NULL)"
            ),
            *other_aggs,
        )
    )


def ended_terms(
    payments: DataFrame, companies: DataFrame, last_day: date, grace_days: int
) -> DataFrame:
    """Return one row per company and paid term end date up to ``last_day``, with its renewal ``outcome``.

    A term is ``renewed`` if a later-ending term begins by the end of the grace period. Otherwise it is ``open``
    until the grace period expires, then ``lapsed``. Expansions and refunded payments do not create terms.
    """
    if grace_days < 0:
        raise ValueError(f"The days of grace cannot be negative, but are {grace_days}")
    purchases = (
        successful_payments(payments)
        .where(billing.payment_attempt_type().isin("conversion", "renewal"))
        .dropna(subset=["contract_begin_date", "contract_end_date"])
    )
    terms = (
        purchases.groupBy("company_seq", "contract_end_date")
        .agg(
            *alias_columns(
                license_count="max_by(license_count, payment_id)",
                begin_date="min(contract_begin_date)",
            )
        )
        .join(companies, "company_seq", "left_semi")
    )
    latest_first_window = Window.partitionBy("company_seq").orderBy(
        desc("contract_end_date")
    )
    next_begin_date = F.min("begin_date").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ended = derive_columns(terms, next_begin_date=next_begin_date).where(
        col("contract_end_date") <= last_day
    )
    outcome_rules = [
        (f"datediff(next_begin_date, contract_end_date) <= {grace_days}", "renewed"),
        (col("contract_end_date") > last_day - timedelta(days=grace_days), "open"),
    ]
    return derive_columns(ended, outcome=first_match(outcome_rules, "lapsed")).drop(
        "begin_date"
    )


def with_term_activity(
    terms: DataFrame, trips: DataFrame, charges: DataFrame, grace_days: int
) -> DataFrame:
    """Add counts of failed charges in each term's grace period and of countable trips up to its end date.

    Daily counts and terms are unioned into one timeline per company. This avoids a many-to-many join between
    trips and terms, and keeps each window partition bounded by the number of days.
    """
    daily_trips = (
        trips.where(usage.is_countable())
        .groupBy("company_seq", *alias_columns(_day="unix_date(trip_date)"))
        .agg(
            *alias_columns(
                _trips="count(*)", _member_trips="count_if(NOT is_admin_created)"
            )
        )
    )
    daily_failures = (
        charges.where(billing.charge_result() == "fail")
        .groupBy("company_seq", *alias_columns(_day="unix_date(to_date(pay_date))"))
        .agg(*alias_columns(_failures="count(*)"))
    )
    company_window = Window.partitionBy("company_seq").orderBy("_day")

    def sum_over_range(column: str, start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum(column).over(company_window.rangeBetween(start_offset, end_offset))
        )

    totals = alias_columns(
        failed_charges=sum_over_range("_failures", 0, grace_days),
        trips=sum_over_range("_trips", Window.unboundedPreceding, 0),
        member_trips=sum_over_range("_member_trips", Window.unboundedPreceding, 0),
        trips_30d=sum_over_range("_trips", -29, 0),
    )
    timeline = union_by_name(
        derive_columns(terms, _day="unix_date(contract_end_date)"),
        daily_trips,
        daily_failures,
    )
    return timeline.select(*terms.columns, *totals).where(
        "contract_end_date IS NOT NULL"
    )


def renewal_rates(terms: DataFrame) -> DataFrame:
    """Compute the renewal rate by adoption level and single-seat status, excluding open terms."""
    segments = alias_columns(
        is_single_seat="(license_count <= 1) IS TRUE",
        members_drove="member_trips > 0",
        reached_five=f"trips >= {ACTIVATION_TRIPS}",
    )
    counts = alias_columns(terms="count(*)", renewed="count_if(outcome = 'renewed')")
    return derive_columns(
        terms.where("outcome != 'open'").groupBy(*segments).agg(*counts),
        renewal_rate="renewed / terms",
    )

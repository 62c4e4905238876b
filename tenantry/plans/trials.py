"""Compute the outcome of every trial."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tenantry.functions import usage
from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.operators.joins import lookup_join, union_by_name
from tenantry.plans.events import successful_payments

_TRIAL_KEY = ["pay_state_id", "trial_begin_date"]


def compute_trial_outcomes(
    trials: DataFrame,
    pay_state_history: DataFrame,
    trips: DataFrame,
    payments: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each trial's cancellation date, trip count, first paid term on or after its start, and outcome.

    Trials are joined to a per-company daily timeline on their start and end dates. This avoids a many-to-many join
    with trips or payments, so the cost per company stays linear in the size of the three inputs.
    """
    trial_columns = [*_TRIAL_KEY, "company_seq", "trial_end_date"]
    boundaries = trials.selectExpr(
        "trial_id",
        *trial_columns,
        "posexplode(array(trial_begin_date, trial_end_date)) AS (side, day)",
    )
    timeline = _build_activity_timeline(
        boundaries.select("company_seq", "day"), trips, payments
    )
    trial_activity = (
        lookup_join(boundaries, timeline, ["company_seq", "day"])
        .groupBy("trial_id", *trial_columns)
        .agg(
            *alias_columns(
                trial_trips="greatest(max(if(side = 0, trips_from, NULL)) - max(if(side = 1, trips_after, NULL)), 0)",
                paid_date="max(if(side = 0, next_paid, NULL))",
            )
        )
    )
    history_summary = pay_state_history.groupBy(*_TRIAL_KEY).agg(
        *alias_columns(rows="count(*)", cancel_date="min(trial_cancel_date)")
    )
    outcome_rules = [
        ("paid_date IS NOT NULL", "converted"),
        ("cancel_date IS NOT NULL", "cancelled"),
        (col("trial_end_date") < as_of, "expired"),
    ]
    return lookup_join(trial_activity, history_summary, _TRIAL_KEY).select(
        *trial_columns,
        *alias_columns(history_rows="zeroifnull(rows)"),
        "cancel_date",
        "trial_trips",
        "paid_date",
        *alias_columns(
            days_to_paid="datediff(paid_date, trial_begin_date)",
            outcome=first_match(outcome_rules, "open"),
        ),
    )


def _build_activity_timeline(
    lookup_dates: DataFrame, trips: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build a per-company daily timeline that includes ``lookup_dates``.

    Each row has the trip counts from ``day`` onward (inclusive and exclusive) and the next paid term's start date.
    """
    trip_events = trips.where(usage.is_countable()).selectExpr(
        "company_seq", "trip_date AS day", "true AS is_trip"
    )
    payment_events = successful_payments(payments).selectExpr(
        "company_seq", "contract_begin_date AS day", "true AS is_payment"
    )
    daily_activity = (
        union_by_name(lookup_dates, trip_events, payment_events)
        .dropna(subset=["company_seq", "day"])
        .groupBy("company_seq", "day")
        .agg(
            *alias_columns(
                trips="count(is_trip)", paid="min(if(is_payment, day, NULL))"
            )
        )
    )
    descending_window = Window.partitionBy("company_seq").orderBy(desc("day"))
    timeline = derive_columns(
        daily_activity,
        trips_from=F.sum("trips").over(descending_window),
        next_paid=F.min("paid").over(descending_window),
    )
    return timeline.selectExpr(
        "company_seq",
        "day",
        "trips_from",
        "trips_from - trips AS trips_after",
        "next_paid",
    )

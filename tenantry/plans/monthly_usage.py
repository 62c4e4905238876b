"""Monthly trips, business mileage, costs and feature usage per company."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tenantry.functions import usage
from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.functions.dates import month_label
from tenantry.plans.events import TRIP_COST, with_features, with_purposes

_TRIP_COUNTS = {
    "member_trips": "count_if(NOT is_admin_created)",
    "gps_trips": "count_if(is_gps_trip)",
    "auto_trips": "count_if(has_auto_trigger)",
    "cost_trips": "count_if(has_cost_entry)",
    "approval_trips": "count_if(is_in_approval_flow)",
    "connected_trips": "count_if(is_connected_car)",
}
_SUM_AGGS = {
    "trips": "count(*)",
    "distance_total": "zeroifnull(sum(distance))",
    "cost_total": f"sum({TRIP_COST})",
    **_TRIP_COUNTS,
}
MEASURES = (
    "trips",
    "active_days",
    "drivers",
    "vehicles",
    "distance_total",
    "business_distance",
    "cost_total",
    *_TRIP_COUNTS,
)
_KEY = ["company_seq", "event_month"]


def usage_by_month(
    trips: DataFrame, purposes: DataFrame, start_date: date
) -> DataFrame:
    """Aggregate countable trips by company and month from ``start_date`` onward, including future-dated trips.

    The month is returned as both a label (``trip_month``) and its first day (``event_month``). Stored trips are
    clustered by month and company, so they are pre-aggregated map-side and only the totals are joined to purposes.
    """
    trips_with_month = derive_columns(trips, event_month="trunc(trip_date, 'month')")
    countable_trips = trips_with_month.where(
        usage.is_countable()
        & isnotnull("company_seq")
        & (col("trip_date") >= start_date)
    )
    # Track active days in a bitmask to avoid a third distinct count.
    agg_exprs = alias_columns(days="bit_or(shiftleft(1L, day(trip_date)))", **_SUM_AGGS)
    purpose_totals = with_purposes(
        with_features(countable_trips).groupBy(*_KEY, "purpose_code").agg(*agg_exprs),
        purposes,
    )
    monthly_totals = purpose_totals.groupBy(*_KEY).agg(
        *alias_columns(
            active_days="bigint(bit_count(bit_or(days)))",
            business_distance="sum(if(is_general_business, distance_total, 0))",
            **{name: f"sum({name})" for name in _SUM_AGGS},
        )
    )
    distinct_counts = countable_trips.groupBy(*_KEY).agg(
        *alias_columns(
            drivers="count(DISTINCT user_uid)", vehicles="count(DISTINCT vehicle_seq)"
        )
    )
    return derive_columns(
        monthly_totals.join(distinct_counts, _KEY).select(*_KEY, *MEASURES),
        trip_month=month_label("event_month"),
    )

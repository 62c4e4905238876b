"""Reports relating product adoption to payment and churn.

Each report takes non-test companies with their adoption stage. A company with an unknown state counts as
neither retained nor churned, but is still included in the denominator of rates over all companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from tenantry.functions import usage
from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.numbers import (
    five_number_summary,
    mean_percent,
    percent,
    rounded_mean,
)
from tenantry.plans.adoption import TRIP_THRESHOLDS

# Buckets for purchased seats and registered users, mapping each inclusive upper bound to its label.
SEAT_BUCKETS = {1: "1", 3: "2-3", 10: "4-10"}
USER_BUCKETS = {0: "0", 1: "1", 3: "2-3"}


def stage_distribution(stages: DataFrame) -> DataFrame:
    """Summarize companies by adoption stage, reporting single-seat contracts separately."""
    return stages.groupBy("is_single_seat", "stage").agg(
        *alias_columns(
            companies="count(*)",
            alive="count_if(NOT is_withdrawn)",
            ever_paid="count(first_payment_date)",
            avg_days_stuck=rounded_mean("days_stuck"),
            avg_seats=rounded_mean("license_count", 1),
        )
    )


def expansion_vs_churn(stages: DataFrame) -> DataFrame:
    """Compare churn and payment between companies with and without member trips."""
    return stages.groupBy("is_single_seat", "has_expanded").agg(
        *_withdrawal_aggs(),
        *alias_columns(
            ever_paid="count(first_payment_date)",
            avg_seats=rounded_mean("license_count", 1),
            avg_activation_pct=mean_percent("member_activation_rate"),
        ),
    )


def segment_churn(stages: DataFrame) -> DataFrame:
    """Compute churn and seat utilization for the single-seat, stalled, expanded and other segments."""
    segment_rules = [
        ("is_single_seat", "single_seat"),
        ("is_stalled", "stalled"),
        ("has_expanded", "expanded"),
    ]
    segmented = derive_columns(
        stages,
        segment=first_match(segment_rules, "other"),
        seat_fill_rate=usage.seat_fill_rate(),
    )
    seat_aggs = alias_columns(
        avg_seats=rounded_mean("license_count", 1),
        avg_fill_pct=mean_percent("seat_fill_rate"),
    )
    return segmented.groupBy("segment").agg(*_withdrawal_aggs(), *seat_aggs)


def activation_comparison(stages: DataFrame) -> DataFrame:
    """Compute quartiles of days to each activation milestone for retained and churned multi-seat companies."""
    measures = [
        *(f"days_to_trip_{n}" for n in TRIP_THRESHOLDS),
        "days_to_member_trip",
        "days_admin_to_member_trip",
    ]
    multi_seat = derive_columns(
        stages.where("NOT is_single_seat"),
        status="if(is_withdrawn, 'withdrawn', 'retained')",
    )
    return (
        multi_seat.unpivot(
            ["status", "trip_5_date", "invited_but_no_trip", "is_stalled"],
            measures,
            "measure",
            "days",
        )
        .groupBy("status", "measure")
        .agg(
            *alias_columns(
                companies="count(*)",
                reached_five="count(trip_5_date)",
                reached_five_pct=percent("count(trip_5_date)", "count(*)"),
                invited_but_no_trip="count_if(invited_but_no_trip)",
                stalled="count_if(is_stalled)",
                value_count="count(days)",
            ),
            *five_number_summary("days", "days"),
        )
    )


def activation_threshold_sweep(
    companies: DataFrame, within_days: int, thresholds: Sequence[int] = TRIP_THRESHOLDS
) -> DataFrame:
    """Compute the percentage of retained and churned companies reaching each trip threshold in ``within_days``."""
    threshold_structs = [
        struct(
            *alias_columns(
                trip_threshold=str(n), reached=f"days_to_trip_{n} <= {within_days}"
            )
        )
        for n in thresholds
    ]
    retained_count = "count_if(NOT is_withdrawn)"
    churned_count = "count_if(is_withdrawn)"
    return (
        companies.select("is_withdrawn", inline(array(*threshold_structs)))
        .groupBy("trip_threshold")
        .agg(
            *alias_columns(
                alive=retained_count,
                churned=churned_count,
                alive_reached_pct=percent(
                    "count_if(reached AND NOT is_withdrawn)", retained_count
                ),
                churned_reached_pct=percent(
                    "count_if(reached AND is_withdrawn)", churned_count
                ),
            )
        )
    )


def expansion_payment_order(stages: DataFrame) -> DataFrame:
    """Summarize paying companies by whether a member trip preceded the first payment."""
    return (
        stages.where("expanded_before_payment IS NOT NULL")
        .groupBy("expanded_before_payment")
        .agg(
            *alias_columns(
                companies="count(*)",
                withdrawn="count_if(is_withdrawn)",
                avg_days_to_payment=rounded_mean("days_to_first_payment"),
                avg_days_to_member_trip=rounded_mean("days_to_member_trip"),
            )
        )
    )


def seat_user_crosstab(stages: DataFrame) -> DataFrame:
    """Cross-tabulate purchased seats and registered users to distinguish sole traders from failed rollouts."""
    seat_rules = [
        (f"license_count <= {bound}", label) for bound, label in SEAT_BUCKETS.items()
    ]
    user_rules = [
        (f"users_total <= {bound}", label) for bound, label in USER_BUCKETS.items()
    ]
    buckets = alias_columns(
        seat_bucket=first_match(
            [("license_count IS NULL", "unknown"), *seat_rules], "11+"
        ),
        user_bucket=first_match(user_rules, "4+"),
    )
    return stages.groupBy(*buckets).agg(
        *alias_columns(
            companies="count(*)",
            withdrawn="count_if(is_withdrawn)",
            expanded="count_if(has_expanded)",
            ever_paid="count(first_payment_date)",
            avg_admin_trips=rounded_mean("admin_trips"),
            avg_member_trips=rounded_mean("member_trips"),
        )
    )


def _withdrawal_aggs() -> list[Column]:
    return alias_columns(
        companies="count(*)",
        withdrawn="count_if(is_withdrawn)",
        withdrawn_pct=percent("count_if(is_withdrawn)", "count(*)"),
        auto_pay_on="count_if(is_auto_pay)",
    )

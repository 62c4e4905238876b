"""Tests for the retention reports against hand-computed results for five synthetic companies."""

from __future__ import annotations

import pytest

from tenantry.plans import retention
from tests.helpers import collect_by_key, make_df, values

PAID_DATE = "2024-02-01"
COMPANIES = {
    "license_count bigint": (1, 3, 4, 11, None),
    "is_single_seat boolean": (True, False, False, False, False),
    "is_withdrawn boolean": (True, False, None, True, False),
    "is_auto_pay boolean": (None, True, True, False, None),
    "stage int": (2, 5, 5, 2, 0),
    "days_stuck int": (7, 2, 3, 40, 9),
    "has_expanded boolean": (False, True, True, False, False),
    "is_stalled boolean": (False, False, False, True, False),
    "invited_but_no_trip boolean": (False,) * 5,
    "users_total bigint": (1, 3, 4, 1, 0),
    "users_active bigint": (1, 3, 1, 0, 0),
    "member_activation_rate double": (None, 0.125, 0.0, None, None),
    "admin_trips bigint": (1, 4, 0, 6, 0),
    "member_trips bigint": (0, 9, 1, 0, 0),
    "first_payment_date date": (None, PAID_DATE, PAID_DATE, PAID_DATE, None),
    "expanded_before_payment boolean": (None, True, True, False, None),
    "days_to_first_payment int": (None, 10, 11, 3, None),
    "days_to_member_trip int": (None, -2, -3, None, None),
    "days_admin_to_member_trip int": (None, -4, None, None, None),
    "trip_5_date date": (None, PAID_DATE, None, PAID_DATE, None),
    "days_to_trip_1 int": (31, -2, -3, 0, None),
    "days_to_trip_3 int": (None, 5, None, 30, None),
    "days_to_trip_5 int": (None, 30, None, 31, None),
    "days_to_trip_10 int": (None, 60, None, None, None),
}


@pytest.fixture
def stages(spark):
    return make_df(spark, ", ".join(COMPANIES), list(zip(*COMPANIES.values())))


def test_stage_distribution_treats_null_status_as_not_retained_and_rounds_half_up(
    stages,
):
    assert values(retention.stage_distribution(stages)) == [
        (False, 0, 1, 1, 0, 9, None),
        (False, 2, 1, 0, 1, 40, 11.0),
        (False, 5, 2, 1, 2, 3, 3.5),
        (True, 2, 1, 0, 0, 7, 1.0),
    ]


def test_expansion_vs_churn_ignores_null_rates(stages):
    assert values(retention.expansion_vs_churn(stages)) == [
        (False, False, 2, 1, 50.0, 0, 1, 11.0, None),
        (False, True, 2, 0, 0.0, 2, 2, 3.5, 6.3),
        (True, False, 1, 1, 100.0, 0, 0, 1.0, None),
    ]


def test_segment_churn_assigns_first_matching_segment(stages):
    assert values(retention.segment_churn(stages)) == [
        ("expanded", 2, 0, 0.0, 2, 3.5, 62.5),
        ("other", 1, 0, 0.0, 0, None, None),
        ("single_seat", 1, 1, 100.0, 0, 1.0, 100.0),
        ("stalled", 1, 1, 100.0, 0, 11.0, 0.0),
    ]


def test_activation_comparison_excludes_single_seat_companies(stages):
    columns = (
        "companies",
        "reached_five_pct",
        "stalled",
        "value_count",
        "days_min",
        "days_max",
    )
    comparison_df = retention.activation_comparison(stages)
    assert comparison_df.count() == 12
    assert collect_by_key(
        comparison_df.where("measure = 'days_to_member_trip'"), "status", *columns
    ) == {
        "retained": (3, 33.3, 0, 2, -3, -2),
        "withdrawn": (1, 100.0, 1, 0, None, None),
    }


def test_threshold_sweep_includes_day_thirty_and_keeps_zero_trip_companies_in_denominator(
    stages,
):
    assert values(retention.activation_threshold_sweep(stages, within_days=30)) == [
        (1, 2, 2, 50.0, 50.0),
        (3, 2, 2, 50.0, 50.0),
        (5, 2, 2, 50.0, 0.0),
        (10, 2, 2, 0.0, 0.0),
    ]


def test_negative_halves_round_away_from_zero(stages):
    assert values(retention.expansion_payment_order(stages)) == [
        (False, 1, 1, 3, None),
        (True, 2, 0, 11, -3),
    ]


def test_seat_and_user_bucket_boundaries(stages):
    assert values(retention.seat_user_crosstab(stages)) == [
        ("1", "1", 1, 1, 0, 0, 1, 0),
        ("11+", "1", 1, 1, 0, 1, 6, 0),
        ("2-3", "2-3", 1, 0, 1, 1, 4, 9),
        ("4-10", "4+", 1, 0, 1, 1, 0, 1),
        ("unknown", "0", 1, 0, 0, 0, 0, 0),
    ]

"""Product adoption funnel for each company, from admin to member usage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, datediff, get, greatest, lit, to_date

from tenantry.functions import usage
from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.dates import EPOCH
from tenantry.operators.joins import lookup_join
from tenantry.operators.ranking import top_n_per_key
from tenantry.plans.companies import Rollup
from tenantry.plans.events import successful_payments

# Milestones that define stages 1 to 5. Each has a <milestone>_date column; stage 0 is signup.
STAGES = ("admin_login", "admin_trip", "member_invite", "member_login", "member_trip")
# Candidate trip-count thresholds for defining activation.
TRIP_THRESHOLDS = (1, 3, 5, 10)


def nth_trips(trips: DataFrame, thresholds: Sequence[int] = TRIP_THRESHOLDS) -> Rollup:
    """Return the date of each company's n-th countable trip for each threshold n."""
    countable_trips = trips.where(usage.is_countable()).select(
        "company_seq", "trip_date"
    )
    earliest_trips = top_n_per_key(
        countable_trips, ["company_seq"], ["trip_date"], max(thresholds)
    )
    return Rollup.of(
        earliest_trips,
        **{
            f"trip_{n}_date": f"min(if(ordinal = {n}, trip_date, NULL))"
            for n in thresholds
        },
    )


def with_days_to_trips(
    companies: DataFrame, thresholds: Sequence[int] = TRIP_THRESHOLDS
) -> DataFrame:
    """Add days from signup to each trip threshold. ``companies`` must have the ``nth_trips`` columns."""
    return derive_columns(
        companies,
        **{
            f"days_to_trip_{n}": f"datediff(trip_{n}_date, signup_date)"
            for n in thresholds
        },
    )


def console_milestones(admin_logins: DataFrame) -> Rollup:
    """Return the date of each company's first successful admin console login."""
    return Rollup.of(
        admin_logins.where("is_success"), admin_login_date="to_date(min(created_at))"
    )


def trip_milestones(trips: DataFrame) -> Rollup:
    """Return each company's first admin, first member and last trip dates, plus trip and driving member counts."""
    return Rollup.of(
        trips.where(usage.is_countable()),
        counts={
            "admin_trips": "count_if(is_admin_created)",
            "member_trips": "count_if(NOT is_admin_created)",
            "members_driving": "count(DISTINCT if(NOT is_admin_created, user_uid, NULL))",
        },
        admin_trip_date="min(if(is_admin_created, trip_date, NULL))",
        member_trip_date="min(if(NOT is_admin_created, trip_date, NULL))",
        last_trip_date="max(trip_date)",
    )


def member_milestones(users: DataFrame, app_logins: DataFrame) -> Rollup:
    """Return each company's first member invite and login dates, and the number of members who have logged in."""
    members = users.where(~usage.is_admin()).where("user_uid IS NOT NULL")
    first_logins = app_logins.groupBy("user_uid").agg(
        *alias_columns(first_login_at="min(created_at)")
    )
    return Rollup.of(
        lookup_join(members, first_logins, ["user_uid"]),
        counts={
            "members_logged_in": "count(DISTINCT if(first_login_at IS NULL, NULL, user_uid))"
        },
        member_invite_date="to_date(min(created_at))",
        member_login_date="to_date(min(first_login_at))",
    )


def payment_milestones(payments: DataFrame) -> Rollup:
    """Return the date of each company's first successful payment."""
    return Rollup.of(
        successful_payments(payments), first_payment_date="to_date(min(created_at))"
    )


def with_stage(companies: DataFrame, as_of: date) -> DataFrame:
    """Add the furthest stage reached, the days to each milestone, and funnel drop-off flags.

    ``companies`` must have the milestone columns, ``license_count`` and ``members_active``. Single-seat companies
    have no members to invite, so they are never flagged as stalled.
    """
    stage_rules_desc = [
        (f"{name}_date IS NOT NULL", stage)
        for stage, name in enumerate(STAGES, start=1)
    ][::-1]
    date_columns = ["signup_date", *(f"{name}_date" for name in STAGES)]
    last_milestone_date = greatest(
        *(coalesce(to_date(column), lit(EPOCH)) for column in date_columns)
    )
    funnel_df = derive_columns(
        companies,
        stage=first_match(stage_rules_desc, 0),
        stage_group="if(member_invite_date IS NULL, 'admin', 'expansion')",
        **{
            f"days_to_{name}": f"datediff({name}_date, signup_date)"
            for name in (*STAGES, "first_payment")
        },
        days_admin_to_member_trip="datediff(member_trip_date, admin_trip_date)",
        days_stuck=datediff(lit(as_of), last_milestone_date),
        has_expanded="member_trips > 0",
        is_single_seat="(license_count <= 1) IS TRUE",
        admin_only="admin_trips > 0 AND member_invite_date IS NULL",
        member_activation_rate="try_divide(members_driving, members_active)",
        expanded_before_payment="if(first_payment_date IS NULL, NULL, (member_trip_date < first_payment_date) IS TRUE)",
    )
    return derive_columns(
        funnel_df,
        stage_label=get(lit(["signup", *STAGES]), "stage"),
        invited_but_no_trip="member_invite_date IS NOT NULL AND NOT has_expanded",
        is_stalled="admin_only AND NOT is_single_seat",
    )

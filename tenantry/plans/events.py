"""Enrichment of trip and payment events for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantry.functions import billing, usage
from tenantry.functions.columns import derive_columns, is_true, alias_columns
from tenantry.operators.joins import lookup_join, union_with_label

# Purpose codes are scoped to a company, so the join key needs both columns.
PURPOSE_KEY = ["company_seq", "purpose_code"]
PURPOSE_LABELS = ("purpose_name", "purpose_type", "is_general_business")
# Trip columns required by ``enrich_trips``.
ENRICHMENT_INPUT_COLUMNS = (
    *PURPOSE_KEY,
    *usage.COUNTABLE_COLUMNS,
    "is_admin_created",
    "gps_distance",
    "driving_type",
    "oil_amount",
    "toll_amount",
    "etc_amount",
    "approval_status",
    "connected_car_save",
)
TRIP_COST = (
    "coalesce(oil_amount, 0) + coalesce(toll_amount, 0) + coalesce(etc_amount, 0)"
)


def purpose_labels(purposes: DataFrame) -> DataFrame:
    """Return the latest labels per company and purpose code. Deleted purposes are included to label historical trips."""
    return purposes.groupBy(*PURPOSE_KEY).agg(
        *alias_columns(**{name: f"max_by({name}, setup_id)" for name in PURPOSE_LABELS})
    )


def enrich_trips(trips: DataFrame, purposes: DataFrame) -> DataFrame:
    """Add purpose labels, ``is_countable``, ``actor`` and feature usage flags to each trip."""
    return with_features(with_purposes(trips, purposes))


def with_purposes(df: DataFrame, purposes: DataFrame) -> DataFrame:
    """Join the ``PURPOSE_LABELS`` columns to trips or to per-purpose trip aggregates."""
    return lookup_join(df, purpose_labels(purposes), PURPOSE_KEY)


def with_features(trips: DataFrame) -> DataFrame:
    """Add the ``enrich_trips`` columns that can be derived without a join."""
    return derive_columns(
        trips,
        is_countable=usage.is_countable(),
        actor="if(is_admin_created, 'admin', 'member')",
        is_gps_trip=is_true("gps_distance > 0"),
        has_auto_trigger=usage.has_auto_trigger(),
        has_cost_entry=f"{TRIP_COST} > 0",
        is_in_approval_flow="approval_status IN ('N', 'X')",
        is_connected_car=is_true("connected_car_save != 'N'"),
    )


def payment_events(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Union payments and scheduled card charges. IDs are unique only within a ``feed``.

    A failed charge never creates a payment record, so failures appear only in the schedule feed.
    """
    enriched_payments = derive_columns(
        payments,
        event_date="to_date(created_at)",
        attempt_type=billing.payment_attempt_type(),
        result=billing.payment_result(),
        raw_type="contract_type",
        net_amount=billing.net_amount(),
    )
    enriched_charges = derive_columns(
        derive_columns(charges, result=billing.charge_result()),
        event_date="to_date(pay_date)",
        attempt_type="'renewal'",
        raw_type="status",
        net_amount="if(result = 'success', amount, 0)",
    )
    return derive_columns(
        union_with_label(
            "feed", {"payment": enriched_payments, "pay_schedule": enriched_charges}
        ),
        plan_name=billing.plan_name(),
    )


def successful_payments(payments: DataFrame) -> DataFrame:
    """Return payments that were completed and not refunded."""
    return payments.where(billing.payment_result() == "success")

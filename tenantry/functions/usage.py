"""Business rules for trips and users. Expressions reference columns by their stored names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The ``driving_type`` value for manually started trips.
MANUAL_DRIVING = "수동"

# Columns required by ``is_countable``.
COUNTABLE_COLUMNS = ("is_deleted", "merge_parent_seq", "overlap_state")


def is_countable() -> Column:
    """Check whether a trip should be counted: not deleted, not merged into another and not a rejected overlap."""
    return expr(
        "NOT is_deleted AND coalesce(merge_parent_seq, 0) = 0 AND NOT overlap_state <=> 'REJECT'"
    )


def has_auto_trigger() -> Column:
    """Check whether the trip was started automatically. Returns false if ``driving_type`` is null."""
    return expr(f"(driving_type != '{MANUAL_DRIVING}') IS TRUE")


def is_admin_sql(role_expr: str) -> str:
    """Build a SQL predicate that checks for the company admin role. An unknown role is treated as a member."""
    return f"({role_expr} <=> 0)"


def is_admin() -> Column:
    """Check whether the user's ``role_seq`` is the admin role. Never returns null."""
    return expr(is_admin_sql("role_seq"))


def seat_fill_rate() -> Column:
    """Return the ratio of active users to purchased seats, or null for a company with no users."""
    return expr("if(users_total > 0, try_divide(users_active, license_count), NULL)")

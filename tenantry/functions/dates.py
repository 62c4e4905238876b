"""Strict date and timestamp parsing, and helpers for the Thursday-to-Wednesday business week.

Timestamps have no time zone (``timestamp_ntz``), so nothing here depends on the session time zone.
"""

from __future__ import annotations

from calendar import THURSDAY
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_sub, expr, next_day, to_date

from tenantry.functions.columns import Expr, as_column

EPOCH = date(1970, 1, 1)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(column: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd HH:mm:ss``, returning null for invalid timestamps."""
    return _parse(column, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_date(column: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``, returning null for invalid dates."""
    return _parse(column, _DATE_PATTERN, "date")


def _parse(column: str, pattern: str, data_type: str) -> Column:
    return expr(
        rf"if(`{column}` RLIKE r'\A{pattern}\z', try_cast(`{column}` AS {data_type}), NULL)"
    )


def month_label(date_expr: Expr) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(to_date(as_column(date_expr)), "yyyy-MM")


def week_start(date_expr: Expr) -> Column:
    """Truncate a date or timestamp to the Thursday that starts its business week."""
    return next_day(date_sub(as_column(date_expr), 7), "THU")


def in_date_range(date_expr: Expr, first_day: date, last_day: date) -> Column:
    """Check whether a date or timestamp is in the inclusive date range. Supports predicate pushdown."""
    date_col = as_column(date_expr)
    return (date_col >= first_day) & (date_col < last_day + timedelta(days=1))


def get_week_start(day: date) -> date:
    """Return the Thursday that starts the business week containing ``day``."""
    return day - timedelta(days=(day.weekday() - THURSDAY) % 7)


def get_week_bounds(week: date) -> tuple[date, date]:
    """Return the first and last day of the business week starting on ``week``, which must be a Thursday."""
    if week != get_week_start(week):
        raise ValueError(f"A week is named by its Thursday, but {week} is a {week:%A}")
    return week, week + timedelta(days=6)

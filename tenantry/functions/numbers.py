"""Lenient number parsing, exact rounding, size bands and quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from tenantry.functions.columns import Expr, as_column, first_match
from tenantry.functions.text import trim


def parse_integer(text: Expr) -> Column:
    """Parse trimmed text as a 64-bit integer. Returns null unless it is ASCII digits with an optional sign."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Divide an integer by a count, rounding half away from zero. Returns null if the denominator is 0.

    Uses integer arithmetic until the last step, because floating-point error would round ties such as 23 / 20 down.
    """
    scaled = f"(cast({numerator} AS decimal(28,0)) * {10**decimals})"
    divisor = f"nullif({denominator}, 0)"
    remainder = f"({scaled} % {divisor})"
    rounded = f"({scaled} - {remainder}) / {divisor} + (2 * {remainder}) div {divisor}"
    return expr(f"cast({rounded} AS double) / {10**decimals}")


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded to one decimal place."""
    return rounded_ratio(f"100 * {numerator}", denominator, 1)


def rounded_mean(column: str, decimals: int = 0) -> Column:
    """Aggregate an integer column to its mean with exact rounding, ignoring nulls."""
    return rounded_ratio(
        f"sum(cast({column} AS decimal(19,0)))", f"count({column})", decimals
    )


def mean_percent(rate_col: str) -> Column:
    """Aggregate a rate column to its mean as a percentage, rounded to one decimal place.

    Summing as decimal makes the result independent of row order. The inner rounding removes floating-point
    error from the rates, so that exact ties, such as those from summing thirds, round correctly.
    """
    total = F.sum(col(rate_col).cast("decimal(28,16)")).cast("decimal(30,16)")
    return F.round(F.round(try_divide(total * 100, count(rate_col)), 11), 1).cast(
        "double"
    )


def size_band(value: Expr, upper_bounds: Sequence[int]) -> Column:
    """Return the index of the first upper bound that is greater than or equal to the value.

    Values above the last bound go into an overflow band, as do negative values, which indicate corrupt data.
    """
    size = as_column(value)
    overflow_band = len(upper_bounds)
    band_rules = [(size <= bound, band) for band, bound in enumerate(upper_bounds)]
    return first_match(
        [(size < 0, overflow_band), *band_rules, (size.isNotNull(), overflow_band)]
    )


def five_number_summary(column: str, prefix: str) -> list[Column]:
    """Return aggregates for the exact min and max, plus approximate quartiles from a single mergeable sketch."""
    quartiles = expr(f"percentile_approx({column}, array(0.25, 0.5, 0.75))")
    stats = [F.min(column), quartiles[0], quartiles[1], quartiles[2], F.max(column)]
    return [
        stat.alias(f"{prefix}_{name}")
        for name, stat in zip(("min", "q1", "median", "q3", "max"), stats)
    ]

"""Helpers for building aliased columns and conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

# A Column or a Spark SQL expression string, which may be a plain column name.
Expr = Column | str


def as_column(expression: Expr) -> Column:
    """Convert a SQL expression string to a Column. Columns are returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expr) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def derive_columns(rows: DataFrame, /, **expressions: Expr) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return rows.withColumns(
        {name: as_column(expression) for name, expression in expressions.items()}
    )


def first_match(
    rules: Iterable[tuple[Expr, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` rule."""
    case_expr = None
    for condition, value in rules:
        case_expr = (F if case_expr is None else case_expr).when(
            as_column(condition), value
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def is_true(condition: Expr) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(as_column(condition), lit(False))


def to_int_flag(condition: Expr) -> Column:
    """Return 1 if the condition is true and 0 otherwise, so dashboards can sum the flag."""
    return when(as_column(condition), 1).otherwise(0)

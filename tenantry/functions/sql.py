"""Expose business rules as SQL functions and DataFrames as temporary views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.billing import plan_name_sql
from tenantry.functions.usage import is_admin_sql

# Business rules as SQL UDFs. Spark inlines them, so they add no runtime overhead.
SQL_FUNCTIONS = (
    f"plan_name(plan_level BIGINT) RETURNS STRING RETURN {plan_name_sql('plan_level')}",
    f"is_admin(role_seq BIGINT) RETURNS BOOLEAN RETURN {is_admin_sql('role_seq')}",
)


def register_functions(
    spark: SparkSession, definitions: Sequence[str] = SQL_FUNCTIONS
) -> None:
    """Register temporary SQL functions, by default ``plan_name(level)`` and ``is_admin(role)``."""
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def publish(df: DataFrame, view_name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(view_name)
    return df

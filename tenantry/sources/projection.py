"""Projection of source rows to a table's declared schema, so that PII never leaves the source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantry.sources.schemas import ChangeTable

# SQL expressions that derive declared columns not stored in the source.
DERIVED_COLUMNS = {
    "is_withdrawn": "enabled_state = 'X'",
    "email_domain": "substring_index(email, '@', -1)",
    "address_region": "substring_index(address, ' ', 2)",
    "is_trial_available": "NOT cast(is_trial_used AS boolean)",
    "has_beacon": "beacon_major > 0 OR beacon_minor > 0",
}


def project_to_schema(
    source_df: DataFrame, table: ChangeTable, *extra_columns: str
) -> DataFrame:
    """Select the table's declared columns, cast to their declared types, followed by ``extra_columns``.

    Y/N and 1/0 flags are cast to booleans, preserving nulls.
    """
    source_columns = set(source_df.columns)
    fallbacks = DERIVED_COLUMNS | dict.fromkeys(table.optional, "NULL")
    if missing := [
        name
        for name in table.columns
        if name not in source_columns and name not in fallbacks
    ]:
        raise ValueError(
            f"The source of table {table.name!r} lacks the declared columns {missing}"
        )
    cast_exprs = [
        f"cast({f'`{name}`' if name in source_columns else fallbacks[name]} AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    ]
    return source_df.selectExpr(*cast_exprs, *extra_columns)

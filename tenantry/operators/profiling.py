"""Exact column-level profiling in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import IntegralType, StructField

from tenantry.functions.columns import alias_columns
from tenantry.functions.text import is_blank

# Types that keep their sort order when cast to string (for dates and timestamps, in years 1 to 9999).
_SORTED_AS_TEXT = ("string", "boolean", "date", "timestamp_ntz")


def profile_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute null, blank and distinct counts, min, max and mode for each non-key column, grouped by ``keys``.

    Values are compared in their native sort order and returned as strings. Ties for the mode go to the smallest value.
    Value counts are partially aggregated before the shuffle, so constant columns are the cheapest to profile.
    """
    sortable_columns = {
        field.name: _to_sortable_value(field)
        for field in df.schema
        if field.name not in keys
    }
    frequencies = (
        df.select(*keys, *alias_columns(**sortable_columns))
        .unpivot(list(keys), list(sortable_columns), "column_name", "_cell")
        .groupBy(
            *keys,
            "column_name",
            *alias_columns(_number="_cell.number", _text="_cell.text"),
        )
        .agg(*alias_columns(_rows="count(*)"))
    )
    not_null_sql = "(_number IS NOT NULL OR _text IS NOT NULL)"
    mode_sql = f"min(if({not_null_sql}, struct(-_rows, _number, _text), NULL))"
    return frequencies.groupBy(*keys, "column_name").agg(
        *alias_columns(
            row_count="sum(_rows)",
            null_rows=f"sum(if({not_null_sql}, 0, _rows))",
            blank_rows=F.sum(
                when(isnotnull("_text") & is_blank("_text"), col("_rows")).otherwise(0)
            ),
            distinct_values=f"count_if({not_null_sql})",
            min_value="coalesce(min(_text), string(min(_number)))",
            max_value="coalesce(max(_text), string(max(_number)))",
            top_value=f"coalesce({mode_sql}._text, string({mode_sql}._number))",
            top_rows=f"max(if({not_null_sql}, _rows, 0))",
        )
    )


def _to_sortable_value(field: StructField) -> Column:
    """Convert a column to a common struct type that preserves its sort order."""
    if isinstance(field.dataType, IntegralType):
        number, text = col(field.name), lit(None)
    elif field.dataType.simpleString() in _SORTED_AS_TEXT:
        number, text = lit(None), col(field.name)
    else:
        raise TypeError(
            f"Cannot profile the column {field.name} of type {field.dataType.simpleString()}"
        )
    return struct(
        *alias_columns(number=number.cast("bigint"), text=text.cast("string"))
    )

"""Small DataFrames from Python values, built without starting Python workers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tenantry.sources.schemas import Columns, to_ddl


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    null_exprs = [
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from dictionaries. Missing fields become null, and dates may be strings."""
    if unknown_columns := {name for row in rows for name in row} - columns.keys():
        raise ValueError(f"Unknown columns {sorted(unknown_columns)}")
    json_literal = lit(json.dumps(list(rows), default=str))
    parsed = from_json(
        json_literal, f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))

"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tenantry.sources.literals import create_literal_df
from tenantry.sources.schemas import (
    FULL_FEED,
    SIDE_TABLES,
    Columns,
    Feed,
    SnapshotFeed,
    parse_columns,
)
from tenantry.sources.snapshots import conform_snapshots
from tenantry.sources.warehouse import Warehouse

day = date.fromisoformat


def make_df(
    spark: SparkSession, schema: str | Columns, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing keys become null; dates and timestamps may be strings."""
    schema = parse_columns(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return create_literal_df(spark, records, schema)


def side_table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a side table DataFrame, assigning ``line_no`` in input order."""
    return make_df(
        spark,
        SIDE_TABLES[name],
        [{"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)],
    )


def make_snapshot(company_code: str | None, snapshot_date: str, **fields) -> dict:
    """Build a raw snapshot row as it appears in the landing zone."""
    return {
        "company_code": company_code,
        "snapshot_date": snapshot_date,
        "sequence_id": "1",
        **fields,
    }


def make_loaded_snapshots(
    spark: SparkSession, rows: Sequence[dict], feed: SnapshotFeed = FULL_FEED
) -> DataFrame:
    """Create a DataFrame of conformed snapshots. The upload date ``dt`` defaults to each row's snapshot date."""
    raw_df = make_df(
        spark,
        {**feed.columns, "dt": "date"},
        [{"dt": row["snapshot_date"], **row} for row in rows],
    )
    return conform_snapshots(raw_df, feed)


def write_landing_rows(
    warehouse: Warehouse, feed: Feed, dt: str, rows: Sequence[dict]
) -> date:
    """Write rows to the feed's landing partition for ``dt`` and return that date."""
    warehouse.landing.write(feed, make_df(warehouse.spark, feed.columns, rows), day(dt))
    return day(dt)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (scalars for a single column), with dates and timestamps as strings."""
    selected_df = rows.selectExpr(*columns) if columns else rows
    records = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in selected_df.collect()
    ]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(selected_df.columns) == 1 else records


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns into a dict indexed by ``key``, which must be unique."""
    records = values(rows, key, *columns)
    assert len({row[0] for row in records}) == len(records)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}


def largest_task_share(rows: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest output partition."""
    partition_sizes = values(
        rows.selectExpr("spark_partition_id() AS task").groupBy("task").count(), "count"
    )
    return partition_sizes[-1] / sum(partition_sizes)


def plan_of(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of all Parquet files under a directory. Rewriting a partition changes its file names."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("*.parquet")
    }


def run_duckdb_sql(statement: str, archive: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an archive's Parquet files."""
    with duckdb.connect() as connection:
        for file in Path(archive).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have identical columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert not (
        actual_rows - expected_rows or expected_rows - actual_rows
    ), f"extra {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def get_shuffle_partitionings(rows: DataFrame, column_pattern: str) -> list[str]:
    """Return the partitioning of each shuffle in the plan with an input column matching ``column_pattern``."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan_of(rows)
    )
    return [
        partitioning
        for input_columns, partitioning in exchanges
        if re.search(rf"\b({column_pattern})#", input_columns)
    ]

"""Parallel JDBC reads from the operational database."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import ceil
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tenantry.sources.schemas import ChangeTable


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source whose table and column names may differ from the declared schemas.

    Column names in camelCase are converted to snake_case automatically. For other differences, ``tables`` maps
    declared table names to source table names, and ``columns`` maps source column names to declared names for
    each declared table. Spark pushes filters and column pruning down to the database, so unused columns are
    never read.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    ids_per_task: int = 200_000
    max_connections: int = 16

    @classmethod
    def from_toml(cls, spark: SparkSession, path: str | Path) -> JdbcSource:
        """Create a JDBC source from a TOML file keyed by field name."""
        return cls(spark, **tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def operational_table(self, table: ChangeTable) -> DataFrame:
        """Read the table, partitioned by key range, and rename its columns to the declared names."""
        source_table = self.tables.get(table.name, table.name)
        overrides = self.columns.get(table.name, {})
        source_df = self._reader().option("dbtable", source_table).load()
        column_mapping = {
            column: overrides.get(column, _to_snake_case(column))
            for column in source_df.columns
        }
        keys = [
            column
            for column, declared_name in column_mapping.items()
            if declared_name == table.key
        ]
        if not keys:
            raise ValueError(
                f"No column of {source_table!r} is mapped to the key {table.key!r}"
            )

        bounds_query = f"SELECT MIN({keys[0]}) AS lowest, MAX({keys[0]}) AS highest FROM {source_table}"
        min_id, max_id = (
            self._reader()
            .option("dbtable", f"({bounds_query}) extremes")
            .load()
            .first()
        )
        if min_id is None:
            return source_df.toDF(*column_mapping.values())
        tasks = min(
            self.max_connections, ceil((max_id - min_id + 1) / self.ids_per_task)
        )
        options = {
            "partitionColumn": keys[0],
            "lowerBound": min_id,
            "upperBound": max_id + 1,
            "numPartitions": tasks,
        }
        return (
            self._reader()
            .options(dbtable=source_table, **options)
            .load()
            .toDF(*column_mapping.values())
        )

    def _reader(self) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return self.spark.read.format("jdbc").options(**{**defaults, **self.options})


def _to_snake_case(name: str) -> str:
    if name.isupper():
        return name.lower()
    return "".join(
        f"_{char.lower()}" if char.isupper() else char for char in name
    ).lstrip("_")

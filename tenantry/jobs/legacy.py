"""Load the loosely typed legacy files that predate the daily feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tenantry.functions.dates import parse_date, parse_time
from tenantry.functions.numbers import parse_integer
from tenantry.functions.sql import publish
from tenantry.jobs.snapshot_load import upsert_snapshots
from tenantry.plans.accounts import build_legacy_view
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import LEGACY_FEED, LEGACY_DETAIL_COLUMNS, Columns, to_ddl
from tenantry.sources.table import VersionedTable
from tenantry.sources.warehouse import Warehouse

# A plain cast is too permissive for these types; for example, it accepts a bare year as a timestamp.
_STRICT_PARSERS = {
    "timestamp_ntz": parse_time,
    "date": parse_date,
    "bigint": parse_integer,
}


def load_legacy_year(
    warehouse: Warehouse, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert a yearly snapshot file by day and account, and publish the table as the view ``legacy_accounts``."""
    with warehouse.run_log.logging_failure(
        None, "load_legacy_year", LEGACY_FEED.table_name
    ):
        df = warehouse.spark.read.schema(to_ddl(LEGACY_FEED.columns)).parquet(path)
        upsert_snapshots(
            warehouse,
            df.withColumn("dt", col("snapshot_date")),
            LEGACY_FEED,
            "load_legacy_year",
        )
    return publish(
        build_legacy_view(warehouse.snapshots(LEGACY_FEED), settings), "legacy_accounts"
    )


def load_legacy_detail(
    warehouse: Warehouse, path: str, columns: Columns = LEGACY_DETAIL_COLUMNS
) -> DataFrame:
    """Copy a raw detail file into a table, and publish a typed view of it as ``legacy_account_detail``.

    ``columns`` defines the view's schema. Values that cannot be cast become null instead of raising an error.
    """
    table = VersionedTable(warehouse.spark, warehouse.table_path("legacy_detail"))
    raw_df = table.replace(warehouse.spark.read.parquet(path))
    source_types = dict(raw_df.dtypes)
    typed_columns = [
        _lenient_cast(name, source_types.get(name), dtype).alias(name)
        for name, dtype in columns.items()
    ]
    return publish(raw_df.select(*typed_columns), "legacy_account_detail")


def _lenient_cast(column: str, source_type: str | None, target_type: str) -> Column:
    if source_type == "string" and target_type in _STRICT_PARSERS:
        return _STRICT_PARSERS[target_type](column)
    return col(column).try_cast(target_type)

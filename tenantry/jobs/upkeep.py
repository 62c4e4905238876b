"""Post-merge maintenance: derived table refresh and compaction. Both are recorded in the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenantry.concurrency import run_concurrently
from tenantry.jobs.compaction import TARGET_FILE_BYTES, compact
from tenantry.jobs.monthly_usage import refresh_monthly_usage
from tenantry.jobs.rollups import refresh_rollups
from tenantry.jobs.tallies import AggregateStore
from tenantry.operators.joins import union_with_label
from tenantry.plans.company_daily import AGGREGATE_RULES
from tenantry.scratch import temporary_steps
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.run_log import EMPTY, SUCCESS, LogEntry
from tenantry.sources.warehouse import Warehouse


@temporary_steps()
def refresh_derived(
    warehouse: Warehouse, settings: Settings = DEFAULTS, buckets: int | None = None
) -> list[LogEntry]:
    """Refresh aggregates, monthly usage, rollups and spellings. Tables already up to date are logged as EMPTY."""
    with warehouse.run_log.logging_failure(None, "refresh_derived", None):
        jobs = {
            **{
                f"{table.name}_tallies": AggregateStore(warehouse, table).refresh
                for table in AGGREGATE_RULES
            },
            "company_monthly_usage": lambda: refresh_monthly_usage(warehouse, settings),
            "company_rollups": lambda: refresh_rollups(warehouse, settings, buckets),
            "name_spellings": warehouse.spellings.refresh,
        }
        rebuilt = dict(zip(jobs, run_concurrently(warehouse.spark, *jobs.values())))
    entries = [
        LogEntry(None, "refresh_derived", name, SUCCESS if parts else EMPTY)
        for name, parts in rebuilt.items()
    ]
    warehouse.run_log.append(*entries)
    return entries


def compact_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    compact_all: bool = False,
) -> DataFrame:
    """Compact loaded tables sequentially and return file counts and sizes per partition."""
    tables, reports = warehouse.tables(), {}
    if unknown := sorted(set(table_names) - tables.keys()):
        raise ValueError(f"Unknown tables {unknown}; there are {sorted(tables)}")
    for name in table_names:
        with warehouse.run_log.logging_failure(None, "compact", name):
            reports[name] = compact(tables[name], target_bytes, compact_all)
        is_unchanged = (
            not compact_all
            and reports[name].where("files_after != files_before").isEmpty()
        )
        warehouse.run_log.append(
            LogEntry(None, "compact", name, EMPTY if is_unchanged else SUCCESS)
        )
    return union_with_label("table_name", reports)

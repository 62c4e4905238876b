"""Persisted partial aggregates of trips and logins, used to compute running totals without rescanning old events.

There are two levels: daily aggregates per owner for each event table partition, and monthly rollups per owner.
After a merge, only the rewritten partitions are reprocessed, and a day's totals need one row per owner and month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantry.operators.joins import union_by_name
from tenantry.plans.company_daily import AGGREGATE_RULES, merge_aggregates
from tenantry.plans.layers import CompanyLayers
from tenantry.sources.derived import DerivedTable
from tenantry.sources.schemas import TRIP, ChangeTable
from tenantry.sources.table import PartitionValue, StoredTable
from tenantry.sources.warehouse import Warehouse


class AggregateStore:
    """Stored aggregates for a table in ``AGGREGATE_RULES``. Events come from ``origin`` if set, else ``warehouse``."""

    def __init__(
        self, warehouse: Warehouse, table: ChangeTable, origin: Warehouse | None = None
    ) -> None:
        def make_derived_table(
            level: str, source: StoredTable, depth: int
        ) -> DerivedTable:
            sort_by = [next(iter(self._rule.columns)), "last_date"]
            return DerivedTable(
                warehouse,
                f"{table.name}_tallies_{level}",
                self._rule.columns,
                sort_by,
                source,
                depth,
            )

        event_table = (origin or warehouse).loaded_table(table)
        self._rule = AGGREGATE_RULES[table]
        self._levels = [level.column for level in event_table.partitioning]
        self.daily = make_derived_table("daily", event_table, depth=len(self._levels))
        self.monthly = make_derived_table("monthly", self.daily.table, depth=1)

    def refresh(self) -> set[PartitionValue]:
        """Incrementally refresh the aggregates and return the event table partitions that were read."""
        rule = self._rule
        day = col("last_date").alias("day")
        partitions = self.daily.refresh(
            lambda df: merge_aggregates(
                rule.tally(df), *self._levels, day, columns=rule.columns
            )
        )
        self.monthly.refresh(
            lambda daily_df: merge_aggregates(
                daily_df, "event_month", columns=rule.columns
            )
        )
        return partitions

    def covering(self, start_date: date, days: Sequence[date]) -> DataFrame:
        """Return aggregates from ``start_date`` to ``max(days)``, none of which spans a cutoff date in ``days``."""
        first_month = str(min(days).replace(day=1))
        months = {
            month
            for month in self.monthly.table.partitions()
            if month and month <= str(max(days))
        }
        full_months = {
            month for month in months if str(start_date) <= month < first_month
        }
        daily_df = self.daily.table.read_below(months - full_months, depth=1)
        in_range_df = daily_df.where(col("last_date").between(start_date, max(days)))
        return union_by_name(self.monthly.table.read(full_months), in_range_df).select(
            *self._rule.columns
        )


def tallies_for(
    warehouse: Warehouse,
    layers: CompanyLayers,
    days: Sequence[date],
    table: ChangeTable = TRIP,
) -> DataFrame:
    """Refresh and return the partial aggregates for totals on ``days``. For an archive, return one row per event."""
    if not isinstance(layers.source, Warehouse):
        rule = AGGREGATE_RULES[table]
        return rule.tally(layers.events(table, *rule.reads))
    store = AggregateStore(warehouse, table, layers.source)
    store.refresh()
    return store.covering(layers.settings.event_history_start, days)

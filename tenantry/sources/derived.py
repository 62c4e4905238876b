"""Derived tables that are refreshed incrementally as their source partitions change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tenantry.sources.records import VersionedRecord
from tenantry.sources.schemas import Columns
from tenantry.sources.table import PartitionValue, PartitionSpec, StoredTable
from tenantry.sources.warehouse import Warehouse


class DerivedTable:
    """A table that shares its source's first ``depth`` partition levels and is derived partition by partition.

    Changes are detected by storing a fingerprint of each partition's source files, so writers need not signal them.
    Batch merges, streaming writes and manual fixes are all picked up, however many occur between refreshes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: Columns,
        order: Sequence[str],
        source: StoredTable,
        depth: int,
    ) -> None:
        specs = [
            PartitionSpec(spec.column, spec.data_type, spec.column)
            for spec in source.partitioning[:depth]
        ]
        self.table = StoredTable(
            warehouse.spark, name, warehouse.table_path(name), columns, specs, order
        )
        self._source, self._depth = source, depth
        self._origins = VersionedRecord(warehouse.spark, f"{self.table.path}/_origins")

    def refresh(
        self,
        transform: Callable[[DataFrame], DataFrame],
        other_inputs: Callable[[PartitionValue], str] = lambda _: "",
    ) -> set[PartitionValue]:
        """Overwrite stale partitions, including those whose source is now empty, and return their values.

        ``transform`` receives the source rows for those partitions and must preserve the partition columns.
        ``other_inputs`` fingerprints a partition's other dependencies. A partition's stored fingerprint is cleared
        before the overwrite and saved afterwards, so an interrupted refresh leaves it marked as stale.
        """
        self.table.recover()
        hashes = self._source.fingerprints(self._depth)
        current = {
            part: f"{hashes.get(part)}/{other_inputs(part)}"
            for part in hashes.keys() | self.table.partitions()
        }
        stored = dict(self._origins.read().get("partitions", []))
        stale = {
            part
            for part, fingerprint in current.items()
            if stored.get(part) != fingerprint
        }
        if stale:
            self._origins.write(
                {
                    "partitions": [
                        entry for entry in current.items() if entry[0] not in stale
                    ]
                }
            )
            self.table.replace(
                stale, transform(self._source.read_below(stale, self._depth))
            )
            self._origins.write({"partitions": list(current.items())})
        return stale

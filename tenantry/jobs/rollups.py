"""Materialize the per-company rollups shared by the adoption and retention reports."""

from __future__ import annotations

from functools import partial

from tenantry.concurrency import run_concurrently
from tenantry.plans.layers import ROLLUPS, CompanyLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.bucketed import TableVersion
from tenantry.sources.warehouse import Warehouse


def refresh_rollups(
    warehouse: Warehouse, settings: Settings = DEFAULTS, num_buckets: int | None = None
) -> list[str]:
    """Rewrite the rollups whose source tables or settings have changed, and return their names.

    All rollups share ``num_buckets``, which defaults to the existing bucket count, or to the number of shuffle
    partitions on the first run. Reports ignore stale rollups, so skipping a refresh affects performance but not
    correctness.
    """
    layers = CompanyLayers(warehouse, settings)
    tables = warehouse.rollup_tables
    published = {
        name: (metadata.version, metadata.buckets)
        for name, metadata in tables.editions().items()
    }
    shuffle_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_buckets or max(
        (count for _, count in published.values()), default=shuffle_partitions
    )
    versions = {name: layers.rollup_version(name) for name in ROLLUPS}
    stale = [
        name for name in ROLLUPS if published.get(name) != (versions[name], num_buckets)
    ]

    def write_rollup(name: str) -> tuple[str, TableVersion]:
        rollup = ROLLUPS[name].compute(layers)
        return name, tables.write(
            name, rollup.rows, num_buckets, versions[name], rollup.counts
        )

    if stale:
        tables.publish(
            dict(
                run_concurrently(
                    warehouse.spark, *(partial(write_rollup, name) for name in stale)
                )
            )
        )
    return stale

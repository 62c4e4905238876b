"""Lookup table of company names in the landing zone, so each name variant is normalized only once.

Daily snapshots repeat nearly all of the previous day's names. This table grows only with new variants and,
unlike the snapshot tables, also includes names from rows that were rejected or later corrected.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tenantry.functions.columns import alias_columns
from tenantry.functions.names import with_folded_name
from tenantry.operators.joins import union_by_name
from tenantry.sources.landing import LandingZone
from tenantry.sources.records import VersionedRecord
from tenantry.sources.schemas import DAILY_FEEDS
from tenantry.sources.table import StoredTable


@dataclass(frozen=True)
class NameVariantTable:
    """One row per name variant in the daily feeds. Append-only, even when a landing partition is re-uploaded."""

    landing: LandingZone
    table: StoredTable

    def read(self) -> DataFrame:
        """Return each ``company_name`` with its ``folded_name``, without rescanning processed landing partitions."""
        variants_df = self.table.read()
        if pending_partitions := self._waiting():
            variants_df = union_by_name(
                variants_df, with_folded_name(self._unseen(pending_partitions))
            )
        return variants_df.select("company_name", "folded_name")

    def refresh(self) -> list[str]:
        """Append names from new or changed landing partitions and return those partitions as ``<feed>/<upload date>``.

        Safe to retry: a partition is marked processed only after its names are written, and existing names are skipped.
        """
        if pending_partitions := self._waiting():
            self.table.append(self._unseen(pending_partitions))
            self._seen.write(self._seen.read() | pending_partitions)
        return sorted(pending_partitions)

    @property
    def _seen(self) -> VersionedRecord:
        return VersionedRecord(self.table.spark, f"{self.table.path}/_origins")

    def _waiting(self) -> dict[str, int]:
        """Return the fingerprint of each landing partition added or changed since the last refresh."""
        current_fingerprints = {
            f"{feed.name}/{dt}": fingerprint
            for feed in DAILY_FEEDS
            for dt, fingerprint in self.landing.fingerprints(feed).items()
        }
        return dict(current_fingerprints.items() - self._seen.read().items())

    def _unseen(self, partitions: Collection[str]) -> DataFrame:
        """Return the name variants in ``partitions`` that are not yet stored, each with its earliest upload date."""
        upload_dfs = [
            self.landing.read_days(
                feed,
                [
                    dt
                    for dt in self.landing.days(feed)
                    if f"{feed.name}/{dt}" in partitions
                ],
            )
            for feed in DAILY_FEEDS
        ]
        names_df = union_by_name(
            *(df.select("company_name", "dt") for df in upload_dfs)
        ).dropna()
        variants_df = names_df.groupBy("company_name").agg(
            *alias_columns(source_dt="min(dt)")
        )
        return variants_df.join(self.table.read(), "company_name", "left_anti")

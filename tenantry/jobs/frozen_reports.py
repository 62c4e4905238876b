"""Publish immutable reports, which stay unchanged even when later data would produce different figures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from tenantry.functions.columns import derive_columns
from tenantry.operators.diff import diff_reports
from tenantry.sources import paths
from tenantry.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FrozenReport:
    """An immutable report version, identified by its name, policy and source snapshot date.

    Every write goes to a new directory, so nothing is overwritten. The first committed write is the published version.
    """

    warehouse: Warehouse
    name: str
    policy: str
    snapshot_date: date
    keys: tuple[str, ...]

    def is_published(self) -> bool:
        """Return whether this report version has a committed write."""
        return bool(self._finished_attempts())

    def publish(self, df: DataFrame) -> None:
        """Write the report with its policy and snapshot date. Raise ``FileExistsError`` if already published."""
        if self.is_published():
            raise FileExistsError(
                f"Report {self.name!r} of {self.snapshot_date} is already published"
            )
        lineage_columns = {
            "policy": lit(self.policy),
            "snapshot_date": lit(self.snapshot_date),
        }
        report_df = derive_columns(
            df, **lineage_columns, published_at=current_timestamp()
        )
        report_df.write.parquet(f"{self._folder}/published/{uuid4().hex}")

    def read(self) -> DataFrame:
        """Read the report as it was published."""
        if not self.is_published():
            raise FileNotFoundError(
                f"Report {self.name!r} of {self.snapshot_date} has not been published"
            )
        return self.warehouse.spark.read.parquet(self._finished_attempts()[0])

    def record_differences(
        self, recomputed_df: DataFrame, recomputed_from: date
    ) -> DataFrame:
        """Diff a recomputed report against the published one, save the diff alongside it, and return the diff."""
        return self.record(
            "differences",
            diff_reports(self.read(), recomputed_df, self.keys),
            recomputed_from,
        )

    def record(
        self, kind: str, results_df: DataFrame, recomputed_from: date
    ) -> DataFrame:
        """Write results from a later snapshot to a new directory alongside the report, and return them as stored."""
        output_path = f"{self._folder}/{kind}/{recomputed_from}-{uuid4().hex}"
        results_df.write.parquet(output_path)
        return self.warehouse.spark.read.schema(results_df.schema).parquet(output_path)

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/reports/{self.name}/{self.policy}-{self.snapshot_date}"

    def _finished_attempts(self) -> list[str]:
        return paths.list_committed_dirs(
            self.warehouse.spark, f"{self._folder}/published/*"
        )

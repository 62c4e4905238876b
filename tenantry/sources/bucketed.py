"""Tables bucketed by a common join key to avoid shuffles."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tenantry.sources import paths
from tenantry.sources.records import VersionedRecord
from tenantry.sources.schemas import to_ddl


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a completed table write: location, schema, bucket count, input ``version`` and count columns."""

    folder: str
    schema: str
    buckets: int
    version: str
    counts: Sequence[str]


@dataclass(frozen=True)
class BucketedTables:
    """Bucketed tables with one row per ``key``. Each write stores the full table in a new directory.

    Spark reads bucketing metadata only from a catalog. The bucket spec is therefore stored alongside the data, and
    each session registers the table in its own catalog on first read; no metastore is needed.
    """

    spark: SparkSession
    path: str
    key: str

    def editions(self) -> dict[str, TableVersion]:
        """Return the published version of each table."""
        return {
            name: TableVersion(**fields) for name, fields in self._record.read().items()
        }

    def read(self, table_version: TableVersion) -> DataFrame:
        """Read a table version through the catalog so that Spark can use its bucketing."""
        name = self._catalog_name(table_version)
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {table_version.buckets} BUCKETS"
        location = self._location(table_version).replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table_version.schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        # Keys are already unique; deduplicating lets Catalyst eliminate a left join that uses none of these columns.
        return self.spark.table(name).dropDuplicates([self.key])

    def write(
        self,
        name: str,
        rows: DataFrame,
        buckets: int,
        version: str,
        counts: Sequence[str],
    ) -> TableVersion:
        """Write a new table version with one sorted file per bucket. It is not visible to readers until published."""
        table_version = TableVersion(
            f"{name}/{uuid4().hex}", to_ddl(dict(rows.dtypes)), buckets, version, counts
        )
        writer = (
            rows.repartition(buckets, self.key)
            .write.bucketBy(buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            self._catalog_name(table_version),
            "parquet",
            path=self._location(table_version),
        )
        return table_version

    def publish(self, new_versions: Mapping[str, TableVersion]) -> None:
        """Publish the table versions atomically. Files from previous versions are retained for in-flight readers."""
        published = self.editions()
        self._record.write(
            {
                name: asdict(version)
                for name, version in {**published, **new_versions}.items()
            }
        )
        for name in published.keys() & new_versions.keys():
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._catalog_name(published[name])}"
            )

    @property
    def _record(self) -> VersionedRecord:
        return VersionedRecord(self.spark, f"{self.path}/_published")

    def _location(self, table_version: TableVersion) -> str:
        return paths.qualify_path(self.spark, f"{self.path}/{table_version.folder}")

    def _catalog_name(self, table_version: TableVersion) -> str:
        digest = hashlib.sha256(self._location(table_version).encode()).hexdigest()[:16]
        return f"spark_catalog.default.bucketed_{table_version.folder.partition('/')[0]}_{digest}"

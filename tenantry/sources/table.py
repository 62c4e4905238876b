"""Partitioned Parquet tables with partition-level updates."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from tenantry.functions.columns import alias_columns
from tenantry.operators.joins import union_by_name
from tenantry.operators.sizing import cluster_for_writing, get_shuffle_partitions
from tenantry.sources import paths
from tenantry.sources.literals import create_empty_df
from tenantry.sources.records import VersionedRecord
from tenantry.sources.schemas import Columns, to_ddl

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# A partition value as it appears in the directory name, or None for the null partition.
# Multi-level partition values are joined with slashes.
PartitionValue = str | None


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column, its type, and the SQL expression that derives it."""

    column: str
    data_type: str
    expression: str


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table that supports one writer at a time.

    Spark stages new files and replaces partitions only after the whole job succeeds, so a job can read
    the partitions it overwrites, and a failed job leaves them unchanged. The commit is not atomic across
    partitions, so readers may see a partial update.
    """

    spark: SparkSession
    name: str
    path: str
    columns: Columns
    partitioning: Sequence[PartitionSpec]
    # Files are sorted by these columns, so that lookups can skip row groups.
    cluster_by: Sequence[str]
    # Derived string columns, materialized on every write so readers do not have to compute them.
    computed: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    parquet_options: Mapping[str, object] = field(default_factory=dict)

    @property
    def home_sql(self) -> str:
        """The SQL expression for the current partition of a row returned by ``read``."""
        return _partition_path_sql(self._partition_columns)

    @property
    def destination_sql(self) -> str:
        """The SQL expression for the partition a row would be written to."""
        return _partition_path_sql(spec.expression for spec in self.partitioning)

    def partitions(self) -> set[PartitionValue]:
        """Return the partitions that have a directory in storage."""
        return set(
            map(
                partition_named,
                paths.list_partition_values(
                    self.spark, self.path, *self._partition_columns
                ),
            )
        )

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, including the partition columns."""
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        return self._read_folders(
            [self.path]
            if selected and selected == existing
            else list(map(self._folder, selected))
        )

    def read_below(self, parents: Collection[PartitionValue], depth: int) -> DataFrame:
        """Read the partitions whose first ``depth`` levels match one of ``parents``.

        Only the parent directories are passed to Spark, because it launches one listing task per input path.
        """
        existing = paths.list_partition_values(
            self.spark, self.path, *self._partition_columns[:depth]
        )
        return self._read_folders(
            [
                self._folder(name, depth)
                for name in existing
                if partition_named(name) in parents
            ]
        )

    def sizes(self, depth: int | None = None) -> DataFrame:
        """Return ``files`` and ``bytes`` per ``partition``, or per its first ``depth`` levels, without opening files.

        Spark generates unique file names, so the ``fingerprint`` of the names changes with every write.
        """
        files_df = create_empty_df(self.spark, {"path": "string", "length": "bigint"})
        if paths.exists(self.spark, self.path):
            files_df = self.spark.read.option("recursiveFileLookup", True).load(
                self.path, "binaryFile"
            )
        partition_exprs = [
            f"regexp_extract(path, '.*/{column}=([^/]+)/', 1)"
            for column in self._partition_columns
        ]
        file_key_sql = ", ".join([*partition_exprs, "substring_index(path, '/', -1)"])
        return (
            files_df.select("path", "length")
            .coalesce(get_shuffle_partitions(files_df))
            .groupBy(
                concat_ws("/", *map(F.expr, partition_exprs[:depth])).alias("partition")
            )
            .agg(
                *alias_columns(
                    files="count(*)",
                    bytes="sum(length)",
                    fingerprint=f"bit_xor(xxhash64({file_key_sql}, length))",
                )
            )
        )

    def fingerprints(self, depth: int) -> dict[PartitionValue, int]:
        """Return the fingerprints from ``sizes``. Depth 0 gives one for the whole table, or none if it has no files."""
        return {
            partition_named(row.partition): row.fingerprint
            for row in self.sizes(depth).collect()
        }

    def only(
        self, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> DataFrame:
        """Filter the result of ``read`` to the given partitions without listing the files again."""
        values_sql = ", ".join(
            f"'{_partition_dir_name(partition)}'" for partition in partitions
        )
        return rows.where(f"{self.home_sql} IN ({values_sql})")

    def recover(self) -> None:
        """Complete a partition overwrite left unfinished by a killed application. Call before a read-modify-write.

        Spark's staging directory is marked complete before partitions are moved and retains any not yet moved.
        """
        for staging_dir in paths.list_committed_dirs(
            self.spark, f"{self.path}/.spark-staging-*"
        ):
            self._write(
                dataclasses.replace(self, path=staging_dir).read(), "overwrite", {}
            )
            paths.move(
                self.spark, f"{staging_dir}/_SUCCESS", f"{staging_dir}/_RECOVERED"
            )

    def append(self, rows: DataFrame, dealt: bool = False, **metric_exprs: str) -> dict:
        """Append rows and return the given SQL aggregates over them.

        Set ``dealt`` to skip the shuffle when each partition's rows are already clustered into as few tasks as possible.
        """
        return self._write(rows, "append", metric_exprs, dealt)

    def replace(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        dealt: bool = False,
        **metric_exprs: str,
    ) -> dict:
        """Overwrite the partitions that ``rows`` belong to and return the given SQL aggregates over the rows.

        Any of ``partitions`` that receives no rows is truncated. All other partitions are unchanged.
        """
        self.recover()
        replaced_partitions = self.partitions().intersection(partitions)
        metrics = self._write(
            rows,
            "overwrite",
            {**metric_exprs, "_written": f"collect_set({self.home_sql})"},
            dealt,
        )
        for partition in replaced_partitions.difference(
            map(partition_named, metrics.pop("_written"))
        ):
            empty_df = create_empty_df(self.spark, self.columns).drop(
                *self._partition_columns
            )
            empty_df.write.mode("overwrite").parquet(self._folder(partition))
        return metrics

    def rewrite(self, file_counts: Mapping[PartitionValue, int]) -> None:
        """Compact each given partition into at most its target file count, range-partitioned by the sort columns."""
        df = self.read(file_counts)
        single_file_partitions = [
            partition for partition, count in file_counts.items() if count == 1
        ]
        dfs = (
            [
                self.only(df, single_file_partitions).repartition(
                    *self._partition_columns
                )
            ]
            if single_file_partitions
            else []
        )
        for partition in file_counts.keys() - single_file_partitions:
            sort_columns = [*self._partition_columns, *self.cluster_by]
            dfs.append(
                self.only(df, [partition]).repartitionByRange(
                    file_counts[partition], *sort_columns
                )
            )
        self._save(union_by_name(*dfs), "overwrite")

    def _read_folders(self, directories: Sequence[str]) -> DataFrame:
        partition_types = {spec.column: spec.data_type for spec in self.partitioning}
        columns = {
            **self.columns,
            **dict.fromkeys(self.computed, "string"),
            **partition_types,
        }
        if not directories:
            return create_empty_df(self.spark, columns)
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", self.path)
            .parquet(*directories)
            .selectExpr(*columns)
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        metric_exprs: dict[str, str],
        dealt: bool = False,
    ) -> dict:
        partition_exprs = {
            spec.column: F.expr(spec.expression) for spec in self.partitioning
        }
        # Observe metrics after the last shuffle so retried tasks are not double-counted.
        observation = Observation()
        with_partitions_df = rows.withColumns(partition_exprs)
        clustered_df = (
            with_partitions_df
            if dealt
            else cluster_for_writing(with_partitions_df, *partition_exprs)
        )
        self._save(
            clustered_df.observe(
                observation, *alias_columns(rows="count(*)", **metric_exprs)
            ),
            mode,
        )
        return observation.get

    def _save(self, dealt: DataFrame, mode: str) -> None:
        """Write one sorted file per task for each table partition that the task has rows for."""
        partition_columns = self._partition_columns
        output_df = dealt.selectExpr(
            *dict.fromkeys([*self.columns, *partition_columns])
        )
        for name, build_column in self.computed.items():
            output_df = output_df.withColumn(name, build_column())
        writer = (
            output_df.sortWithinPartitions(*partition_columns, *self.cluster_by)
            .write.mode(mode)
            .partitionBy(*partition_columns)
        )
        writer.options(
            partitionOverwriteMode="dynamic", compression="zstd", **self.parquet_options
        ).parquet(self.path)

    def _folder(self, partition: PartitionValue, depth: int | None = None) -> str:
        segments = map(
            "=".join,
            zip(
                self._partition_columns[:depth],
                _partition_dir_name(partition).split("/"),
                strict=True,
            ),
        )
        return "/".join([self.path, *segments])

    @property
    def _partition_columns(self) -> list[str]:
        return [spec.column for spec in self.partitioning]


@dataclass(frozen=True)
class VersionedTable:
    """A full-refresh table. Each version gets a new directory, so an interrupted write leaves the previous one intact."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        version_dir = self._newest()
        return self.spark.read.parquet(version_dir) if version_dir else None

    def notes(self) -> dict:
        """Return the metadata stored with the latest committed version."""
        version_dir = self._newest()
        return (
            VersionedRecord(self.spark, f"{version_dir}/_notes").read()
            if version_dir
            else {}
        )

    def replace(self, rows: DataFrame, **metadata: object) -> DataFrame:
        """Write the rows as a new version and return a DataFrame backed by the written files."""
        latest_version = max(
            map(int, paths.list_partition_values(self.spark, self.path, "edition")),
            default=0,
        )
        version_dir = f"{self.path}/edition={latest_version + 1:08d}"
        if metadata:
            VersionedRecord(self.spark, f"{version_dir}/_notes").write(metadata)
        rows.write.mode("append").parquet(version_dir)
        return self.spark.read.schema(rows.schema).parquet(version_dir)

    def _newest(self) -> str | None:
        return max(
            paths.list_committed_dirs(self.spark, f"{self.path}/edition=*"),
            default=None,
        )


def partition_named(folder_name: str) -> PartitionValue:
    """Parse a partition name from ``home_sql`` or ``sizes``, mapping the Hive default partition to None."""
    return None if folder_name == _NULL_PARTITION_NAME else folder_name


def _partition_path_sql(exprs: Iterable[str]) -> str:
    return " || '/' || ".join(
        f"coalesce(cast({expr} AS string), '{_NULL_PARTITION_NAME}')" for expr in exprs
    )


def _partition_dir_name(partition: PartitionValue) -> str:
    return _NULL_PARTITION_NAME if partition is None else partition

"""Trigger, checkpoint and state store configuration for landing zone streams."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenantry.session import configured
from tenantry.sources.warehouse import Warehouse

_ROCKSDB_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each micro-batch uploads only its changelog; full snapshots are uploaded in the background.
    "rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one memory budget; the remaining state stays on local disk.
    "rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available files in one micro-batch and stops."""

    # Processing-time interval, e.g. "10 minutes". If set, the stream keeps running and polls for new files.
    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def use_rocksdb_state_store(
    spark: SparkSession, num_partitions: int | None = None
) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, unless the session config overrides it.

    The provider and ``num_partitions`` are fixed on a checkpoint's first run; the partition count defaults to the
    number of shuffle partitions. An executor that takes over a partition restores its state from the checkpoint.
    """
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    options = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    return configured(
        spark,
        options
        | (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        ),
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The checkpoint is stored in the target warehouse to keep the two in sync."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger_options)
        .start()
    )

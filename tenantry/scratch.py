"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tenantry.sources import paths

# Materialization strategy for a DataFrame that a plan reads more than once: ``materialize`` or ``unstored``.
Materializer = Callable[[DataFrame], DataFrame]

_tracked_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "recorded steps"
)


class ScratchFolders:
    """Tracks directories allocated by ``new_tracked_path`` so that they can be deleted when no longer needed."""

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str]] = []

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Track paths allocated in this block, unless a nested block tracks them. Unrelated threads are unaffected."""
        token = _tracked_folders.set(self._made)
        try:
            yield
        finally:
            _tracked_folders.reset(token)

    def release(self) -> None:
        """Delete the tracked directories. DataFrames backed by them can no longer be read."""
        while self._made:
            fs, path = paths.get_fs_and_path(*self._made.pop())
            fs.delete(path, True)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the intermediate results of a block or decorated job on exit, even if it raises."""
    scratch_folders = ScratchFolders()
    try:
        with scratch_folders.recording():
            yield
    finally:
        scratch_folders.release()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def new_tracked_path(spark: SparkSession) -> str:
    """Return a ``new_scratch_path`` for an intermediate result, registered with the active tracker, if any.

    The path is registered up front so that partial writes are cleaned up too.
    """
    path = new_scratch_path(spark, "step")
    _tracked_folders.get([]).append((spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_tracked_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def unstored(rows: DataFrame) -> DataFrame:
    """Return the DataFrame unchanged. Used for views, which must not trigger a job until they are queried."""
    return rows


def materialize_and_observe(
    rows: DataFrame, aggregate_expr: str
) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and the value of a small SQL aggregate observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, expr(aggregate_expr).alias("value"))
    )
    return materialized, observation.get["value"]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    """Return a temporary directory that is deleted at process exit. Only for local mode, where tasks share a disk."""
    return TemporaryDirectory(prefix="tenantry-", ignore_cleanup_errors=True)

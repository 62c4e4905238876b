"""Spark session configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A report generates more classes than the default 100-entry codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression costs more than planning the job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONF = {
    "spark.ui.showConsoleProgress": "false",
    # Listing local files on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local tasks are cheap to start, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    local_cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using local mode if ``local_cores`` is set and the spark-submit master otherwise."""
    options = dict(_COMMON_CONF)
    if local_cores:
        options |= _LOCAL_CONF
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("tenantry")
        .config(map=options | dict(conf or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring their previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

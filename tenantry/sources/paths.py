"""File and directory utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_partition_values(
    spark: SparkSession, base_dir: str, *columns: str
) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions in ``base_dir``, or an empty list if it is missing.

    With multiple columns, the values of the nested partitions are joined with slashes.
    """
    fs, glob_path = get_fs_and_path(
        spark, "/".join([base_dir, *(f"{column}=*" for column in columns)])
    )
    # Fetch the listing as a single "{path,path}" string; iterating over a Java array through Py4J is slow.
    apache = spark._jvm.org.apache
    partition_paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(glob_path))
    suffix_regex = "".join(f"/{column}=([^/,}}]+)" for column in columns) + "[,}]"
    matches = re.finditer(
        suffix_regex, apache.commons.lang3.ArrayUtils.toString(partition_paths)
    )
    return sorted("/".join(match.groups()) for match in matches)


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List directories that match a glob pattern and contain a ``_SUCCESS`` marker, oldest first."""
    fs, glob_path = get_fs_and_path(spark, f"{pattern}/_SUCCESS")
    markers = sorted(
        fs.globStatus(glob_path) or [], key=lambda marker: marker.getModificationTime()
    )
    return [marker.getPath().getParent().toString() for marker in markers]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to ``path``, which must not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, as Spark's readers resolve it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tenantry.cli import main
from tenantry.operators import running, sizing
from tenantry.session import build_session
from tenantry.sources.schemas import SIDE_TABLES
from tenantry.sources.warehouse import Warehouse
from tests.rough_data import write_dirty_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session(local_cores=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_archive(sample_archive, tmp_path_factory) -> str:
    """Write a variant of the sample archive with many more nulls, duplicates, ties and hot keys."""
    return write_dirty_archive(sample_archive, str(tmp_path_factory.mktemp("rough")))


@pytest.fixture(scope="session")
def replayed(spark, sample_archive, tmp_path_factory) -> str:
    """Build a warehouse by replaying the sample archive through the CLI. Tests must copy it before modifying it."""
    root = str(tmp_path_factory.mktemp("replayed"))
    for name in SIDE_TABLES:
        shutil.copyfile(f"{sample_archive}/{name}.parquet", f"{root}/{name}.parquet")
    replay_args = [
        "--data",
        root,
        "--archive",
        sample_archive,
        "--dt",
        "2026-01-01",
        "--through",
        "2026-11-21",
    ]
    for command in (["load", "recent"], ["load", "full"], ["merge"]):
        main([*command, *replay_args])
    return root


@pytest.fixture(scope="module")
def filled(replayed, tmp_path_factory) -> str:
    """Create a module-scoped copy of the replayed warehouse."""
    return str(
        shutil.copytree(replayed, tmp_path_factory.mktemp("filled") / "warehouse")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_slices(monkeypatch):
    """Force even small groups to be split into multiple slices."""
    monkeypatch.setattr(running, "ROWS_PER_CUT", 3)


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def large_warehouse(as_if_large, tmp_path, monkeypatch) -> Warehouse:
    """Return an empty warehouse in the ``as_if_large`` session, with ten rows per task and untruncated query plans."""
    monkeypatch.setattr(sizing, "ROWS_PER_SHARE", 10)
    as_if_large.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return Warehouse(as_if_large, str(tmp_path / "warehouse"))


@pytest.fixture
def stored_steps(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet during the test, in order, so its plan can be inspected."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs

"""Tests that each scope cleans up only the intermediate results it materialized."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenantry import scratch
from tenantry.concurrency import run_concurrently
from tenantry.jobs.change_merge import merge_changes
from tenantry.scratch import ScratchFolders, materialize, temporary_steps
from tenantry.sources.schemas import USER
from tests.helpers import day, write_landing_rows, values


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Redirect shared scratch space to an empty per-test directory."""
    scratch_dir = tmp_path / "shared"
    scratch_dir.mkdir()
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(scratch_dir))
    return scratch_dir


def test_scope_cleans_up_own_and_concurrent_job_results_on_error(spark, shared):
    outer_df = materialize(spark.range(2))
    (shared / "step-of-another-application").mkdir()
    paths_before = set(shared.iterdir())
    with pytest.raises(OSError, match="stopped on purpose"), temporary_steps():
        scoped_df = materialize(outer_df)
        run_concurrently(
            spark, lambda: materialize(scoped_df), lambda: materialize(scoped_df)
        )
        assert len(set(shared.iterdir()) - paths_before) == 3
        raise OSError("stopped on purpose")
    assert set(shared.iterdir()) == paths_before
    assert values(outer_df, "id") == [0, 1]


def test_failed_materialization_is_cleaned_up(spark, shared):
    failing_df = spark.range(3, numPartitions=1).selectExpr(
        "if(id = 2, raise_error('stopped on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"), temporary_steps():
        materialize(failing_df)
    assert list(shared.iterdir()) == []


def test_scope_preserves_results_of_nested_scope_and_unrelated_thread(spark, shared):
    inner_scope = ScratchFolders()
    with temporary_steps(), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(materialize, spark.range(1)).result()
        with inner_scope.recording():
            inner_df = materialize(spark.range(2))
    assert values(inner_df, "id") == [0, 1]
    inner_scope.release()
    inner_scope.release()
    assert len(list(shared.iterdir())) == other_thread_df.count() == 1


def test_merge_cleans_up_scratch_space(warehouse, shared):
    for upload_date, state in [("2024-05-01", "N"), ("2024-05-02", "Y")]:
        write_landing_rows(
            warehouse,
            USER,
            upload_date,
            [
                {
                    "user_id": 1,
                    "enabled_state": state,
                    "updated_at": f"{upload_date} 00:00:00",
                }
            ],
        )
        merge_changes(warehouse, warehouse.landing, day(upload_date), tables=[USER])
    assert list(shared.iterdir()) == []
    assert values(warehouse.current(USER), "enabled_state") == ["Y"]

"""Tests for size-bounded partitioning and single-shuffle ranking in views."""

from __future__ import annotations

import pytest

from tenantry.operators import running, sizing
from tenantry.operators.sizing import BucketPartitioner
from tests.helpers import largest_task_share, plan_of, get_shuffle_partitionings


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_SHARE", 1000)


def test_partitioner_colocates_small_groups_and_splits_large_group_by_key(spark):
    df = spark.range(9000).selectExpr(
        "id div 2 AS key", "if(id < 6000, NULL, int(id div 100) - 200) AS day"
    )
    partitioned_pdf = (
        BucketPartitioner.counting(df, "day", "key")
        .deal(df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(partitioned_pdf) == 9000
        and partitioned_pdf.groupby("task").size().max() < 1200
    )
    assert (
        partitioned_pdf.groupby("key").task.nunique().max()
        == partitioned_pdf.groupby("day").task.nunique().max()
        == 1
    )


def test_partitioner_skips_shuffle_for_heavily_duplicated_key(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS day", "1 AS version"
    )
    assert "Exchange" not in plan_of(
        BucketPartitioner.counting(df, "day", "key", ["version"]).deal(df)
    )


def test_lazy_scan_shuffles_once_and_splits_skewed_group(as_if_large):
    df = as_if_large.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS team", "id % 2 AS day", "id AS member"
    )
    ranked_df = running.scan_groups(
        df, ["team"], ["member"], {"place": running.count()}, per=["day"]
    )
    assert len(get_shuffle_partitionings(ranked_df, "member")) == 1
    skewed_group_df = ranked_df.where("team IS NULL AND place = member div 6 + 1")
    assert (
        skewed_group_df.count() == 30_000 and largest_task_share(skewed_group_df) < 0.4
    )

"""Tests that partition-local deduplication matches aggregation-based deduplication."""

from __future__ import annotations

import random

import pytest

from tenantry.operators.versions import (
    UpsertPolicy,
    current_rows,
    current_rows_in_place,
)
from tests.helpers import make_df, get_shuffle_partitionings, values


@pytest.mark.parametrize("keep", list(UpsertPolicy))
def test_in_place_dedup_matches_aggregation_with_duplicates_ties_and_null_versions(
    spark, keep
):
    rng = random.Random(7)
    choices = (
        [None, *range(80)],
        [None, 1, 2],
        [None, "a", "b"],
        ["2024-05-01", "2024-05-02", "2024-05-03"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(400)]
    df = make_df(
        spark,
        "key int, updated_at int, payload string, source_dt date",
        rows + rows[:50],
    )
    partitioned_df = df.selectExpr(
        "*", "coalesce(key % 3, 0) AS share"
    ).repartitionById(3, "share")
    deduplicated_df = current_rows_in_place(partitioned_df, "key", keep, ["share"])
    assert len(get_shuffle_partitionings(deduplicated_df, "payload")) == 1
    assert values(deduplicated_df.drop("share")) == values(
        current_rows(df, "key", keep)
    )

"""Tests that the memory a merge needs to look up existing rows does not grow with the target table."""

from __future__ import annotations

import re

import pytest

from tenantry.jobs.change_merge import merge_changes
from tenantry.operators import sizing
from tenantry.sources.schemas import TRIP
from tenantry.sources.warehouse import IDS_PER_BLOCK
from tests.helpers import make_df, write_landing_rows, plan_of, values


def trips(ids, upload_date):
    return [
        {
            "trip_id": trip_id,
            "trip_date": "2024-01-15",
            "updated_at": f"{upload_date} 00:00:00",
        }
        for trip_id in ids
    ]


@pytest.mark.parametrize(
    ("edits", "join"), [(3, "BroadcastHashJoin"), (18, "ShuffledHashJoin")]
)
def test_merge_matches_existing_rows_to_incoming_ids_with_hash_join(
    large_warehouse, stored_steps, edits, join
):
    ids = [block * IDS_PER_BLOCK + n for block in range(2) for n in range(12)]
    table = large_warehouse.change_table(TRIP)
    table.append(make_df(table.spark, table.columns, trips(ids, "2024-05-01")))
    dt = write_landing_rows(
        large_warehouse, TRIP, "2024-05-02", trips([-1, *ids[:edits]], "2024-05-02")
    )
    _, log_entry = merge_changes(
        large_warehouse, large_warehouse.landing, dt, tables=[TRIP]
    )

    (changes_df,) = [df for df in stored_steps if "in_doubt" in df.columns]
    assert set(re.findall(r"(\w+) LeftSemi", plan_of(changes_df))) == {join}
    assert (log_entry.inserted_rows, log_entry.updated_rows) == (1, edits)
    assert values(table.read().where("updated_at >= '2024-05-02'"), "trip_id") == [
        -1,
        *ids[:edits],
    ]
    assert values(table.read(), "trip_id") == [-1, *ids]


@pytest.mark.parametrize("rows_per_share", [4, 1000])
def test_semi_join_preserves_duplicates_and_drops_null_keys(
    as_if_large, monkeypatch, rows_per_share
):
    monkeypatch.setattr(sizing, "ROWS_PER_SHARE", rows_per_share)
    left_df = make_df(
        as_if_large, "key bigint", [(key,) for key in (None, 3, *range(-30, 50))]
    )
    right_df = make_df(
        as_if_large, "key bigint", [(key,) for key in (None, 5, 99, *range(-12, 15))]
    )
    matched_df = sizing.semi_join_by_bucket(
        left_df, right_df, "key div 10", "key", at_most=30
    )
    assert values(matched_df) == sorted([3, *range(-12, 15)])

"""Tests that a change table's initial load bounds the rows sorted per task, regardless of landing file size."""

from __future__ import annotations

from tenantry.jobs.change_merge import merge_changes
from tenantry.sources.schemas import TRIP, TRIP_DELETED
from tenantry.sources.warehouse import IDS_PER_BLOCK
from tests.helpers import (
    list_data_files,
    day,
    write_landing_rows,
    plan_of,
    get_shuffle_partitionings,
    values,
)

FIRST, SECOND = "2024-05-01", "2024-05-02"
# Trip columns are shuffled either directly or packed into an aggregation buffer, so match both forms.
WIDE = "company_seq|max"


def trips(ids, upload_date=FIRST):
    return [
        {
            "trip_id": key,
            "trip_date": "2024-01-15",
            "is_deleted": False,
            "updated_at": f"{upload_date} 00:00:00",
        }
        for key in ids
    ]


def load(warehouse, stored_steps):
    """Merge all landing partitions and return the DataFrame written to the trip table."""
    merge_changes(
        warehouse, warehouse.landing, day(FIRST), day(SECOND), [TRIP, TRIP_DELETED]
    )
    (written_df,) = [
        step
        for step in stored_steps
        if {"event_month", "is_merge_parent"} <= set(step.columns)
    ]
    return written_df


def test_task_count_depends_on_row_count_not_shuffle_partitions_setting(
    large_warehouse, stored_steps
):
    large_warehouse.spark.conf.set("spark.sql.shuffle.partitions", 1)
    write_landing_rows(
        large_warehouse,
        TRIP,
        FIRST,
        trips(
            block * IDS_PER_BLOCK + offset for block in range(6) for offset in range(8)
        ),
    )
    (shuffle,) = get_shuffle_partitionings(load(large_warehouse, stored_steps), WIDE)
    assert ", 6), REPARTITION_BY_NUM" in shuffle
    assert large_warehouse.current(TRIP).count() == 48
    assert len(list_data_files(large_warehouse.change_table(TRIP).path)) == 6


def test_deduplicates_and_applies_tombstones_with_one_full_row_shuffle(
    large_warehouse, stored_steps
):
    ids = [
        None,
        *(
            block * IDS_PER_BLOCK + offset
            for block in range(-2, 3)
            for offset in range(6)
        ),
    ]
    write_landing_rows(large_warehouse, TRIP, FIRST, trips(ids))
    write_landing_rows(large_warehouse, TRIP, SECOND, trips(ids[:3], SECOND))
    write_landing_rows(
        large_warehouse,
        TRIP_DELETED,
        FIRST,
        [{"trip_id": key} for key in (*ids[2:5], None, 99 * IDS_PER_BLOCK)],
    )
    assert (
        len(get_shuffle_partitionings(load(large_warehouse, stored_steps), WIDE)) == 1
    )
    counts_df = (
        large_warehouse.current(TRIP, "source_dt", "is_deleted")
        .groupBy("source_dt", "is_deleted")
        .count()
    )
    assert values(counts_df) == [
        (FIRST, False, 26),
        (FIRST, True, 2),
        (SECOND, False, 2),
        (SECOND, True, 1),
    ]


def test_block_exceeding_task_row_limit_is_split_on_id_boundaries(
    large_warehouse, stored_steps
):
    for upload_date in (FIRST, SECOND):
        write_landing_rows(
            large_warehouse, TRIP, upload_date, trips(range(30), upload_date)
        )
    load(large_warehouse, stored_steps)
    stored_df = large_warehouse.change_table(TRIP).read()
    assert values(stored_df, "trip_id", "source_dt") == [
        (key, SECOND) for key in range(30)
    ]
    assert (
        values(
            stored_df.selectExpr("input_file_name() AS file").groupBy("file").count(),
            "count",
        )[-1]
        <= 10
    )


def test_blocks_are_distributed_across_tasks_despite_duplicate_key_skew(
    large_warehouse, stored_steps
):
    ids = [block * IDS_PER_BLOCK + offset for block in range(6) for offset in range(8)]
    write_landing_rows(
        large_warehouse, TRIP, FIRST, trips([*ids, *[ids[0]] * 30, *[None] * 30])
    )
    write_landing_rows(large_warehouse, TRIP, SECOND, trips([ids[0]] * 30, SECOND))
    written_df = load(large_warehouse, stored_steps)
    assert "SortAggregate" not in plan_of(written_df)
    assert any(
        ", 6), REPARTITION_BY_NUM" in shuffle
        for shuffle in get_shuffle_partitionings(written_df, WIDE)
    )
    stored_df = large_warehouse.change_table(TRIP).read()
    assert values(stored_df, "trip_id", "source_dt") == [
        (None, FIRST),
        (0, SECOND),
        *((key, FIRST) for key in ids[1:]),
    ]

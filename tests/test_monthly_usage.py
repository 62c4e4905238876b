"""Tests that monthly usage pre-aggregates before the shuffle and lists files by month partition."""

from __future__ import annotations

from pyspark.sql import DataFrameReader

from tenantry.plans.monthly_usage import usage_by_month
from tenantry.sources.schemas import PURPOSE, TRIP
from tenantry.sources.warehouse import IDS_PER_BLOCK
from tests.helpers import day, make_df, get_shuffle_partitionings, values


def test_usage_aggregates_before_shuffle_and_counts_distinct_across_purposes(
    as_if_large,
):
    columns = ("trip_date", "purpose_code", "user_uid", "vehicle_seq", "distance")
    trip_values = [
        ("2024-01-05", "work", "a", 1, 10),
        ("2024-01-05", "home", "a", 1, 200),
        ("2024-01-31", "work", "b", None, -3),
        ("2024-01-31", None, None, 1, None),
        ("2024-02-01", "unknown", None, None, None),
    ]
    trips = [
        {"company_seq": 1, "is_deleted": False, **dict(zip(columns, row))}
        for row in trip_values
    ]
    purposes = [
        {
            "setup_id": setup_id,
            "company_seq": 1,
            "purpose_code": code,
            "is_general_business": code == "work",
        }
        for setup_id, code in enumerate(["work", "home"])
    ]
    usage_df = usage_by_month(
        make_df(as_if_large, TRIP.columns, trips),
        make_df(as_if_large, PURPOSE.columns, purposes),
        day("2016-01-01"),
    )
    assert get_shuffle_partitionings(
        usage_df, "company_seq"
    ) and not get_shuffle_partitionings(usage_df, "trip_date")
    measures = (
        "trips",
        "active_days",
        "drivers",
        "vehicles",
        "distance_total",
        "business_distance",
    )
    assert values(usage_df, "trip_month", *measures) == [
        ("2024-01", 4, 2, 2, 1, 207, 7),
        ("2024-02", 1, 1, 0, 0, 0, 0),
    ]


def test_read_lists_one_path_per_month_regardless_of_block_count(
    spark, warehouse, monkeypatch
):
    table = warehouse.change_table(TRIP)
    dates = ["2024-01-15", "2024-01-16", "2024-01-17", None, "2024-02-15"]
    rows = [
        {"trip_id": block * IDS_PER_BLOCK, "trip_date": date}
        for block, date in enumerate(dates)
    ]
    table.append(make_df(spark, table.columns, rows))
    listed_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: listed_paths.extend(paths)
        or read_parquet(reader, *paths),
    )
    assert values(
        table.read_below({"2024-01-01", None, "2024-03-01"}, depth=1), "id_block"
    ) == [0, 1, 2, 3]
    assert len(listed_paths) == 2

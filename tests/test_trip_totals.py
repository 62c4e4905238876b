"""Tests for cumulative trip totals per company and day."""

from __future__ import annotations

import re

from tenantry.plans.company_daily import cumulative_trip_totals
from tests.helpers import day, make_df, plan_of, values

FIRST, LAST = "2024-05-01", "2024-05-03"


def test_companies_expand_to_daily_rows_after_final_aggregation(as_if_large):
    companies_df = make_df(
        as_if_large, "company_seq bigint", [(1,), (2,), (3,), (None,)]
    )
    trip_aggregates = [
        (1, "2023-01-01", 2, 20),
        (1, FIRST, 1, 5),
        (1, "2024-05-02", 1, None),
        (1, LAST, 3, 7),
        (1, "2024-05-04", 9, 9),
        (2, LAST, 1, None),
        (4, FIRST, 9, 9),
        (None, FIRST, 9, 9),
    ]
    schema = "company_seq bigint, last_date date, trips bigint, distance bigint"
    totals_df = cumulative_trip_totals(
        companies_df,
        make_df(as_if_large, schema, trip_aggregates),
        [day(LAST), day(FIRST), day(LAST)],
    )

    assert values(totals_df) == [
        (FIRST, None, 0, 0),
        (FIRST, 1, 3, 25),
        (FIRST, 2, 0, 0),
        (FIRST, 3, 0, 0),
        (LAST, None, 0, 0),
        (LAST, 1, 7, 32),
        (LAST, 2, 1, 0),
        (LAST, 3, 0, 0),
    ]
    grouping_keys = re.findall(r"Keys \[\d+\]: (.*)", plan_of(totals_df))
    assert grouping_keys and not any("snapshot_date" in keys for keys in grouping_keys)

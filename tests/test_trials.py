"""Tests for trial outcomes and the daily merge of history tables."""

from __future__ import annotations

from tenantry import Settings
from tenantry.jobs.change_merge import merge_changes
from tenantry.plans.trials import compute_trial_outcomes
from tenantry.queries.revenue import trial_outcomes
from tenantry.sources.schemas import (
    CORE_TABLES,
    HISTORY_TABLES,
    PAY_STATE_HISTORY,
    PAYMENT,
    TRIAL_HISTORY,
    TRIP,
)
from tests.helpers import (
    collect_by_key,
    list_data_files,
    day,
    make_df,
    write_landing_rows,
    values,
)

BEGIN, END = "2024-05-01", "2024-05-14"


def make_trial(key, company_seq, end_date=END):
    return dict(
        trial_id=key,
        pay_state_id=key,
        company_seq=company_seq,
        trial_begin_date=BEGIN,
        trial_end_date=end_date,
    )


def test_trial_outcomes_match_hand_computed_values(spark):
    trials = [
        make_trial(1, 1),
        make_trial(2, 2),
        make_trial(3, 2, "2024-04-29"),
        make_trial(4, 2, None),
        make_trial(5, None),
        make_trial(6, 3),
    ]
    cancellations = [
        (1, BEGIN, "2024-05-03"),
        (2, BEGIN, "2024-05-09"),
        (2, BEGIN, "2024-05-04"),
        (6, END, END),
    ]
    history = [
        dict(
            pay_state_id=key, trial_begin_date=begin_date, trial_cancel_date=cancel_date
        )
        for key, begin_date, cancel_date in cancellations
    ]
    trips = [
        {"company_seq": company_seq, "trip_date": trip_date, "is_deleted": is_deleted}
        for company_seq in (2, None)
        for trip_date, is_deleted in (
            ("2024-04-30", False),
            (BEGIN, False),
            (BEGIN, True),
            (END, False),
            ("2024-05-15", False),
        )
    ]
    contracts = [
        (1, "2024-04-30", 0),
        (1, "2024-05-02", 5),
        (1, "2025-01-01", 0),
        (1, "2024-06-01", 0),
        (None, END, 0),
    ]
    payments = [
        {
            "company_seq": company_seq,
            "contract_begin_date": begin_date,
            "refund_amount": refund,
            "state": "Complete",
        }
        for company_seq, begin_date, refund in contracts
    ]
    tables = zip(
        (TRIAL_HISTORY, PAY_STATE_HISTORY, TRIP, PAYMENT),
        (trials, history, trips, payments),
    )
    result_df = compute_trial_outcomes(
        *(make_df(spark, table.columns, rows) for table, rows in tables), as_of=day(END)
    )
    assert collect_by_key(
        result_df,
        "pay_state_id",
        "history_rows",
        "cancel_date",
        "trial_trips",
        "days_to_paid",
        "outcome",
    ) == {
        1: (1, "2024-05-03", 0, 31, "converted"),
        2: (2, "2024-05-04", 2, None, "cancelled"),
        3: (0, None, 0, None, "expired"),
        4: (0, None, 0, None, "open"),
        5: (0, None, 0, None, "open"),
        6: (0, None, 0, None, "open"),
    }


def test_trial_outcomes_avoid_join_explosion_for_skewed_company(spark):
    def make_large_df(table, *columns):
        df = spark.range(200_000).selectExpr(
            f"id AS {table.key}", "1L AS company_seq", *columns
        )
        return df.unionByName(
            make_df(spark, table.columns, []), allowMissingColumns=True
        )

    trials_df = make_large_df(
        TRIAL_HISTORY,
        f"DATE '{BEGIN}' AS trial_begin_date",
        f"DATE '{END}' AS trial_end_date",
    )
    trips_df = make_large_df(
        TRIP,
        f"date_add(DATE '{BEGIN}', int(id % 20)) AS trip_date",
        "false AS is_deleted",
    )
    history_df, payments_df = (
        make_df(spark, table.columns, []) for table in (PAY_STATE_HISTORY, PAYMENT)
    )
    result_df = compute_trial_outcomes(
        trials_df, history_df, trips_df, payments_df, day(END)
    )
    assert values(result_df.groupBy("trial_trips").count()) == [(140_000, 200_000)]


def test_daily_merge_includes_each_history_feed_after_first_upload(spark, warehouse):
    def run_merge(dt):
        return {
            entry.table_name: entry.status
            for entry in merge_changes(warehouse, warehouse.landing, dt)
        }

    core_statuses = {table.name: "EMPTY" for table in CORE_TABLES}
    assert run_merge(
        write_landing_rows(warehouse, TRIAL_HISTORY, "2024-05-02", [make_trial(1, 1)])
    ) == core_statuses | {"trial_history": "SUCCESS"}
    change = {
        "history_id": 1,
        "pay_state_id": 1,
        "trial_begin_date": BEGIN,
        "trial_cancel_date": "2024-05-02",
    }
    dt = write_landing_rows(warehouse, PAY_STATE_HISTORY, "2024-05-03", [change])
    assert run_merge(dt) == core_statuses | {
        "trial_history": "EMPTY",
        "company_pay_state_history": "SUCCESS",
    }

    files_before = list_data_files(f"{warehouse.root}/tables")
    merge_changes(warehouse, warehouse.landing, day("2024-05-02"), dt, HISTORY_TABLES)
    assert list_data_files(f"{warehouse.root}/tables") == files_before
    assert values(
        trial_outcomes(spark, warehouse.root, Settings(run_date=dt)), "outcome"
    ) == ["cancelled"]

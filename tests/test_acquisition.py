"""Tests for signup cohort reports against hand-computed results and equivalent queries on the published views."""

from __future__ import annotations

import pytest

from tenantry import Settings
from tenantry.jobs.change_merge import merge_changes
from tenantry.plans import acquisition
from tenantry.queries import catalog
from tenantry.sources.schemas import COMPANY, PAY_STATE, TRIP, USER
from tests.helpers import collect_by_key, make_df, write_landing_rows, values


def test_channel_summary_includes_withdrawn_accounts_and_unknown_sources(spark):
    defaults = {
        "signup_date": "2024-05-01",
        "signup_month": "2024-05",
        "is_test": False,
        "is_excluded": False,
    }
    accounts = [
        {
            "is_paid": True,
            "seats": 4,
            "first_paid_date": "2024-05-06",
            "days_to_paid": 5,
        },
        {
            "is_paid": False,
            "seats": 9,
            "first_paid_date": "2024-04-29",
            "days_to_paid": -2,
        },
        {"is_withdrawn": True},
        {"first_trip_date_start": "2024-05-02"},
        {"signup_channel": "not_set"},
        {"is_test": True},
        {"is_excluded": True},
        {"signup_date": None},
    ]
    schema = """signup_date date, signup_month string, signup_channel string, signup_source string, is_test boolean,
        is_excluded boolean, is_withdrawn boolean, is_paid boolean, seats bigint, first_trip_date_start date,
        first_paid_date date, days_to_paid int"""
    assert values(
        acquisition.summarize_by_channel(
            make_df(spark, schema, [defaults | account for account in accounts])
        )
    ) == [
        ("2024-05", "not_set", "unknown", 1, 0, 0, 0, 0, 0, 0.0, None),
        ("2024-05", "unknown", "unknown", 4, 1, 1, 1, 2, 4, 0.5, 1.5),
    ]


def test_first_trip_rate_excludes_recent_signups(spark):
    accounts = [
        ("2024-04", 30, 30, None),
        ("2024-04", 40, 31, False),
        ("2024-04", 40, 0, False),
        ("2024-04", 29, 1, False),
        ("2024-04", 40, -1, False),
        ("2024-04", 40, None, False),
        ("2024-04", 40, 2, True),
        ("2024-05", 3, None, False),
    ]
    schema = "signup_month string, days_since_signup int, days_to_first_trip int, is_excluded boolean"
    accounts_df = make_df(spark, schema, accounts).selectExpr(
        "*", "to_date(signup_month) AS signup_date"
    )
    assert values(acquisition.summarize_first_trips(accounts_df)) == [
        ("2024-04", 6, 1, 1, 4, 15.5, 5, 2, 0.4),
        ("2024-05", 1, 1, 0, 0, None, 0, 0, None),
    ]


def test_followup_list_excludes_only_known_ineligible_companies(spark, warehouse):
    company_names = {
        1: "stalled",
        2: "invited",
        3: "unknown",
        4: "expanded",
        5: "single seat",
        6: "테스트",
        7: "withdrawn",
    }
    withdrawn_flags = {**dict.fromkeys(company_names, False), 3: None, 7: True}
    trip_defaults = {"trip_date": "2024-04-21", "is_deleted": False}
    changes = {
        COMPANY: [
            dict(
                company_seq=key,
                company_name=company_names[key],
                is_withdrawn=withdrawn_flags[key],
            )
            for key in company_names
        ],
        PAY_STATE: [
            dict(pay_state_id=key, company_seq=key, license_count=1 if key == 5 else 4)
            for key in (1, 2, 5)
        ],
        USER: [
            dict(
                user_id=1,
                company_seq=2,
                user_uid="lee",
                enabled_state="Y",
                created_at="2024-04-29 09:00:00",
            )
        ],
        TRIP: [
            dict(
                trip_id=key, company_seq=key, is_admin_created=key == 1, **trip_defaults
            )
            for key in (1, 4)
        ],
    }
    (dt,) = {
        write_landing_rows(warehouse, table, "2024-05-01", rows)
        for table, rows in changes.items()
    }
    merge_changes(warehouse, warehouse.landing, dt)
    followup_df = catalog()["adoption_followup_list"](
        spark, warehouse.root, Settings(run_date=dt)
    )
    assert collect_by_key(
        followup_df,
        "company_name",
        "stage",
        "is_stalled",
        "invited_but_no_trip",
        "seat_fill_rate",
    ) == {
        "stalled": (2, True, False, None),
        "invited": (3, False, True, 0.25),
        "unknown": (0, False, False, None),
    }


@pytest.mark.parametrize(
    ("report", "total", "question"),
    [
        (
            "signups_by_channel",
            "sum(ever_paid)",
            "count(first_paid_date) FROM accounts_latest"
            " WHERE signup_date IS NOT NULL AND NOT (is_test OR is_excluded)",
        ),
        (
            "time_to_first_trip",
            "sum(with_trip)",
            "count_if(days_to_first_trip >= 0) FROM all_accounts_judged"
            " WHERE snapshot_date = '2026-11-20' AND is_excluded IS NOT TRUE",
        ),
        (
            "adoption_followup_list",
            "count_if(has_department)",
            "count_if(company_users.has_department) FROM company_adoption JOIN company_users USING (company_seq)"
            " WHERE NOT (has_expanded OR is_single_seat OR is_test) AND is_withdrawn IS NOT TRUE",
        ),
    ],
    ids=["latest", "judged", "companies"],
)
def test_published_views_match_report_totals(
    spark, sample_archive, report, total, question
):
    session = spark.newSession()
    expected = values(catalog()[report](session, sample_archive), total)
    assert values(session.sql(f"SELECT {question}")) == expected != [0]

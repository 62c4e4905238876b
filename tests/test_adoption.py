"""Tests for login and trip metrics, adoption stages and the withdrawal risk model."""

from __future__ import annotations

from itertools import product
from statistics import mean

import pytest

from tenantry import Settings
from tenantry.functions.columns import derive_columns
from tenantry.plans import adoption, companies, events, lockouts, risk, usage_cohorts
from tenantry.queries import plain_sql, retention
from tenantry.sources import schemas
from tests.helpers import (
    assert_same_table,
    collect_by_key,
    day,
    make_df,
    run_duckdb_sql,
    values,
)

TODAY = day("2024-03-01")
SETTINGS = Settings(run_date=TODAY)


def make_table_df(spark, table, *rows):
    return make_df(
        spark,
        table.columns,
        [{table.key: key, **row} for key, row in enumerate(rows, start=1)],
    )


def test_success_after_failure_clears_blocked_flag_and_keeps_last_error(spark):
    login_defaults = {"created_at": "2024-02-01T09:00:00"}
    attempts_df = make_table_df(
        spark,
        schemas.LOGIN_ADMIN,
        {"company_seq": 1, "is_success": False, "error_message": "x", **login_defaults},
        {"company_seq": 1, "is_success": True, **login_defaults},
        {"company_seq": 2, "is_success": True, **login_defaults},
        {"company_seq": 2, "is_success": False, **login_defaults},
    )
    companies_df = make_df(spark, "company_seq bigint", [(1,), (2,), (3,)])
    summary_df = companies.with_login_summary(
        companies_df,
        attempts_df,
        make_table_df(spark, schemas.LOGIN_APP),
        make_table_df(spark, schemas.USER),
        SETTINGS,
    )
    assert collect_by_key(
        summary_df, "company_seq", "last_error", "is_blocked", "days_since_login"
    ) == {
        1: ("x", False, 29),
        2: (None, True, 29),
        3: (None, False, (TODAY - day("1970-01-01")).days),
    }


def test_shared_uids_count_logins_per_user_and_distinct_devices(spark):
    company_uids = [(1, "shared"), (1, "shared"), (1, "own"), (2, "shared"), (3, None)]
    users_df = make_table_df(
        spark,
        schemas.USER,
        *({"company_seq": company, "user_uid": uid} for company, uid in company_uids),
    )
    uid_devices = [
        ("shared", "phone"),
        ("shared", "tablet"),
        ("shared", None),
        ("own", "phone"),
        ("own", "watch"),
        (None, "x"),
    ]
    logins = (
        {"user_uid": uid, "device_id": device, "created_at": "2024-02-01T09:00:00"}
        for uid, device in uid_devices
    )
    companies_df = make_df(spark, "company_seq bigint", [(1,), (2,), (3,)])
    summary_df = companies.with_login_summary(
        companies_df,
        make_table_df(spark, schemas.LOGIN_ADMIN),
        make_table_df(spark, schemas.LOGIN_APP, *logins),
        users_df,
        SETTINGS,
    )
    assert values(
        summary_df, "company_seq", "app_logins", "app_users", "app_devices"
    ) == [(1, 8, 2, 3), (2, 3, 1, 2), (3, 0, 0, 0)]


def test_failure_streaks_skip_null_outcomes_and_end_only_on_success(spark):
    outcomes = {1: "FF S F S F?FF", 2: "S FF", 3: "FF"}
    attempts = [
        {
            "company_seq": company,
            "created_at": f"2024-02-01 09:00:{i // 2:02}",
            "is_success": {"S": True, "F": False}.get(outcome),
            "error_message": None if i == 8 else f"{outcome}{i}",
        }
        for company, history in outcomes.items()
        for i, outcome in enumerate(history.replace(" ", ""))
    ]
    companies_df = make_df(
        spark, "company_seq bigint, is_withdrawn boolean", [(1, True), (2, None)]
    )
    streaks_df = lockouts.find_failure_streaks(
        make_table_df(spark, schemas.LOGIN_ADMIN, *attempts), companies_df
    )
    assert values(
        streaks_df,
        *(
            f"second({name})" if name.endswith("_at") else name
            for name in streaks_df.columns
        ),
    ) == [
        (1, 1, 0, 0, 2, "F1", None, 1, True),
        (1, 6, 2, 4, 3, "F7", 2, None, True),
        (2, 11, 0, 1, 2, "F2", 0, None, None),
    ]


def test_failure_streak_is_not_split_across_partitions(spark):
    attempts_df = spark.range(60_000).selectExpr(
        "id AS login_id",
        "1 AS company_seq",
        "TIMESTAMP_NTZ '2024-02-01 09:00:00' AS created_at",
        "id = 50000 AS is_success",
        "if(id = 7, 'early', NULL) AS error_message",
    )
    streaks_df = lockouts.find_failure_streaks(
        attempts_df, make_df(spark, "company_seq int", [(1,)])
    )
    assert values(streaks_df, "first_login_id", "failures", "last_error") == [
        (0, 50_000, "early"),
        (50_001, 9_999, None),
    ]


def test_cohorts_count_lapses_reactivations_and_inactive_months(spark):
    signups_df = make_df(
        spark,
        "company_seq bigint, signup_date date",
        [(key, "2024-01-10") for key in (1, 2, 3)],
    )
    trip_rows = [
        (1, "2024-01-09", "beacon"),
        (1, "2024-01-10", None),
        (1, "2024-03-01", "beacon"),
        (1, "2024-03-02", None),
        (2, "2024-02-09", "beacon"),
        (2, "2024-03-31", None),
        (2, "2024-05-01", None),
    ]
    trips = (
        dict(
            company_seq=key,
            trip_date=trip_date,
            driving_type=driving_type,
            is_deleted=False,
        )
        for key, trip_date, driving_type in trip_rows
    )
    cohorts_df = usage_cohorts.retention_by_cohort(
        signups_df, make_table_df(spark, schemas.TRIP, *trips), day("2024-04-30"), 30
    )
    assert values(cohorts_df.drop("signup_month")) == [
        (False, 0, 2, 1, 1, 0, 0, 0.5),
        (False, 1, 2, 0, 0, 1, 0, 0.0),
        (False, 2, 2, 2, 1, 0, 1, 0.5),
        (False, 3, 2, 0, 0, 1, 0, 0.0),
        (True, 0, 1, 0, 0, 0, 0, 0.0),
        (True, 1, 1, 1, 1, 0, 0, 1.0),
        (True, 2, 1, 1, 1, 0, 0, 1.0),
        (True, 3, 1, 0, 0, 1, 0, 0.0),
    ]


def test_trip_purpose_lookup_is_scoped_to_company(spark):
    purpose_names = [(1, "old"), (1, "commute"), (2, "delivery"), (None, "nobody's")]
    purposes = (
        {"company_seq": company, "purpose_code": "P", "purpose_name": name}
        for company, name in purpose_names
    )
    trips_df = make_table_df(
        spark,
        schemas.TRIP,
        *({"company_seq": company, "purpose_code": "P"} for company in (1, 2, 3, None)),
    )
    enriched_df = events.enrich_trips(
        trips_df, make_table_df(spark, schemas.PURPOSE, *purposes)
    )
    assert collect_by_key(enriched_df, "trip_id", "purpose_name") == {
        1: "commute",
        2: "delivery",
        3: None,
        4: None,
    }


def test_single_seat_company_is_never_stalled(spark):
    seats_df = make_df(
        spark, "company_seq bigint, license_count bigint", [(1, 1), (2, 5), (3, None)]
    )
    companies_df = derive_columns(
        seats_df, signup_date="DATE '2024-01-01'", members_active="0"
    )
    admin_trip = {
        "trip_date": "2024-02-20",
        "is_deleted": False,
        "is_admin_created": True,
    }
    trips_df = make_table_df(
        spark,
        schemas.TRIP,
        *({"company_seq": company, **admin_trip} for company in (1, 2, 3)),
    )
    for rollup in (
        adoption.console_milestones(make_table_df(spark, schemas.LOGIN_ADMIN)),
        adoption.trip_milestones(trips_df),
        adoption.member_milestones(
            make_table_df(spark, schemas.USER), make_table_df(spark, schemas.LOGIN_APP)
        ),
        adoption.payment_milestones(make_table_df(spark, schemas.PAYMENT)),
    ):
        companies_df = rollup.onto(companies_df)
    stages_df = adoption.with_stage(companies_df, TODAY)
    assert collect_by_key(
        stages_df, "company_seq", "stage", "stage_label", "days_stuck", "is_stalled"
    ) == {
        1: (2, "admin_trip", 10, False),
        2: (2, "admin_trip", 10, True),
        3: (2, "admin_trip", 10, True),
    }


def area_under_curve(rows, score_fn):
    positive_scores, negative_scores = (
        [score_fn(row) for row in rows if row.is_withdrawn == label]
        for label in (True, False)
    )
    return (
        sum(
            (pos > neg) + (pos == neg) / 2
            for pos, neg in product(positive_scores, negative_scores)
        )
        / len(positive_scores)
        / len(negative_scores)
    )


def test_held_out_risk_is_calibrated_with_auc_comparable_to_baseline(spark, data_root):
    archive = str(data_root / "sf0.1")
    scores_df = retention.withdrawal_risk_model(spark, archive)
    assert_same_table(
        scores_df.drop("risk").toArrow(),
        run_duckdb_sql(plain_sql.statement("early_milestones"), archive),
    )

    rows = scores_df.collect()
    model_auc = area_under_curve(rows, lambda row: row.risk)
    baseline_auc = area_under_curve(rows, lambda row: -row.early_milestones)
    assert model_auc > max(0.5, baseline_auc - 0.02)
    assert mean(row.risk for row in rows) == pytest.approx(
        mean(row.is_withdrawn for row in rows), abs=0.01
    )
    reported_aucs = collect_by_key(
        risk.compute_held_out_auc(scores_df), "ranking", "auc"
    )
    assert reported_aucs == pytest.approx(
        {"model": model_auc, "fewest_milestones": baseline_auc}
    )


def generate_features(spark, num_rows, label_expr):
    feature_exprs = {name: "0" for name in risk.PENALTIES} | {
        "early_milestones": "cast(id div 5 % 6 AS int)"
    }
    features_df = derive_columns(
        spark.range(num_rows),
        company_seq="id",
        fold="cast(id % 5 AS int)",
        **feature_exprs,
    )
    return derive_columns(features_df, is_withdrawn=label_expr)


def test_out_of_fold_scores_have_no_label_leakage(spark):
    def score_fold_zero(label_expr):
        return values(
            risk.score_out_of_fold(generate_features(spark, 300, label_expr)).where(
                "fold = 0"
            ),
            "company_seq",
            "risk",
        )

    assert score_fold_zero("early_milestones < 2") == score_fold_zero(
        "(early_milestones < 2) != (fold = 0)"
    )


@pytest.mark.parametrize(
    ("size", "label"),
    [(0, "true"), (1, "true"), (40, "false"), (3_000_000, "early_milestones < 3")],
)
def test_risk_is_valid_probability_on_degenerate_data(spark, size, label):
    scores_df = risk.score_out_of_fold(generate_features(spark, size, label))
    assert scores_df.where("risk BETWEEN 0 AND 1").count() == size

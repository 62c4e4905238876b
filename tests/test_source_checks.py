"""Tests for data quality checks on the operational tables, using synthetic rows and hand-computed results."""

from __future__ import annotations

from tenantry import DEFAULTS
from tenantry.plans import source_checks as checks
from tenantry.plans.companies import user_summary, with_user_counts
from tests.helpers import day, make_df, values

USER_SCHEMA = "company_seq bigint, role_seq bigint, enabled_state string"


def test_child_trips_are_orphans_only_if_parent_is_missing(spark):
    schema = "trip_id bigint, merge_parent_seq bigint, is_merge_parent boolean, overlap_state string"
    trips = [
        (1, None, True, "OWN"),
        (2, 1, False, "REJECT"),
        (3, 9, None, None),
        (4, 9, None, "own"),
    ]
    trips += [(5, 0, False, "NONE"), (6, -1, False, "REJECT")]
    assert values(checks.trip_duplication(make_df(spark, schema, trips))) == [
        (6, 3, 1, 2, 2, 1)
    ]
    assert values(checks.trip_duplication(make_df(spark, schema, []))) == [(0,) * 6]


def test_gps_coverage_rounds_half_up_and_leaves_negative_distance_unclassified(spark):
    trips = [
        ("2024-12-31", 5, 5),
        ("2024-01-01", -1, 5),
        ("2024-01-01", 0, 0),
        ("2024-01-01", 0, 3),
    ]
    trips += [("2024-06-01", None, 3)] * 12 + [("2030-01-01", None, None)]
    coverage = checks.gps_coverage(
        make_df(spark, "trip_date date, gps_distance bigint, distance bigint", trips)
    )
    assert values(coverage) == [(2024, 16, 1, 6.3, 13), (2030, 1, 0, 0.0, 0)]


def test_null_and_empty_driving_types_are_grouped_separately(spark):
    trips = [(None, True), ("", None), ("beacon", True), ("beacon", False)]
    profile = checks.driving_types(
        make_df(spark, "driving_type string, is_auto_start boolean", trips)
    )
    assert values(profile) == [(None, 1, 1), ("", 1, 0), ("beacon", 2, 1)]


def test_trip_counts_once_per_matching_purpose_join_key(spark):
    trips = [
        (1, "a"),
        (1, "a"),
        (1, "work"),
        (1, "Visit"),
        (2, "a"),
        (None, "b"),
        (1, None),
        (1, "A"),
    ]
    purposes = [
        (1, "a", "work", "Visit"),
        (1, "a", "work", "a"),
        (None, "b", None, None),
    ]
    matches = checks.purpose_key_match(
        make_df(spark, "company_seq bigint, purpose_code string", trips),
        make_df(
            spark,
            "company_seq bigint, purpose_code string, purpose_type string, purpose_name string",
            purposes,
        ),
    )
    assert values(matches) == [(7, 2, 1, 3, 4)]


def test_ambiguous_codes_break_ties_by_code_with_nulls_first(spark):
    purposes = [
        (1, code, name) for code in (None, "a", "b") for name in ("x", "y", None)
    ]
    purposes += [(2, "a", "x"), (None, "a", "y"), (1, "plain", "x"), (2, "plain", "x")]
    purposes_df = make_df(
        spark, "company_seq bigint, purpose_code string, purpose_name string", purposes
    )
    assert values(checks.ambiguous_purpose_codes(purposes_df, k=2)) == [
        (None, 2, 1, "x|y"),
        ("a", 2, 2, "x|y"),
    ]


def test_most_frequent_values_count_distinct_non_null_companies(spark):
    rows = [(1, "z"), (1, "z"), (None, "z"), (1, "b"), (2, "B"), (3, None)]
    top_values = checks.most_frequent_values(
        make_df(spark, "company_seq bigint, code string", rows), "code", k=3
    )
    assert values(top_values) == [(None, 1, 1), ("B", 1, 1), ("z", 3, 1)]


def test_department_depths_skip_nulls(spark):
    schema = "company_seq bigint, depth bigint"
    departments = [(1, 0), (1, 1), (2, 2), (2, 3), (2, 4), (None, None)]
    assert values(checks.department_profile(make_df(spark, schema, departments))) == [
        (6, 2, 1, 0, 1, 2, 3, 4)
    ]
    assert values(checks.department_profile(make_df(spark, schema, []))) == [
        (0, 0, 0, *[None] * 5)
    ]


def test_plan_consistency_keeps_levels_without_name_or_license_count(spark):
    schema = "plan_level bigint, is_trial_active boolean, pay_method string, license_count bigint"
    companies = [
        (2, True, "CARD", 4),
        (2, None, "card", None),
        (2, False, "TRANS", 4),
        (9, None, "FREE", None),
    ]
    assert values(checks.plan_consistency(make_df(spark, schema, companies))) == [
        (2, "plus", 3, 1, 0, 1, 1, *[4] * 5),
        (9, None, 1, 0, 1, 0, 0, *[None] * 5),
    ]


def test_any_non_empty_string_counts_as_registration_number(spark):
    companies = [
        ("2024-01-01", " "),
        ("2024-05-01", "n/a"),
        ("2024-12-31", ""),
        (None, None),
    ]
    coverage = checks.registration_coverage(
        make_df(spark, "signup_date date, company_number string", companies)
    )
    assert values(coverage) == [(None, 1, 0, 0.0), (2024, 3, 2, 66.7)]


def test_contract_ending_today_is_not_expired(spark):
    schema = """enabled_state string, app_users bigint, admin_logins bigint, app_logins bigint,
        days_since_login int, contract_end_date date, is_auto_pay boolean"""
    companies = [
        ("Y", 0, 1, 0, 2, "2024-03-09", True),
        ("Y", 1, 0, 4, 3, "2024-03-10", None),
    ]
    companies.append((None, 0, 0, 0, 9, None, False))
    activity = checks.activity_by_state(
        make_df(spark, schema, companies), day("2024-03-10")
    )
    assert values(activity) == [(None, 1, 1, 1, 9, 0, 0), ("Y", 2, 1, 0, 3, 1, 1)]


def test_failure_reasons_include_only_failed_charges_with_non_null_message(spark):
    charges = [
        ("E", "limit"),
        ("E", "limit"),
        ("E", "limit "),
        ("E", ""),
        *[("E", None), ("C", "gone")] * 3,
    ]
    reasons = checks.charge_failure_reasons(
        make_df(spark, "status string, error_message string", charges), k=2
    )
    assert values(reasons) == [("", 1), ("limit", 2)]


def test_creation_spikes_report_contract_start_date_range(spark):
    payments = [
        ("2024-01-02T00:00:00", "2019-01-01"),
        ("2024-01-02T23:59:59", "2023-01-01"),
    ]
    payments += [
        ("2024-01-02T12:00:00", None),
        ("2024-01-01T12:00:00", None),
        (None, None),
    ]
    spikes = checks.creation_spikes(
        make_df(spark, "created_at timestamp_ntz, contract_begin_date date", payments),
        k=2,
    )
    assert values(spikes) == [
        (None, 1, None, None),
        ("2024-01-02", 3, "2019-01-01", "2023-01-01"),
    ]


def test_referer_hosts_are_not_normalized(spark):
    referers = [
        "https://a.example/x?token=1",
        "http://a.example",
        "https://a.example/TOKEN",
        "http://A.example:8?x",
    ]
    referers += ["HTTP://a.example", "https:///me@b.example", None]
    audit = checks.referer_audit(
        make_df(spark, "referer string", [(referer,) for referer in referers])
    )
    assert values(audit) == [
        (None, 2, 0, 1),
        ("A.example:8?x", 1, 1, 0),
        ("a.example", 3, 1, 1),
    ]


def test_login_volume_is_counted_per_feed(spark):
    admin_logins = make_df(
        spark,
        "created_at timestamp_ntz",
        [("2023-12-31T23:59:59",), ("2024-01-01T00:00:00",)],
    )
    app_logins = make_df(
        spark, "created_at timestamp_ntz", [("2024-01-01T00:00:00",)] * 2
    )
    assert values(checks.login_volume(admin_logins, app_logins)) == [
        ("login_admin", 2023, 1),
        ("login_admin", 2024, 1),
        ("login_app", 2024, 2),
    ]


def test_null_trip_uid_does_not_exclude_app_users_without_trips(spark):
    uid_lists = (["a", "b", "b", None], ["b", "c", "d", None], ["c", "e", None])
    admin_logins, app_logins, trips = (
        make_df(spark, "user_uid string", [(uid,) for uid in uids])
        for uids in uid_lists
    )
    assert values(checks.uid_overlap(admin_logins, app_logins, trips)) == [(2, 3, 1, 2)]


def test_user_with_multiple_logins_counts_once_per_role(spark):
    users = [
        (1, 0, "Y", "a"),
        (2, 0, "N", "b"),
        (2, 0, "Y", None),
        (None, None, "Y", "a"),
    ]
    logins = make_df(
        spark,
        "user_uid string, is_success boolean",
        [("a", True), ("a", True), ("b", False), (None, True)],
    )
    roles = checks.role_logins(
        make_df(spark, f"{USER_SCHEMA}, user_uid string", users), logins
    )
    assert values(roles) == [(None, 1, 0, 1, 1, 100.0), (0, 3, 2, 2, 1, 33.3)]


def test_admins_count_in_any_state_and_null_role_counts_as_member(spark):
    users = make_df(
        spark,
        USER_SCHEMA,
        [
            (1, 0, "X"),
            (1, None, "Y"),
            (2, 0, "Y"),
            (2, 0, "Y"),
            (2, 5, "N"),
            (9, 0, "Y"),
        ],
    )
    companies = with_user_counts(
        make_df(spark, "company_seq bigint", [(1,), (2,), (3,)]), users
    )
    assert values(checks.admin_counts(companies)) == [(3, 1, 1, 1, 2)]


def test_user_count_mismatches_are_ranked_by_absolute_active_user_difference(spark):
    codes = [(1, "A"), (2, "A"), (3, "equal"), (4, "unknown"), (5, "absent"), (6, "A")]
    users = make_df(
        spark,
        USER_SCHEMA,
        [(1, 0, "Y"), (1, 1, "N"), (1, 1, "X"), (3, 0, "N"), (6, 0, "Y")],
    )
    companies = with_user_counts(
        make_df(spark, "company_seq bigint, company_code string", codes), users
    )
    reported_counts = make_df(
        spark,
        "company_code string, user_count bigint",
        [("A", 2), ("equal", 1), ("unknown", None)],
    )
    assert values(checks.user_count_mismatches(companies, reported_counts, k=2)) == [
        (1, "A", 3, 1, 1, 1, 2, 1, -1),
        (2, "A", 0, 0, 0, 0, 2, -2, -2),
    ]


def test_user_ratios_are_null_when_denominator_is_zero_or_null(spark):
    users = [
        (1, 0, "Y", "freemail.example", "2026-08-23"),
        (1, 2, "Y", "freemail.example", "2026-08-22"),
    ]
    users += [
        (1, None, "N", None, None),
        (1, 2, "Y", "own.example", None),
        (2, 2, "Y", "webmail.example", None),
    ]
    summary = user_summary(
        make_df(
            spark,
            "company_seq bigint, license_count bigint",
            [(1, 6), (2, 0), (3, None)],
        ),
        make_df(spark, f"{USER_SCHEMA}, email_domain string, created_at date", users),
        make_df(spark, "company_seq bigint, depth bigint", [(1, 0), (1, 2)]),
        DEFAULTS,
    )
    metric_columns = (
        "users_total",
        "users_added_90d",
        "email_domains",
        "is_free_mail_only",
        "max_depth",
        "has_department",
    )
    assert values(
        summary,
        "company_seq",
        *metric_columns,
        "seat_fill_rate",
        "members_per_admin",
        "pending_rate",
    ) == [
        (1, 4, 1, 2, False, 2, True, 0.5, 2.0, 0.25),
        (2, 1, 0, 1, True, 0, False, None, None, 0.0),
        (3, 0, 0, 0, False, 0, False, None, None, None),
    ]

"""Tests for company resolution and signup classification. All names, numbers and logins are synthetic."""

from __future__ import annotations

from tenantry import Settings
from tenantry.plans import duplicates, identity, signups
from tenantry.plans.accounts import with_plan
from tenantry.scratch import materialize
from tests.helpers import (
    collect_by_key,
    day,
    make_df,
    make_loaded_snapshots,
    side_table,
    make_snapshot,
    values,
)

SETTINGS = Settings(report_date=day("2024-03-06"), full_feed_start=day("2024-02-01"))
MARCH = (day("2024-03-01"), day("2024-03-06"))


def make_account(
    code, signup_date="2024-03-01 12:00:00", number=None, name=None, **fields
):
    return make_snapshot(
        code,
        "2024-03-06",
        signup_date=signup_date,
        corporate_number=number,
        company_name=name,
        **fields,
    )


def rulings(spark, *pairs):
    rows = [
        {"company_code": code, "prior_code": prior_code, "verdict": verdict}
        for code, prior_code, verdict in pairs
    ]
    return side_table(spark, "account_rulings", rows)


def resolve(spark, rows, logins=None, pairs=()):
    export_rows = [
        {"company_code": code, "login_id": login}
        for code, login in (logins or {}).items()
    ]
    logins_df = identity.account_logins(
        side_table(spark, "account_export", export_rows)
    )
    accounts_df = identity.with_identity(make_loaded_snapshots(spark, rows), SETTINGS)
    return materialize(
        identity.resolve_companies(accounts_df, logins_df, rulings(spark, *pairs))
    )


def test_company_key_prefers_corporate_number_over_name(spark):
    rows = [
        make_account("A", number="000-11-22222", name="Acme"),
        make_account("B", name="none"),
    ]
    rows += [make_account("C", number="-", name="Acme"), make_account("D")]
    keyed_df = identity.with_identity(make_loaded_snapshots(spark, rows), SETTINGS)
    assert collect_by_key(keyed_df, "company_code", "company_key", "key_source") == {
        "A": ("C:0001122222", "corp_no"),
        "B": (None, "none"),
        "C": ("N:acme", "name"),
        "D": (None, "name"),
    }


def test_companies_resolve_transitively_by_number_login_and_verdict(spark):
    rows = [
        make_account("A", number="1-1"),
        make_account("B", number="11", name="Acme"),
        make_account("C", name="(주)ACME"),
    ]
    rows += [
        make_account("D"),
        make_account("E", name="Other"),
        make_account("F", name="Acme"),
        make_account("G"),
    ]
    logins = {"B": "kim", "C": " KIM", "E": "kim"}
    pairs = [
        ("D", "C", "same"),
        ("A", "B", "different"),
        ("G", "gone", "same"),
        ("gone", "A", "same"),
    ]
    assert collect_by_key(
        resolve(spark, rows, logins, pairs),
        "company_code",
        "company_id",
        "account_count",
    ) == {
        **dict.fromkeys("ABCD", ("A", 4)),
        **{code: (code, 1) for code in "EFG"},
    }


def test_review_queue_contains_only_unresolved_pairs_without_rulings(spark):
    prior_signup = "2023-01-01 09:00:00"
    rows = [
        make_account("open", name="a", number="1"),
        make_account("open-prior", prior_signup, name="a"),
    ]
    rows += [
        make_account("settled", name="b", number="2"),
        make_account("settled-prior", prior_signup, name="b", number="3"),
    ]
    rows += [
        make_account("asked", name="c"),
        make_account("asked-prior", prior_signup, name="c"),
    ]
    queue_df = identity.review_queue(
        resolve(spark, rows), rulings(spark, ("asked-prior", "asked", None)), *MARCH
    )
    assert values(
        queue_df, "company_code", "prior_code", "has_number", "prior_has_number"
    ) == [("open", "open-prior", True, False)]


def test_usage_policy_classifies_by_prior_account_trips(spark):
    first_trips = {"1": "2024-02-01 09:00:00", "2": "2024-03-01 12:00:00", "3": None}
    rows = [
        make_account(f"old{n}", "2023-01-01 09:00:00", n, first_trip_date_start=ts)
        for n, ts in first_trips.items()
    ]
    rows += [
        *(make_account(f"new{n}", number=n) for n in first_trips),
        make_account("corrected"),
    ]
    corrections_df = make_df(
        spark, "company_code string, company_key string", [("corrected", "C:1")]
    )
    classified_df = signups.classify_by_usage(
        identity.with_identity(make_loaded_snapshots(spark, rows), SETTINGS),
        corrections_df,
    )
    assert collect_by_key(classified_df, "company_code", "signup_class") == {
        **dict.fromkeys(["old1", "old2", "old3"], "new"),
        **dict.fromkeys(["new1", "corrected"], "returning"),
        **dict.fromkeys(["new2", "new3"], "duplicate"),
    }


def test_current_policy_uses_thirty_day_inactivity_threshold(spark):
    prior_day_states = {
        "1": {"last_trip_date_start": "2024-02-01 08:00:00"},
        "2": {"pc_last_login_date": "2024-01-31 23:00:00"},
        "3": {"pricing_plan": "PLUS"},
        "4": {"last_trip_date_start": "2024-03-01 12:00:00"},
    }
    rows = [make_account(f"old{n}", "2023-03-01 09:00:00", n) for n in prior_day_states]
    rows += [
        *(make_account(f"new{n}", number=n) for n in prior_day_states),
        make_account("twin1", number="5"),
        make_account("twin2", number="5"),
    ]
    history = [
        make_snapshot(f"old{n}", "2024-02-29", **state)
        for n, state in prior_day_states.items()
    ]
    history.append(make_snapshot("old2", "2024-02-28", pricing_plan="PLUS"))
    classified_df = signups.classify_signups(
        resolve(spark, rows), make_loaded_snapshots(spark, history), *MARCH, SETTINGS
    )
    assert collect_by_key(
        classified_df, "company_code", "signup_class", "min_gap_days"
    ) == {
        "new1": ("duplicate", 29),
        "new2": ("returning", 30),
        "new3": ("duplicate", 366),
        "new4": ("returning", 366),
        "twin1": ("new", None),
        "twin2": ("new", None),
    }


def test_early_states_fall_back_to_first_snapshot_only_when_enabled(spark):
    companies_df = resolve(
        spark,
        [
            make_account("old", "2023-01-01 09:00:00", "1"),
            make_account("new", "2024-01-10 09:00:00", "1"),
        ],
    )
    history_df = make_loaded_snapshots(
        spark, [make_snapshot("old", "2024-02-01", pricing_plan="PLUS")]
    )
    for substitute, expected in ((True, "duplicate"), (False, "returning")):
        settings = SETTINGS.using(substitute_early_states=substitute)
        classified_df = signups.classify_signups(
            companies_df, history_df, day("2024-01-01"), day("2024-01-31"), settings
        )
        assert values(classified_df, "signup_class") == [expected]


def test_compare_dedup_rules_counts_changes_per_rule(spark):
    rows = [
        make_account("A", number="1", name="same"),
        make_account("B", number="2", name="same"),
    ]
    rows += [
        make_account("C", number="3", name="one"),
        make_account("D", number="3", name="other"),
    ]
    rows += [
        make_account("E", name="none"),
        make_account("F", name="none"),
        make_account("G"),
        make_account("H"),
    ]
    keyed_df = identity.with_identity(
        with_plan(make_loaded_snapshots(spark, rows)), SETTINGS
    )
    assert values(duplicates.compare_dedup_rules(keyed_df, SETTINGS)) == [
        ("corp_no", 4, 1, 1, 1, 1, 2, 2),
        ("name", 2, 0, 0, 0, 0, 0, 0),
        ("none", 2, 0, 1, 1, 0, 0, 0),
    ]

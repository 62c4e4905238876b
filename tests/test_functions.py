"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import unicodedata
from datetime import timedelta
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import lower

from tenantry.functions import billing, dates, names, numbers, referral, text, usage
from tenantry.functions.sql import register_functions
from tests.helpers import day, make_df, values


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each input, preserving input order."""

    def evaluate_expression(expression, schema, inputs):
        rows = [
            (index, *(value if isinstance(value, tuple) else (value,)))
            for index, value in enumerate(inputs)
        ]
        result = make_df(spark, f"index int, {schema}", rows).select(
            "index", expression
        )
        return [value for _, value in values(result)]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    """Return a function that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, schema, cases):
        assert dict(zip(cases, evaluate(expression, schema, cases))) == cases

    return assert_cases


@pytest.mark.parametrize("fold", [text.fold, text.fold_filterably])
def test_fold_matches_python_nfkc_lowercase(evaluate, fold):
    samples = [
        "（주） Ａcme",
        "㈜ﬁ①",
        unicodedata.normalize("NFD", "테스트"),
        "ｶﾞ",
        "ΟΔΟΣ",
        "",
        "x" * 5000 + "Ｚ",
    ]
    expected = [unicodedata.normalize("NFKC", sample).lower() for sample in samples]
    assert evaluate(fold("name"), "name string", [*samples, None]) == [*expected, None]


def test_trim_and_whitespace_removal_handle_the_same_characters(evaluate):
    padded = [f"{space}a{space}b{space}" for space in text.WHITE_SPACE]
    assert evaluate(text.trim("name"), "name string", padded) == [
        sample[1:-1] for sample in padded
    ]
    assert set(
        evaluate(text.remove_white_space_and_tokens("name"), "name string", padded)
    ) == {"ab"}


def test_normalize_name_strips_legal_forms_and_keeps_branch_names(check):
    cases = {
        "（주） Ａcme": "acme",
        "㈜ACME": "acme",
        "주식회사 ac me": "acme",
        "Acme (East)": "acme(east)",
        None: None,
    }
    single_pass_cases = {
        "주식(주)회사": "주식회사",
        "주식 회사": "주식회사",
        "(주)": "",
    }
    check(names.name_norm(text.fold("name")), "name string", cases | single_pass_cases)


def test_is_generic_name_ignores_only_common_legal_forms(check):
    cases = {
        "(주) 개인": True,
        "none": True,
        "(재)개인": False,
        "개인사업": False,
        "": False,
        None: False,
    }
    check(names.is_generic("name", names.name_norm("name")), "name string", cases)


def test_is_test_account_never_returns_null(check):
    cases = {
        ("테 스 트", "A"): True,
        ("acme", "A테스트"): True,
        ("acme", "QA1"): True,
        ("acme", "A"): False,
    }
    predicate = names.is_test_account("name", "code", ["테스트", "Qa"])
    check(predicate, "name string, code string", cases | {(None, None): False})


def test_parse_time_requires_exact_format(check):
    invalid_inputs = [
        "bad",
        "",
        "2024-02-30 10:00:00",
        "2024-01-31",
        "2024-1-31 22:12:00",
        "2024-01-31 24:00:00",
    ]
    invalid_inputs += [
        "2024-01-31T22:12:00",
        "2024-01-31 22:12:00\n",
        "2024-01-31 22:12:00.5",
        "0000-01-01 00:00:00",
    ]
    check(
        dates.parse_time("at"),
        "at string",
        {"2024-01-31 22:12:00": "2024-01-31 22:12:00"} | dict.fromkeys(invalid_inputs),
    )


def test_parse_time_preserves_timestamps_in_dst_gap(spark, check):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check(
            dates.parse_time("at"),
            "at string",
            {"2024-03-10 02:30:00": "2024-03-10 02:30:00"},
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weeks_start_on_thursday_in_spark_and_in_python(check):
    days = [day("1969-12-24") + timedelta(days=offset) for offset in range(16)]
    check(
        dates.week_start("at"),
        "at date",
        {date: str(dates.get_week_start(date)) for date in days},
    )
    assert [
        str(dates.get_week_start(day(date))) for date in ("2024-01-10", "2024-01-11")
    ] == ["2024-01-04", "2024-01-11"]
    with pytest.raises(ValueError, match="Thursday"):
        dates.get_week_bounds(day("2024-01-05"))


def test_parse_integer_requires_ascii_digits_within_bigint_range(check):
    cases = {
        " 7\t": 7,
        "+5": 5,
        "-03": -3,
        "1.0": None,
        "１": None,
        "": None,
        "9223372036854775808": None,
    }
    check(numbers.parse_integer("number"), "number string", cases)


def test_rounded_ratio_rounds_exact_halves_away_from_zero(check):
    pairs = [
        (23, 20),
        (-23, 20),
        (1, 4),
        (2, 3),
        (10**17 * 23 - 1, 10**17 * 20),
        (0, 5),
    ]
    cases = {
        (a, b): floor(abs(Fraction(a, b)) * 10 + Fraction(1, 2))
        / 10
        * (1 if a >= 0 else -1)
        for a, b in pairs
    }
    check(
        numbers.rounded_ratio("a", "b", 1), "a bigint, b bigint", cases | {(1, 0): None}
    )


def test_mean_percent_rounds_half_up_despite_floating_point_error(spark):
    rates = make_df(spark, "rate double", [(1 / 3,)] * 3 + [(0.0,)] * 13 + [(None,)])
    assert values(rates.agg(numbers.mean_percent("rate"))) == [6.3]


def test_size_bands(check):
    cases = {0: 0, 1: 1, 2: 2, 3: 2, 9: 3, 10: 4, -1: 4, None: None}
    check(numbers.size_band("size", (0, 1, 3, 9)), "size bigint", cases)


def test_plan_detail(check):
    cases = {
        ("FREE", True): "free",
        ("PLUS", True): "trial",
        (" plus ", None): "plus",
        (None, True): "free",
    }
    cases |= {("GOLD", False): "premium", ("", None): "premium"}
    check(billing.plan_detail(), "pricing_plan string, is_trial_active boolean", cases)


def test_partially_refunded_payment_is_classified_as_refund(check):
    cases = {
        ("Complete", 30): "refund",
        ("Cancel", 30): "cancel",
        ("Complete", None): "success",
        (None, 0): "pending",
    }
    check(billing.payment_result(), "state string, refund_amount bigint", cases)


def test_bank_transfers_default_to_yearly_term_except_under_legacy_rules(check):
    schema = "contract_period string, contract_type string"
    check(
        billing.contract_term(),
        schema,
        {(None, "계좌"): "year", ("1개월", "계좌"): "month", ("12개월", None): "year"},
    )
    check(
        billing.contract_term(transfers_are_yearly=False),
        schema,
        {(None, "계좌"): "free"},
    )


def test_referral_paths(check):
    source_cases = {
        "네이버_블로그": "naverblog",
        "네이버_cpc": "naver",
        " Direct": "direct",
        "x": "not_set",
        " ": None,
    }
    check(
        referral.classify_referral(lower("path"), referral.SOURCES),
        "path string",
        source_cases,
    )
    check(
        referral.extract_keyword("path"),
        "path string",
        {"a_cpc_(fleet)": "fleet", "a_cpc": None, "a_b_c_d": None},
    )
    check(
        referral.signup_route("path"),
        "path string",
        {"iOS : x": "app", "ios": "web", None: "web"},
    )


def test_is_countable_uses_three_valued_logic(check):
    cases = {
        (False, None, None): True,
        (False, 0, "OWN"): True,
        (False, 7, None): False,
        (True, None, None): False,
    }
    cases |= {(None, None, None): None, (None, None, "REJECT"): False}
    check(
        usage.is_countable(),
        "is_deleted boolean, merge_parent_seq bigint, overlap_state string",
        cases,
    )


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    result = spark.sql(
        "SELECT plan_name(2), plan_name(9), is_admin(0), is_admin(3), is_admin(NULL)"
    )
    assert values(result) == [("plus", None, True, False, False)]

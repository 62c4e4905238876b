"""Company name normalization and matching. ``folded_name`` arguments are the output of ``text.fold``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from tenantry.functions.columns import Expr, as_column, is_true
from tenantry.functions.text import (
    contains_any,
    fold,
    fold_filterably,
    remove_white_space_and_tokens,
)

# Korean legal forms. The same company may use one as a prefix, use it as a suffix, or omit it.
LEGAL_FORMS = (
    "(주)",
    "(유)",
    "(재)",
    "(사)",
    "주식회사",
    "유한회사",
    "유한책임회사",
    "재단법인",
    "사단법인",
    "농업회사법인",
    "영어조합법인",
)
# The all-accounts feed also strips the legal form for farming cooperatives.
FULL_FEED_LEGAL_FORMS = (*LEGAL_FORMS, "영농조합법인")

# Placeholder names entered by unrelated customers, and the legal forms ignored when matching them.
GENERIC_NAMES = (
    "개인택시",
    "개인화물",
    "개별화물",
    "개인",
    "무",
    "없음",
    "미정",
    "null",
    "none",
    "1",
    "-",
    ".",
)
GENERIC_LEGAL_FORMS = ("(주)", "(유)", "주식회사", "유한회사")


def get_name_columns(df: DataFrame) -> list[str]:
    """Return whichever of the ``company_name`` and ``folded_name`` columns exist in the DataFrame."""
    return [name for name in ("company_name", "folded_name") if name in df.columns]


def with_folded_name(df: DataFrame) -> DataFrame:
    """Add ``folded_name``, the NFKC-normalized and lowercased ``company_name``, if the column is missing."""
    return (
        df
        if "folded_name" in df.columns
        else df.withColumn("folded_name", fold("company_name"))
    )


def with_pushdown_safe_name(df: DataFrame) -> DataFrame:
    """Add ``folded_name`` like ``with_folded_name``, without blocking predicate pushdown."""
    return (
        df
        if "folded_name" in df.columns
        else df.withColumn("folded_name", fold_filterably("company_name"))
    )


def name_norm(folded_name: Expr, legal_forms: Sequence[str] = LEGAL_FORMS) -> Column:
    """Remove legal forms and whitespace from a name.

    Branch suffixes and punctuation are kept, because removing them would merge distinct customers.
    """
    return remove_white_space_and_tokens(folded_name, legal_forms)


def is_generic(folded_name: Expr, normalized_name: Expr) -> Column:
    """Check whether the entire name is a placeholder. Never returns null.

    ``normalized_name`` is the output of ``name_norm`` and cheaply rules out most names.
    """
    is_candidate = as_column(normalized_name).isin(*GENERIC_NAMES)
    return is_true(
        is_candidate
        & remove_white_space_and_tokens(folded_name, GENERIC_LEGAL_FORMS).isin(
            *GENERIC_NAMES
        )
    )


def is_test_name(folded_name: Expr, keywords: Sequence[str]) -> Column:
    """Check whether the name, with whitespace removed, contains a test keyword. Never returns null."""
    keywords = [keyword.lower() for keyword in keywords]
    is_candidate = contains_any(folded_name, [keyword[:1] for keyword in keywords])
    return is_true(
        is_candidate
        & contains_any(remove_white_space_and_tokens(folded_name), keywords)
    )


def has_test_keyword(text: Expr, keywords: Sequence[str]) -> Column:
    """Check whether raw text, such as an account code, contains a test keyword, ignoring case. Never returns null."""
    return is_true(contains_any(lower(as_column(text)), map(str.lower, keywords)))


def is_test_account(
    folded_name: Expr, account_code: Expr, keywords: Sequence[str]
) -> Column:
    """Check whether an account's name or code contains a test keyword. Never returns null."""
    return is_test_name(folded_name, keywords) | has_test_keyword(
        account_code, keywords
    )

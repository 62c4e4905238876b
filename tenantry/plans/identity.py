"""Entity resolution: determine which accounts belong to the same company."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from tenantry.functions import names
from tenantry.functions.columns import (
    derive_columns,
    first_match,
    is_true,
    alias_columns,
)
from tenantry.functions.dates import in_date_range
from tenantry.functions.text import extract_digits, null_if_empty, trim
from tenantry.operators.components import connected_components
from tenantry.operators.joins import join_group_members, lookup_join
from tenantry.operators.running import count, min_measure, with_group_totals
from tenantry.settings import Settings
from tenantry.sources.rulings import get_pair_verdicts

# Maps the admin console's raw signup types to normalized values.
SIGNUP_TYPES = {
    "PC": "pc",
    "PC(데모)": "pc",
    "Mobile": "mobile",
    "AOS": "aos",
    "iOS": "ios",
}


def name_forms(df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per distinct ``company_name`` with its normalized forms and generic-name and test flags."""
    distinct_names = derive_columns(
        names.with_folded_name(
            df.select(*names.get_name_columns(df)).dropna().distinct()
        ),
        name_norm=names.name_norm("folded_name"),
        full_name_norm=names.name_norm("folded_name", names.FULL_FEED_LEGAL_FORMS),
    )
    return derive_columns(
        distinct_names,
        is_generic=names.is_generic("folded_name", "name_norm"),
        is_test_name=names.is_test_name("folded_name", settings.test_keywords),
    ).drop("folded_name")


def with_identity(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Add normalized names and registration numbers, a test flag and ``company_key`` to full-feed snapshots.

    The key uses the registration number and falls back to the name. Generic names are never used as keys.
    """
    df = names.with_folded_name(
        derive_columns(snapshots, number_norm=extract_digits("corporate_number"))
    )
    df = derive_columns(
        df, name_norm=names.name_norm("folded_name", names.FULL_FEED_LEGAL_FORMS)
    )
    df = derive_columns(df, is_generic=names.is_generic("folded_name", "name_norm"))
    in_test_list = col("number_norm").isin(*settings.test_numbers) | col(
        "company_code"
    ).isin(*settings.test_codes)
    return derive_columns(
        df,
        is_test=names.is_test_account(
            "folded_name", "company_code", settings.test_keywords
        )
        | is_true(in_test_list),
        company_key="coalesce('C:' || number_norm, if(is_generic, NULL, 'N:' || nullif(name_norm, '')))",
        key_source="CASE WHEN number_norm IS NOT NULL THEN 'corp_no' WHEN is_generic THEN 'none' ELSE 'name' END",
    )


def account_logins(export_lines: DataFrame) -> DataFrame:
    """Return each account's normalized ``login_id`` and ``signup_type`` from its last line in the account export."""
    last_lines = (
        export_lines.where("company_code != ''")
        .groupBy("company_code")
        .agg(
            *alias_columns(
                login="max_by(login_id, line_no)",
                kind="max_by(signup_type, line_no)",
                line_count="count(*)",
            )
        )
    )
    raw_type = col("kind")
    signup_type = first_match(
        [(raw_type == label, normalized) for label, normalized in SIGNUP_TYPES.items()],
        "unknown",
    )
    return last_lines.select(
        "company_code",
        *alias_columns(
            login_id=null_if_empty(lower(trim("login"))), signup_type=signup_type
        ),
        "line_count",
    )


def resolve_companies(
    accounts: DataFrame, logins: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Add ``company_id``, the minimum account code in each connected component of linked accounts.

    Accounts are linked by a shared registration number, a shared name and login, or a manual
    ``same`` verdict. Also adds the company's ``account_count`` and ``first_signup``.
    """
    components = connected_components(
        _build_account_edges(accounts, logins, rulings)
    ).toDF("company_code", "company_id")
    resolved = derive_columns(
        accounts.join(components, "company_code", "left"),
        company_id="coalesce(company_id, company_code)",
    )
    measures = {"account_count": count(), "first_signup": min_measure("signup_date")}
    return with_group_totals(resolved, "company_id", **measures)


def _build_account_edges(
    accounts: DataFrame, logins: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Link each account to the minimum account code with the same match key, so n accounts need only n - 1 edges."""
    number_key = "if(number_norm IS NOT NULL, array('number', number_norm), NULL)"
    login_key = "if(name_norm != '' AND login_id IS NOT NULL, array('login', name_norm, login_id), NULL)"
    verdict_key = "array('same', low_code, high_code)"
    attribute_keys = (
        accounts.join(logins.select("company_code", "login_id"), "company_code", "left")
        .selectExpr(
            "company_code", f"explode(array({number_key}, {login_key})) AS evidence"
        )
        .where("evidence IS NOT NULL")
    )
    manual_keys = (
        get_pair_verdicts(rulings)
        .where("verdict = 'same'")
        .selectExpr(
            "explode(array(low_code, high_code)) AS company_code",
            f"{verdict_key} AS evidence",
        )
        .join(accounts, "company_code", "left_semi")
    )
    match_keys = attribute_keys.unionByName(manual_keys)
    keys_with_hub = with_group_totals(
        match_keys, "evidence", hub=min_measure("company_code")
    )
    return keys_with_hub.where("company_code != hub").selectExpr(
        "hub AS a", "company_code AS b"
    )


def review_queue(
    companies: DataFrame,
    rulings: DataFrame,
    start_date: date,
    end_date: date,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Pair each signup in the date range with earlier same-name accounts in other companies for manual review.

    Pairs with two different registration numbers or an existing verdict are excluded. Signups are joined
    at the company level first, so only candidate matches are expanded to individual accounts.
    ``extra_columns`` lists additional columns to return for both accounts.
    """
    named_accounts = companies.where("name_norm != ''").selectExpr(
        "name_norm",
        "company_code",
        "signup_date",
        "company_id",
        "number_norm IS NOT NULL AS has_number",
        *extra_columns,
    )
    same_name_accounts = with_group_totals(
        named_accounts, "name_norm", namesakes=count()
    ).where("namesakes > 1")
    prior_aliases = {
        name: f"prior_{name}" for name in ("signup_date", "has_number", *extra_columns)
    }
    prior_accounts = same_name_accounts.withColumnsRenamed(
        {"company_code": "prior_code", "company_id": "prior_company", **prior_aliases}
    )
    blocking_keys = ["name_norm", "prior_has_number"]
    group_keys = [*blocking_keys, "prior_company"]
    prior_groups = prior_accounts.groupBy(*group_keys).agg(
        *alias_columns(
            earliest="min(prior_signup_date)",
            members="count(*)",
            namesakes="max(namesakes)",
        )
    )

    signups = derive_columns(
        same_name_accounts.where(in_date_range("signup_date", start_date, end_date)),
        prior_has_number="explode(if(has_number, array(false), array(false, true)))",
    )
    candidates = join_group_members(
        signups, prior_groups, blocking_keys, member="prior_company", size="namesakes"
    )
    eligible_candidates = candidates.where(
        "prior_company != company_id AND earliest < signup_date"
    )
    members = lookup_join(
        prior_accounts.drop("namesakes"),
        prior_groups.select(*group_keys, "members"),
        group_keys,
    )
    pairs = derive_columns(
        join_group_members(
            eligible_candidates,
            members,
            group_keys,
            member="prior_code",
            size="members",
        ),
        low_code="least(company_code, prior_code)",
        high_code="greatest(company_code, prior_code)",
    ).where("prior_signup_date < signup_date")
    unreviewed_pairs = pairs.join(
        get_pair_verdicts(rulings), ["low_code", "high_code"], "left_anti"
    )
    return unreviewed_pairs.select(
        "company_code", "prior_code", "name_norm", *chain(*prior_aliases.items())
    )

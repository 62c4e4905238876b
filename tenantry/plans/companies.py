"""Company identity, contract, user and login metrics from the operational tables.

Events are aggregated per company before any join to avoid skew, even if one company has a third of all rows.
Catalyst prunes a rollup, and its scans, when a report uses none of its columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, datediff, greatest, lit

from tenantry.concurrency import run_concurrently
from tenantry.functions import billing, names, usage
from tenantry.functions.columns import Expr, derive_columns, alias_columns
from tenantry.functions.dates import EPOCH
from tenantry.functions.text import extract_digits
from tenantry.operators.joins import lookup_join
from tenantry.operators.unions import compute_union_sizes
from tenantry.scratch import Materializer, materialize
from tenantry.settings import Settings

# Maps each user count column to the enabled_state code it counts.
USER_STATES = {
    "users_active": "Y",
    "users_pending": "N",
    "users_withdrawn": "X",
    "users_suspended": "B",
    "users_device_change": "C",
}


@dataclass(frozen=True)
class Rollup:
    """Aggregates with one row per ``company_seq``. Unmatched companies get 0 for ``counts`` and null for the rest."""

    rows: DataFrame
    counts: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        counts: Mapping[str, Expr] | None = None,
        **other_aggs: Expr,
    ) -> Rollup:
        """Build a rollup by aggregating ``rows`` per company."""
        counts = counts or {}
        return cls(
            rows.groupBy("company_seq").agg(*alias_columns(**counts, **other_aggs)),
            list(counts),
        )

    def onto(self, companies: DataFrame) -> DataFrame:
        """Left join the aggregates to ``companies``, filling null counts with 0."""
        joined = companies.join(self.rows, "company_seq", "left")
        return (
            derive_columns(
                joined, **{name: f"coalesce({name}, 0)" for name in self.counts}
            )
            if self.counts
            else joined
        )


def with_rollup(
    companies: DataFrame,
    rows: DataFrame,
    counts: Mapping[str, Expr] | None = None,
    **other_aggs: Expr,
) -> DataFrame:
    """Aggregate ``rows`` into a ``Rollup`` and join it to ``companies``."""
    return Rollup.of(rows, counts, **other_aggs).onto(companies)


def with_test_flag(companies: DataFrame, settings: Settings) -> DataFrame:
    """Add ``name_norm`` and ``is_test``."""
    return derive_columns(
        names.with_folded_name(companies),
        name_norm=names.name_norm("folded_name"),
        is_test=names.is_test_account(
            "folded_name", "company_code", settings.test_keywords
        ),
    ).drop("folded_name")


def latest_pay_states(pay_states: DataFrame) -> Rollup:
    """Return a rollup of the latest pay state for each company."""
    columns = [
        name
        for name in pay_states.columns
        if name not in ("pay_state_id", "company_seq")
    ]
    return Rollup.of(
        pay_states, **{name: f"max_by({name}, pay_state_id)" for name in columns}
    )


def with_pay_state(companies: DataFrame, pay_states: DataFrame) -> DataFrame:
    """Add the columns of each company's latest pay state, or nulls if it has none."""
    return latest_pay_states(pay_states).onto(companies)


def profile(
    companies: DataFrame, pay_states: DataFrame, as_of: date, settings: Settings
) -> DataFrame:
    """Enrich each company with its contract details, identity keys and leading indicators of churn."""
    return derive_columns(
        with_pay_state(with_test_flag(companies, settings), pay_states),
        number_norm=extract_digits("company_number"),
        plan_name=billing.plan_name(),
        days_to_contract_end=datediff("contract_end_date", lit(as_of)),
        has_cancelled_trial="trial_cancel_date IS NOT NULL",
        has_restricted_logging="setting_save_map_point = 'X' OR setting_privacy_mode != 'none'",
    )


def user_counts(users: DataFrame) -> Rollup:
    """Count each company's users in total, by state and by role."""
    return Rollup.of(users, _user_count_exprs())


def with_user_counts(companies: DataFrame, users: DataFrame) -> DataFrame:
    """Join the ``user_counts`` rollup to ``companies``."""
    return user_counts(users).onto(companies)


def user_summary(
    companies: DataFrame, users: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    """Add user, email domain and department metrics. ``companies`` must include ``license_count``."""
    counts = {
        **_user_count_exprs(),
        "users_added_90d": count_if(
            col("created_at") >= settings.run_date - timedelta(days=90)
        ),
        "email_domains": "count(DISTINCT email_domain)",
        "free_mail_users": count_if(
            col("email_domain").isin(*settings.free_mail_domains)
        ),
    }
    summary = with_rollup(
        companies,
        users,
        counts,
        first_user_at="min(created_at)",
        last_user_at="max(created_at)",
    )
    return derive_columns(
        with_departments(summary, departments),
        is_free_mail_only="users_total > 0 AND free_mail_users = users_total",
        has_member="members_active > 0",
        seat_fill_rate=usage.seat_fill_rate(),
        members_per_admin="try_divide(members_active, admins)",
        pending_rate="try_divide(users_pending, users_total)",
    )


def with_departments(companies: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the department count, maximum hierarchy depth and ``has_department`` flag."""
    summary = with_rollup(
        companies, departments, {"departments": "count(*)", "max_depth": "max(depth)"}
    )
    return derive_columns(summary, has_department="departments > 0")


def with_login_summary(
    companies: DataFrame,
    admin_logins: DataFrame,
    app_logins: DataFrame,
    users: DataFrame,
    settings: Settings,
    store: Materializer = materialize,
) -> DataFrame:
    """Add console and app login metrics as of the run date, and flag admin-only and locked-out companies.

    App logins have no company key, so they count once for each user with a matching uid (``holders``). To avoid join
    fan-out, a uid shared by many companies is never expanded to its logins or devices. Each input is aggregated once
    before it is reused.
    """
    recent_condition = f"created_at >= DATE '{settings.run_date - timedelta(days=30)}'"
    users_with_uid = users.where("user_uid IS NOT NULL")
    uid_counts, per_device = run_concurrently(
        companies.sparkSession,
        lambda: store(
            users_with_uid.groupBy("company_seq", "user_uid").agg(
                *alias_columns(holders="count(*)")
            )
        ),
        lambda: store(_logins_per_device(app_logins, recent_condition)),
    )
    device_counts = compute_union_sizes(
        uid_counts.drop("holders"), per_device.select("user_uid", "device_id"), store
    )

    summary = _with_app_logins(
        _with_console_logins(companies, admin_logins, recent_condition),
        per_device,
        uid_counts,
    )
    default_last_login = lit(EPOCH if settings.idle_since_epoch else None)
    last_login = coalesce(greatest("admin_last_at", "app_last_at"), default_last_login)
    return derive_columns(
        with_rollup(summary, device_counts, {"app_devices": "sum(size)"}),
        has_app_login="app_logins > 0",
        is_admin_only="admin_logins > 0 AND app_logins = 0",
        is_blocked="admin_logins > 0 AND NOT last_attempt_success",
        days_since_login=datediff(lit(settings.run_date), last_login),
    )


def _with_console_logins(
    companies: DataFrame, admin_logins: DataFrame, recent_condition: str
) -> DataFrame:
    sort_key = "struct(created_at, login_id)"
    return with_rollup(
        companies,
        admin_logins,
        counts={
            "admin_logins": "count_if(is_success)",
            "admin_logins_30d": f"count_if(is_success AND {recent_condition})",
            "admin_accounts": "count(DISTINCT if(is_success, admin_cid, NULL))",
            "admin_failures": "count_if(NOT is_success)",
        },
        admin_first_at="min(if(is_success, created_at, NULL))",
        admin_last_at="max(if(is_success, created_at, NULL))",
        last_attempt_success=f"max_by(is_success, {sort_key})",
        last_error=f"max_by(error_message, if(error_message IS NULL, NULL, {sort_key}))",
    )


def _logins_per_device(app_logins: DataFrame, recent_condition: str) -> DataFrame:
    return app_logins.groupBy("user_uid", "device_id").agg(
        *alias_columns(
            first_at="min(created_at)",
            last_at="max(created_at)",
            logins="count(*)",
            logins_30d=f"count_if({recent_condition})",
            ios="count_if(os_type = 'iOS')",
            android="count_if(os_type = 'Android')",
            last_versioned="max(if(app_version IS NULL, NULL, struct(created_at, login_id, app_version)))",
        )
    )


def _with_app_logins(
    companies: DataFrame, per_device: DataFrame, uid_counts: DataFrame
) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in ("logins", "logins_30d", "ios", "android")
    }
    per_uid = per_device.groupBy("user_uid").agg(
        *alias_columns(
            first_at="min(first_at)",
            last_at="max(last_at)",
            last_versioned="max(last_versioned)",
            **sum_exprs,
        )
    )
    return with_rollup(
        companies,
        lookup_join(uid_counts, per_uid, ["user_uid"], "inner"),
        counts={
            "app_logins": "sum(logins * holders)",
            "app_logins_30d": "sum(logins_30d * holders)",
            "app_users": "count(*)",
            "ios_logins": "sum(ios * holders)",
            "android_logins": "sum(android * holders)",
        },
        app_first_at="min(first_at)",
        app_last_at="max(last_at)",
        app_version="max(last_versioned).app_version",
    )


def _user_count_exprs() -> dict[str, Expr]:
    is_admin = usage.is_admin_sql("role_seq")
    return {
        "users_total": "count(*)",
        **{
            name: f"count_if(enabled_state = '{state_code}')"
            for name, state_code in USER_STATES.items()
        },
        "admins": f"count_if({is_admin})",
        "members": f"count_if(NOT {is_admin})",
        "members_active": f"count_if(NOT {is_admin} AND enabled_state = 'Y')",
    }

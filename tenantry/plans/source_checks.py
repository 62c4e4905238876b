"""Data profiling for the operational tables. Each check returns metrics for manual review, not a pass/fail result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    regexp_extract,
    to_date,
    year,
)

from tenantry.functions import billing
from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.functions.numbers import five_number_summary, percent, rounded_mean
from tenantry.functions.text import contains_any, null_if_empty
from tenantry.operators.joins import lookup_join, union_with_label
from tenantry.operators.ranking import top_n_per_key, top_k

# Substrings that suggest a URL contains personal data or credentials.
SENSITIVE_MARKERS = ("@", "token", "email", "passwd", "pwd", "key=")


def trip_duplication(trips: DataFrame) -> DataFrame:
    """Count trips that are merge children, merge parents, orphans or overlaps.

    Each child is also grouped under its parent's ID, and counts as an orphan if no trip has that ID.
    """
    conditions = {
        "total_rows": "NOT as_child",
        "child_rows": "as_child",
        "parent_rows": "NOT as_child AND is_merge_parent",
        "overlap_reject_rows": "NOT as_child AND overlap_state = 'REJECT'",
        "overlap_own_rows": "NOT as_child AND overlap_state = 'OWN'",
    }
    counts_by_id = (
        derive_columns(
            trips,
            as_child="explode(if(merge_parent_seq > 0, array(false, true), array(false)))",
        )
        .groupBy(expr("if(as_child, merge_parent_seq, trip_id)"))
        .agg(
            *alias_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in conditions.items()
                }
            )
        )
    )
    output_columns = (
        "total_rows",
        "child_rows",
        "parent_rows",
        "orphan_child_rows",
        "overlap_reject_rows",
        "overlap_own_rows",
    )
    return derive_columns(
        counts_by_id, orphan_child_rows="if(total_rows = 0, child_rows, 0)"
    ).agg(
        *alias_columns(**{name: f"coalesce(sum({name}), 0)" for name in output_columns})
    )


def gps_coverage(trips: DataFrame) -> DataFrame:
    """Count trips with GPS-measured and manually entered distances per year."""
    gps_count = "count_if(gps_distance > 0)"
    return trips.groupBy(year("trip_date").alias("trip_year")).agg(
        *alias_columns(
            row_count="count(*)",
            gps_rows=gps_count,
            gps_pct=percent(gps_count, "count(*)"),
            manual_rows="count_if(coalesce(gps_distance, 0) = 0 AND distance > 0)",
        )
    )


def driving_types(trips: DataFrame) -> DataFrame:
    """Count total and auto-started trips per driving type."""
    return trips.groupBy("driving_type").agg(
        *alias_columns(row_count="count(*)", auto_start_rows="count_if(is_auto_start)")
    )


def purpose_key_match(trips: DataFrame, purposes: DataFrame) -> DataFrame:
    """Count the trips whose purpose code matches a purpose under each of four candidate join keys."""
    join_keys = ["company_seq", "purpose_code"]
    fields = ("code", "type", "name")
    trip_counts = (
        trips.where("purpose_code IS NOT NULL")
        .groupBy(*join_keys)
        .agg(*alias_columns(trips="count(*)"))
    )
    candidate_keys = (
        purposes.selectExpr(
            "company_seq", *(f"purpose_{field} AS {field}" for field in fields)
        )
        .unpivot("company_seq", fields, "field", "purpose_code")
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                **{f"by_{field}": f"bool_or(field = '{field}')" for field in fields}
            )
        )
    )
    distinct_codes = purposes.selectExpr(
        "purpose_code", "true AS by_code_only"
    ).distinct()
    match_aggs = {
        f"match_by_{field}": f"coalesce(sum(if(by_{field}, trips, 0)), 0)"
        for field in (*fields, "code_only")
    }
    joined = lookup_join(
        trip_counts.join(candidate_keys, join_keys, "left"),
        distinct_codes,
        ["purpose_code"],
    )
    return joined.agg(
        *alias_columns(total_rows="coalesce(sum(trips), 0)", **match_aggs)
    )


def ambiguous_purpose_codes(
    purposes: DataFrame, k: int = 30, max_samples: int = 8
) -> DataFrame:
    """Return the ``k`` ambiguous codes with the most distinct names, each with up to ``max_samples`` examples."""
    counts = purposes.groupBy("purpose_code").agg(
        *alias_columns(
            distinct_names="count(DISTINCT purpose_name)",
            companies="count(DISTINCT company_seq)",
        )
    )
    ambiguous = top_k(
        counts.where("distinct_names > 1"), k, "distinct_names", "purpose_code"
    )
    distinct_names = (
        purposes.selectExpr("purpose_code AS code", "purpose_name")
        .where("purpose_name IS NOT NULL")
        .distinct()
    )
    examples = (
        top_n_per_key(distinct_names, ["code"], ["purpose_name"], max_samples)
        .groupBy("code")
        .agg(
            *alias_columns(
                sample_names="array_join(sort_array(collect_list(purpose_name)), '|')"
            )
        )
    )
    return (
        broadcast(ambiguous).join(examples, expr("purpose_code <=> code")).drop("code")
    )


def most_frequent_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column, with the distinct company count for each."""
    counts = df.groupBy(column).agg(
        *alias_columns(row_count="count(*)", companies="count(DISTINCT company_seq)")
    )
    return top_k(counts, k, "row_count", column)


def department_profile(departments: DataFrame) -> DataFrame:
    """Summarize department usage and hierarchy depth."""
    return departments.agg(
        *alias_columns(
            departments="count(*)",
            companies="count(DISTINCT company_seq)",
            root_departments="count_if(depth = 0)",
        ),
        *five_number_summary("depth", "depth"),
    )


def plan_consistency(companies: DataFrame) -> DataFrame:
    """Summarize the trials, payment methods and seats in company pay states by plan level."""
    method_aggs = {
        f"method_{name.lower()}": f"count_if(pay_method = '{name}')"
        for name in ("FREE", "CARD", "TRANS")
    }
    return companies.groupBy("plan_level").agg(
        *alias_columns(
            plan_name=billing.plan_name(),
            companies="count(*)",
            trial_companies="count_if(is_trial_active)",
            **method_aggs,
        ),
        *five_number_summary("license_count", "seats"),
    )


def registration_coverage(companies: DataFrame) -> DataFrame:
    """Compute the percentage of companies with a non-empty registration number per signup year."""
    non_empty_count = "count_if(company_number != '')"
    return companies.groupBy(year("signup_date").alias("signup_year")).agg(
        *alias_columns(
            companies="count(*)",
            with_number=non_empty_count,
            number_pct=percent(non_empty_count, "count(*)"),
        )
    )


def activity_by_state(companies: DataFrame, as_of: date) -> DataFrame:
    """Summarize logins, inactivity and contracts by company state. Requires login and pay state columns."""
    return companies.groupBy("enabled_state").agg(
        *alias_columns(
            companies="count(*)",
            no_app_user="count_if(app_users = 0)",
            never_logged_in="count_if(admin_logins = 0 AND app_logins = 0)",
            avg_days_since_login=rounded_mean("days_since_login"),
            contract_expired=count_if(col("contract_end_date") < as_of),
            auto_pay_on="count_if(is_auto_pay)",
        )
    )


def charge_failure_reasons(charges: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most common error messages for failed scheduled charges."""
    failed = charges.where("status = 'E' AND error_message IS NOT NULL")
    return top_k(
        failed.groupBy("error_message").agg(*alias_columns(row_count="count(*)")),
        k,
        "row_count",
        "error_message",
    )


def creation_spikes(payments: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` days with the most payments created. A wide range of contract starts indicates a migration."""
    daily_counts = payments.groupBy(to_date("created_at").alias("created_date")).agg(
        *alias_columns(
            row_count="count(*)",
            min_begin="min(contract_begin_date)",
            max_begin="max(contract_begin_date)",
        )
    )
    return top_k(daily_counts, k, "row_count", "created_date")


def referer_audit(admin_logins: DataFrame, k: int = 30) -> DataFrame:
    """Return the top ``k`` referer hosts for console logins, with counts of URLs that may leak sensitive data."""
    host = null_if_empty(regexp_extract("referer", r"\Ahttps?://([^/]+)", 1))
    host_counts = (
        admin_logins.where("referer IS NOT NULL")
        .groupBy(host.alias("host"))
        .agg(
            *alias_columns(
                row_count="count(*)",
                with_params=count_if(contains_any("referer", ("?", "&"))),
                looks_sensitive=count_if(contains_any("referer", SENSITIVE_MARKERS)),
            )
        )
    )
    return top_k(host_counts, k, "row_count", "host")


def login_volume(admin_logins: DataFrame, app_logins: DataFrame) -> DataFrame:
    """Count console and app logins per year."""
    logins = union_with_label(
        "feed", {"login_admin": admin_logins, "login_app": app_logins}
    )
    return logins.groupBy("feed", year("created_at").alias("login_year")).agg(
        *alias_columns(row_count="count(*)")
    )


def uid_overlap(
    admin_logins: DataFrame, app_logins: DataFrame, trips: DataFrame
) -> DataFrame:
    """Measure user ID overlap across console logins, app logins and trips."""
    sources = {"console": admin_logins, "app": app_logins, "trips": trips}
    source_uids = union_with_label(
        "source", {name: df.select("user_uid").dropna() for name, df in sources.items()}
    )
    uid_flags = source_uids.groupBy("user_uid").agg(
        *alias_columns(
            **{f"in_{name}": f"bool_or(source = '{name}')" for name in sources}
        )
    )
    return uid_flags.agg(
        *alias_columns(
            admin_uids="count_if(in_console)",
            app_uids="count_if(in_app)",
            both_uids="count_if(in_console AND in_app)",
            app_uids_without_trip="count_if(in_app AND NOT in_trips)",
        )
    )


def role_logins(users: DataFrame, admin_logins: DataFrame, k: int = 30) -> DataFrame:
    """Compute the percentage of users with a successful admin console login for the ``k`` largest roles."""
    logged_in_users = (
        admin_logins.where("is_success")
        .selectExpr("user_uid", "true AS got_in")
        .distinct()
    )
    role_stats = (
        lookup_join(users, logged_in_users, ["user_uid"])
        .groupBy("role_seq")
        .agg(
            *alias_columns(
                users="count(*)",
                companies="count(DISTINCT company_seq)",
                active_users="count_if(enabled_state = 'Y')",
                with_admin_login="count(got_in)",
                admin_login_pct=percent("count(got_in)", "count(*)"),
            )
        )
    )
    return top_k(role_stats, k, "users", "role_seq")


def admin_counts(companies: DataFrame) -> DataFrame:
    """Count companies by number of admins. Requires user count columns."""
    return companies.agg(
        *alias_columns(
            companies="count(*)",
            without_admin="count_if(admins = 0)",
            with_one_admin="count_if(admins = 1)",
            with_many_admins="count_if(admins > 1)",
            without_active_member="count_if(members_active = 0)",
        )
    )


def user_count_mismatches(
    companies: DataFrame, latest_accounts: DataFrame, k: int = 50
) -> DataFrame:
    """Return the ``k`` companies whose user counts differ most from their latest account snapshot."""
    company_columns = [
        "company_seq",
        "company_code",
        "users_total",
        "users_active",
        "users_pending",
        "users_withdrawn",
    ]
    snapshot_counts = latest_accounts.selectExpr(
        "company_code", "user_count AS snapshot_users"
    )
    diffs = lookup_join(companies, snapshot_counts, ["company_code"], "inner").select(
        *company_columns,
        "snapshot_users",
        *alias_columns(
            diff_total="users_total - snapshot_users",
            diff_active="users_active - snapshot_users",
        ),
    )
    return top_k(diffs.where("diff_total != 0"), k, F.abs("diff_active"), "company_seq")

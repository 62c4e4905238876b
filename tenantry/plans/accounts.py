"""What a daily account snapshot means: plan, contract, attribution, usage and lifecycle.

The ``with_`` functions add columns and keep all others, so they compose in any useful order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnotnull, lag, lit, when

from tenantry.functions import billing, names, referral
from tenantry.functions.columns import (
    derive_columns,
    to_int_flag,
    is_true,
    alias_columns,
)
from tenantry.functions.dates import month_label
from tenantry.functions.numbers import size_band
from tenantry.settings import Settings

# Each size segment, the column it bands, and the inclusive upper bounds of bands 0 to 3.
SEGMENTS = {
    "vehicle_segment": ("vehicle_count", (0, 1, 3, 9)),
    "user_segment": ("user_count", (0, 1, 5, 20)),
    "trip_segment": ("trip_count_total", (0, 1, 5, 20)),
    "distance_segment": ("total_distance", (0, 30, 200, 1000)),
}

# Each trailing measure, the running total it is read from, and its periods in days.
TRAILING_MEASURES = {
    "trips": ("trip_count_total", (1, 7, 30)),
    "distance": ("total_distance", (7, 30)),
}

# Aggregates over an account's whole history. A date filter before them would change their meaning.
_FIRST_SEEN_AGGS = {
    "first_signup": "min(signup_date)",
    "first_app_login_date": "min(if(has_app_login, snapshot_date, NULL))",
    "first_paid_date": "min(if(is_paid, snapshot_date, NULL))",
    "churn_date": "min(if(cast(is_churned AS boolean), snapshot_date, NULL))",
    "last_seen_date": "max(snapshot_date)",
}


def account_history_window(*also_by: str) -> WindowSpec:
    """An account's rows in date order. With one row per day, no account can outgrow a task."""
    return Window.partitionBy("company_code", *also_by).orderBy("snapshot_date")


def with_previous_values(
    snapshots: DataFrame, *columns: str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_date`` and ``previous_<column>`` from the account's last earlier row, however old."""
    history = account_history_window(*also_by)
    earlier = {f"previous_{column}": lag(column).over(history) for column in columns}
    return derive_columns(
        snapshots, previous_date=lag("snapshot_date").over(history), **earlier
    )


def with_plan(snapshots: DataFrame) -> DataFrame:
    """Add ``plan_detail``, ``is_paid``, ``plan_status`` and ``seats``.

    Unpaid accounts get a nominal hundred licences, so their vehicles stand in for seats.
    """
    planned = derive_columns(snapshots, plan_detail=billing.plan_detail())
    paid = derive_columns(planned, is_paid=col("plan_detail").isin(*billing.PAID_PLANS))
    return derive_columns(
        paid,
        plan_status="if(is_paid, 'paid', plan_detail)",
        seats="if(is_paid, license_count, vehicle_count)",
    )


def with_contract(snapshots: DataFrame) -> DataFrame:
    """Add how the contract renews, its term, and whether a trial account has already booked a charge."""
    return derive_columns(
        snapshots,
        subscribe_status=billing.subscribe_status(),
        contract_term=billing.contract_term(),
        is_prepaid="is_booking_date IS NOT NULL AND is_trial_active IS TRUE",
    )


def with_test_flag(
    snapshots: DataFrame, overrides: DataFrame, settings: Settings
) -> DataFrame:
    """Add the manual override, which applies to all of an account's history, and ``is_test``."""
    manual = overrides.selectExpr(
        "company_code",
        "override AS manual_override",
        "reason AS manual_override_reason",
    )
    rows = names.with_folded_name(snapshots.join(manual, "company_code", "left"))
    by_keyword = names.is_test_account(
        "folded_name", "company_code", settings.test_keywords
    )
    return derive_columns(
        rows, is_test=by_keyword | is_true("manual_override = 'test'")
    )


def with_status(
    snapshots: DataFrame, overrides: DataFrame, settings: Settings
) -> DataFrame:
    """Add all that decides whether an account counts: plan, test mark, ``name_norm`` and ``is_withdrawn``."""
    marked = with_test_flag(with_plan(snapshots), overrides, settings)
    return derive_columns(
        marked,
        name_norm=names.name_norm("folded_name"),
        is_withdrawn="user_count <=> 0",
    )


def with_attribution(snapshots: DataFrame) -> DataFrame:
    """Add the source, channel, keyword and device class behind ``signup_device``, really a referral path."""
    return derive_columns(
        derive_columns(snapshots, _path="lower(signup_device)"),
        signup_source=referral.classify_referral("_path", referral.SOURCES),
        signup_channel=referral.classify_referral("_path", referral.CHANNELS),
        signup_keyword=referral.extract_keyword("signup_device"),
        device_class=referral.device_class("signup_device"),
    ).drop("_path")


def with_usage(snapshots: DataFrame) -> DataFrame:
    """Add distance since the previous row, usage ratios, idle days and 0/1 activity flags."""
    return _with_usage_measures(_with_distance_delta(snapshots))


def with_durations(snapshots: DataFrame) -> DataFrame:
    """Add the days from signup to the first trip, and those since the signup, the last trip and the last login."""
    return derive_columns(
        snapshots,
        days_to_first_trip="datediff(first_trip_date_start, signup_date)",
        days_since_signup="datediff(snapshot_date, signup_date)",
        days_since_last_trip="datediff(snapshot_date, last_trip_date_start)",
        days_since_last_login="datediff(snapshot_date, pc_last_login_date)",
    )


def _with_distance_delta(snapshots: DataFrame) -> DataFrame:
    """Deleted trips make the running distance fall, which is read as no driving rather than as negative."""
    grown = derive_columns(
        snapshots,
        _growth=col("total_distance")
        - lag("total_distance").over(account_history_window()),
    )
    return derive_columns(grown, distance_delta="if(_growth < 0, 0, _growth)").drop(
        "_growth"
    )


def _with_usage_measures(snapshots: DataFrame) -> DataFrame:
    return derive_columns(
        with_durations(snapshots),
        avg_distance_first_5="try_divide(first_5_trips_distance, if(trip_count_total > 5, 5, trip_count_total))",
        avg_distance_per_trip="try_divide(total_distance, trip_count_total)",
        avg_distance_per_user="try_divide(distance_delta, user_count)",
        has_distance=to_int_flag("total_distance > 0"),
        has_first_trip=to_int_flag("first_trip_date_start IS NOT NULL"),
        is_repeat=to_int_flag("trip_count_total >= 2"),
        app_login_flag=to_int_flag("has_app_login"),
        trial_flag=to_int_flag("is_trial_active"),
    )


def with_segments(
    snapshots: DataFrame, segments: Mapping[str, tuple[str, Sequence[int]]] = SEGMENTS
) -> DataFrame:
    """Add a size band from 0 to 4 for vehicles, users, trips and distance."""
    return derive_columns(
        snapshots,
        **{
            name: size_band(column, bounds)
            for name, (column, bounds) in segments.items()
        },
    )


def with_admin_url(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Add the link to the account's page in the admin console."""
    return derive_columns(
        snapshots, admin_url=concat(lit(settings.admin_url_prefix), "sequence_id")
    )


def with_signup_calendar(snapshots: DataFrame) -> DataFrame:
    """Add the day, year and month of the signup, for dashboards to filter on."""
    return derive_columns(
        snapshots,
        signup_day="to_date(signup_date)",
        signup_year="year(signup_date)",
        signup_month_number="month(signup_date)",
        signup_month=month_label("signup_date"),
    )


def with_trailing_activity(
    snapshots: DataFrame,
    measures: Mapping[str, tuple[str, Sequence[int]]] = TRAILING_MEASURES,
    key: str = "company_code",
) -> DataFrame:
    """Add ``<measure>_<n>d``: a running total minus its value exactly n days earlier, null without that day.

    This also works on the stored daily company table, with ``key="company_seq"``.
    """
    by_day = Window.partitionBy(key).orderBy("_day")
    growth = {
        f"{name}_{days}d": col(total)
        - F.max(total).over(by_day.rangeBetween(-days, -days))
        for name, (total, periods) in measures.items()
        for days in periods
    }
    return derive_columns(
        derive_columns(snapshots, _day="unix_date(snapshot_date)"), **growth
    ).drop("_day")


def summarize_lifecycle(planned: DataFrame, *latest_columns: str) -> DataFrame:
    """One row per account: when it first used the app, paid and churned, and how long each took.

    ``planned`` comes from ``with_plan``. ``latest_columns`` are taken along from the account's newest row.
    """
    newest = ("signup_date", "first_trip_date_start", *latest_columns)
    from_newest_row = {name: f"max_by({name}, snapshot_date)" for name in newest}
    return _with_lifecycle_spans(
        planned.groupBy("company_code").agg(
            *alias_columns(**_FIRST_SEEN_AGGS, **from_newest_row)
        )
    )


def with_lifecycle(planned: DataFrame) -> DataFrame:
    """Add the columns of ``lifecycle`` to every daily row, later days of the account included."""
    whole_history = account_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_seen = {
        name: expr(aggregate).over(whole_history)
        for name, aggregate in _FIRST_SEEN_AGGS.items()
    }
    return _with_lifecycle_spans(derive_columns(planned, **first_seen))


def _with_lifecycle_spans(rows: DataFrame) -> DataFrame:
    churned_first = expr("coalesce(churn_date < to_date(first_trip_date_start), true)")
    return derive_columns(
        rows,
        days_to_app_login="datediff(first_app_login_date, first_signup)",
        days_to_paid="datediff(first_paid_date, first_signup)",
        days_to_churn="datediff(churn_date, signup_date)",
        churn_before_activation=when(isnotnull("churn_date"), churned_first),
    )


def build_daily_view(
    snapshots: DataFrame, overrides: DataFrame, settings: Settings
) -> DataFrame:
    """Every derived column on every account and day: the wide table that dashboards filter."""
    judged = with_status(
        names.with_pushdown_safe_name(snapshots), overrides, settings
    ).drop("folded_name")
    return _with_descriptive_columns(with_lifecycle(with_usage(judged)), settings)


def with_daily_columns(
    chosen: DataFrame, snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """Add the rest of ``daily_view`` to rows that were chosen from the snapshots and carry their status.

    What needs an account's other days is joined on as an aggregate. Catalyst drops such a join when nobody
    reads its columns, so a question about one day then scans only that day.
    """
    key = ["company_code", "snapshot_date"]
    first_seen = (
        with_plan(snapshots)
        .groupBy("company_code")
        .agg(*alias_columns(**_FIRST_SEEN_AGGS))
    )
    driven = (
        _with_distance_delta(snapshots)
        .groupBy(*key)
        .agg(*alias_columns(distance_delta="max(distance_delta)"))
    )
    rows = chosen.join(first_seen, "company_code", "left").join(driven, key, "left")
    return _with_descriptive_columns(
        _with_lifecycle_spans(_with_usage_measures(rows)), settings
    )


def _with_descriptive_columns(measured: DataFrame, settings: Settings) -> DataFrame:
    return derive_columns(
        with_attribution(
            with_admin_url(with_signup_calendar(with_contract(measured)), settings)
        ),
        is_latest="snapshot_date = last_seen_date",
        paid_flag=to_int_flag("is_paid"),
        prepaid_flag=to_int_flag("is_prepaid"),
        churn_before_activation_flag=to_int_flag("churn_before_activation"),
    )


def build_legacy_view(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Yearly snapshots under the rules of their time, so that figures published then can be reproduced.

    Those rules kept bank transfers apart, divided the whole distance among users, and looked for test
    keywords in names as written.
    """
    whole_history = Window.partitionBy("company_code")
    first_seen = {
        name: expr(_FIRST_SEEN_AGGS[name]).over(whole_history)
        for name in ("first_signup", "first_app_login_date")
    }
    described = with_segments(
        with_attribution(with_usage(with_admin_url(snapshots, settings)))
    )
    keywords = settings.test_keywords
    return derive_columns(
        derive_columns(described, **first_seen),
        days_to_app_login="datediff(first_app_login_date, first_signup)",
        subscribe_status=billing.subscribe_status(bank_transfer="transfer"),
        contract_term=billing.contract_term(transfers_are_yearly=False),
        avg_distance_per_user="try_divide(total_distance, user_count)",
        is_test=names.has_test_keyword("company_name", keywords)
        | names.has_test_keyword("company_code", keywords),
    )

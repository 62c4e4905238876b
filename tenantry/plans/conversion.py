"""Trial starts, first payments and account expansion, derived from daily snapshots and the payment ledger."""

from __future__ import annotations

from collections.abc import Mapping, Set
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    create_map,
    explode,
    lit,
    when,
)

from tenantry.functions.billing import BANK_TRANSFER
from tenantry.functions.columns import (
    derive_columns,
    first_match,
    is_true,
    alias_columns,
)
from tenantry.functions.dates import in_date_range, parse_date, week_start
from tenantry.functions.numbers import parse_integer
from tenantry.functions.text import contains_any, is_blank
from tenantry.plans.accounts import with_plan, with_previous_values
from tenantry.plans.identity import with_identity
from tenantry.settings import Settings

# Partners bundle the service and pay by bank transfer within this many days, including the signup day.
BUNDLED_WITHIN_DAYS = 2


def repair_plan_history(
    snapshots: DataFrame, test_accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return daily trial and paid states, excluding test accounts and days with known bad data.

    During trial flag outages, paid status is inferred from these rules: trials run only on the premium plan, are never
    paid by bank transfer, and end after ``trial_days``.
    """
    in_period = in_date_range(
        "snapshot_date", settings.recent_feed_start, settings.report_date
    )
    valid_snapshots = snapshots.where(
        in_period & ~col("snapshot_date").isin(*settings.skipped_days)
    )
    outage_rules = [
        (in_date_range("snapshot_date", start, end), True)
        for start, end in settings.trial_flag_outages
    ]
    enriched = derive_columns(
        valid_snapshots.join(test_accounts, "company_code", "left_anti"),
        is_estimated=first_match(outage_rules, False),
        plan="upper(pricing_plan)",
        age="datediff(snapshot_date, signup_date) + 1",
        by_transfer=col("contract_type").startswith(BANK_TRANSFER),
    )
    cannot_be_trial = f"plan = 'PLUS' OR by_transfer OR age > {settings.trial_days}"
    not_in_trial = f"if(is_estimated, {cannot_be_trial}, is_trial_active IS NOT TRUE)"
    return enriched.select(
        "snapshot_date",
        "company_code",
        "is_estimated",
        *alias_columns(
            in_trial="if(is_estimated, NULL, is_trial_active IS TRUE)",
            is_paid=f"(plan IN ('PLUS', 'PREMIUM') AND {not_in_trial}) IS TRUE",
            instant_bank=f"(by_transfer AND age <= {BUNDLED_WITHIN_DAYS}) IS TRUE",
            vehicles="coalesce(vehicle_count, 0)",
        ),
    )


def first_trial_and_payment(history: DataFrame, obs_starts: Set[date]) -> DataFrame:
    """Find the first trial and first payment in the repaired history, per observation start and account.

    A state already present on the observation start date is left-censored and does not count as an event. A payment
    is ``bundled`` if a partner pays from the account's first snapshot, and a ``conversion`` otherwise.
    """
    observed = history.withColumn("obs_start", explode(lit(sorted(obs_starts)))).where(
        "snapshot_date >= obs_start"
    )
    daily_states = derive_columns(
        observed,
        trial_day="if(in_trial, snapshot_date, NULL)",
        paid_day="if(is_paid, snapshot_date, NULL)",
    )
    first_events = daily_states.groupBy("obs_start", "company_code").agg(
        *alias_columns(
            first_seen="min(snapshot_date)",
            trial_day="min(trial_day)",
            trial_fleet="min_by(vehicles, trial_day)",
            paid_day="min(paid_day)",
            paid_fleet="min_by(vehicles, paid_day)",
            instant_bank="min_by(instant_bank, paid_day)",
        )
    )
    payment_kind = "if(paid_day = first_seen AND instant_bank, 'bundled', 'conversion')"
    return first_events.select(
        "obs_start",
        "company_code",
        *alias_columns(
            trial_date="if(trial_day > obs_start, trial_day, NULL)",
            trial_vehicles="if(trial_day > obs_start, trial_fleet, NULL)",
            paid_kind=f"if(paid_day > obs_start, {payment_kind}, NULL)",
            paid_date="if(paid_day > obs_start, paid_day, NULL)",
            paid_vehicles="if(paid_day > obs_start, paid_fleet, NULL)",
        ),
    )


def conversions_by_scope(
    history: DataFrame, obs_starts: Mapping[str, date]
) -> DataFrame:
    """Compute ``first_trial_and_payment`` per named ``scope``, moving bundled payment dates to ``bundled_date``."""
    first_events = first_trial_and_payment(history, set(obs_starts.values()))
    scopes = array(
        *(when(col("obs_start") == start, scope) for scope, start in obs_starts.items())
    )
    return derive_columns(
        first_events.withColumn("scope", explode(array_compact(scopes))),
        paid_date="if(paid_kind = 'conversion', paid_date, NULL)",
        bundled_date="if(paid_kind = 'bundled', paid_date, NULL)",
    ).drop("obs_start", "paid_kind")


def new_payments(
    snapshots: DataFrame, start_date: date, end_date: date, settings: Settings
) -> DataFrame:
    """Return paid snapshots in the date range whose previous snapshot is unpaid or missing.

    The lookback extends only to the day before ``start_date``.
    """
    daily_states = with_plan(
        snapshots.where(
            in_date_range("snapshot_date", start_date - timedelta(days=1), end_date)
        )
    )
    newly_paid = with_previous_values(daily_states, "is_paid", "plan_detail").where(
        "is_paid AND previous_is_paid IS NOT TRUE"
    )
    return with_identity(
        newly_paid.where(col("snapshot_date") >= start_date), settings
    ).selectExpr(
        "snapshot_date",
        "company_code",
        "plan_detail",
        "previous_date",
        "coalesce(previous_plan_detail, 'none') AS previous_plan",
        "license_count",
        "vehicle_count",
        "datediff(snapshot_date, signup_date) AS days_since_signup",
        "is_test",
    )


def daily_changes(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Detect day-over-day transitions to paid and vehicle count changes in paid accounts, excluding test accounts."""
    daily_states = with_plan(
        snapshots.where(
            in_date_range(
                "snapshot_date", settings.full_feed_start, settings.report_date
            )
        )
    )
    changes = (
        with_previous_values(
            derive_columns(daily_states, vehicles="coalesce(vehicle_count, 0)"),
            "is_paid",
            "vehicles",
        )
        .where("datediff(snapshot_date, previous_date) = 1 AND is_paid")
        .where("NOT previous_is_paid OR vehicles != previous_vehicles")
    )
    # Normalize names after filtering, since few rows change.
    non_test_changes = with_identity(changes, settings).where("NOT is_test")
    return non_test_changes.selectExpr(
        "snapshot_date",
        "company_code",
        "if(previous_is_paid, 'vehicles', 'new_paid') AS change_type",
        "vehicles",
        "if(previous_is_paid, vehicles - previous_vehicles, 0) AS vehicle_delta",
    )


def first_paid_changes(changes: DataFrame) -> DataFrame:
    """Return ``paid_date`` and ``paid_vehicles`` for each account's first transition to paid in ``daily_changes``."""
    return (
        changes.where("change_type = 'new_paid'")
        .groupBy("company_code")
        .agg(
            *alias_columns(
                paid_date="min(snapshot_date)",
                paid_vehicles="min_by(vehicles, snapshot_date)",
            )
        )
    )


def weekly_expansion(changes: DataFrame) -> DataFrame:
    """Aggregate first payments and paid accounts' gross vehicle additions and removals by week."""
    first_paid_date = "min(if(change_type = 'new_paid', snapshot_date, NULL)) OVER (PARTITION BY company_code)"
    return (
        derive_columns(changes, is_first_payment=f"snapshot_date = {first_paid_date}")
        .groupBy(week_start("snapshot_date").alias("week_start"))
        .agg(
            *alias_columns(
                first_paid_accounts="count_if(is_first_payment)",
                first_paid_vehicles="sum(if(is_first_payment, vehicles, 0))",
                growing_accounts="count(DISTINCT if(vehicle_delta > 0, company_code, NULL))",
                vehicles_added="sum(greatest(vehicle_delta, 0))",
                vehicles_removed="sum(greatest(-vehicle_delta, 0))",
            )
        )
    )


def validate_ledger(raw_ledger: DataFrame) -> DataFrame:
    """Parse ``paid_date``, ``paid_amount`` and ``vehicles``, and add a ``rejection`` reason for invalid lines."""

    def parse_numeric_column(column: str) -> Column:
        return when(is_blank(column), 0).otherwise(parse_integer(column))

    parsed = derive_columns(
        raw_ledger,
        paid_date=parse_date("pay_date"),
        paid_amount=parse_numeric_column("amount"),
        vehicles=parse_numeric_column("vehicle_count"),
    )
    rejection_reasons = {
        "paid_date": "bad date",
        "paid_amount": "bad amount",
        "vehicles": "bad vehicle count",
    }
    malformed_checks = (
        [("is_malformed", "malformed line")]
        if "is_malformed" in raw_ledger.columns
        else []
    )
    null_checks = [
        (f"{column} IS NULL", reason) for column, reason in rejection_reasons.items()
    ]
    return derive_columns(parsed, rejection=first_match(malformed_checks + null_checks))


def rejected_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Return the raw values and rejection reason for lines of a validated ledger that are excluded from reports."""
    return ledger.where("rejection IS NOT NULL").select(
        "line_no",
        "file_name",
        "rejection",
        "pay_date",
        "amount",
        "vehicle_count",
        "company_code",
    )


def covered_weeks(ledger: DataFrame) -> DataFrame:
    """Return the weeks with at least one valid line in a validated ledger, including cancelled payments."""
    return (
        ledger.where("rejection IS NULL")
        .select(week_start("paid_date").alias("week_start"))
        .distinct()
    )


def ledger_first_payments(
    ledger: DataFrame, test_accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return each non-test account's earliest completed, new and non-free payment in a validated ledger."""
    eligible = (
        ledger.where(
            "rejection IS NULL AND status = 'Complete' AND is_new = 'Y' AND company_code != ''"
        )
        .where("NOT pay_method <=> 'FREE' AND paid_amount != 0")
        .where(~is_true(contains_any("company_name", settings.test_keywords)))
    )
    earliest_payment = "min(struct(paid_date, coalesce(pay_time, '') AS pay_time, line_no, paid_amount, vehicles))"
    return (
        eligible.groupBy("company_code")
        .agg(*alias_columns(line=earliest_payment))
        .join(test_accounts, "company_code", "left_anti")
        .selectExpr(
            "company_code",
            "line.paid_date",
            "line.paid_amount AS amount",
            "line.vehicles",
            "line.line_no",
        )
    )


def reconcile_first_payments(
    inferred_payments: DataFrame,
    ledger_payments: DataFrame,
    weeks: DataFrame,
    accounts: DataFrame,
    max_ages: Mapping[str, int | None],
) -> DataFrame:
    """Reconcile each account's first payment per ``scope``. The ledger is the source of truth for the weeks it covers.

    ``inferred_payments`` has one row per scope and account, with nullable ``paid_date`` and ``paid_vehicles``; its
    other columns pass through. Payments inferred in any of ``weeks`` are discarded. An account with no remaining
    payment falls back to ``ledger_payments`` if it is in ``accounts`` and its age on the payment date does not exceed
    the scope's limit in ``max_ages``. ``origin`` identifies the source used, and is null if there is no payment.
    """
    # Safe to broadcast: one row per calendar week, regardless of ledger size.
    week_lookup = broadcast(weeks.selectExpr("week_start AS _week", "true AS _covered"))
    with_coverage = derive_columns(
        inferred_payments, _week=week_start("paid_date")
    ).join(week_lookup, "_week", "left")

    max_age_by_scope = create_map(
        *(
            literal
            for scope, age in max_ages.items()
            for literal in (lit(scope), lit(age).cast("int"))
        )
    )
    ledger_candidates = (
        ledger_payments.join(
            accounts.select("company_code", "signup_date"), "company_code"
        )
        .select("*", explode(max_age_by_scope).alias("scope", "max_age"))
        .where("max_age IS NULL OR datediff(paid_date, signup_date) + 1 <= max_age")
        .selectExpr(
            "scope",
            "company_code",
            "paid_date AS _booked_date",
            "vehicles AS _booked_vehicles",
        )
    )
    use_inferred = "paid_date IS NOT NULL AND _covered IS NULL"
    return derive_columns(
        with_coverage.join(ledger_candidates, ["scope", "company_code"], "full"),
        origin=f"CASE WHEN {use_inferred} THEN 'snapshot' WHEN _booked_date IS NOT NULL THEN 'ledger' END",
        paid_date=f"if({use_inferred}, paid_date, _booked_date)",
        paid_vehicles=f"if({use_inferred}, paid_vehicles, _booked_vehicles)",
    ).drop("_week", "_covered", "_booked_date", "_booked_vehicles")

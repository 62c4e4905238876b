"""Business rules for plans, contracts and payments. Expressions reference columns by their stored names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, upper

from tenantry.functions.columns import first_match
from tenantry.functions.text import trim

# Korean keywords in the feed's contract fields: "bank account" and "free of charge".
BANK_TRANSFER = "계좌"
FREE_OF_CHARGE = "무료"

PAID_PLANS = ("plus", "premium")
# Plan names, keyed by the level used in the operational tables.
PLAN_LEVELS = {1: "free", 2: "plus", 3: "premium"}

# Contract types, grouped by payment attempt type.
ATTEMPT_TYPES = {
    "renewal": ("SCHEDULE", "RENEW", "RETRY", "AGAIN"),
    "expansion": ("UPGRADE", "CHANGE", "addCar", "add"),
    "conversion": ("OFFICIAL",),
}
# Scheduled charge results, keyed by status code.
CHARGE_RESULTS = {"R": "reserved", "Y": "success", "C": "cancel", "E": "fail"}


def plan_detail() -> Column:
    """Classify a snapshot row's plan as free, trial, plus or premium.

    The trial flag stays set on abandoned free accounts, so the free plan is checked first.
    """
    # Fast path: nearly all values are already clean, and trimming Unicode whitespace is expensive.
    clean_plan = expr(
        "if(pricing_plan IN ('FREE', 'PLUS', 'PREMIUM'), pricing_plan, NULL)"
    )
    plan = coalesce(clean_plan, upper(trim("pricing_plan")))
    is_free = isnull("pricing_plan") | (plan == "FREE")
    return first_match(
        [(is_free, "free"), ("is_trial_active", "trial"), (plan == "PLUS", "plus")],
        "premium",
    )


def subscribe_status(bank_transfer: str = "unsubscribe") -> Column:
    """Return the auto-renewal status, using the ``bank_transfer`` label for contracts paid by bank transfer."""
    contract_type = col("contract_type")
    status_by_keyword = {
        "O": "subscribe",
        "X": "unsubscribe",
        BANK_TRANSFER: bank_transfer,
    }
    return first_match(
        (contract_type.contains(keyword), status)
        for keyword, status in status_by_keyword.items()
    )


def contract_term(transfers_are_yearly: bool = True) -> Column:
    """Classify the contract term as trial, year, month or free. It does not determine whether an account is paying."""
    period = col("contract_period")
    term_by_keyword = {FREE_OF_CHARGE: "trial", "12": "year", "1": "month"}
    rules = [
        (period.contains(keyword), term) for keyword, term in term_by_keyword.items()
    ]
    if transfers_are_yearly:
        rules.append((col("contract_type").contains(BANK_TRANSFER), "year"))
    return first_match(rules, "free")


def plan_name_sql(level_expr: str) -> str:
    """Build a SQL expression that maps a plan level to its name, or to null if the level is unknown."""
    when_clauses = " ".join(
        f"WHEN {level} THEN '{name}'" for level, name in PLAN_LEVELS.items()
    )
    return f"CASE {level_expr} {when_clauses} END"


def plan_name() -> Column:
    """Map ``plan_level`` to its plan name."""
    return expr(plan_name_sql("plan_level"))


def payment_result() -> Column:
    """Classify the payment outcome. A fully or partially refunded payment never counts as a success."""
    rules = [
        ("state = 'Cancel'", "cancel"),
        ("refund_amount > 0", "refund"),
        ("state = 'Complete'", "success"),
    ]
    return first_match(rules, "pending")


def payment_attempt_type() -> Column:
    """Classify a payment attempt as renewal, expansion, conversion or other."""
    contract_type = col("contract_type")
    return first_match(
        [
            (contract_type.isin(*types), attempt)
            for attempt, types in ATTEMPT_TYPES.items()
        ],
        "other",
    )


def net_amount() -> Column:
    """Return the payment amount net of refunds."""
    return expr("coalesce(amount, 0) - coalesce(refund_amount, 0)")


def charge_result() -> Column:
    """Map a scheduled charge's status code to its result, or to null if the code is unknown."""
    status = col("status")
    return first_match(
        (status == code, result) for code, result in CHARGE_RESULTS.items()
    )

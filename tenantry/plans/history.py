"""Each company's plan and contract over time, rebuilt from the landed change folders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnull, lag, lead, struct

from tenantry.functions import billing
from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.operators.joins import lookup_join, union_by_name
from tenantry.operators.versions import build_validity_periods

# Tracked pay state columns: a change to any of them creates a new history row.
CONTRACT_COLUMNS = (
    "license_count",
    "pay_method",
    "is_auto_pay",
    "is_trial_active",
    "contract_end_date",
)


def build_state_history(
    company_uploads: DataFrame, pay_state_uploads: DataFrame
) -> DataFrame:
    """Build one row per company and period of unchanged state, from ``valid_from`` to ``valid_to`` (exclusive).

    A ``dt`` partition contains the previous day's changes, so a period starts the day before ``dt``. Late-arriving
    rows take effect with their partition and are never applied retroactively. A company's periods are contiguous,
    and the last one is open-ended.
    """
    company_window = Window.partitionBy("company_seq").orderBy("dt")
    states = _reconstruct_states(company_uploads, pay_state_uploads)
    changes = derive_columns(states, _before=lag("state").over(company_window)).where(
        "NOT state <=> _before"
    )
    return changes.select(
        "company_seq",
        *alias_columns(
            valid_from="date_sub(dt, 1)",
            valid_to=date_sub(lead("dt").over(company_window), 1),
            plan_name="state.plan_name",
            previous_plan=lag("state.plan_name").over(company_window),
        ),
        *(f"state.{name}" for name in ("enabled_state", *CONTRACT_COLUMNS)),
    )


def get_states_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the history row in effect on ``as_of`` for each company known by that date."""
    return history.where(
        (col("valid_from") <= as_of) & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def _reconstruct_states(
    company_uploads: DataFrame, pay_state_uploads: DataFrame
) -> DataFrame:
    """Reconstruct each stored company's ``state`` after every ``dt`` partition that changed it or one of its pay states.

    An update can reassign a pay state to another company, making an older one current again. The latest change is
    therefore not enough: each date is resolved from all validity periods that cover it. Among a company's pay states
    with the same period, only the highest ID is kept, so the work is bounded by the number of dates rather than the
    number of pay states.
    """
    period_keys = ["company_seq", "from_dt", "until_dt"]
    company_periods = build_validity_periods(
        company_uploads, "company_seq", ["plan_level", "enabled_state"]
    ).select(
        *period_keys,
        struct(billing.plan_name().alias("plan_name"), "enabled_state").alias(
            "company"
        ),
    )
    contract_periods = (
        build_validity_periods(
            pay_state_uploads, "pay_state_id", ["company_seq", *CONTRACT_COLUMNS]
        )
        .groupBy(*period_keys)
        .agg(F.max(struct("pay_state_id", *CONTRACT_COLUMNS)).alias("contract"))
    )
    periods = union_by_name(company_periods, contract_periods)
    change_dates = periods.groupBy("company_seq").agg(
        *alias_columns(days="array_union(collect_set(from_dt), collect_set(until_dt))")
    )
    dates_in_period = "explode(filter(days, day -> day >= from_dt AND (until_dt IS NULL OR day < until_dt)))"
    state = struct("company.*", *(f"contract.{name}" for name in CONTRACT_COLUMNS))
    return (
        derive_columns(
            lookup_join(periods, change_dates, ["company_seq"], "inner"),
            dt=dates_in_period,
        )
        .groupBy("company_seq", "dt")
        .agg(*alias_columns(company="max(company)", contract="max(contract)"))
        .where("company IS NOT NULL")
        .select("company_seq", "dt", state.alias("state"))
    )

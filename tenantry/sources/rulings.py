"""Manual review decisions: account overrides and verdicts on account pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantry.functions.columns import alias_columns

OVERRIDE_VERDICTS = ("test", "exclude", "keep")


def filter_account_overrides(rulings_df: DataFrame) -> DataFrame:
    """Filter rulings to single-account overrides."""
    return rulings_df.where(col("verdict").isin(*OVERRIDE_VERDICTS))


def get_latest_overrides(rulings_df: DataFrame) -> DataFrame:
    """Return each account's latest ``override`` by line number, with its reason, decision date and reviewer."""
    fields = {
        "override": "verdict",
        "reason": "reason",
        "decided_on": "decided_on",
        "decided_by": "decided_by",
    }
    aggs = alias_columns(
        **{name: f"max_by({column}, line_no)" for name, column in fields.items()}
    )
    return (
        filter_account_overrides(rulings_df)
        .where("company_code IS NOT NULL")
        .groupBy("company_code")
        .agg(*aggs)
    )


def get_pair_verdicts(rulings_df: DataFrame) -> DataFrame:
    """Return account pair verdicts with the order-independent key (``low_code``, ``high_code``)."""
    return rulings_df.dropna(subset=["company_code", "prior_code"]).select(
        *alias_columns(
            low_code="least(company_code, prior_code)",
            high_code="greatest(company_code, prior_code)",
        ),
        "verdict",
    )

"""Sync the manually maintained list of account overrides to the override table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tenantry.functions.columns import alias_columns
from tenantry.scratch import materialize
from tenantry.sources.literals import create_literal_df
from tenantry.sources.rulings import filter_account_overrides, get_latest_overrides
from tenantry.sources.schemas import SIDE_TABLES
from tenantry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Overrides change published figures, so each one requires an account, a reason and a decision date.
_REQUIRED_FIELDS_CONDITION = (
    "company_code IS NOT NULL AND reason IS NOT NULL AND decided_on IS NOT NULL"
)


@dataclass(frozen=True)
class OverrideSyncResult:
    """The action that a sync applied to each account, and the input rows that failed validation."""

    actions: DataFrame
    rejected: DataFrame


def sync_overrides(
    warehouse: Warehouse, overrides: DataFrame | Sequence[Mapping[str, object]]
) -> OverrideSyncResult:
    """Sync the override table to ``overrides``: upsert the listed accounts and delete those no longer listed.

    ``overrides`` is an ``account_rulings`` DataFrame, or literal rows with ``company_code``, ``verdict``, ``reason``,
    ``decided_on`` and ``decided_by``. The last line for each account takes precedence.
    """
    if not isinstance(overrides, DataFrame):
        numbered_rows = [
            {**row, "line_no": line_no}
            for line_no, row in enumerate(overrides, start=1)
        ]
        overrides = create_literal_df(
            warehouse.spark, numbered_rows, SIDE_TABLES["account_rulings"]
        )
    rejected_df = filter_account_overrides(overrides).where(
        f"NOT ({_REQUIRED_FIELDS_CONDITION})"
    )
    if rejected_count := rejected_df.count():
        logger.warning(
            "%d override lines lack a code, a reason or a date and are ignored",
            rejected_count,
        )

    source_df = get_latest_overrides(overrides.where(_REQUIRED_FIELDS_CONDITION))
    if (target_df := warehouse.override_table.read()) is None:
        target_df = source_df.limit(0)
    joined_df = target_df.selectExpr("company_code", "override AS old_override").join(
        source_df, "company_code", "full"
    )
    action_expr = "CASE WHEN old_override IS NULL THEN 'insert' WHEN override IS NULL THEN 'delete' ELSE 'update' END"
    audit_columns = ("reason", "decided_on", "decided_by")
    action_columns = alias_columns(
        action=action_expr, old_override="old_override", new_override="override"
    )
    actions_df = materialize(
        joined_df.select("company_code", *action_columns, *audit_columns)
    )
    synced_df = actions_df.where("action != 'delete'").selectExpr(
        "company_code",
        "new_override AS override",
        *audit_columns,
        "current_timestamp() AS updated_at",
    )
    warehouse.override_table.replace(synced_df)
    return OverrideSyncResult(actions_df, rejected_df)

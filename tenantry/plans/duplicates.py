"""Deduplication of accounts that belong to the same company.

All reports share the same survivorship rules. Two or more paid accounts are considered intentional, so the whole
group is kept. With one paid account, that account and any active accounts are kept. With no paid accounts, only the
account with the highest usage is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tenantry.functions.columns import (
    as_column,
    derive_columns,
    first_match,
    alias_columns,
)
from tenantry.functions.text import null_if_empty
from tenantry.operators.joins import union_by_name
from tenantry.operators.running import (
    Scan,
    count,
    descending,
    max_measure,
    scan_groups,
    min_measure,
    with_group_totals,
)
from tenantry.settings import Settings

# Measures used to rank accounts by usage within a group, in priority order.
USAGE_MEASURES = ("vehicle_count", "trip_count_total", "total_distance", "user_count")
# Columns required by the survivorship rules, excluding the grouping keys.
RULE_COLUMNS = ("company_code", "is_paid", "trip_count_recent_2w", *USAGE_MEASURES)


def apply_survivorship_rules(
    accounts: DataFrame,
    keys: Sequence[str],
    settings: Settings,
    *partition_by: str,
    ranking: Scan | None = scan_groups,
) -> DataFrame:
    """Add ``group_size``, ``paid_accounts``, the ``is_kept`` flag and, if a ``ranking`` scan is given, ``keep_rank``.

    ``partition_by`` names the day or month columns; each partition is evaluated independently. ``is_kept`` is null
    when it depends on a null recent trip count. The flag needs only the top-ranked account rather than a full ranking,
    so one aggregation per group is enough when ``ranking`` is None.
    """
    order_by = [*map(descending, USAGE_MEASURES), "company_code"]
    totals = {"group_size": count(), "paid_accounts": count("is_paid")}
    if ranking:
        with_stats = ranking(
            accounts, keys, order_by, {"keep_rank": count()}, totals, per=partition_by
        )
        is_top_ranked = col("keep_rank") == 1
    else:
        keyed = derive_columns(
            accounts,
            _group=struct(*keys, *partition_by),
            _position=struct(*map(as_column, order_by)),
        )
        with_stats = with_group_totals(
            keyed, "_group", _first=min_measure("_position"), **totals
        )
        is_top_ranked = col("_position") == col("_first")
    is_paid_or_active = expr(
        f"is_paid OR trip_count_recent_2w >= {settings.active_trips_2w}"
    )
    rules = [
        ("paid_accounts = 0", is_top_ranked),
        ("paid_accounts = 1", is_paid_or_active),
    ]
    return derive_columns(with_stats, is_kept=first_match(rules, True)).drop(
        "_group", "_position", "_first"
    )


def flag_duplicates_by_name(
    accounts: DataFrame,
    settings: Settings,
    *partition_by: str,
    ranking: Scan | None = scan_groups,
) -> DataFrame:
    """Flag duplicates by ``name_norm`` in the output of ``with_status``. Manual overrides take precedence.

    All unnamed accounts form one group. Test and withdrawn accounts are included.
    """
    flagged = apply_survivorship_rules(
        accounts, ["name_norm"], settings, *partition_by, ranking=ranking
    )
    return derive_columns(
        derive_columns(flagged, is_kept="is_kept IS TRUE"),
        is_excluded="CASE manual_override WHEN 'exclude' THEN true WHEN 'keep' THEN false ELSE NOT is_kept END",
        is_duplicate_company="name_norm IS NOT NULL AND group_size > 1",
    )


def flag_duplicates_by_key(
    accounts: DataFrame,
    settings: Settings,
    *partition_by: str,
    ranking: Scan | None = scan_groups,
) -> DataFrame:
    """Flag duplicates by ``company_key`` within each snapshot date.

    ``accounts`` must include the plan columns. An account with a null key forms its own group and is kept.
    """
    keyed = derive_columns(
        accounts, _alone="if(company_key IS NULL, company_code, NULL)"
    )
    flagged = apply_survivorship_rules(
        keyed,
        ["company_key", "_alone"],
        settings,
        "snapshot_date",
        *partition_by,
        ranking=ranking,
    )
    return derive_columns(
        flagged.drop("_alone"),
        paid_accounts="if(company_key IS NULL, 0, paid_accounts)",
        is_excluded="NOT is_kept",
    )


def compare_dedup_rules(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Compare deduplication by company key and by name for one day's accounts, per ``key_source``.

    Each account is exploded to one row per rule, so one scan evaluates both rules and one aggregation computes both
    comparisons.
    """
    exploded = derive_columns(
        accounts,
        name_key=null_if_empty("name_norm"),
        on_name="explode(array(true, false))",
    )
    keyed = derive_columns(exploded, company_key="if(on_name, name_key, company_key)")
    flagged = flag_duplicates_by_key(keyed, settings, "on_name", ranking=None)
    with_both_keys = derive_columns(
        exploded.where("name_key IS NOT NULL AND number_norm IS NOT NULL"),
        shared="struct(on_name, if(on_name, name_key, number_norm))",
        other="if(on_name, number_norm, name_key)",
    )
    key_ranges = with_group_totals(
        with_both_keys, "shared", low=min_measure("other"), high=max_measure("other")
    )
    id_columns = ["company_code", "key_source", "on_name"]
    combined = union_by_name(
        flagged.select(*id_columns, "is_excluded"),
        key_ranges.select(*id_columns, "low", "high"),
    )
    per_account = combined.groupBy("company_code", "key_source").agg(
        *alias_columns(
            out_by_key="count_if(is_excluded AND NOT on_name) > 0",
            out_by_name="count_if(is_excluded AND on_name) > 0",
            numbers_differ="count_if(low < high AND on_name) > 0",
            names_differ="count_if(low < high AND NOT on_name) > 0",
        )
    )
    return per_account.groupBy("key_source").agg(
        *alias_columns(
            accounts="count(*)",
            excluded_by_key="count_if(out_by_key)",
            excluded_by_name="count_if(out_by_name)",
            restored="count_if(out_by_name AND NOT out_by_key)",
            newly_excluded="count_if(out_by_key AND NOT out_by_name)",
            same_name_other_number="count_if(numbers_differ)",
            same_number_other_name="count_if(names_differ)",
        )
    )

"""Resolve which version of each row is current after applying a change feed in order."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    expr,
    first,
    lead,
    lit,
    row_number,
    when,
)

from tenantry.functions.columns import derive_columns, alias_columns


class UpsertPolicy(Enum):
    """Determines when an incoming record overwrites the existing row."""

    # Overwrite only if ``updated_at`` is strictly greater; a null on either side keeps the existing row.
    NEWEST = "newest"
    # Never overwrite: the table is append-only.
    FIRST = "first"
    # Always overwrite.
    LAST = "last"


def select_upsert_candidates(
    deliveries: DataFrame,
    key: str,
    keep: UpsertPolicy,
    columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Reduce change records, ordered by ``source_dt``, to one insert candidate and one update candidate per key.

    ``standing`` is the row to insert if the key is new. ``challenger`` is the row to compare with an
    existing one. They differ only when the key's first record has a null version, since such a row
    can never be overwritten. Both are structs containing ``columns``.
    ``first_dt`` is the date of that first record.

    This replaces sequential per-folder upserts with one aggregation that has a map-side partial step. If the input
    is already partitioned by columns determined by the key, pass them as ``within`` to avoid another shuffle.
    """
    version_fields = ["updated_at AS _version"] if keep is UpsertPolicy.NEWEST else []
    arrival_sql = (
        "unix_date(source_dt)" if keep is UpsertPolicy.LAST else "-unix_date(source_dt)"
    )
    fields = ", ".join(
        [
            *version_fields,
            f"{arrival_sql} AS _arrival",
            *(f"`{name}`" for name in columns),
        ]
    )
    insert_candidate = update_candidate = "max(delivery)"
    if keep is UpsertPolicy.NEWEST:
        unversioned_sql = "max(if(delivery._version IS NULL, delivery, NULL))"
        insert_candidate = f"if({unversioned_sql}._arrival = max(delivery._arrival), {unversioned_sql}, {update_candidate})"
    packed_df = deliveries.selectExpr(
        key, *within, "source_dt", f"struct({fields}) AS delivery"
    )
    aggregates = alias_columns(
        standing=insert_candidate,
        challenger=update_candidate,
        first_dt="min(source_dt)",
    )
    return packed_df.groupBy(key, *within).agg(*aggregates)


def current_rows(
    deliveries: DataFrame,
    key: str,
    keep: UpsertPolicy = UpsertPolicy.NEWEST,
    columns: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the current row per key, as if all change records were upserted into an empty table.

    Catalyst cannot prune fields inside the aggregated struct, so specify the required ``columns``.
    """
    value_columns = [
        name for name in columns or deliveries.columns if name not in (key, *within)
    ]
    candidates = select_upsert_candidates(deliveries, key, keep, value_columns, within)
    return candidates.selectExpr(
        key, *within, *(f"standing.`{name}`" for name in value_columns)
    )


def current_rows_in_place(
    deliveries: DataFrame, key: str, keep: UpsertPolicy, within: Sequence[str]
) -> DataFrame:
    """Compute ``current_rows`` for input already partitioned by ``within``. Each key must fit in a single task.

    There is no shuffle for an aggregation to shrink, so rows are selected by rank instead of packed into structs.
    """
    version_order = [desc("updated_at")] if keep is UpsertPolicy.NEWEST else []
    arrival_order = (
        desc("source_dt") if keep is UpsertPolicy.LAST else asc_nulls_last("source_dt")
    )
    tie_breakers = [
        desc(name) for name in deliveries.columns if name not in (key, *within)
    ]
    rank_window = Window.partitionBy(key, *within).orderBy(
        *version_order, arrival_order, *tie_breakers
    )
    target_rank = lit(1)
    if keep is UpsertPolicy.NEWEST:
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first_unversioned_dt = expr(
            "min(if(updated_at IS NULL, source_dt, NULL))"
        ).over(full_window)
        first_unversioned_rank = count("updated_at").over(full_window) + 1
        target_rank = when(
            first_unversioned_dt == F.min("source_dt").over(full_window),
            first_unversioned_rank,
        ).otherwise(1)
    return (
        derive_columns(
            deliveries, _stands=row_number().over(rank_window) == target_rank
        )
        .where("_stands")
        .drop("_stands")
    )


def build_validity_periods(
    uploads: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history for every version that was current at some point under ``UpsertPolicy.NEWEST``.

    ``from_dt`` is the version's folder date, and ``until_dt`` is that of its replacement, or null. After
    deduplication a key has one row per folder, so every key fits in a single task.
    """
    history_window = Window.partitionBy(key).orderBy("dt")
    deliveries = derive_columns(
        uploads.select(key, "dt", "updated_at", *columns).distinct(),
        _is_first=row_number().over(history_window) == 1,
        _first_version=first("updated_at").over(history_window),
        _stored_version=F.max("updated_at").over(
            history_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    applied_df = deliveries.where(
        "_is_first OR (_first_version IS NOT NULL AND updated_at > _stored_version)"
    )
    return applied_df.select(
        key,
        *columns,
        *alias_columns(from_dt="dt", until_dt=lead("dt").over(history_window)),
    )

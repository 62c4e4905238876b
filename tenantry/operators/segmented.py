"""Exact ranks, running aggregates and group totals using one source scan and one sort.

Rows are ordered globally by group and position, then split into near-equal ranges that are assigned to partitions
round-robin. A skewed group with a third of the rows is therefore spread across all partitions. At most one group spans
each range boundary, and only those groups need a carry from their other segments. The rest are computed locally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, struct

from tenantry.functions.columns import Expr, as_column, derive_columns, alias_columns
from tenantry.operators.running import (
    Measure,
    compute_slice_carries,
    combine_with_carry,
    with_slice_number,
)
from tenantry.operators.sizing import get_shuffle_partitions
from tenantry.scratch import materialize_and_observe

_RANGES_PER_TASK = 4
# Range boundaries are quantiles of a hash-based sample with about this many rows per range.
_SAMPLES_PER_RANGE = 16


def scan_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Expr],
    running: Mapping[str, Measure],
    totals: Mapping[str, Measure] | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the same result as ``running.scan_groups``, for jobs and reports. Pass only the required columns.

    The input is eagerly materialized once. Range boundaries depend only on the row values, so a task retried
    after executor loss assigns every row to the same range.
    """
    totals = totals or {}
    num_partitions = get_shuffle_partitions(rows)
    num_ranges = _RANGES_PER_TASK * num_partitions
    materialized_df, row_count = materialize_and_observe(rows, "count(*)")
    positioned_df = derive_columns(
        materialized_df,
        _group=struct(*keys, *per),
        _position=struct(*map(as_column, order)),
    )
    # A hash prefix lets the binary search and the sort resolve most comparisons on a single number.
    keyed_df = derive_columns(
        derive_columns(positioned_df, _hash="xxhash64(_group)"),
        _key="struct(_hash, _group, _position)",
    )
    sliced_df = with_slice_number(
        derive_columns(
            keyed_df, _cuts=_compute_range_boundaries(keyed_df, row_count, num_ranges)
        ),
        "_key",
        num_ranges - 1,
    )

    boundary_groups = sliced_df.where(
        "get(_cuts, _slice - 1)._group = _group OR get(_cuts, _slice)._group = _group"
    )
    # Safe to broadcast: at most two rows per range, for its first and last groups.
    carries = broadcast(
        compute_slice_carries(boundary_groups, ["_group"], running, totals)
    )
    partitioned_df = sliced_df.drop("_cuts", "_key").repartitionById(
        num_partitions, "_slice"
    )
    segment_window = Window.partitionBy("_hash", "_group", "_slice").orderBy(
        "_position"
    )
    measures = combine_with_carry(segment_window, running, totals)
    result_df = derive_columns(
        partitioned_df.join(carries, ["_group", "_slice"], "left"), **measures
    )
    return result_df.drop("_group", "_position", "_hash", "_slice", "_carry")


def _compute_range_boundaries(
    keyed_df: DataFrame, row_count: int, num_ranges: int
) -> Column:
    """Return a scalar subquery with the sorted start keys of all ranges except the first."""
    sample_interval = max(1, row_count // (_SAMPLES_PER_RANGE * num_ranges))
    sample_df = keyed_df.where(f"xxhash64(_key) % {sample_interval} = 0").agg(
        *alias_columns(sample="sort_array(collect_set(_key))")
    )
    quantiles_sql = f"transform(sequence(1L, {num_ranges - 1}), edge -> get(sample, int(edge * size(sample) div {num_ranges})))"
    return sample_df.selectExpr(quantiles_sql).scalar()

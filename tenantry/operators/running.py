"""Exact ranks, running aggregates and group totals for large or skewed groups.

A window function sorts each group in a single task, which fails when a placeholder name or one large company has a
third of the rows. This module splits groups into ordered slices at hash-sampled boundaries, scans each slice
independently, and combines the result with a carry: the aggregate of the preceding slices. The plan is lazy, as views
require, and independent of data size. Jobs and reports use ``segmented.scan_segments``, which reads its source once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    struct,
    xxhash64,
    zeroifnull,
)

from tenantry.functions.columns import (
    Expr,
    as_column,
    derive_columns,
    to_int_flag,
    alias_columns,
)
from tenantry.operators.joins import lookup_join
from tenantry.operators.ranking import top_n_per_key
from tenantry.operators.sizing import get_shuffle_partitions

# Average number of rows per sampled slice boundary. Sampling is capped at a few slices per task.
ROWS_PER_CUT = 256
# The largest window group limit that Spark applies before the shuffle.
_MAX_BOUNDARIES = 1000

# Either ``scan_groups`` or ``segmented.scan_segments``, which share a signature.
Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be combined."""

    value: Expr
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def column(self) -> Column:
        """Return the aggregate expression over ``value``."""
        return self.aggregate(as_column(self.value))


def total(value: Expr) -> Measure:
    """Return a measure that sums ``value``, which must not be null."""
    return Measure(value, F.sum, lambda partial, carry: partial + zeroifnull(carry))


def count(condition: Expr = "true") -> Measure:
    """Return a measure that counts rows matching ``condition``. A running ``count()`` gives the row number."""
    return total(to_int_flag(condition))


def min_measure(value: Expr) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(value, F.min, least)


def max_measure(value: Expr) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(value, F.max, greatest)


def descending(column: str) -> str:
    """Return a SQL sort key that orders an integer column descending, with nulls last."""
    return f"struct({column} IS NULL, ~{column})"


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Expr],
    running: Mapping[str, Measure],
    totals: Mapping[str, Measure] | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add per-group measures: ``running`` up to and including the current row, ``totals`` over the whole group.

    Null keys are grouped like any other value. ``per`` lists additional keys, such as the date, whose filters should
    be pushed down to the scans. ``order`` is ascending and should end with a unique tie-breaker so that ties can be
    split across slices. The input appears four times in the plan, three of them pruned to a few columns.

    The input is shuffled only once: all groups with the same ``per`` value share a fixed number of boundaries, so
    boundaries and carries are broadcast. Use ``per`` only for keys like periods, whose cardinality does not grow
    with the row count.
    """
    totals = totals or {}
    keyed_df = derive_columns(
        rows, _group=struct(*keys), _position=struct(*map(as_column, order))
    )
    # Catalyst propagates a filter across only one join, so the boundaries get their own aliases of the filter columns.
    echoes = {f"_cut_{name}": name for name in per}
    sliced_df = _with_slices(keyed_df, per, echoes)
    group_keys = ["_group", *per, *echoes]
    carries = compute_slice_carries(
        sliced_df.where("_cuts IS NOT NULL"), group_keys, running, totals
    )
    joined_df = derive_columns(sliced_df, **echoes).join(
        broadcast(carries), [*group_keys, "_slice"], "left"
    )
    measures = combine_with_carry(
        Window.partitionBy(*group_keys, "_slice").orderBy("_position"), running, totals
    )
    return derive_columns(joined_df, **measures).drop(
        "_group", "_position", "_cuts", "_slice", "_carry", *echoes
    )


def with_group_totals(rows: DataFrame, key: str, **totals: Measure) -> DataFrame:
    """Add measures aggregated over all rows with the same non-null key."""
    totals_df = rows.groupBy(key).agg(
        *(measure.column().alias(name) for name, measure in totals.items())
    )
    return lookup_join(rows, totals_df, [key])


def _with_slices(
    keyed_df: DataFrame, per: Sequence[str], echoes: Mapping[str, str]
) -> DataFrame:
    """Add the group's sorted boundaries as ``_cuts`` and the row's slice index as ``_slice``."""
    max_boundaries = min(4 * get_shuffle_partitions(keyed_df) - 1, _MAX_BOUNDARIES)
    group_keys = ["_group", *per]
    hash_order = ["_lot", "_group", "_position"]
    hashed_df = keyed_df.select(
        *group_keys, "_position", xxhash64("_group", "_position").alias("_lot")
    )
    sample_df = hashed_df.where(col("_lot") % ROWS_PER_CUT == 0)
    capped_df = (
        top_n_per_key(sample_df, per, hash_order, max_boundaries)
        if per
        else sample_df.orderBy(*hash_order).limit(max_boundaries)
    )
    boundaries = derive_columns(
        capped_df.groupBy(*group_keys).agg(
            *alias_columns(_cuts="sort_array(collect_list(_position))")
        ),
        **echoes,
    )
    return with_slice_number(
        keyed_df.join(broadcast(boundaries), group_keys, "left"),
        "_position",
        max_boundaries,
    )


def with_slice_number(rows: DataFrame, value: str, max_boundaries: int) -> DataFrame:
    """Add ``_slice``, the number of boundaries in ``_cuts`` that are less than or equal to ``value``.

    ``_cuts`` must be sorted and contain at most ``max_boundaries`` elements.
    """
    # Unroll the binary search so that it stays in generated code.
    search_df = derive_columns(rows, _slice="0")
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        search_df = derive_columns(
            search_df,
            _slice=f"_slice + if(get(_cuts, _slice + {step - 1}) <= {value}, {step}, 0)",
        )
    # A generator stops Catalyst from inlining the steps into a filter or join key, which doubles its size at each step.
    return derive_columns(search_df, _slice="explode(array(_slice))")


def combine_with_carry(
    slice_window: WindowSpec,
    running: Mapping[str, Measure],
    totals: Mapping[str, Measure],
) -> dict[str, Column]:
    """Return an expression for each measure over the row's slice, combined with ``_carry`` where present."""
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = col("_carry")
    return {
        **{
            name: measure.combine(measure.column().over(running_window), carry[name])
            for name, measure in running.items()
        },
        **{
            name: coalesce(carry[name], measure.column().over(full_window))
            for name, measure in totals.items()
        },
    }


def compute_slice_carries(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    running: Mapping[str, Measure],
    totals: Mapping[str, Measure],
) -> DataFrame:
    """Compute each slice's ``_carry``: ``running`` over the preceding slices and ``totals`` over the whole group."""
    measures = {**running, **totals}
    slice_totals = sliced_df.groupBy(*group_keys, "_slice").agg(
        *(measures[name].column().alias(name) for name in measures)
    )
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = struct(
        *(
            measure.aggregate(col(name)).over(preceding_window).alias(name)
            for name, measure in running.items()
        ),
        *(
            measure.aggregate(col(name)).over(full_window).alias(name)
            for name, measure in totals.items()
        ),
    )
    return slice_totals.select(*group_keys, "_slice", carry.alias("_carry"))

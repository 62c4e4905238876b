"""Split documents into contiguous shards of roughly equal byte size using only built-in Spark functions.

Rows are globally ordered by range partitioning. Each partition computes a running sum of row sizes and adds the
total of the preceding partitions, giving every row its global byte offset without any task reading all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.llm.batches import doc_id
from tenantry.operators.running import max_measure, min_measure, with_group_totals
from tenantry.operators.sizing import get_shuffle_partitions
from tenantry.scratch import materialize

# Bytes per record in addition to the text: an id and a length.
RECORD_OVERHEAD = 16
BLOCK_BYTES = 2**28


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    payload: Column | None = None,
    slack_percent: int = 1,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard``, in-shard ``slot`` and ``byte_offset``, and any ``payload``.

    Rows are ordered by text hash and then id, which mixes sources and groups identical texts together. Each shard
    boundary snaps from its target offset to the nearest group boundary if that is within ``slack_percent`` of the
    target shard size, and otherwise to the nearest row boundary. A boundary is therefore off by at most the slack
    or half a document, and identical texts share a shard unless their combined size exceeds twice the slack.

    Null text counts as zero bytes, and long texts are never split. Every row gets its own slot, including
    duplicates and rows with a null id. If there are fewer rows than shards, some shards are empty. Empty input
    returns an empty DataFrame.
    """
    if num_shards < 1 or not 0 <= slack_percent <= 50:
        raise ValueError(
            "There must be at least one shard, and a slack of at most half a shard"
        )
    text = coalesce(col("text").cast("string"), lit(""))
    payload_cols = {} if payload is None else {"payload": payload}
    record_size = octet_length(text).cast("long") + RECORD_OVERHEAD
    # Assign row ids before materializing so that a retried task sends each row to the same range partition.
    columns = alias_columns(
        doc_id=doc_id(),
        size=record_size,
        digest=xxhash64(text),
        row=monotonically_increasing_id(),
        **payload_cols,
    )
    offsets_df = materialize(_with_global_offsets(materialize(docs.select(*columns))))
    group_bounds_df = with_group_totals(
        offsets_df,
        "digest",
        group_start=min_measure("start"),
        group_end=max_measure("start + size"),
    )
    assignments_df = materialize(
        derive_columns(group_bounds_df, shard=_shard_id_sql(num_shards, slack_percent))
    )
    # One row per shard, so this is small enough to broadcast.
    shard_starts_df = assignments_df.groupBy("shard").agg(
        *alias_columns(first_row="min(position)", first_byte="min(start)")
    )
    shard_offset_cols = alias_columns(
        slot="position - first_row", byte_offset="start - first_byte"
    )
    return assignments_df.join(broadcast(shard_starts_df), "shard").select(
        "doc_id", "size", "shard", *shard_offset_cols, *payload_cols
    )


def write_shards(
    docs: DataFrame, num_shards: int, out_dir: str, block_bytes: int = BLOCK_BYTES
) -> None:
    """Write each ``slot`` and full ``document`` to ``out_dir/shard=N``. Files sorted by name are in slot order.

    Output is range partitioned into blocks of ``block_bytes``, so a large shard is spread across tasks and a small
    shard is a single file. ``assign_shards`` shuffles only sizes and hashes; the documents are joined to their
    assignments afterwards.
    """
    indexed_df = materialize(
        docs.select(
            *alias_columns(row=monotonically_increasing_id(), document=struct("*"))
        )
    )
    assignments_df = assign_shards(
        indexed_df.select("row", "document.doc_id", "document.text"),
        num_shards,
        col("row"),
    )
    blocks_df = assignments_df.selectExpr(
        "payload AS row", "shard", "slot", f"byte_offset div {block_bytes} AS block"
    )
    partitioned_df = indexed_df.join(blocks_df, "row").repartitionByRange(
        get_shuffle_partitions(docs), "shard", "block"
    )
    sorted_df = partitioned_df.select("shard", "slot", "document").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(out_dir)


def _shard_id_sql(num_shards: int, slack_percent: int) -> str:
    """Build the SQL for a row's shard id: the number of target boundaries at or before its byte midpoint.

    The midpoint is first clamped to at least the slack from both ends of its group (or to the centre of a small
    group), so a target within the slack of either end does not split the group. Offsets are scaled to integers
    such that one shard spans ``200 * total`` units.
    """

    def scaled_midpoint_sql(start: str, end: str) -> str:
        return f"cast({start} + {end} AS decimal(38)) * {100 * num_shards}"

    slack = f"cast(total AS decimal(38)) * {2 * slack_percent}"
    group_midpoint = scaled_midpoint_sql("group_start", "group_end")
    lower_bound = f"least({scaled_midpoint_sql('group_start', 'group_start')} + {slack}, {group_midpoint})"
    upper_bound = f"greatest({scaled_midpoint_sql('group_end', 'group_end')} - {slack}, {group_midpoint})"
    return f"cast(least(greatest({scaled_midpoint_sql('start', 'start + size')}, {lower_bound}), {upper_bound}) div total div 200 AS int)"


def _with_global_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add each row's global ``position`` and ``start`` byte offset, and the ``total`` size in bytes."""
    num_partitions = get_shuffle_partitions(sizes_df)
    sort_cols = ["digest", "doc_id", "row"]
    # Range boundaries are sampled, so materialize to ensure both downstream reads see the same partitions.
    partitioned_df = materialize(
        sizes_df.repartitionByRange(num_partitions, *sort_cols).withColumn(
            "part", spark_partition_id()
        )
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per range partition.
    partition_totals_df = partitioned_df.groupBy("part").agg(
        *alias_columns(rows="count(*)", bytes="sum(size)")
    )
    offsets_df = partition_totals_df.select(
        "part",
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
        zeroifnull(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
        F.sum("bytes").over(unbounded_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return derive_columns(
        partitioned_df.repartitionById(num_partitions, "part").join(
            broadcast(offsets_df), "part"
        ),
        position=col("rows_before") + row_number().over(running_window) - 1,
        start=col("bytes_before") + F.sum("size").over(running_window) - col("size"),
    ).drop("part", "row", "rows_before", "bytes_before")

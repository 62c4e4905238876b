"""Skew-tolerant joins. No broadcast hints are used, so Spark decides whether to broadcast based on table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from tenantry.operators.sizing import get_shuffle_partitions

# Target number of group members per salted block. One task joins each block to the rows that match its group.
MEMBERS_PER_BLOCK = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle. A
    table just aggregated by the join keys does not, so the key hash is added as a join key to force that shuffle.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def join_group_members(
    df: DataFrame, members_df: DataFrame, keys: Sequence[str], member: str, size: str
) -> DataFrame:
    """Join each row to every member of its group, producing one output row per pair.

    The output is much larger than the input, and AQE cannot detect this fan-out. Large groups are
    therefore salted into blocks by the hash of ``member`` and spread across partitions. ``size`` names the
    column that holds the group's member count and must be present on both sides.
    """
    num_blocks = ceil(col(size) / MEMBERS_PER_BLOCK)
    join_keys = [*keys, "_block"]
    num_partitions = get_shuffle_partitions(df)
    replicated_df = df.withColumn("_block", explode(sequence(lit(0), num_blocks - 1)))
    salted_df = members_df.withColumn(
        "_block", pmod(xxhash64(member), num_blocks)
    ).drop(size)
    return (
        replicated_df.repartition(num_partitions, *join_keys)
        .join(salted_df.repartition(num_partitions, *join_keys), join_keys)
        .drop("_block")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``label_col``."""
    return union_by_name(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )

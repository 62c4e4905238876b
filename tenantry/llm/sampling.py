"""Deterministic fixed-size sampling that is independent of partitioning."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame

from tenantry.scratch import materialize_and_observe


def sample_bottom_k(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``hash_col``, a 64-bit hash, in ascending order.

    A plain sort and limit would send that many rows from every partition to a single task. Since hashes are
    uniformly distributed, the row count gives a cutoff that prefilters to slightly more rows than needed. If too
    few rows pass, the filter is retried with a higher cutoff.
    """
    total_count = df.count()
    target_count = sample_size + 6 * isqrt(sample_size)
    while target_count < total_count:
        candidates_df, candidate_count = materialize_and_observe(
            df.where(hash_col < 2**64 * target_count // total_count - 2**63), "count(*)"
        )
        if candidate_count >= sample_size:
            return candidates_df.orderBy(hash_col).limit(sample_size)
        target_count *= 2
    return df.orderBy(hash_col).limit(sample_size)

"""Partitioning helpers that control task and output file sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    count,
    expr,
    xxhash64,
)

# Column holding each row's bucket ID, which is also its target partition.
BUCKET_COLUMN = "_share"
# Sorting this many wide rows takes a few hundred MB. Fewer than _MIN_ROWS rows do not justify the task overhead.
ROWS_PER_SHARE = 2**19
_MIN_ROWS = 2**13
# Group IDs that are equal modulo this value are bucketed as one group; null is treated as 0.
_SLOTS = 4096
# Safety margin: an approximate distinct count very rarely underestimates by this factor.
_ESTIMATE_MARGIN = 1.25


@dataclass(frozen=True)
class BucketPartitioner:
    """Partitions rows into buckets of bounded size, regardless of the session's shuffle partition count.

    A group, such as a day or an ID range, stays in one bucket unless it is too large, in which case it is split by
    key hash. Aggregating or joining the partitioned rows on that key and ``BUCKET_COLUMN`` needs no further shuffle.
    """

    share_sql: str
    tasks: int
    # SQL predicate for skewed groups, where a single key may be too large for a task. None if there are none.
    crowded_sql: str | None

    @property
    def are_even(self) -> bool:
        """Whether no group is skewed. Skewed input is not repartitioned, so an aggregation can reduce it first."""
        return self.crowded_sql is None

    @classmethod
    def counting(
        cls,
        rows: DataFrame,
        group_sql: str,
        key: str,
        version_columns: Sequence[str] = (),
    ) -> BucketPartitioner:
        """Build a partitioner from row counts, collecting a bounded number of counts to the driver.

        ``group_sql`` is an integer SQL expression. If the number of rows per key is unbounded, pass the columns
        that normally distinguish them as ``version_columns``.
        """
        distinct_count = (
            approx_count_distinct(xxhash64(key, *version_columns))
            if version_columns
            else count("*")
        )
        slot_sql = f"pmod(coalesce({group_sql}, 0), {_SLOTS})"
        counts = sorted(
            rows.groupBy(expr(slot_sql)).agg(count("*"), distinct_count).collect()
        )
        rows_per_core = (
            sum(size for _, size, _ in counts)
            / rows.sparkSession.sparkContext.defaultParallelism
        )
        bucket_offsets = {}
        bucket_counts = {}
        num_buckets = 0
        capacity = 0
        for slot, size, _ in counts:
            bucket_counts[slot] = ceil(size / ROWS_PER_SHARE)
            if size > capacity:
                num_buckets = num_buckets + bucket_counts[slot]
                capacity = min(ROWS_PER_SHARE, max(_MIN_ROWS, rows_per_core))
            bucket_offsets[slot], capacity = (
                num_buckets - bucket_counts[slot],
                capacity - size,
            )

        def build_lookup_sql(values: dict[int, int]) -> str:
            values_csv = ",".join(
                str(values.get(slot, "")) for slot in range(max(values, default=0) + 1)
            )
            return (
                f"get(try_cast(split('{values_csv}', ',') AS array<int>), {slot_sql})"
            )

        skewed_slots = [
            str(slot)
            for slot, size, num_versions in counts
            if size - _ESTIMATE_MARGIN * num_versions >= ROWS_PER_SHARE
        ]
        skewed_sql = (
            f"{slot_sql} IN ({', '.join(skewed_slots)})" if skewed_slots else None
        )
        return cls(
            f"{build_lookup_sql(bucket_offsets)} + pmod(hash({key}), {build_lookup_sql(bucket_counts)})",
            max(num_buckets, 1),
            skewed_sql,
        )

    def without_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows in skewed groups. Only valid when ``are_even`` is false.

        Uses hash aggregation, so duplicates take no extra memory.
        """
        is_skewed = expr(self.crowded_sql)
        return rows.where(~is_skewed).unionByName(rows.where(is_skewed).distinct())

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add ``BUCKET_COLUMN`` to the rows this partitioner was built from, and repartition by it unless skewed."""
        bucketed_df = rows.withColumn(
            BUCKET_COLUMN, expr(f"coalesce({self.share_sql}, 0)")
        )
        return (
            bucketed_df.repartitionById(self.tasks, BUCKET_COLUMN)
            if self.are_even
            else bucketed_df
        )

    def deal_matching(self, rows: DataFrame) -> DataFrame:
        """Apply ``deal`` to the other side of a join, dropping rows from unknown groups, which cannot match."""
        return self.deal(rows.where(f"{self.share_sql} IS NOT NULL"))


def semi_join_by_bucket(
    rows: DataFrame, right_df: DataFrame, group_sql: str, key: str, at_most: int
) -> DataFrame:
    """Return the rows whose key appears in ``right_df``, which has no more than ``at_most`` distinct keys.

    Rows probe a hash table holding one bucket of keys and are never sorted, so task memory does not depend
    on the row count. ``group_sql`` is an integer SQL expression determined by the key.
    """
    keys_df = right_df.select(key).distinct()
    if at_most <= ROWS_PER_SHARE:
        return rows.join(broadcast(keys_df), key, "left_semi")
    partitioner = BucketPartitioner.counting(keys_df, group_sql, key)
    bucketed_keys = partitioner.deal(keys_df).hint("shuffle_hash")
    return (
        partitioner.deal_matching(rows)
        .join(bucketed_keys, [key, BUCKET_COLUMN], "left_semi")
        .drop(BUCKET_COLUMN)
    )


def cluster_for_writing(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by the partition columns so that small partitions write one file and large ones write several."""
    return rows.hint("rebalance", *columns)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE from coalescing partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

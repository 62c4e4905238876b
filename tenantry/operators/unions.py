"""Exact union cardinalities for sets shared by many owners, such as the devices linked to each company's user IDs.

Joining owners directly to elements fans out to a shared set's size times its owner count. Two optimizations avoid this.

Elements that belong to the same shared sets are interchangeable, so they are counted as one equivalence *class*.

Sets are grouped into *tiers* by owner count. From the highest tier down, an owner's cumulative sets form a path of
*nodes*, and owners with a common prefix share those nodes. Each node lists the classes in its tier once and counts
only those absent from its ancestors. An owner's union size is the sum along its path, whose length is logarithmic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_xor, collect_list, desc, explode, struct

from tenantry.functions.columns import alias_columns
from tenantry.operators.joins import lookup_join, union_by_name
from tenantry.scratch import Materializer, materialize

# The maximum owner count grows by this factor with each tier. Tier 0 contains single-owner sets.
_TIER_RATIO = 4
# Identify a group of keys by a 128-bit fingerprint which, unlike an array of keys, cannot exceed the row size limit.
_FINGERPRINT_EXPRS = {
    "low": "bit_xor(xxhash64(key))",
    "high": "bit_xor(xxhash64(1, key))",
}


def compute_union_sizes(
    owner_sets: DataFrame,
    set_elements: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Compute the ``size`` of the union of each owner's sets. Owners with no elements are omitted.

    ``owner_sets`` has two columns, (owner, set key), and ``set_elements`` has (set key, element). Neither may contain
    duplicates, and rows with nulls are ignored. Both are read several times, so materialize them first.
    """
    owners_df = owner_sets.toDF("owner", "key").dropna()
    elements_df = set_elements.toDF("key", "element").dropna()
    tiers = owners_df.groupBy("key").agg(
        *alias_columns(tier=f"ceil(log({_TIER_RATIO}, count(*)))")
    )
    tiered_df = lookup_join(owners_df, tiers, ["key"], "inner")
    paths = _build_tier_paths(tiered_df)
    node_keys = (
        lookup_join(tiered_df, paths, ["owner", "tier"], "inner")
        .select("node", "above", "key")
        .distinct()
    )
    node_classes = materializer(
        node_keys.join(
            _count_class_elements(lookup_join(elements_df, tiers, ["key"], "inner")),
            "key",
        )
        .drop("key")
        .distinct()
    )

    increments = (
        union_by_name(node_classes, _ancestor_overlap_corrections(node_classes))
        .groupBy("node")
        .agg(*alias_columns(gain="sum(elements)"))
    )
    sizes = (
        lookup_join(paths, increments, ["node"], "inner")
        .groupBy("owner")
        .agg(*alias_columns(size="sum(gain)"))
    )
    return sizes.withColumnRenamed("owner", owner_sets.columns[0])


def _build_tier_paths(tiered_df: DataFrame) -> DataFrame:
    """Return the ``node`` and its ancestors (``above``) for each owner and each tier in which it has sets."""
    tier_window = Window.partitionBy("owner").orderBy(desc("tier"))
    node = struct(
        *(bit_xor(name).over(tier_window).alias(name) for name in _FINGERPRINT_EXPRS)
    )
    nodes = (
        tiered_df.groupBy("owner", "tier")
        .agg(*alias_columns(**_FINGERPRINT_EXPRS))
        .select("owner", "tier", node.alias("node"))
    )
    return nodes.withColumn(
        "above",
        collect_list("node").over(
            tier_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def _count_class_elements(elements_df: DataFrame) -> DataFrame:
    """Count ``elements`` per set and ``class``. A class has the same count in every shared set that contains it.

    A single-owner set may contain only part of a class, so it keeps one row per ``element``. Elements that are
    not in any shared set have a null class.
    """
    class_id = struct(*alias_columns(**_FINGERPRINT_EXPRS)).alias("class")
    classified_df = lookup_join(
        elements_df,
        elements_df.where("tier > 0").groupBy("element").agg(class_id),
        ["element"],
    )
    single_owner_element = alias_columns(element="if(tier = 0, element, NULL)")
    return classified_df.groupBy("key", "class", *single_owner_element).agg(
        *alias_columns(elements="count(*)")
    )


def _ancestor_overlap_corrections(node_classes: DataFrame) -> DataFrame:
    """Return negated ``elements`` counts for classes already present in an ancestor node, to avoid double counting."""
    shared_classes = node_classes.where("element IS NULL").selectExpr(
        "node AS ancestor", "class"
    )
    candidates = node_classes.where("class IS NOT NULL").withColumn(
        "ancestor", explode("above")
    )
    overlaps = lookup_join(
        candidates, shared_classes, ["ancestor", "class"], "left_semi"
    )
    return overlaps.selectExpr(
        "node", "class", "element", "-elements AS elements"
    ).distinct()

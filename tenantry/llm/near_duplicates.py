"""Near-duplicate document clustering with MinHash LSH.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Assign similar nodes to shared buckets with MinHash banding.
3. Generate star candidate pairs: pair each bucket member with one hub, so the pair count is linear in bucket size.
4. Verify candidate pairs against their full shingle sets and compute connected components.
5. Two members can be similar even if neither matches the hub. For buckets that still span several components,
   find the missing edges with an exact prefix filter (Xiao, Wang, Lin and Yu, 2008).
6. Pages built from the same template would all be paired by that filter. To limit this skew, first run more star
   rounds with new hubs while they keep merging components. Nodes in the same component are never compared again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)

from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.llm import minhash
from tenantry.llm.arrays import to_list_array, mix64
from tenantry.llm.batches import Batch, join_doc_results, map_texts, select_texts
from tenantry.llm.text import TextBatch, HashedSpans
from tenantry.operators.components import connected_components
from tenantry.operators.joins import MEMBERS_PER_BLOCK, lookup_join
from tenantry.operators.sizing import get_shuffle_partitions
from tenantry.scratch import materialize, materialize_and_observe

_SKETCHES_SCHEMA = (
    "doc_id long, row_key long, digest binary, size long, buckets array<long>"
)
_SHINGLE_SETS_SCHEMA = (
    "node long, digest binary, own_digest binary, shingles array<long>"
)
# Merging a cluster takes several star rounds, so start only if the prefix filter would cost more than this many rounds.
# Later rounds skip merged nodes and cost a fraction of the first, so they use a much lower threshold.
_BASE_ATTEMPTS = 4
# Run another round only if the last one merged at least 1 / _RETRY_THRESHOLD of its nodes.
_RETRY_THRESHOLD = 100


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** bins_per_band) ** bands``. With
    the defaults, this false negative rate is one in four million at the threshold and far lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    bins_per_band: int = 4

    def shingles(self, batch: TextBatch) -> HashedSpans:
        """Return each text's shingle set. Texts shorter than a shingle yield one; texts without words yield none."""
        return (
            batch.words(lower_ascii=True)
            .shingles(self.shingle_words, short_too=True)
            .distinct()
        )


def group_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if the Jaccard similarity of their shingle sets is at or above the threshold.
    Each component is identified by its smallest document id, and that document is the one kept.

    Null, empty and blank texts are never linked and always kept. Rows with duplicate ids are each grouped by their
    own text. A row with a null id is kept only if all ids in its component are null. Long texts are
    not truncated. Empty input returns an empty DataFrame.
    """
    texts = select_texts(docs)
    sketches = materialize(
        map_texts(
            texts,
            lambda rows, batch: _compute_sketches(rows, batch, likeness),
            _SKETCHES_SCHEMA,
        )
    )
    representative_aggs = alias_columns(
        first_id="min(doc_id)", row_key="min(row_key)", buckets="any_value(buckets)"
    )
    distinct_sketches = (
        sketches.where("size > 0").groupBy("digest").agg(*representative_aggs)
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", monotonically_increasing_id())
    )

    members = materialize(_get_bucket_members(nodes))
    sets = materialize(
        _build_shingle_sets(texts, nodes.join(members, "node", "left_semi"), likeness)
    )
    star_components, merged_count = _compute_components(
        _confirmed(_stars(members), sets, likeness)
    )
    unresolved_sets = _with_component(sets, star_components).join(
        _filter_mixed_buckets(members, star_components), "node", "left_semi"
    )
    prefixes = materialize(_compute_prefixes(unresolved_sets, likeness.min_percent))
    star_components, prefixes = _merge_components(
        star_components, merged_count, prefixes, members, sets, likeness
    )
    cross_component_edges = _confirmed(_prefix_candidates(prefixes), sets, likeness)
    components = materialize(
        connected_components(
            star_components.toDF("a", "b").union(cross_component_edges)
        )
    )

    labelled_nodes = nodes.join(components, "node", "left").select(
        "digest", "first_id", coalesce("component", "node")
    )
    labelled_nodes = labelled_nodes.toDF("digest", "first_id", "component")
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    digest_components = lookup_join(
        labelled_nodes, component_ids, ["component"]
    ).select("digest", "component_id")
    labelled_docs = derive_columns(
        lookup_join(sketches, digest_components, ["digest"]),
        component_id="if(size > 0, component_id, doc_id)",
    )
    return labelled_docs.selectExpr(
        "doc_id",
        "row_key",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the documents kept by ``group_near_duplicates``, with one arbitrary row per id and text.

    Texts without words are never treated as duplicates, so all their rows are retained.
    """
    grouped_docs = (
        group_near_duplicates(docs, likeness)
        .where("n_shingles > 0")
        .groupBy("doc_id", "row_key", "kept")
    )
    duplicates = materialize(grouped_docs.count().where("NOT kept OR count > 1"))
    repeated_docs = join_doc_results(
        docs, materialize(duplicates.where("kept")), "left_semi"
    )
    return join_doc_results(docs, duplicates, "left_anti").union(
        repeated_docs.dropDuplicates(["doc_id", "text"])
    )


def verify_candidate_pairs(
    docs: DataFrame,
    pairs: DataFrame,
    likeness: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Filter materialized row key pairs ``(a, b)`` to those that ``group_near_duplicates`` would link directly.

    A size filter runs first to avoid shuffling a very long text to every short text it is paired with.
    """

    def build_shingle_batch(rows: pa.RecordBatch, batch: TextBatch) -> Batch:
        shingles = likeness.shingles(batch)
        return {
            "node": rows["row_key"],
            "size": shingles.counts,
            "shingles": to_list_array(shingles.counts, shingles.hashes),
        }

    candidate_keys = materialize(
        pairs.selectExpr("explode(array(a, b)) AS row_key").distinct()
    )
    texts = select_texts(docs).join(candidate_keys, "row_key", "left_semi")
    sets = materialize(
        map_texts(
            texts, build_shingle_batch, "node long, size long, shingles array<long>"
        ).dropDuplicates(["node"])
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            sets.selectExpr(f"node AS {side}", f"size AS {side}_size"),
            [side],
            "inner",
        )
    candidates = pairs.where(
        f"100 * least(a_size, b_size) >= {likeness.min_percent} * greatest(a_size, b_size, 1)"
    )
    return _confirmed(candidates.select("a", "b"), sets.drop("size"), likeness)


def _compute_sketches(
    rows: pa.RecordBatch, batch: TextBatch, likeness: NearDuplicateConfig
) -> Batch:
    shingles = likeness.shingles(batch)
    band_keys = minhash.compute_band_keys(
        minhash.compute_signatures(shingles, likeness.bands * likeness.bins_per_band),
        likeness.bands,
    )
    return {
        "doc_id": rows["doc_id"],
        "row_key": rows["row_key"],
        "digest": _compute_digests(shingles),
        "size": shingles.counts,
        "buckets": to_list_array(
            np.full(len(band_keys), likeness.bands), band_keys.ravel()
        ),
    }


def _compute_digests(shingles: HashedSpans) -> list[bytes]:
    """Compute an order-independent 16-byte digest of each shingle set."""
    hash_sums = np.zeros((2, len(shingles.counts)), np.uint64)
    np.add.at(hash_sums[0], shingles.owner, shingles.hashes.view(np.uint64))
    np.add.at(hash_sums[1], shingles.owner, mix64(shingles.hashes))
    return [pair.tobytes() for pair in hash_sums.T]


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket size (``crowd``) for buckets with more than one node."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where("crowd > 1")
    )
    return lookup_join(node_buckets, shared_buckets, ["bucket"], "inner")


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Recompute the full shingle sets of the given nodes, which is cheaper than storing every document's set."""

    def build_shingle_batch(rows: pa.RecordBatch, batch: TextBatch) -> Batch:
        shingles = likeness.shingles(batch)
        set_columns = {
            "own_digest": _compute_digests(shingles),
            "shingles": to_list_array(shingles.counts, shingles.hashes),
        }
        return {"node": rows["node"], "digest": rows["digest"], **set_columns}

    node_texts = texts.join(
        nodes.select("row_key", "node", "digest"), "row_key"
    ).select("node", "digest", "text")
    sets = map_texts(node_texts, build_shingle_batch, _SHINGLE_SETS_SCHEMA).where(
        "digest = own_digest"
    )
    return sets.select("node", "shingles").dropDuplicates(["node"])


def _compute_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized connected components and the number of nodes merged into another node."""
    return materialize_and_observe(
        connected_components(edges), "count_if(node != component)"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _merge_components(
    components: DataFrame,
    merged_count: int,
    prefixes: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    likeness: NearDuplicateConfig,
) -> tuple[DataFrame, DataFrame]:
    """Run extra star rounds on skewed nodes and return the updated components and prefixes.

    Merging never lengthens a prefix, so prefixes are relabelled rather than recomputed.
    """
    for attempt in count():
        max_pairs_per_node = (
            likeness.bands // _BASE_ATTEMPTS
            if attempt
            else likeness.bands * _BASE_ATTEMPTS
        )
        skewed_nodes, skewed_count = materialize_and_observe(
            _find_skewed_nodes(prefixes, max_pairs_per_node), "count(*)"
        )
        if not skewed_count:
            break
        candidates = _sample_star_pairs(members.join(skewed_nodes, "node"), attempt)
        skewed_sets = sets.join(skewed_nodes, "node", "left_semi")
        edges = components.toDF("a", "b").union(
            _confirmed(candidates, skewed_sets, likeness)
        )
        previous_merged_count = merged_count
        components, merged_count = _compute_components(edges)
        prefixes = materialize(
            _with_component(prefixes.drop("component"), components).select(
                prefixes.columns
            )
        )
        if (merged_count - previous_merged_count) * _RETRY_THRESHOLD < skewed_count:
            break
    return components, prefixes


def _find_skewed_nodes(prefixes: DataFrame, max_pairs_per_node: int) -> DataFrame:
    """Return ``node`` and ``component`` for nodes with a shingle that exceeds the prefix filter's pair limit."""
    component_counts = (
        prefixes.where("reach >= size")
        .groupBy("shingle", "component")
        .agg(*alias_columns(nodes="double(count(*))"))
    )
    pair_count_expr = "(sum(nodes) * sum(nodes) - sum(nodes * nodes)) / 2"
    skewed_shingles = (
        component_counts.groupBy("shingle")
        .agg(
            *alias_columns(
                costly=f"{pair_count_expr} > {max_pairs_per_node} * sum(nodes)"
            )
        )
        .where("costly")
    )
    return (
        lookup_join(prefixes, skewed_shingles, ["shingle"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _sample_star_pairs(members: DataFrame, attempt: int) -> DataFrame:
    """Sample a hub ``b`` per bucket and attempt, and pair it with each member ``a`` from another component."""
    sample_key = xxhash64("node", "bucket", lit(attempt))
    hubs = members.groupBy("bucket").agg(
        max_by(struct("node", "component"), sample_key).alias("hub")
    )
    cross_component_pairs = lookup_join(members, hubs, ["bucket"]).where(
        "component != hub.component"
    )
    return cross_component_pairs.selectExpr("node AS a", "hub.node AS b").distinct()


def _stars(members: DataFrame) -> DataFrame:
    """Pair each member ``a`` with its bucket's hub ``b``.

    The hub is the member whose buckets have the largest total size. It tends to be the original text that the
    others were derived from, and the same node in every band.
    """
    scored_members = members.withColumn(
        "company", F.sum("crowd").over(Window.partitionBy("node"))
    )
    hubs = scored_members.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("hub")
    )
    return (
        lookup_join(members, hubs, ["bucket"])
        .selectExpr("node AS a", "hub AS b")
        .where("a != b")
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    pairs_with_sets = lookup_join(
        lookup_join(pairs, sets.toDF("a", "a_set"), ["a"]),
        sets.toDF("b", "b_set"),
        ["b"],
    )
    intersection_size = size(array_intersect("a_set", "b_set")).cast("long")
    total_size = size("a_set") + size("b_set")
    meets_threshold = (
        100 + likeness.min_percent
    ) * intersection_size >= likeness.min_percent * total_size.cast("long")
    return pairs_with_sets.where(meets_threshold).select("a", "b")


def _filter_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Buckets of two are skipped because their only pair has already been checked.
    """
    labelled_members = members.where("crowd > 2").join(components, "node", "left")
    component = coalesce("component", "node")
    mixed_buckets = (
        labelled_members.groupBy("bucket")
        .agg((F.min(component) != F.max(component)).alias("mixed"))
        .where("mixed")
    )
    return lookup_join(members, mixed_buckets, ["bucket"], "inner").select("node")


def _compute_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Compute each node's prefix: the shingles that could link it to another component.

    Shingles are ordered by ascending frequency. If a shingle is the first that two nodes share, their overlap is
    at most the remaining shingle count (``rest``), and the other node can have at most ``reach`` shingles.
    Shingles that occur in only one component are dropped, which prunes most nodes entirely.
    """
    node_shingles = sets.select(
        "node",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        *alias_columns(frequency="count(*)", shared="min(component) != max(component)")
    )
    shared_shingles = lookup_join(
        node_shingles, shingle_stats.where("shared"), ["shingle"], "inner"
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        desc("frequency"), desc("shingle")
    )
    return (
        shared_shingles.withColumn("rest", row_number().over(frequency_desc_window))
        .where(f"100L * rest >= {min_percent}L * size")
        .selectExpr(
            "shingle",
            "component",
            "node",
            "size",
            f"{100 + min_percent}L * rest div {min_percent} - size",
        )
        .toDF("shingle", "component", "node", "size", "reach")
    )


def _prefix_candidates(prefixes: DataFrame) -> DataFrame:
    """Generate candidate pairs ``(a, b)`` covering every cross-component edge, where ``b`` has the smaller set.

    Each node is first joined to per-component summaries, which avoids a self-join within large components.
    It is then joined only to the components it could match, in blocks of bounded size.
    """
    smaller_side = prefixes.where("reach >= size").toDF(
        "shingle", "other", "b", "b_size", "b_reach"
    )
    summaries = smaller_side.groupBy("shingle", "other").agg(
        *alias_columns(
            least_size="min(b_size)",
            most_reach="max(b_reach)",
            blocks=f"ceil(count(*) / {MEMBERS_PER_BLOCK})",
        )
    )
    num_partitions = get_shuffle_partitions(prefixes)
    join_keys = ["shingle", "other", "block"]
    replicated_prefixes = (
        lookup_join(prefixes, summaries, ["shingle"], "inner")
        .where(
            "component != other AND least_size <= least(size, reach) AND size <= most_reach"
        )
        .withColumn("block", explode(expr("sequence(0, blocks - 1)")))
    )
    salted_prefixes = derive_columns(
        lookup_join(smaller_side, summaries, ["shingle", "other"]),
        block="pmod(xxhash64(b), blocks)",
    )
    pairs = replicated_prefixes.repartition(num_partitions, *join_keys).join(
        salted_prefixes.repartition(num_partitions, *join_keys), join_keys
    )
    candidates = pairs.where(
        "(b_size < size OR b_size = size AND b < node) AND b_size <= reach AND size <= b_reach"
    )
    return candidates.selectExpr("node AS a", "b").distinct()

"""Connected components by iterative local contraction.

Each pass distributes the edges evenly across bounded-size partitions, contracts each partition's subgraph, and
relabels the remaining edges with the merged nodes. The graph shrinks geometrically until it fits in a
single task. Based on Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from tenantry.scratch import materialize, materialize_and_observe

EDGES_PER_TASK = 1_000_000
MAX_PASSES = 60


class ConvergenceError(RuntimeError):
    """Raised when connected components do not converge within the maximum number of passes."""


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Label each ``node`` of the undirected, non-null edges ``(a, b)`` with its ``component``.

    Each component is identified by its smallest node. Every pass is materialized to shared storage, so losing
    an executor recomputes one stage rather than the full lineage.
    """
    mappings = []
    for iteration in range(max_passes):
        edges, num_edges = materialize_and_observe(edges, "count(*)")
        if num_edges < edges_per_task:
            return _propagate_labels(
                mappings, _contract_within_partitions(edges.repartition(1))
            )
        local_components = _contract_within_partitions(
            edges.repartition(num_edges // edges_per_task + 1, "a", "b")
        )
        # Assign a node that spans several partitions to one of its local components. Choosing by hash rather than
        # by id prevents a chain of ascending ids from shrinking by just one node per pass.
        representative = min_by(
            "component", struct(xxhash64("component", lit(iteration)), "component")
        )
        mappings.append(
            materialize(
                local_components.groupBy("node").agg(representative.alias("component"))
            )
        )
        edges = (
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
            .where("a != b")
            .distinct()
        )
    raise ConvergenceError(
        f"Connected components did not settle within {max_passes} passes"
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmatched nodes unchanged."""
    return (
        df.join(mapping.toDF(column, "_merged"), column, "left")
        .withColumn(column, coalesce("_merged", column))
        .select(df.columns)
    )


def _propagate_labels(mappings: list[DataFrame], labels: DataFrame) -> DataFrame:
    """Propagate the final labels back to the original nodes, joining the smallest mappings first."""
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "component", labels))
    return labels


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Label each node in a partition with the smallest node reachable through that partition's edges."""

    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        batches = list(batches)
        if not batches:
            return
        endpoints = pa.chunked_array(
            [batch.column(side) for side in ("a", "b") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        edge_index = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
        parent = np.arange(len(nodes))
        while edge_index.size:
            np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edge_index = parent[edge_index]
            edge_index = edge_index[:, edge_index[0] != edge_index[1]]
        yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "component"])

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(
        contract_partition, f"node {node_type}, component {node_type}"
    )

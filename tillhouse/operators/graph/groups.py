"""Weakly and strongly connected components.

Both functions return each member ``node`` with its ``group_id`` (the component's smallest node) and ``group_size``.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillhouse.operators.graph.passes import (
    IterationStore,
    assign_node_ids,
    with_endpoint_values,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import checkpointed, checkpoint_with_metric, written

PASSES_PER_CONTRACTION = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every node in ``edges`` to its connected component, ignoring edge direction.

    Nodes are clustered by minimum-label propagation, and each cluster is contracted into one node of a
    much smaller graph. Total work is therefore a small multiple of the edge count, regardless of path length.
    """
    nodes, active_edges = assign_node_ids(edges)
    levels = []
    while True:
        symmetric_edges = active_edges.filter("src <> dst").selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)", "0 AS layer"
        )
        active_edges, edge_count = checkpoint_with_metric(
            symmetric_edges.distinct() if levels else symmetric_edges,
            count("*"),
            written,
        )
        if edge_count == 0:
            break
        clusters = _propagate_min_labels(active_edges, PASSES_PER_CONTRACTION).drop(
            "layer"
        )
        levels.append(clusters)
        active_edges = with_endpoint_values(
            active_edges.filter("src < dst"), clusters
        ).selectExpr("src_value AS src", "dst_value AS dst")

    labels = None
    for level in reversed([nodes.toDF("node", "label"), *levels]):
        if labels is not None:
            with_coarser_labels = lookup_join(
                level, labels.toDF("label", "coarser"), "label"
            )
            level = with_coarser_labels.selectExpr(
                "node", "coalesce(coarser, label) AS label"
            )
        labels = level
    return _name_components(labels)


def strong_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components with at least two nodes.

    Trims dangling edges and splits the rest until no edges remain, without enumerating a component's node pairs.
    """
    results = []
    active_edges = edges.filter("src <> dst")
    while True:
        components, unresolved_edges = _extract_strong_components(
            _trim_dangling_edges(active_edges)
        )
        results.append(components)
        active_edges, edge_count = checkpoint_with_metric(
            unresolved_edges, count("*"), written
        )
        if not edge_count:
            return union_by_name(results)


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, repeating while an iteration removes at least 25% of the edges."""
    state_store = IterationStore()
    edges, edge_count = state_store.store(edges, count("*"))
    while True:
        non_sources = edges.selectExpr("dst AS src").distinct()
        non_sinks = edges.selectExpr("src AS dst").distinct()
        inner_edges = lookup_join(
            lookup_join(edges, non_sources, "src", "left_semi"),
            non_sinks,
            "dst",
            "left_semi",
        )
        edges, remaining_count = state_store.store(inner_edges, count("*"))
        if remaining_count == 0 or remaining_count > 0.75 * edge_count:
            return edges
        edge_count = remaining_count


def _extract_strong_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a subset of the strongly connected components and the unresolved edges, using O(edges) space.

    Nodes in a component share both their minimum ancestor and their minimum descendant. If the two are
    the same node, the component is resolved. An edge whose endpoints differ on either is not on a cycle.
    """
    nodes, encoded_edges = assign_node_ids(edges)
    layered_edges = written(
        encoded_edges.selectExpr(
            "stack(2, src, dst, 0, dst, src, 1) AS (src, dst, layer)"
        )
    )
    min_labels = expr(
        "struct(min_by(label, layer) AS up, max_by(label, layer) AS down) AS least"
    )
    labels_by_id = (
        _propagate_min_labels(layered_edges)
        .groupBy(col("node").alias("number"))
        .agg(min_labels)
    )
    labels = checkpointed(nodes.join(labels_by_id, "number").select("node", "least"))

    components = _name_components(
        labels.filter("least.up = least.down").selectExpr("node", "least.up AS label")
    )
    unresolved_edges = with_endpoint_values(
        edges, labels.filter("least.up <> least.down")
    ).filter("src_value = dst_value")
    return components.filter(col("group_size") > 1), unresolved_edges.select(
        "src", "dst"
    )


def _propagate_min_labels(
    edges: DataFrame, max_iterations: int | None = None
) -> DataFrame:
    """Within each ``layer``, set the ``label`` of every ``node`` to the minimum of itself and its ancestors.

    In each iteration, a node receives labels from its parents and from the node its label points to (pointer
    jumping, which speeds up long chains). If ``max_iterations`` is reached first, labels are the minimum so far.
    """
    state_store = IterationStore()
    candidates = edges.selectExpr(
        "layer", "stack(2, src, src, dst, least(src, dst)) AS (node, label)"
    )
    labels, _ = state_store.store(
        candidates.groupBy("layer", "node").agg(F.min("label").alias("label")),
        count("*"),
    )
    for _ in itertools.count() if max_iterations is None else range(max_iterations - 1):
        shortcuts = labels.filter("label <> node").selectExpr(
            "layer", "label AS src", "node AS dst"
        )
        messages = edges.unionByName(shortcuts).join(
            labels.selectExpr("layer", "node AS src", "label"), ["layer", "src"]
        )
        current_labels = labels.selectExpr("layer", "node", "label", "label AS old")
        candidates = union_by_name(
            [current_labels, messages.selectExpr("layer", "dst AS node", "label")]
        )
        updated_labels = candidates.groupBy("layer", "node").agg(
            F.min("label").alias("label"), F.min("old").alias("old")
        )
        labels, changed_count = state_store.store(
            updated_labels, count_if(col("label") < col("old"))
        )
        if not changed_count:
            break
    return labels.select("layer", "node", "label")


def _name_components(labels: DataFrame) -> DataFrame:
    members = checkpointed(labels)
    components = members.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, components, "label", "inner").drop("label")

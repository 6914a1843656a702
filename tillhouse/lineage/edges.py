"""Edges of the declared and observed lineage graphs. Data flows from ``src`` to ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    lit,
    when,
)

from tillhouse.catalog.nodes import (
    explode_dependencies,
    filter_nodes_by_type,
    get_table_nodes,
)
from tillhouse.functions.lists import elements
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.graph import all_pairs_hops, nearest_origins
from tillhouse.operators.joins import lookup_join


def get_declared_edges(manifest: DataFrame) -> DataFrame:
    """Return the declared parent-to-child edges between sources and models, including self-loops."""
    tables = get_table_nodes(manifest)
    resolved = lookup_join(
        explode_dependencies(tables),
        tables.selectExpr("node_id AS parent_id"),
        "parent_id",
        "left_semi",
    )
    return resolved.selectExpr("parent_id AS src", "node_id AS dst")


def extract_event_edges(events: DataFrame) -> DataFrame:
    """Explode lineage events into one row per event and edge, including self-loops."""
    return events.filter(col("target_relation").isNotNull()).select(
        explode(array_distinct(elements("source_relations"))).alias("source_relation"),
        "target_relation",
        "event_id",
        "event_time",
        "run_id",
    )


def observed_edges(events: DataFrame) -> DataFrame:
    """Return the distinct edges in the lineage events, excluding self-loops."""
    edges = extract_event_edges(events).selectExpr(
        "source_relation AS src", "target_relation AS dst"
    )
    return edges.filter("src <> dst").distinct()


def compare_edges(manifest: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each edge as declared only, observed only or both, excluding self-loops."""
    join_keys = ["source_relation", "target_relation"]
    not_self_loop = col("source_relation") != col("target_relation")
    deps = explode_dependencies(
        filter_nodes_by_type(manifest, "model").withColumnRenamed(
            "relation_name", "target_relation"
        ),
        join_keys[1],
    )
    relations = manifest.selectExpr(
        "node_id AS parent_id", "relation_name AS source_relation"
    )
    declared = (
        lookup_join(deps, relations, "parent_id", "inner")
        .filter(not_self_loop)
        .select(*join_keys)
        .distinct()
    )
    observed = (
        extract_event_edges(events)
        .filter(not_self_loop)
        .groupBy(*join_keys)
        .agg(
            count_distinct("event_id").alias("event_count"),
            F.max("event_time").alias("last_seen"),
        )
    )
    agreement = (
        when(col("event_count").isNull(), "declared_only")
        .when(col("is_declared"), "both")
        .otherwise("observed_only")
    )
    return (
        declared.withColumn("is_declared", lit(True))
        .join(observed, join_keys, "full")
        .select(
            *join_keys,
            agreement.alias("agreement"),
            zero_if_null("event_count").alias("event_count"),
            "last_seen",
        )
    )


def lineage_closure(
    edges: DataFrame, start_nodes: DataFrame | None = None, direction: str = "upstream"
) -> DataFrame:
    """Return the transitive closure: each ``start``, every other ``node`` upstream or downstream, and the minimum ``hops``.

    ``start_nodes`` is a single-column DataFrame of node names. It defaults to all nodes.
    """
    if direction not in ("upstream", "downstream"):
        raise ValueError(
            f"Unknown direction {direction!r}; choose upstream or downstream"
        )
    if direction == "upstream":
        edges = edges.selectExpr("dst AS src", "src AS dst")
    if start_nodes is None:
        return all_pairs_hops(edges).toDF("start", "node", "hops")
    seeds = start_nodes.toDF("node").distinct().withColumn("label", col("node"))
    return (
        nearest_origins(edges, seeds)
        .filter("hops > 0")
        .selectExpr("label AS start", "node", "hops")
    )

"""Analyses of the observed lineage graph, built from the relations that warehouse statements read and wrote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, coalesce, col, explode, lit

from tillhouse.functions.lists import elements
from tillhouse.functions.money import zero_if_null
from tillhouse.lineage.edges import lineage_closure, observed_edges
from tillhouse.operators.graph import connected_components, page_rank, strong_components
from tillhouse.sources.scratch import checkpointed

# Matches relations whose namespace (the text before the first dot) ends in _raw.
RAW_RELATION_PATTERN = r"^[^.]*_raw\."


def trace_raw_tables_downstream(events: DataFrame) -> DataFrame:
    """Return each raw relation's transitive downstream relations, with the minimum hop count."""
    edges = checkpointed(observed_edges(events))
    raw_relations = edges.filter(col("src").rlike(RAW_RELATION_PATTERN)).select("src")
    return lineage_closure(edges, raw_relations, "downstream").toDF(
        "start_relation", "downstream_relation", "hops"
    )


def find_cyclic_components(events: DataFrame) -> DataFrame:
    """Return relations in a cycle, with the ID (smallest name) and size of their strongly connected component."""
    return strong_components(checkpointed(observed_edges(events))).withColumnRenamed(
        "node", "relation_name"
    )


def find_connected_relations(events: DataFrame) -> DataFrame:
    """Return every relation in the events, with the ID (smallest name) and size of its connected component."""
    relation_names = array_append(elements("source_relations"), col("target_relation"))
    relations = events.select(
        explode(elements(relation_names)).alias("node")
    ).distinct()
    return relations.join(
        connected_components(checkpointed(observed_edges(events))), "node", "left"
    ).select(
        col("node").alias("relation_name"),
        coalesce("group_id", "node").alias("component_id"),
        coalesce("group_size", lit(1)).alias("component_size"),
    )


def importance(events: DataFrame) -> DataFrame:
    """Return each relation's direct reader count and its PageRank on the reversed graph, where rank flows upstream."""
    edges = checkpointed(observed_edges(events))
    reader_counts = edges.groupBy(col("src").alias("node")).count()
    return (
        page_rank(edges.selectExpr("dst AS src", "src AS dst"))
        .join(reader_counts, "node", "left")
        .select("node", zero_if_null("count"), "rank")
        .toDF("relation_name", "direct_readers", "importance")
    )

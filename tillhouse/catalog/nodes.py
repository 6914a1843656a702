"""Manifest and run result transformations shared by the catalog and lineage jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode

from tillhouse.functions.lists import elements
from tillhouse.operators.rows import get_latest_records

RESULT_ORDER = ("started_at", "result_id")


def filter_nodes_by_type(manifest: DataFrame, *resource_types: str) -> DataFrame:
    """Return the manifest nodes with the given resource types."""
    return manifest.filter(col("resource_type").isin(*resource_types))


def get_table_nodes(manifest: DataFrame) -> DataFrame:
    """Return the nodes that represent tables: sources and models."""
    return filter_nodes_by_type(manifest, "source", "model")


def explode_dependencies(nodes: DataFrame, *columns: str) -> DataFrame:
    """Explode ``depends_on`` into one row per node and distinct ``parent_id``, including IDs not in the manifest."""
    return nodes.select(
        "node_id",
        *columns,
        explode(array_distinct(elements("depends_on"))).alias("parent_id")
    )


def get_latest_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each node's latest run result."""
    projected_results = results.select(
        "node_id", *dict.fromkeys((*RESULT_ORDER, *columns))
    )
    return get_latest_records(projected_results, ["node_id"], RESULT_ORDER).select(
        "node_id", *columns
    )


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select ``node_id``, the ordering columns and the given columns, dropping duplicates from repeated uploads."""
    return results.select("node_id", *RESULT_ORDER, *columns).distinct()

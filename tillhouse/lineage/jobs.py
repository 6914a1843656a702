"""Lineage jobs that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lineage import declared, edges, observed
from tillhouse.sources.inputs import read_input, read_inputs


def lineage_declared_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's declared dependencies with those observed in the warehouse."""
    return edges.compare_edges(
        *read_inputs(spark, data_dir, "manifest_nodes", "lineage_events")
    )


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tables upstream of each table."""
    return declared.find_upstream_tables(read_input(spark, data_dir, "manifest_nodes"))


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tables downstream of each raw table."""
    return observed.trace_raw_tables_downstream(
        read_input(spark, data_dir, "lineage_events")
    )


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to rebuild once the current build and test failures are fixed."""
    return declared.find_impacted_tables(
        *read_inputs(spark, data_dir, "manifest_nodes", "run_results")
    )


def lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's topological level, the earliest step at which it can be refreshed."""
    return declared.compute_topological_levels(
        read_input(spark, data_dir, "manifest_nodes")
    )


def build_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path to each table, which determines its earliest finish time."""
    return declared.compute_critical_paths(
        *read_inputs(spark, data_dir, "manifest_nodes", "run_results")
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables with circular dependencies."""
    return observed.find_cyclic_components(
        read_input(spark, data_dir, "lineage_events")
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components: groups of tables that can be moved or rebuilt independently."""
    return observed.find_connected_relations(
        read_input(spark, data_dir, "lineage_events")
    )


def synthetic_flag_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documented columns that should have inherited the synthetic-data flag but lack it."""
    return declared.find_unflagged_synthetic_columns(
        read_input(spark, data_dir, "manifest_nodes")
    )


def table_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table by how much of the warehouse depends on it, using PageRank."""
    return observed.importance(read_input(spark, data_dir, "lineage_events"))

"""Analyses of the dependency graph of sources and models declared in the manifest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, min_by, struct

from tillhouse.catalog.nodes import (
    explode_dependencies,
    get_latest_results,
    filter_nodes_by_type,
    get_table_nodes,
)
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.text import to_lower
from tillhouse.lineage.edges import get_declared_edges, lineage_closure
from tillhouse.operators.graph import longest_paths, nearest_origins
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpointed


def find_upstream_tables(manifest: DataFrame) -> DataFrame:
    """Return each table's transitive upstream tables, with their resource type and minimum hop count."""
    closure = lineage_closure(get_declared_edges(manifest)).toDF(
        "node_id", "upstream_id", "hops"
    )
    types = get_table_nodes(manifest).selectExpr(
        "node_id AS upstream_id", "resource_type AS upstream_type"
    )
    return lookup_join(closure, types, "upstream_id").select(
        "node_id", "upstream_id", "upstream_type", "hops"
    )


def find_impacted_tables(manifest: DataFrame, run_results: DataFrame) -> DataFrame:
    """Return failed tables and their descendants, each with its number of causes and the nearest one.

    A cause is a table whose latest run errored, or that has a test whose latest run failed or errored.
    """
    latest_results = get_latest_results(run_results, "status")
    failed = checkpointed(latest_results.filter(col("status").isin("fail", "error")))
    failed_tests = filter_nodes_by_type(manifest, "test").join(
        failed, "node_id", "left_semi"
    )
    candidates = (
        failed.filter("status = 'error'")
        .select("node_id")
        .union(explode_dependencies(failed_tests).select("parent_id"))
    )
    causes = get_table_nodes(manifest).join(
        candidates.distinct(), "node_id", "left_semi"
    )
    seeds = checkpointed(causes.selectExpr("node_id AS label", "node_id AS node"))
    return (
        nearest_origins(get_declared_edges(manifest), seeds)
        .groupBy(col("node").alias("node_id"))
        .agg(
            count("*").alias("cause_count"),
            min_by("origin", struct("hops", "origin")).alias("nearest_cause"),
            F.min("hops").alias("hops"),
        )
    )


def compute_topological_levels(manifest: DataFrame) -> DataFrame:
    """Return each table's longest-path depth from a root. Tables in or downstream of a cycle are blocked, with null depth."""
    tables = get_table_nodes(manifest)
    path_lengths = longest_paths(
        tables.selectExpr("node_id AS node", "1 AS weight"),
        checkpointed(get_declared_edges(manifest)),
    )
    depths = path_lengths.selectExpr(
        "node AS node_id", "CAST(length - 1 AS int) AS depth"
    )
    return tables.join(depths, "node_id", "left").selectExpr(
        "node_id", "project", "depth IS NULL AS blocked", "depth"
    )


def compute_critical_paths(manifest: DataFrame, run_results: DataFrame) -> DataFrame:
    """Return each unblocked table's build duration, earliest finish time and parent on the critical path."""
    successful_runs = run_results.filter(
        (col("status") == "success") & col("duration_ms").isNotNull()
    )
    durations = checkpointed(
        get_table_nodes(manifest)
        .join(get_latest_results(successful_runs, "duration_ms"), "node_id", "left")
        .select("node_id", zero_if_null("duration_ms").alias("own_ms"))
    )
    edges = checkpointed(get_declared_edges(manifest))
    finish_times = longest_paths(durations.toDF("node", "weight"), edges)
    critical_parents = (
        lookup_join(
            edges, finish_times.withColumnRenamed("node", "src"), "src", "inner"
        )
        .groupBy(col("dst").alias("node_id"))
        .agg(min_by("src", struct(-col("length"), "src")).alias("critical_parent"))
    )
    return durations.join(finish_times.toDF("node_id", "finish_ms"), "node_id").join(
        critical_parents, "node_id", "left"
    )


def find_unflagged_synthetic_columns(manifest: DataFrame) -> DataFrame:
    """Return documented columns that lack the synthetic flag although an upstream column of the same name has it."""
    documented = checkpointed(
        get_table_nodes(manifest)
        .select("node_id", inline("doc_columns"))
        .filter(col("name").isNotNull())
        .groupBy(to_lower("name").alias("label"), col("node_id").alias("node"))
        .agg((count_if("is_synthetic") > 0).alias("is_flagged"))
    )
    inherited_flags = nearest_origins(
        get_declared_edges(manifest), documented.filter("is_flagged")
    )
    missing_flags = inherited_flags.join(
        documented.filter("NOT is_flagged"), ["label", "node"], "left_semi"
    )
    return missing_flags.selectExpr(
        "node AS node_id", "label AS column_name", "origin AS origin_id", "hops"
    )

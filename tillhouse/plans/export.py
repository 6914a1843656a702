"""Publish a warehouse's run metadata to the catalog.

Run artifacts are converted into the three metadata tables that the catalog accepts from any
project, so this project's entries use the same code path as those of external projects.
"""

import warnings
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat_ws, struct, when

from tillhouse.catalog.entries import export_with_links
from tillhouse.catalog.staged import import_staged_files
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.artifacts import (
    FRESHNESS_RESULTS,
    MODEL_GRAPH,
    MODEL_RESULTS,
    TABLE_PROFILE,
    TEST_RESULTS,
)
from tillhouse.plans.build import SKIPPED, SOURCE
from tillhouse.sources.inputs import empty_input
from tillhouse.sources.warehouse import META, Warehouse


class RunMetadata(NamedTuple):
    """Run metadata in the ``manifest_nodes``, ``warehouse_tables`` and ``run_results`` schemas."""

    manifest: DataFrame
    tables: DataFrame
    results: DataFrame


def read_run_metadata(warehouse: Warehouse) -> RunMetadata:
    """Read the artifacts of the latest run.

    Only the model graph is required. Any other missing artifact emits a warning and leaves its metadata empty.
    """
    artifacts = {}
    for name in (
        MODEL_GRAPH,
        TABLE_PROFILE,
        MODEL_RESULTS,
        TEST_RESULTS,
        FRESHNESS_RESULTS,
    ):
        table = warehouse.table(META, name)
        if table.exists():
            artifacts[name] = table.read()
        else:
            warnings.warn(
                f"{table.name} is missing, so the catalog will lack what it records",
                stacklevel=2,
            )
    if MODEL_GRAPH not in artifacts:
        raise LookupError(
            "The catalog can't be fed without the model graph; run a build first"
        )
    return RunMetadata(
        artifacts[MODEL_GRAPH], _physical_tables(artifacts), _run_results(artifacts)
    )


def export_run(warehouse: Warehouse) -> DataFrame:
    """Export the latest run's catalog entries (one per table) and links as JSON Lines, and return the entries."""
    return export_with_links(warehouse, *read_run_metadata(warehouse))


def import_run(
    warehouse: Warehouse, imported_at: datetime, *, prune: bool = True
) -> DataFrame:
    """Export the latest run's tables, tests and links, import them into the catalog, and return each entry's action."""
    export_with_links(warehouse, *read_run_metadata(warehouse), every_node=True)
    return import_staged_files(warehouse, imported_at, prune=prune)


def _physical_tables(artifacts: Mapping[str, DataFrame]) -> DataFrame:
    manifest = artifacts[MODEL_GRAPH]
    if TABLE_PROFILE not in artifacts:
        return empty_input(manifest.sparkSession, "warehouse_tables")
    column_struct = struct(col("column_name").alias("name"), "ordinal", "data_type")
    return (
        artifacts[TABLE_PROFILE]
        .groupBy(col("table_name").alias("name"), "row_count", "size_bytes")
        .agg(collect_list(column_struct).alias("physical_columns"))
        .join(manifest.select("name", "relation_name"), "name")
        .drop("name")
    )


def _run_results(artifacts: Mapping[str, DataFrame]) -> DataFrame:
    manifest = artifacts[MODEL_GRAPH]
    result_dfs = [
        empty_input(manifest.sparkSession, "run_results").withColumnRenamed(
            "node_id", "name"
        )
    ]
    models_df = artifacts.get(MODEL_RESULTS)
    tests_df = artifacts.get(TEST_RESULTS)
    if models_df is not None:
        status = when(col("build_status") == SKIPPED, "skipped").otherwise("success")
        status_df = models_df.filter(col("build_status") != SOURCE).withColumn(
            "status", status
        )
        result_dfs.append(
            status_df.selectExpr(
                "table_name AS name", "status", "started_at", "duration_ms"
            )
        )
    if tests_df is not None:
        if models_df is not None:
            tests_df = tests_df.join(
                models_df.select("table_name", "started_at"), "table_name", "left"
            )
        name_parts = ("test_kind", "table_name", "column_name")
        result_dfs.append(
            tests_df.withColumn("name", concat_ws("_", *name_parts)).drop(*name_parts)
        )
    if FRESHNESS_RESULTS in artifacts:
        freshness_exprs = (
            "table_name AS name",
            "'success' AS status",
            "as_of AS started_at",
            "max_loaded_at",
        )
        result_dfs.append(artifacts[FRESHNESS_RESULTS].selectExpr(*freshness_exprs))
    return (
        union_by_name(result_dfs)
        .join(manifest.select("name", "node_id"), "name")
        .drop("name")
    )

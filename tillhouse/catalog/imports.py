"""Validate project metadata and import it into the stored catalog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, when

from tillhouse.catalog.nodes import (
    explode_dependencies,
    get_latest_results,
    filter_nodes_by_type,
    get_table_nodes,
)
from tillhouse.functions.dates import instant
from tillhouse.functions.lists import distinct_elements, elements
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.snapshots import sync_snapshot
from tillhouse.sources.inputs import empty_input
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.scratch import written
from tillhouse.sources.warehouse import CATALOG, EXPORT, Warehouse

ENTRY_VALUE_COLUMNS = ("entry_type", "description", "materialized", "tags")
RUN_COLUMNS = {"last_status": "string", "last_run_at": "timestamp"}


def import_problems(
    manifest: DataFrame, tables: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the node ID, problem type and detail for each problem that would make an import incomplete or ambiguous."""

    def build_problem_rows(
        nodes: DataFrame, problem_type: str, detail_expr: str = "''"
    ) -> DataFrame:
        return nodes.selectExpr(
            "node_id", f"'{problem_type}' AS problem", f"{detail_expr} AS detail"
        )

    node_ids = manifest.select("node_id")
    relation = col("relation_name")
    node_relations = (
        get_table_nodes(manifest)
        .filter(relation.isNotNull())
        .select("node_id", "relation_name")
    )
    duplicate_relations = (
        node_relations.groupBy("relation_name").count().filter(col("count") > 1)
    )
    unknown_dependencies = lookup_join(
        explode_dependencies(manifest),
        node_ids.toDF("parent_id"),
        "parent_id",
        "left_anti",
    )
    nodes_without_tables = lookup_join(
        node_relations, tables.select("relation_name"), "relation_name", "left_anti"
    )
    return union_by_name(
        [
            build_problem_rows(unknown_dependencies, "unknown_dependency", "parent_id"),
            build_problem_rows(
                filter_nodes_by_type(manifest, "test").filter(
                    size(elements("depends_on")) == 0
                ),
                "test_without_subject",
            ),
            build_problem_rows(
                get_table_nodes(manifest).filter(relation.isNull()), "no_relation"
            ),
            build_problem_rows(
                lookup_join(
                    node_relations, duplicate_relations, "relation_name", "left_semi"
                ),
                "shared_relation",
                "relation_name",
            ),
            build_problem_rows(
                nodes_without_tables, "untyped_columns", "relation_name"
            ),
            build_problem_rows(
                results.select("node_id")
                .distinct()
                .join(node_ids, "node_id", "left_anti"),
                "unknown_node",
            ),
        ]
    )


def validate_import(
    warehouse: Warehouse, manifest: DataFrame, tables: DataFrame, results: DataFrame
) -> DataFrame:
    """Write ``import_problems`` as a JSON Lines report and return it, without modifying the catalog."""
    problems = import_problems(manifest, tables, results)
    return warehouse.table(EXPORT, "import_problems").replace(
        problems, file_format="json"
    )


def get_catalog_table(warehouse: Warehouse) -> MergedTable:
    """Return the warehouse's catalog entries table."""
    return warehouse.table(CATALOG, "entries")


def run_full_import(
    catalog: MergedTable, manifest: DataFrame, imported_at: datetime
) -> DataFrame:
    """Sync the catalog to the manifest, deleting entries that are not in the manifest.

    Only changed entries are written, in one atomic commit. Return one row per entry with its action.
    """
    plan = written(_plan_import(catalog, manifest, imported_at, prune=True))
    is_deleted = col("action") == "deleted"
    upserts = plan.filter(col("is_changed") & ~is_deleted).drop("action", "is_changed")
    catalog.merge(upserts, ["entry_id"], removed=plan.filter(is_deleted))
    return plan.select("entry_id", "action", *ENTRY_VALUE_COLUMNS, "imported_at")


def run_incremental_import(
    catalog: MergedTable, manifest: DataFrame, results: DataFrame, imported_at: datetime
) -> DataFrame:
    """Upsert the manifest's entries and their latest run results, keeping entries that are not in the manifest.

    A new run result is stored but doesn't count as an update. The first incremental import adds the
    run columns to the schema, which rewrites the catalog; later imports write only changed entries.
    Return one row per entry with its action.
    """
    plan = _plan_import(catalog, manifest, imported_at, prune=False)
    has_run_columns = set(RUN_COLUMNS) <= set(plan.columns)
    if not has_run_columns:
        plan = plan.withColumns(
            {name: lit(None).cast(data_type) for name, data_type in RUN_COLUMNS.items()}
        )
    latest_results = get_latest_results(
        results, "status", "started_at"
    ).withColumnRenamed("node_id", "entry_id")

    def null_unless_in_manifest(column: str) -> Column:
        return when(col("action") != "kept", col(column))

    status = null_unless_in_manifest("status")
    run_at = null_unless_in_manifest("started_at")
    is_same_run = status.eqNullSafe(col("last_status")) & run_at.eqNullSafe(
        col("last_run_at")
    )
    column_updates = {
        "is_changed": col("is_changed") | ~is_same_run,
        "last_status": status,
        "last_run_at": run_at,
    }
    plan = written(
        plan.join(latest_results, "entry_id", "left")
        .withColumns(column_updates)
        .drop("status", "started_at")
    )
    if has_run_columns:
        catalog.merge(
            plan.filter("is_changed").drop("action", "is_changed"), ["entry_id"]
        )
    else:
        catalog.replace(plan.drop("action", "is_changed"))
    return plan.select("entry_id", "action", *ENTRY_VALUE_COLUMNS, *RUN_COLUMNS)


def _plan_import(
    catalog: MergedTable, manifest: DataFrame, imported_at: datetime, prune: bool
) -> DataFrame:
    """Return each entry's target state, its ``action`` and whether its row must be written (``is_changed``).

    Tags are compared as a set. Stored tags that differ only in order are rewritten but don't count as an update.
    """
    normalized_tags = distinct_elements("tags")
    existing_entries = (
        catalog.read()
        if catalog.exists()
        else empty_input(catalog.spark, "catalog_entries")
    )
    existing_entries = existing_entries.withColumns(
        {"tags": normalized_tags, "was_tidy": normalized_tags.eqNullSafe(col("tags"))}
    )
    incoming_entries = manifest.selectExpr(
        "node_id AS entry_id", "resource_type AS entry_type", *ENTRY_VALUE_COLUMNS[1:]
    )
    is_upsert = col("action").isin("inserted", "updated")
    return (
        sync_snapshot(
            existing_entries,
            incoming_entries.withColumn("tags", normalized_tags),
            "entry_id",
            prune,
        )
        .withColumn(
            "imported_at",
            when(is_upsert, instant(imported_at)).otherwise(col("imported_at")),
        )
        .withColumn("is_changed", is_upsert | ~col("was_tidy"))
        .drop("was_tidy")
    )

"""Build catalog entries and their links, and export them as JSON Lines for import."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.catalog.nodes import (
    explode_dependencies,
    get_latest_results,
    filter_nodes_by_type,
    get_table_nodes,
)
from tillhouse.functions.dates import microseconds_between
from tillhouse.functions.lists import distinct_elements, elements
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.text import to_lower
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.freshness import freshness_status
from tillhouse.quality.rules import NOT_NULL, UNIQUE
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import empty_input
from tillhouse.sources.warehouse import EXPORT, Warehouse

SUMMARY_COLUMNS = (
    "entry_id",
    "entry_type",
    "relation_name",
    "row_count",
    "size_bytes",
    "column_count",
    "last_status",
    "tests_declared",
    "tests_passed",
    "tests_warned",
    "tests_failed",
    "freshness_status",
)


def build_entries(
    manifest: DataFrame,
    tables: DataFrame | None = None,
    results: DataFrame | None = None,
    *,
    every_node: bool = False,
) -> DataFrame:
    """Build one entry per source and model from its manifest node, physical table, tests and freshness.

    With ``every_node``, tests also get their own entries. Only the manifest is required. Without
    ``tables``, documented columns are listed with null data types. Without ``results``, all statuses are null.
    """
    if manifest is None:
        raise ValueError("Catalog entries need a manifest")
    tables = (
        empty_input(manifest.sparkSession, "warehouse_tables")
        if tables is None
        else tables
    )
    results = (
        empty_input(manifest.sparkSession, "run_results")
        if results is None
        else results
    )

    latest_results = get_latest_results(
        results, "status", "started_at", "max_loaded_at", "failures"
    )
    test_summary = _summarize_tests_by_table(manifest, latest_results)
    nodes = manifest if every_node else get_table_nodes(manifest)
    enriched_nodes = nodes.join(latest_results, "node_id", "left").join(
        test_summary, "node_id", "left"
    )
    physical_tables = tables.select(
        "relation_name",
        "row_count",
        "size_bytes",
        elements("physical_columns").alias("physical"),
    )

    thresholds = col("warn_after_days"), col("error_after_days")
    has_freshness_result = (
        (col("resource_type") == "source")
        & col("status").isNotNull()
        & coalesce(*thresholds).isNotNull()
    )
    freshness = freshness_status(
        microseconds_between("max_loaded_at", "started_at"), *thresholds
    )
    return lookup_join(enriched_nodes, physical_tables, "relation_name").select(
        col("node_id").alias("entry_id"),
        col("resource_type").alias("entry_type"),
        "relation_name",
        "row_count",
        "size_bytes",
        array_size("physical").alias("column_count"),
        col("status").alias("last_status"),
        col("started_at").alias("last_run_at"),
        *(
            zero_if_null(name).alias(name)
            for name in (
                "tests_declared",
                "tests_passed",
                "tests_warned",
                "tests_failed",
            )
        ),
        when(has_freshness_result, freshness).alias("freshness_status"),
        "max_loaded_at",
        "project",
        "name",
        "description",
        distinct_elements("tags").alias("tags"),
        "materialized",
        "sql_text",
        _merge_column_docs(
            col("physical"), elements("doc_columns"), elements("keys")
        ).alias("columns"),
        elements("tests").alias("tests"),
    )


def build_links(manifest: DataFrame, tables: DataFrame) -> DataFrame:
    """Link models to their parents, tests to the nodes they test, and entries to their physical tables."""
    parents = manifest.select(
        col("node_id").alias("parent_id"), col("project").alias("parent_project")
    )
    dependencies = explode_dependencies(
        filter_nodes_by_type(manifest, "model", "test"), "resource_type", "project"
    )
    logical_links = lookup_join(dependencies, parents, "parent_id", "inner").select(
        col("node_id").alias("from_entry"),
        when(col("resource_type") == "test", "tests")
        .otherwise("depends_on")
        .alias("link_type"),
        col("parent_id").alias("to_entry"),
        (col("project") != col("parent_project")).alias("cross_project"),
    )
    nodes_with_tables = lookup_join(
        get_table_nodes(manifest),
        tables.select("relation_name"),
        "relation_name",
        "left_semi",
    )
    return logical_links.union(
        nodes_with_tables.select(
            "node_id", lit("physical"), "relation_name", lit(False)
        )
    )


def export_entries(
    warehouse: Warehouse,
    manifest: DataFrame,
    tables: DataFrame | None = None,
    results: DataFrame | None = None,
    *,
    every_node: bool = False,
) -> DataFrame:
    """Overwrite the staged JSON Lines export of ``build_entries`` and return the written rows."""
    entries = build_entries(manifest, tables, results, every_node=every_node)
    return warehouse.table(EXPORT, "entries").replace(entries, file_format="json")


def export_links(
    warehouse: Warehouse, manifest: DataFrame, tables: DataFrame
) -> DataFrame:
    """Overwrite the JSON Lines export of ``build_links``, stored alongside the entries, and return the written rows."""
    return warehouse.table(EXPORT, "entry_links").replace(
        build_links(manifest, tables), file_format="json"
    )


def export_with_links(
    warehouse: Warehouse,
    manifest: DataFrame,
    tables: DataFrame,
    results: DataFrame,
    *,
    every_node: bool = False,
) -> DataFrame:
    """Export the entries and their links in parallel, and return the entries."""
    export_tasks = (
        partial(
            export_entries, warehouse, manifest, tables, results, every_node=every_node
        ),
        partial(export_links, warehouse, manifest, tables),
    )
    return run_in_parallel(warehouse.spark, export_tasks)[0]


def _summarize_tests_by_table(
    manifest: DataFrame, latest_results: DataFrame
) -> DataFrame:
    """Return each tested node's test counts by status, test details sorted by ID, and key columns (``keys``).

    A key column has both a unique and a not-null test.
    """
    detail_columns = ("test_column", "test_kind", "status", "failures")
    tests = explode_dependencies(
        filter_nodes_by_type(manifest, "test").join(latest_results, "node_id", "left"),
        *detail_columns,
    )
    status = col("status")

    def collect_tested_columns(test_kind: str) -> Column:
        return collect_set(when(col("test_kind") == test_kind, to_lower("test_column")))

    test_summary = tests.groupBy("parent_id").agg(
        count("*").alias("tests_declared"),
        count_if(status == "pass").alias("tests_passed"),
        count_if(status == "warn").alias("tests_warned"),
        count_if(status.isin("fail", "error")).alias("tests_failed"),
        sort_array(
            collect_list(struct(col("node_id").alias("test_id"), *detail_columns))
        ).alias("tests"),
        array_intersect(
            collect_tested_columns(UNIQUE), collect_tested_columns(NOT_NULL)
        ).alias("keys"),
    )
    return test_summary.withColumnRenamed("parent_id", "node_id")


def _merge_column_docs(
    physical_columns: Column, doc_columns: Column, key_columns: Column
) -> Column:
    """Return the physical columns with their documentation, sorted by ordinal and excluding null names.

    Fall back to the documented columns if there is no physical table. A column documented more than
    once gets the lexicographically smallest description, and is synthetic if any entry marks it so.
    """

    def build_column_struct(ordinal: Column, name: Column, data_type: Column) -> Column:
        matching_docs = F.filter(
            doc_columns, lambda doc: to_lower(doc["name"]) == to_lower(name)
        )
        return struct(
            ordinal.alias("ordinal"),
            name.alias("name"),
            data_type.cast("string").alias("data_type"),
            array_min(matching_docs["description"]).alias("description"),
            coalesce(array_max(matching_docs["is_synthetic"]), lit(False)).alias(
                "is_synthetic"
            ),
            coalesce(array_contains(key_columns, to_lower(name)), lit(False)).alias(
                "is_key"
            ),
        )

    typed_columns = transform(
        physical_columns,
        lambda column: build_column_struct(
            column["ordinal"], column["name"], column["data_type"]
        ),
    )
    untyped_columns = transform(
        doc_columns,
        lambda doc, index: build_column_struct(index + 1, doc["name"], lit(None)),
    )
    return sort_array(
        F.filter(
            coalesce(typed_columns, untyped_columns),
            lambda column: column["name"].isNotNull(),
        )
    )

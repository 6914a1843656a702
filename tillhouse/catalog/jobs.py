"""Catalog jobs that read from a data directory. Jobs that write output use the given warehouse or create a new one."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import documentation, entries, history, imports, staged
from tillhouse.functions.dates import utc
from tillhouse.sources.inputs import read_input, read_inputs, read_optional_input
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.warehouse import Warehouse

IMPORT_TIME = utc(2026, 1, 4)


def catalog_entry_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export one JSON entry per source and model, and return each entry's size, test and freshness summary."""
    manifest = read_input(spark, data_dir, "manifest_nodes")
    tables = read_optional_input(spark, data_dir, "warehouse_tables")
    results = read_optional_input(spark, data_dir, "run_results")
    exported_entries = entries.export_entries(
        warehouse or Warehouse.fresh(spark), manifest, tables, results
    )
    return exported_entries.select(*entries.SUMMARY_COLUMNS)


def catalog_entry_links(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the links between models, tests and physical tables."""
    manifest, tables = read_inputs(
        spark, data_dir, "manifest_nodes", "warehouse_tables"
    )
    return entries.export_links(warehouse or Warehouse.fresh(spark), manifest, tables)


def catalog_import_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a validation report for the metadata without importing it."""
    metadata = read_inputs(
        spark, data_dir, "manifest_nodes", "warehouse_tables", "run_results"
    )
    return imports.validate_import(warehouse or Warehouse.fresh(spark), *metadata)


def catalog_sync_full(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = IMPORT_TIME,
) -> DataFrame:
    """Insert, update and delete catalog entries to match the manifest. Return one row per entry."""
    manifest = read_input(spark, data_dir, "manifest_nodes")
    return imports.run_full_import(
        _get_or_create_catalog(spark, data_dir, warehouse), manifest, as_of
    )


def catalog_sync_aspects_only(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = IMPORT_TIME,
) -> DataFrame:
    """Upsert catalog entries and their latest run results without deleting any. Return one row per entry."""
    manifest, results = read_inputs(spark, data_dir, "manifest_nodes", "run_results")
    return imports.run_incremental_import(
        _get_or_create_catalog(spark, data_dir, warehouse), manifest, results, as_of
    )


def catalog_export_and_import(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = IMPORT_TIME,
) -> DataFrame:
    """Export all nodes and links, import them into the catalog, and return the resulting stored entries."""
    warehouse = warehouse or Warehouse.fresh(spark)
    catalog = _get_or_create_catalog(spark, data_dir, warehouse)
    metadata = read_inputs(
        spark, data_dir, "manifest_nodes", "warehouse_tables", "run_results"
    )
    entries.export_with_links(warehouse, *metadata, every_node=True)
    staged.import_staged_files(warehouse, as_of)
    return staged.get_entry_details(catalog.read())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documented columns missing from the warehouse and undocumented physical columns."""
    return documentation.find_column_drift(
        *read_inputs(spark, data_dir, "manifest_nodes", "warehouse_tables")
    )


def documentation_and_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documentation and test coverage for each project."""
    return documentation.compute_coverage_by_project(
        read_input(spark, data_dir, "manifest_nodes")
    )


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's freshness check history against its thresholds."""
    return history.summarize_freshness_history(
        *read_inputs(spark, data_dir, "manifest_nodes", "run_results")
    )


def test_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass/fail transitions and failure streaks to distinguish flaky data tests from broken ones."""
    return history.summarize_test_reliability(
        *read_inputs(spark, data_dir, "manifest_nodes", "run_results")
    )


def model_runtime_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report models whose latest successful build took at least twice the median duration of their prior builds."""
    return history.find_build_time_regressions(
        *read_inputs(spark, data_dir, "manifest_nodes", "run_results")
    )


def _get_or_create_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> MergedTable:
    """Return the warehouse's catalog table, initializing it from the entries in ``data_dir`` if it doesn't exist."""
    catalog = imports.get_catalog_table(warehouse or Warehouse.fresh(spark))
    if not catalog.exists():
        catalog.replace(read_input(spark, data_dir, "catalog_entries"))
    return catalog

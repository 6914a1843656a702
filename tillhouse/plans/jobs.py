"""Build jobs for a data directory. Each writes to the given warehouse, or a new one, and reads back its results."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.catalog.entries import SUMMARY_COLUMNS
from tillhouse.functions.dates import utc
from tillhouse.operators.rows import labelled, union_by_name
from tillhouse.plans import artifacts, routine
from tillhouse.plans.build import build, build_domain, read_table
from tillhouse.plans.export import export_run
from tillhouse.plans.project import (
    DOMAINS,
    FRESHNESS_RULES,
    MART_TABLES,
    TABLES,
    get_domain_marts,
)
from tillhouse.plans.raw_layer import attach_raw_tables, store_missing_raw_tables
from tillhouse.plans.run import run_all
from tillhouse.quality.audits import reconcile_totals
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import read_input
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.warehouse import Warehouse

RUN_TIME = utc(2026, 1, 4)
FRESHNESS_CHECK_TIMES = (utc(2026, 1, 3), utc(2026, 1, 6), utc(2026, 1, 12))


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Run the pipeline from JSON exports to catalog entries, optionally under ``prefix``; return one row per table."""
    warehouse = warehouse or Warehouse.fresh(spark)
    records = read_input(spark, data_dir, "load_records")
    return run_all(
        warehouse.with_prefix(prefix or warehouse.prefix), records, as_of
    ).summary


def routine_refresh_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Build and catalog all tables, then refresh the finance marts with order updates; return one row per table."""
    warehouse = store_missing_raw_tables(warehouse or Warehouse.fresh(spark), data_dir)
    routine.build_and_publish_all(warehouse, as_of)
    reopened_warehouse = warehouse.with_prefix(warehouse.prefix)
    routine.refresh_finance(
        reopened_warehouse, read_input(spark, data_dir, "order_updates"), as_of
    )
    return routine.shop_overview(reopened_warehouse)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    check_times: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Report raw table freshness as of each check time."""
    warehouse = attach_raw_tables(
        warehouse or Warehouse.fresh(spark), data_dir, FRESHNESS_RULES
    )
    return artifacts.check_freshness(warehouse, check_times).results


def build_and_test(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and test every model, skipping those downstream of a failed test; return one row per table."""
    warehouse = attach_raw_tables(warehouse or Warehouse.fresh(spark), data_dir)
    return artifacts.record_build(warehouse, build(warehouse)).drop(
        "layer", "started_at", "duration_ms"
    )


def data_test_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build every model regardless of test failures, and report the result of every declared test."""
    warehouse = attach_raw_tables(warehouse or Warehouse.fresh(spark), data_dir)
    return artifacts.store_test_results(
        warehouse, build(warehouse, stop_at_failures=False)
    )


def table_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Build every model regardless of test failures, and publish each table's size, test results and freshness."""
    warehouse = attach_raw_tables(warehouse or Warehouse.fresh(spark), data_dir)
    outcomes = build(warehouse, stop_at_failures=False)
    write_tasks = (
        partial(artifacts.record_build, warehouse, outcomes),
        partial(artifacts.check_freshness, warehouse, [as_of]),
        partial(artifacts.store_profile, warehouse, list(TABLES), outcomes),
    )
    run_in_parallel(spark, write_tasks)
    return export_run(warehouse).select(*SUMMARY_COLUMNS)


def build_by_domain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build each domain in its own namespaces; return one row per domain and stored mart."""
    base = warehouse or Warehouse.fresh(spark)

    def run_domain(domain: str) -> DataFrame:
        domain_marts = get_domain_marts(domain)
        domain_warehouse = attach_raw_tables(
            base.with_prefix(f"{base.prefix}_{domain}"), data_dir, domain_marts
        )
        results_df = artifacts.store_model_results(
            domain_warehouse, build_domain(domain_warehouse, domain)
        )
        reason = when(col("table_name").isin(domain_marts), "selected").otherwise(
            "upstream"
        )
        summary_df = results_df.select(
            "table_name",
            reason.alias("reason"),
            "row_count",
            "tests_run",
            "tests_failed",
        )
        return labelled(summary_df, domain=domain)

    return union_by_name(
        run_in_parallel(spark, (partial(run_domain, domain) for domain in DOMAINS))
    )


def profile_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load any missing raw tables into the warehouse and profile the raw layer; return one row per column."""
    warehouse = store_missing_raw_tables(warehouse or Warehouse.fresh(spark), data_dir)
    return artifacts.store_profile(warehouse, RAW_TABLES)


def mart_totals_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the marts and reconcile their gross and net totals against ``fct_orders``."""
    warehouse = attach_raw_tables(warehouse or Warehouse.fresh(spark), data_dir)
    build(warehouse, tested=())
    amount_cols = {
        mart.name: (mart.gross_column, mart.net_column)
        for mart in MART_TABLES
        if mart.net_column
    }
    return reconcile_totals(
        {name: read_table(warehouse, name) for name in amount_cols},
        amount_cols,
        "fct_orders",
    )

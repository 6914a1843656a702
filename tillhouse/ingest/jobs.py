"""Ingestion jobs that read from a data directory. Each writes to the given warehouse, or to a new one."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillhouse.functions.dates import utc
from tillhouse.ingest import cleaning, loader, sampling
from tillhouse.ingest.generator import Shop
from tillhouse.operators.rows import labelled, union_by_name
from tillhouse.plans.artifacts import store_test_results
from tillhouse.plans.build import build, read_table
from tillhouse.plans.raw_layer import store_raw_tables
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import read_input, read_inputs, read_raw_tables
from tillhouse.sources.warehouse import Warehouse

GENERATION_TIME = utc(2026, 1, 1)


def load_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the JSON exports into the raw tables and return one row per load with its outcome."""
    return loader.load_exports(
        warehouse or Warehouse.fresh(spark), read_input(spark, data_dir, "load_records")
    )


def load_rejected_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid export records and return each with its rejection reason and failing column."""
    records = read_input(spark, data_dir, "load_records")
    return loader.quarantine_bad_records(
        warehouse or Warehouse.fresh(spark), records
    ).drop("payload")


def quarantine_and_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid raw rows, build marts from the rest, and return daily revenue. Raise if any test fails."""
    warehouse = warehouse or Warehouse.fresh(spark)
    cleaning.quarantine(warehouse, read_raw_tables(spark, data_dir))
    build_results = build(warehouse)
    store_test_results(warehouse, build_results)
    if failed_tables := [
        result.table.name for result in build_results if result.tests_failed
    ]:
        raise RuntimeError(
            f"Tests still fail after the quarantine, on {', '.join(failed_tables)}"
        )
    daily_revenue = read_table(warehouse, "fct_daily_revenue")
    return daily_revenue.select(
        "order_date", "total_orders", "total_gross_revenue", "total_net_revenue"
    )


def generate_test_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed: int = 42,
    as_of: datetime = GENERATION_TIME,
) -> DataFrame:
    """Write synthetic raw tables with the same product, customer and order counts as the source data.

    Returns one row per table written, with a deterministic checksum of its rows.
    """
    source_tables = read_inputs(
        spark, data_dir, "raw_products", "raw_customers", "raw_orders"
    )
    product_count, customer_count, order_count = run_in_parallel(
        spark, (df.count for df in source_tables)
    )
    generator = Shop(
        as_of, max(product_count, 1), max(customer_count, 1), order_count, seed
    )
    stored_tables = store_raw_tables(
        _create_isolated_warehouse(warehouse or Warehouse.fresh(spark), "generated"),
        generator.tables(spark),
    )

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            bit_xor(xxhash64(*df.columns)).alias("checksum"),
        )

    return union_by_name(
        labelled(summarize_table(df), table_name=name)
        for name, df in stored_tables.items()
    )


def sample_linked_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a 10% sample of customers with their related rows, and return row counts per sampled customer."""
    target = _create_isolated_warehouse(warehouse or Warehouse.fresh(spark), "sample")
    return sampling.count_rows_per_customer(
        sampling.write_sample(target, read_raw_tables(spark, data_dir))
    )


def _create_isolated_warehouse(warehouse: Warehouse, suffix: str) -> Warehouse:
    """Return a warehouse with separate namespaces, so synthetic or sampled data never overwrites the real raw tables."""
    return warehouse.with_prefix(f"{warehouse.prefix}_{suffix}")

"""Jobs that build each model from a data directory, in the given warehouse or a new one.

A staging job publishes its view. A mart job builds the upstream dependencies, overwrites the mart,
and stores its test results. Every job returns the model, read back from the warehouse by name.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.artifacts import store_test_results
from tillhouse.plans.build import build, read_table
from tillhouse.plans.raw_layer import attach_raw_tables
from tillhouse.sources.warehouse import Warehouse


def stg_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the customers view with normalised names, email and country."""
    return _publish_view(warehouse or Warehouse.fresh(spark), data_dir, "stg_customers")


def stg_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the products view with trimmed text and unit margins."""
    return _publish_view(warehouse or Warehouse.fresh(spark), data_dir, "stg_products")


def stg_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order headers view with a normalised status and UTC order date."""
    return _publish_view(warehouse or Warehouse.fresh(spark), data_dir, "stg_orders")


def stg_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the line items view with exact line totals."""
    return _publish_view(
        warehouse or Warehouse.fresh(spark), data_dir, "stg_order_items"
    )


def stg_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the payments view with a normalised method and status and the UTC payment date."""
    return _publish_view(warehouse or Warehouse.fresh(spark), data_dir, "stg_payments")


def fct_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table of orders reconciled with their line items and payments."""
    return _build_mart(warehouse or Warehouse.fresh(spark), data_dir, "fct_orders")


def fct_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table of daily order counts by status, revenue and average order value."""
    return _build_mart(
        warehouse or Warehouse.fresh(spark), data_dir, "fct_daily_revenue"
    )


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customer dimension with order history, lifetime spend and tier."""
    return _build_mart(warehouse or Warehouse.fresh(spark), data_dir, "dim_customers")


def fct_customer_lifetime_value(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table of customer lifetime value by signup month and country."""
    return _build_mart(
        warehouse or Warehouse.fresh(spark), data_dir, "fct_customer_lifetime_value"
    )


def dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension with margin and margin tier."""
    return _build_mart(warehouse or Warehouse.fresh(spark), data_dir, "dim_products")


def fct_product_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table of units, sales and return rate for every product."""
    return _build_mart(
        warehouse or Warehouse.fresh(spark), data_dir, "fct_product_performance"
    )


def _publish_view(warehouse: Warehouse, data_dir: str, model_name: str) -> DataFrame:
    attach_raw_tables(warehouse, data_dir, [model_name])
    build(warehouse, [model_name], tested=())
    return read_table(warehouse, model_name)


def _build_mart(warehouse: Warehouse, data_dir: str, model_name: str) -> DataFrame:
    attach_raw_tables(warehouse, data_dir, [model_name])
    store_test_results(warehouse, build(warehouse, [model_name], tested=[model_name]))
    return read_table(warehouse, model_name)

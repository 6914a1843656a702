"""Data quality jobs that run against a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models.finance import fct_orders
from tillhouse.models.staging import read_staged
from tillhouse.operators.rows import labelled, union_by_name
from tillhouse.quality import audits, profiles, rules
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import read_raw_tables

# The statuses that the marts recognise.
KNOWN_ORDER_STATUSES = ("completed", "shipped", "cancelled", "returned")
KNOWN_PAYMENT_STATUSES = ("success", "refunded")

# (child table, column, parent table). These columns are also the marts' join keys.
FOREIGN_KEYS = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_payments", "order_id", "raw_orders"),
)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables and report whether their rows are identical or conflicting."""

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        return labelled(rules.unique(df, df.columns[0]), column_name=df.columns[0])

    return _check_raw_tables(spark, data_dir, find_duplicate_keys)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that contain nulls and list the affected columns."""

    def find_rows_with_nulls(df: DataFrame) -> DataFrame:
        return rules.not_null(df, *df.columns).select(
            col(df.columns[0]).alias("key_value"), "null_columns"
        )

    return _check_raw_tables(spark, data_dir, find_rows_with_nulls)


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged order and payment statuses that the marts don't recognise."""
    orders, payments = read_staged(spark, data_dir, "orders", "payments")
    checks = (
        ("stg_orders", orders, "order_status", KNOWN_ORDER_STATUSES),
        ("stg_payments", payments, "payment_status", KNOWN_PAYMENT_STATUSES),
    )
    return union_by_name(
        labelled(
            rules.accepted_values(df, column, accepted),
            table_name=table,
            column_name=column,
        )
        for table, df, column, accepted in checks
    )


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer, order and product foreign keys, whose rows the marts silently drop."""
    raw_tables = read_raw_tables(spark, data_dir)
    return union_by_name(
        labelled(
            rules.find_orphan_keys(raw_tables[child], raw_tables[parent], column),
            table_name=child,
            column_name=column,
            parent_table=parent,
        )
        for child, column, parent in FOREIGN_KEYS
    )


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, whitespace padding, lengths and ranges of every raw column."""
    return _check_raw_tables(spark, data_dir, profiles.value_profile)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return _check_raw_tables(spark, data_dir, profiles.cardinality_profile)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join key values that account for about 0.5% or more of a table's rows and so cause join skew."""
    raw_tables = read_raw_tables(spark, data_dir)
    return union_by_name(
        labelled(
            profiles.hot_keys(raw_tables[table], column),
            table_name=table,
            column_name=column,
        )
        for table, column, _ in FOREIGN_KEYS
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are unpaid, underpaid, overpaid or incorrectly refunded, given their status and line items."""
    return audits.find_unsettled_orders(
        fct_orders(*read_staged(spark, data_dir, "orders", "order_items", "payments"))
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged the same amount again within ten minutes."""
    return audits.find_duplicate_charges(*read_staged(spark, data_dir, "payments"))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email address and so split one customer's lifetime value."""
    return audits.find_shared_email_accounts(*read_staged(spark, data_dir, "customers"))


def _check_raw_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    raw_tables = read_raw_tables(spark, data_dir)
    results = run_in_parallel(spark, (partial(check, df) for df in raw_tables.values()))
    return union_by_name(
        labelled(result, table_name=table) for table, result in zip(raw_tables, results)
    )

"""Sample customers and all their related rows to build a smaller development dataset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.raw_layer import store_raw_tables
from tillhouse.sources.warehouse import Warehouse

_HASH_BUCKETS = 1_000_000


def write_sample(
    target: Warehouse,
    raw_tables: Mapping[str, DataFrame],
    fraction: float = 0.1,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Write a fraction of the customers, with their orders, line items, payments and products, as raw tables.

    Customers are selected only by a hash of the seed and customer ID, so the sample is stable as the
    data grows. Each table is semi-joined to the stored sample of the previous one, which is the
    smaller side of the join.
    """
    is_sampled = (
        pmod(xxhash64(lit(seed), "customer_id"), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )
    customers = raw_tables["raw_customers"].filter(is_sampled)
    orders = semi_join(
        raw_tables["raw_orders"].filter(is_sampled), customers, "customer_id"
    )
    sampled_tables = store_raw_tables(
        target, {"raw_customers": customers, "raw_orders": orders}
    )
    child_tables = ("raw_order_items", "raw_payments")
    sampled_tables |= store_raw_tables(
        target,
        {
            name: semi_join(raw_tables[name], sampled_tables["raw_orders"], "order_id")
            for name in child_tables
        },
    )
    products = semi_join(
        raw_tables["raw_products"], sampled_tables["raw_order_items"], "product_id"
    )
    return sampled_tables | store_raw_tables(target, {"raw_products": products})


def count_rows_per_customer(sampled_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the customer, order, line item and payment rows for each sampled customer."""

    def select_unit_counts(table: str, key: str, count_column: str) -> DataFrame:
        return sampled_tables[table].select(key, lit(1).alias(count_column))

    child_counts = (
        union_by_name(
            [
                select_unit_counts("raw_order_items", "order_id", "line_rows"),
                select_unit_counts("raw_payments", "order_id", "payment_rows"),
            ]
        )
        .groupBy("order_id")
        .agg(
            total("line_rows").alias("line_rows"),
            total("payment_rows").alias("payment_rows"),
        )
    )
    order_counts = (
        sampled_tables["raw_orders"]
        .groupBy("customer_id", "order_id")
        .agg(count("*").alias("order_rows"))
    )
    combined_counts = union_by_name(
        [
            select_unit_counts("raw_customers", "customer_id", "customer_rows"),
            lookup_join(order_counts, child_counts, "order_id"),
        ]
    )
    count_columns = ("customer_rows", "order_rows", "line_rows", "payment_rows")
    return combined_counts.groupBy("customer_id").agg(
        *(total(name).alias(name) for name in count_columns)
    )

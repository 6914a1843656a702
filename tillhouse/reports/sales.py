"""Sales aggregations. Each order line is counted once per realised header row of its order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import multiply_amount, total
from tillhouse.models.staging import is_realised


def order_month() -> Column:
    """Return the UTC month of a staged order, aliased as ``order_month``."""
    return month_label(col("order_date")).alias("order_month")


def realised_sales(
    orders: DataFrame, items: DataFrame, order_key: Column | str, line_key: str
) -> DataFrame:
    """Aggregate ``units`` and ``sales`` of realised orders by ``order_key`` and non-null ``line_key``.

    Both sides are pre-aggregated to one row per order and grouping key, which limits join fan-out:
    even an order id with many headers and lines joins to no more rows than the result has.
    """
    headers = (
        orders.filter(is_realised())
        .groupBy(order_key, "order_id")
        .agg(count("*").alias("headers"))
    )
    return (
        items.filter(col(line_key).isNotNull())
        .groupBy("order_id", line_key)
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("sales"))
        .join(headers, "order_id")
        .groupBy(headers.columns[0], line_key)
        .agg(
            total(col("units") * col("headers")).alias("units"),
            total(multiply_amount("sales", "headers")).alias("sales"),
        )
    )


def product_categories(products: DataFrame) -> DataFrame:
    """Return one non-null category per product id, taking the minimum if duplicate rows conflict."""
    return (
        products.filter(col("category").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )

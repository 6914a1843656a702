"""Operations marts: product margins, sales and returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tillhouse.functions.money import zero_if_null, multiply_amount, total
from tillhouse.models.staging import is_realised
from tillhouse.operators.joins import lookup_join

# Margin tiers from highest to lowest, and the minimum margin percentage for the top two.
MARGIN_TIERS = HIGH, MEDIUM, STANDARD = (
    "High Margin",
    "Medium Margin",
    "Standard Margin",
)
HIGH_PERCENTAGE = 50
MEDIUM_PERCENTAGE = 30

SALES_COLUMNS = (
    "total_units_ordered",
    "total_units_returned",
    "total_gross_sales",
    "net_sales_amount",
)


def dim_products(
    products: DataFrame,
    *,
    high_percentage: int = HIGH_PERCENTAGE,
    medium_percentage: int = MEDIUM_PERCENTAGE
) -> DataFrame:
    """Assign every product row a tier based on its rounded margin. Null margins get the standard tier."""
    margin = col("margin_percentage")
    tier = (
        when(margin >= high_percentage, HIGH)
        .when(margin >= medium_percentage, MEDIUM)
        .otherwise(STANDARD)
    )
    return products.select(
        *products.drop("created_at").columns, tier.alias("margin_tier"), "created_at"
    )


def header_counts(orders: DataFrame) -> DataFrame:
    """Count the total, returned and realised header rows for each order id.

    A line item counts once per header row of its order. Weighting line items by these counts gives
    the same totals as joining to the headers, without the fan-out from duplicate headers.
    """
    return orders.groupBy("order_id").agg(
        count("*").alias("headers"),
        count_if(col("order_status") == "returned").alias("returned_headers"),
        count_if(is_realised()).alias("realised_headers"),
    )


def product_sales(items: DataFrame, order_header_counts: DataFrame) -> DataFrame:
    """Aggregate units and sales by product id, for line items whose order appears in ``header_counts``."""
    matched_items = lookup_join(
        items.filter(col("product_id").isNotNull()),
        order_header_counts,
        "order_id",
        "inner",
    )
    return matched_items.groupBy("product_id").agg(
        total(col("quantity") * col("headers")).alias("total_units_ordered"),
        total(col("quantity") * col("returned_headers")).alias("total_units_returned"),
        total(multiply_amount("line_total", "headers")).alias("total_gross_sales"),
        total(multiply_amount("line_total", "realised_headers")).alias(
            "net_sales_amount"
        ),
    )


def fct_product_performance(
    product_dim: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add units, sales and return rate to every product row, including unsold products. Refunds aren't subtracted."""
    return_rate = F.round(
        try_divide("total_units_returned", "total_units_ordered") * 100, 2
    )
    return lookup_join(
        product_dim, product_sales(items, header_counts(orders)), "product_id"
    ).select(
        "product_id",
        "product_name",
        "category",
        "margin_tier",
        "price",
        "cost",
        *(zero_if_null(name).alias(name) for name in SALES_COLUMNS),
        return_rate.alias("return_rate_percentage"),
    )

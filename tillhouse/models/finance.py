"""Finance marts: orders reconciled with their line items and payments, and daily revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.money import average, subtract_totals, zero_if_null, total
from tillhouse.models.staging import is_realised, read_staged
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name

HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_date",
    "order_timestamp",
)
REVENUE_COLUMNS = ("gross_order_amount", "net_order_revenue")


def order_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate line items and payments by order id. Sums with no input values are null.

    The inputs are unioned rather than joined, which avoids join fan-out and needs only one
    aggregation.
    """
    status = col("payment_status")
    amount = col("payment_amount")
    return (
        union_by_name([items, payments])
        .groupBy("order_id")
        .agg(
            count("order_item_id").alias("total_items_count"),
            F.sum("quantity").alias("total_units_count"),
            F.sum("line_total").alias("gross_order_amount"),
            F.sum(when(status == "success", amount)).alias("total_paid_amount"),
            F.sum(when(status == "refunded", amount)).alias("total_refunded_amount"),
        )
    )


def fct_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrich every order row with its line item and payment totals.

    Net revenue is gross minus refunds for realised orders, whether paid or not, and 0 otherwise.
    """
    totals = order_totals(items, payments)
    net_revenue = subtract_totals(
        zero_if_null("gross_order_amount"), zero_if_null("total_refunded_amount")
    )
    return lookup_join(orders, totals, "order_id").select(
        *HEADER_COLUMNS,
        *(zero_if_null(name).alias(name) for name in totals.columns[1:]),
        when(is_realised(), net_revenue).otherwise(0).alias("net_order_revenue"),
        (zero_if_null("total_paid_amount") > 0).alias("is_paid"),
    )


def order_revenue(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the header and revenue columns of ``fct_orders``, which need only the small refund subset of payments."""
    return fct_orders(orders, items, filter_refunds(payments)).select(
        *HEADER_COLUMNS, *REVENUE_COLUMNS
    )


def filter_refunds(payments: DataFrame) -> DataFrame:
    """Filter staged payments to refunds."""
    return payments.filter(col("payment_status") == "refunded")


def read_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``order_revenue`` directly from a data directory, for reports that run without materialised marts."""
    return order_revenue(
        *read_staged(spark, data_dir, "orders", "order_items", "payments")
    )


def fct_daily_revenue(order_facts: DataFrame) -> DataFrame:
    """Compute daily order counts by status, gross and net revenue, and net revenue per realised order.

    Shipped orders count as completed. Refunds are attributed to the order date.
    """
    status = col("order_status")
    daily_totals = order_facts.groupBy("order_date").agg(
        count("order_id").alias("total_orders"),
        count_if(is_realised()).alias("completed_orders"),
        count_if(status == "cancelled").alias("cancelled_orders"),
        count_if(status == "returned").alias("returned_orders"),
        total("gross_order_amount").alias("total_gross_revenue"),
        total("net_order_revenue").alias("total_net_revenue"),
    )
    return daily_totals.withColumn(
        "average_order_value",
        average(col("total_net_revenue"), col("completed_orders")),
    )

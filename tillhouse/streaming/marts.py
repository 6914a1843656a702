"""Incrementally maintained metrics for the finance, marketing and operations marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import subtract_totals, multiply_amount, total
from tillhouse.models.finance import order_revenue, filter_refunds
from tillhouse.models.marketing import buyer_tier
from tillhouse.models.operations import SALES_COLUMNS, header_counts, product_sales
from tillhouse.models.staging import (
    is_realised,
    stg_order_items,
    stg_orders,
    stg_payments,
)
from tillhouse.operators.joins import lookup_join, semi_join_with_pushdown
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.scratch import written_briefly
from tillhouse.streaming.runner import upsert_aggregates, maintain_running_totals, start

DAILY_COLUMNS = (
    "total_orders",
    "completed_orders",
    "total_gross_revenue",
    "total_net_revenue",
)


def maintain_customer_tiers(
    raw_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    table: MergedTable,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain order count, net spend and tier per customer from an order stream and static staged items and payments."""
    net_spend = F.sum("lifetime_net_spend")
    aggregates = {
        "lifetime_orders_count": F.sum("lifetime_orders_count"),
        "lifetime_net_spend": net_spend,
        "most_recent_order_date": F.max("most_recent_order_date"),
        "customer_tier": buyer_tier(net_spend),
    }

    def compute_increments(orders: DataFrame) -> DataFrame:
        revenue = order_revenue(
            orders,
            *(
                semi_join_with_pushdown(df, orders, "order_id")
                for df in (items, payments)
            )
        )
        return revenue.selectExpr(
            "customer_id",
            "1L AS lifetime_orders_count",
            "net_order_revenue AS lifetime_net_spend",
            "order_date AS most_recent_order_date",
        )

    orders = stg_orders(raw_orders).filter(col("customer_id").isNotNull())
    return maintain_running_totals(
        orders, compute_increments, table, ["customer_id"], aggregates, every=every
    )


def maintain_product_sales(
    raw_items: DataFrame,
    orders: DataFrame,
    table: MergedTable,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain units, returns and sales per product from an order item stream and static staged orders."""

    def compute_increments(items: DataFrame) -> DataFrame:
        return product_sales(
            items, header_counts(semi_join_with_pushdown(orders, items, "order_id"))
        )

    items = stg_order_items(raw_items).select(
        "order_id", "product_id", "quantity", "line_total"
    )
    aggregates = {name: F.sum(name) for name in SALES_COLUMNS}
    return maintain_running_totals(
        items, compute_increments, table, ["product_id"], aggregates, every=every
    )


def maintain_daily_revenue(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    raw_payments: DataFrame,
    table: MergedTable,
    ledger: MergedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily order counts and revenue as order headers, items and refunds arrive in any order.

    ``ledger`` stores the entries received for each order. Each micro-batch looks up only the affected
    orders and adds the change in their contribution to the daily totals, including those of past dates.
    """
    realised = is_realised().cast("int").alias("realised")
    entries = union_by_name(
        [
            stg_orders(raw_orders).select(
                "order_id", "order_date", lit(1).alias("headers"), realised
            ),
            stg_order_items(raw_items).selectExpr("order_id", "line_total AS gross"),
            filter_refunds(stg_payments(raw_payments)).selectExpr(
                "order_id", "payment_amount AS refunded"
            ),
        ]
    )

    def write_batch(batch_df: DataFrame, stamp: str) -> None:
        aggregates = (
            total(name).alias(name)
            for name in ("headers", "realised", "gross", "refunded")
        )
        with written_briefly(
            table.spark, batch_df.groupBy("order_id", "order_date").agg(*aggregates)
        ) as new_entries:
            if not table.has_stamp(stamp):
                increments = _compute_daily_increments(
                    ledger.rows_for(new_entries, ["order_id"]), new_entries
                )
                upsert_aggregates(
                    table,
                    increments,
                    ["order_date"],
                    {name: F.sum(name) for name in DAILY_COLUMNS},
                    stamp,
                )
            ledger.append(new_entries, stamp)

    return start(
        entries.filter(col("order_id").isNotNull()), ledger, write_batch, every=every
    )


def _compute_daily_increments(
    existing_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Compute daily increments, using an order's full amounts for new headers and only new amounts for existing ones."""
    is_new = col("is_new")
    entries = existing_entries.withColumn("is_new", lit(False)).unionByName(
        new_entries.withColumn("is_new", lit(True))
    )

    def sum_revenue(name: str, condition: Column | None = None) -> Column:
        gross = total("gross", condition)
        refunded = total("refunded", condition)
        return struct(
            gross.alias("gross"), subtract_totals(gross, refunded).alias("net")
        ).alias(name)

    order_totals = entries.groupBy("order_id").agg(
        sum_revenue("overall"), sum_revenue("added", is_new)
    )
    return (
        lookup_join(entries.filter(col("headers") > 0), order_totals, "order_id")
        .withColumn("earned", when(is_new, col("overall")).otherwise(col("added")))
        .select(
            "order_date",
            when(is_new, col("headers")).otherwise(0),
            when(is_new, col("realised")).otherwise(0),
            multiply_amount("earned.gross", "headers"),
            multiply_amount("earned.net", "realised"),
        )
        .toDF("order_date", *DAILY_COLUMNS)
    )

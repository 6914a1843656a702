"""Finance reports: cash flow, revenue trends, refunds by product and margins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tillhouse.functions.money import (
    TOTAL_TYPE,
    subtract_totals,
    share,
    multiply_amount,
    total,
)
from tillhouse.models.finance import filter_refunds
from tillhouse.models.staging import is_realised
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.spread import KeySpread
from tillhouse.reports.sales import order_month
from tillhouse.sources.scratch import checkpointed, written

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of orders divided by this value.
QUANTILE_ACCURACY = 2_000

# The grains of the margin rollup, indexed by the number of dimensions rolled up.
ROLLUP_DIMENSIONS = ("order_month", "country", "category")
ROLLUP_GRAINS = ("category", "country", "month", "total")
ROLLUP_MEASURES = ("units", "sales_amount", "gross_profit")


def cash_flow(payments: DataFrame) -> DataFrame:
    """Return collected and refunded amounts by payment date and method, with a running balance per method."""
    status = col("payment_status")
    daily_totals = (
        payments.filter(col("payment_timestamp").isNotNull())
        .groupBy("payment_date", "payment_method")
        .agg(
            count("*").alias("payments"),
            total("payment_amount", where=status == "success").alias("collected"),
            total("payment_amount", where=status == "refunded").alias("refunded"),
        )
        .withColumn("net_cash", subtract_totals(col("collected"), col("refunded")))
    )
    daily_window = Window.partitionBy("payment_method").orderBy("payment_date")
    return daily_totals.withColumn(
        "running_balance", F.sum("net_cash").over(daily_window)
    )


def revenue_series(order_facts: DataFrame) -> DataFrame:
    """Return net revenue for every day from the first order to the last, with trailing and prior-year metrics.

    No metric looks back more than a year, so each window partition holds only the report year and
    the year before it.
    """
    daily_revenue = checkpointed(
        order_facts.filter(col("order_timestamp").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("net_order_revenue").alias("net_revenue"))
    )
    date_spine = daily_revenue.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    gap_filled = (
        union_by_name(
            [daily_revenue, date_spine.select(explode("days").alias("order_date"))]
        )
        .groupBy("order_date")
        .agg(total("net_revenue").alias("net_revenue"))
    )
    year = F.year("order_date")
    net = col("net_revenue")
    in_report_year = year == col("report_year")
    two_year_window = Window.partitionBy("report_year").orderBy("order_date")
    metrics = {
        "net_7_days": F.sum(net).over(two_year_window.rowsBetween(-6, 0)),
        "net_28_days": F.sum(net).over(two_year_window.rowsBetween(-27, 0)),
        "net_year_to_date": F.sum(when(in_report_year, net)).over(two_year_window),
        "net_364_days_earlier": lag(net, 364).over(two_year_window),
    }
    by_report_year = gap_filled.withColumn(
        "report_year", explode(array(year, year + 1))
    )
    return (
        by_report_year.withColumns(metrics).filter(in_report_year).drop("report_year")
    )


def sales_net_of_refunds(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each product's sales on realised orders, its allocated refunds, and its sales after refunds.

    A refund is allocated pro rata, in whole cents, across the order's products with positive sales. The
    rounding remainder goes to the product with the highest sales, so allocations sum exactly to the refund.
    """
    realised_orders = (
        union_by_name(
            [
                orders.filter(is_realised()).select(
                    "order_id", lit(True).alias("is_realised")
                ),
                filter_refunds(payments),
            ]
        )
        .groupBy("order_id")
        .agg(
            bool_or("is_realised").alias("is_realised"),
            total("payment_amount").alias("refund"),
        )
        .filter("is_realised")
    )
    lines = lookup_join(
        items.filter(col("product_id").isNotNull()),
        realised_orders,
        "order_id",
        "inner",
    )
    # Only refunded orders need order-level grain; all others aggregate to one row per product.
    sales = checkpointed(
        lines.groupBy(
            "product_id",
            when(col("refund") != 0, col("order_id")).alias("order_id"),
            "refund",
        ).agg(total("line_total").alias("sales"))
    )

    eligible_sales = sales.filter("refund <> 0 AND sales > 0")
    order_totals = eligible_sales.groupBy("order_id").agg(
        F.sum("sales").alias("order_sales")
    )
    refund_share = share(col("refund"), col("sales"), col("order_sales")).cast(
        TOTAL_TYPE
    )
    allocations = checkpointed(
        lookup_join(eligible_sales, order_totals, "order_id", "inner").withColumn(
            "allocated", refund_share
        )
    )
    remainders = allocations.groupBy("order_id", "refund").agg(
        min_by("product_id", struct(-col("sales"), "product_id")).alias("product_id"),
        subtract_totals(col("refund"), F.sum("allocated")).alias("allocated"),
    )
    return (
        union_by_name([sales, allocations.drop("sales"), remainders])
        .groupBy("product_id")
        .agg(
            total("sales").alias("sales_amount"),
            total("allocated").alias("allocated_refund"),
        )
        .withColumn(
            "sales_after_refunds",
            subtract_totals(col("sales_amount"), col("allocated_refund")),
        )
    )


def margin_rollup(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up orders, units, sales and gross profit by month, country and category, with subtotals and a grand total.

    Distinct order counts are not additive across grains. To avoid a distinct count per grain, an order's first row
    in each group is flagged and the flags are summed. An order has at most one row per combination of dimensions.
    """
    order_sales = _sales_per_order_and_cell(customers, products, orders, items)
    order_window = Window.partitionBy("order_id").orderBy(*ROLLUP_DIMENSIONS)
    first_row_flags = {}
    for level, grain in enumerate(ROLLUP_GRAINS):
        group_key = struct(
            "order_id", *ROLLUP_DIMENSIONS[: len(ROLLUP_DIMENSIONS) - level]
        )
        first_row_flags[f"{grain}_orders"] = (
            ~lag(group_key).over(order_window).eqNullSafe(group_key)
        ).cast("int")
    sum_exprs = [
        F.sum(name).alias(name) for name in (*first_row_flags, *ROLLUP_MEASURES)
    ]
    base_totals = (
        order_sales.withColumns(first_row_flags)
        .groupBy(*ROLLUP_DIMENSIONS)
        .agg(*sum_exprs)
    )

    rollup_level = col("left_out")
    rollup_totals = (
        base_totals.rollup(*ROLLUP_DIMENSIONS)
        .agg(bit_count(grouping_id()).alias("left_out"), *sum_exprs)
        .withColumn("grain", get(lit(list(ROLLUP_GRAINS)), rollup_level))
        .withColumn("order_count", get(array(*first_row_flags), rollup_level))
    )
    # A rollup of empty input has no grand total row, so always union in a placeholder.
    placeholder_total = orders.sparkSession.range(1, numPartitions=1).select(
        lit(ROLLUP_GRAINS[-1]).alias("grain")
    )
    return (
        union_by_name([rollup_totals, placeholder_total])
        .groupBy("grain", *ROLLUP_DIMENSIONS)
        .agg(*(total(name).alias(name) for name in ("order_count", *ROLLUP_MEASURES)))
    )


def _sales_per_order_and_cell(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    order_key_spread = KeySpread.of("order_id", orders, items)
    realised_orders = orders.filter(is_realised()).select(
        "order_id", "customer_id", order_month()
    )
    customer_lookup = customers.groupBy("customer_id").agg(
        F.min("country").alias("country")
    )
    product_lookup = products.groupBy("product_id").agg(
        F.min("category").alias("category"), F.min("cost").alias("cost")
    )
    # A hash join holds only the deduplicated build side in memory, so rows for a hot customer or product are streamed.
    enriched_orders = lookup_join(
        realised_orders, customer_lookup.hint("shuffle_hash"), "customer_id"
    )
    enriched_items = lookup_join(
        items, product_lookup.hint("shuffle_hash"), "product_id"
    )

    header_counts = order_key_spread.sums(
        enriched_orders, ["order_month", "country"], {"headers": lit(1)}
    )
    profit = multiply_amount("unit_price - cost", "quantity")
    measures = {
        "quantity": col("quantity"),
        "sales": col("line_total"),
        "profit": profit,
    }
    line_totals = order_key_spread.sums(enriched_items, ["category"], measures)
    weighted_measures = (
        col("quantity") * col("headers"),
        multiply_amount("sales", "headers"),
        multiply_amount("profit", "headers"),
    )
    return header_counts.join(line_totals, "order_id").withColumns(
        dict(zip(ROLLUP_MEASURES, weighted_measures))
    )


def order_value_quantiles(
    order_facts: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return each month's realised order count and approximate quantiles of net order value.

    The sketch uses floating point, so a second pass maps each estimate back to the exact net value of an order.
    """
    realised_orders = order_facts.filter(
        is_realised() & col("order_timestamp").isNotNull()
    )
    order_values = written(
        realised_orders.select(order_month(), col("net_order_revenue").alias("net"))
    )
    net_as_double = col("net").cast("double")
    monthly_estimates = order_values.groupBy("order_month").agg(
        percentile_approx(
            net_as_double, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates")
    )
    exact_amounts = (
        F.min(when(net_as_double == col("estimates")[i], col("net"))).alias(name)
        for i, name in enumerate(quantiles)
    )
    return (
        order_values.join(broadcast(monthly_estimates), "order_month")
        .groupBy("order_month")
        .agg(count("*").alias("order_count"), *exact_amounts)
    )

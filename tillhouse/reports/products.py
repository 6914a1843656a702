"""Operations reports: best sellers, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from tillhouse.functions.money import subtract_totals, total
from tillhouse.models.operations import header_counts, product_sales
from tillhouse.models.staging import is_realised
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.rows import top_n_per_key
from tillhouse.operators.sequences import with_running_totals
from tillhouse.reports.sales import order_month, product_categories, realised_sales
from tillhouse.sources.scratch import checkpoint_with_metric, written

# A product gets the first class whose threshold exceeds the cumulative sales share of higher-ranked products.
CLASS_A_PERCENTAGE = 80
CLASS_B_PERCENTAGE = 95


def best_sellers(
    products: DataFrame, orders: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by realised sales for each month and category."""
    monthly_sales = (
        realised_sales(
            orders.filter(col("order_timestamp").isNotNull()),
            items,
            order_month(),
            "product_id",
        )
        .withColumnRenamed("sales", "net_sales_amount")
        .join(product_categories(products), "product_id")
    )
    order_by = [desc("net_sales_amount"), "product_id"]
    top_products = top_n_per_key(
        monthly_sales, ["order_month", "category"], order_by, top_n, "sales_rank"
    )
    return top_products.select(
        "order_month",
        "category",
        "sales_rank",
        "product_id",
        "units",
        "net_sales_amount",
    )


def abc_classes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the sales rank, cumulative sales and ABC class of each product with positive realised sales."""
    amount = col("net_sales_amount")
    sales = product_sales(items, header_counts(orders.filter(is_realised()))).filter(
        amount > 0
    )
    sales, total_sales = checkpoint_with_metric(
        sales.select("product_id", amount, (-amount).alias("descending")), total(amount)
    )
    running_totals = {"sales_rank": lit(1), "cumulative_sales": amount}
    ranked = with_running_totals(
        sales, [], ["descending", "product_id"], running_totals
    ).drop("descending")

    # A precision of 34 leaves room to multiply by a percentage and keep all nine decimal places.
    prior_x100 = (
        subtract_totals(col("cumulative_sales"), amount).cast("decimal(34,9)") * 100
    )
    total_col = lit(total_sales).cast("decimal(34,9)")
    abc_class = when(prior_x100 < total_col * CLASS_A_PERCENTAGE, "A").when(
        prior_x100 < total_col * CLASS_B_PERCENTAGE, "B"
    )
    return ranked.withColumn("abc_class", abc_class.otherwise("C"))


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` orders, with lift and confidence in both directions."""
    basket_items = written(
        items.selectExpr("order_id AS basket", "product_id AS item").dropna().distinct()
    )
    order_count = basket_items.select("basket").distinct().count()
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_orders)
    )

    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            frequent_items.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.select(
        "*",
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders * order_count / (orders_a * orders_b)).alias("lift"),
    )

"""Machine learning jobs that read from a data directory.

Each trains a model, saves it to the given warehouse or a new one, and scores with the saved model.
Predictions are made as of a cutoff and returned with the actual outcomes for evaluation.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import utc
from tillhouse.learning import buyers, forecasts, recommendations, returns, segments
from tillhouse.learning.buyers import Period
from tillhouse.models.staging import read_staged
from tillhouse.reports.customers import filter_attributable_orders
from tillhouse.sources.warehouse import LEARNING, Warehouse

CUTOFF = utc(2025, 10, 1)
NEXT_QUARTER = Period(CUTOFF.date(), date(2026, 1, 1))


def predict_customer_value(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = NEXT_QUARTER,
) -> DataFrame:
    """Predict each buyer's spend in the next quarter."""
    orders = buyers.compute_order_spend(
        *read_staged(spark, data_dir, "orders", "order_items")
    )
    snapshots = buyers.build_buyer_snapshots(orders, period)
    model_table = (warehouse or Warehouse.fresh(spark)).table(
        LEARNING, "customer_value_model"
    )
    buyers.train_value_model(snapshots, model_table)
    return buyers.score_customer_value(snapshots, model_table)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = NEXT_QUARTER,
) -> DataFrame:
    """Predict each buyer's probability of ordering again in the next quarter, using only order headers."""
    orders = filter_attributable_orders(
        *read_staged(spark, data_dir, "orders")
    ).withColumn("spend", lit(0))
    snapshots = buyers.build_buyer_snapshots(orders, period)
    model_table = (warehouse or Warehouse.fresh(spark)).table(
        LEARNING, "repeat_purchase_model"
    )
    buyers.train_repeat_model(snapshots, model_table)
    return buyers.score_repeat_purchase(snapshots, model_table)


def predict_order_return(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the return probability of each order placed at or after the cutoff."""
    customers, products, orders, items = read_staged(
        spark, data_dir, "customers", "products", "orders", "order_items"
    )
    warehouse = warehouse or Warehouse.fresh(spark)
    labeled_orders = returns.get_labeled_orders(orders, cutoff)
    order_products = returns.get_order_products(labeled_orders, items)
    returns.train_return_model(
        warehouse, labeled_orders, order_products, customers, products
    )
    predictions = returns.score_returns(
        warehouse,
        labeled_orders.filter("NOT is_past"),
        order_products.filter("NOT is_past"),
    )
    return predictions.select(
        "order_id", "placed_at", "was_returned", "return_probability"
    )


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each buyer to one of four learned segments."""
    profiles = segments.build_buyer_profiles(
        buyers.compute_order_spend(
            *read_staged(spark, data_dir, "orders", "order_items")
        )
    )
    model_table = (warehouse or Warehouse.fresh(spark)).table(LEARNING, "segment_model")
    segments.train_segments(profiles, model_table)
    return segments.assign_segments(profiles, model_table)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write ten product recommendations per buyer, excluding products they have already purchased."""
    products, orders, items = read_staged(
        spark, data_dir, "products", "orders", "order_items"
    )
    warehouse = warehouse or Warehouse.fresh(spark)
    purchases = recommendations.get_purchases_before(orders, items, cutoff)
    recommendations.train_recommender(warehouse, purchases, products)
    return warehouse.table(LEARNING, "recommendations").replace(
        recommendations.recommend(warehouse, purchases)
    )


def forecast_category_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = NEXT_QUARTER.start,
) -> DataFrame:
    """Write a four-week daily sales forecast for each category."""
    daily_sales = forecasts.aggregate_daily_category_sales(
        *read_staged(spark, data_dir, "products", "orders", "order_items")
    )
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.table(LEARNING, "category_forecasts").replace(
        forecasts.forecast(daily_sales, start)
    )

"""Report jobs that run directly against the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.finance import read_order_revenue
from tillhouse.models.staging import read_staged
from tillhouse.reports import customers, finance, products


def daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected and refunded amounts by payment date and method, with a running balance."""
    return finance.cash_flow(*read_staged(spark, data_dir, "payments"))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series with trailing, year-to-date and prior-year metrics."""
    return finance.revenue_series(read_order_revenue(spark, data_dir))


def refund_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales net of allocated order refunds, to reconcile with the finance marts."""
    return finance.sales_net_of_refunds(
        *read_staged(spark, data_dir, "orders", "order_items", "payments")
    )


def sales_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and gross profit by month, country and category, with subtotals."""
    return finance.margin_rollup(
        *read_staged(spark, data_dir, "customers", "products", "orders", "order_items")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper quantiles of order value, which the average doesn't show."""
    return finance.order_value_quantiles(read_order_revenue(spark, data_dir))


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyers, revenue and cumulative value per customer for each signup cohort."""
    return customers.cohort_curves(
        *read_staged(spark, data_dir, "customers"), read_order_revenue(spark, data_dir)
    )


def customer_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each customer moved between spend tiers."""
    return customers.tier_changes(read_order_revenue(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_order_revenue(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active buyers."""
    return customers.active_buyers(*read_staged(spark, data_dir, "orders"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    return products.best_sellers(
        *read_staged(spark, data_dir, "products", "orders", "order_items")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales."""
    return products.abc_classes(*read_staged(spark, data_dir, "orders", "order_items"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three orders, with confidence and lift."""
    return products.bought_together(*read_staged(spark, data_dir, "order_items"))

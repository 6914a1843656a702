"""Forecast daily sales per category as the category's linear trend times shop-wide weekly seasonality."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.functions.text import to_lower
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.sales import product_categories, realised_sales
from tillhouse.sources.scratch import checkpointed

# Half-life for the exponential decay of each day's weight in the fit.
HALF_LIFE_DAYS = 120
# Ridge penalty that shrinks the slope by half for eight weeks of history, and by less for longer histories.
SLOPE_RIDGE_PENALTY = (8 * 7) ** 3 / 12
# Each iteration downweights days with large residuals, so a single bulk order isn't mistaken for a trend.
REWEIGHTING_ITERATIONS = 3


def aggregate_daily_category_sales(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate realised ``sales`` by lowercase category and order date."""
    categories = product_categories(
        products.withColumn("category", to_lower("category"))
    )
    dated_orders = orders.filter(col("order_timestamp").isNotNull())
    return realised_sales(
        dated_orders,
        lookup_join(items, categories, "product_id", "inner"),
        "order_date",
        "category",
    )


def forecast(daily_sales: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return actual and forecast daily sales over ``horizon_days`` for every category sold before ``start``.

    The model is fitted on all days before ``start`` and no others. Each category has at most one row per calendar day.
    """
    day = col("day")
    daily_sales = checkpointed(
        daily_sales.select(
            "category", datediff("order_date", lit(start)).alias("day"), "sales"
        )
    )
    date_spine = (
        daily_sales.filter(day < 0)
        .groupBy("category")
        .agg(sequence(F.min(day), lit(horizon_days - 1)).alias("days"))
    )
    gap_filled_sales = (
        date_spine.select("category", explode("days").alias("day"))
        .join(daily_sales, ["category", "day"], "left")
        .withColumns({"sales": zero_if_null("sales"), "weekday": pmod("day", lit(7))})
    )

    history = _with_trend(
        gap_filled_sales.filter(day < 0).withColumn("sold", col("sales").cast("double"))
    )
    trends = history.groupBy("category").agg(
        F.max("slope").alias("slope"), F.max("level").alias("level")
    )

    weekday_means = dict(
        history.groupBy("weekday").agg(_weighted_mean(col("sold"), F.sum)).collect()
    )
    overall_mean = sum(weekday_means.values()) / max(len(weekday_means), 1)
    seasonal_factors = [
        weekday_means.get(weekday, overall_mean) / overall_mean if overall_mean else 1.0
        for weekday in range(7)
    ]

    predicted_sales = (col("level") + col("slope") * day) * get(
        lit(seasonal_factors), col("weekday")
    )
    return (
        gap_filled_sales.filter(day >= 0)
        .join(trends, "category")
        .select(
            "category",
            date_add(lit(start), "day").alias("order_date"),
            col("sales").alias("actual_sales"),
            greatest(predicted_sales, lit(0.0)).alias("forecast_sales"),
        )
    )


def _with_trend(history: DataFrame) -> DataFrame:
    """Add each category's day-0 ``level`` and ``slope`` and each day's ``weight``, by iteratively reweighted least squares."""
    day, sales = col("day"), col("sold")
    recency_weight = F.pow(0.5, -day / HALF_LIFE_DAYS)

    def sum_over_category(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("category"))

    def fit_trend(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {
                "mean_day": _weighted_mean(day, sum_over_category),
                "mean_sold": _weighted_mean(sales, sum_over_category),
            }
        )
        weighted_deviation = col("weight") * (day - col("mean_day"))
        df = df.withColumn(
            "slope",
            sum_over_category(weighted_deviation * sales)
            / (sum_over_category(weighted_deviation * day) + SLOPE_RIDGE_PENALTY),
        )
        return df.withColumn("level", col("mean_sold") - col("slope") * col("mean_day"))

    history = fit_trend(history.withColumn("weight", recency_weight))
    for _ in range(REWEIGHTING_ITERATIONS):
        abs_residual = F.abs(sales - col("level") - col("slope") * day)
        scaled_residual = zero_if_null(
            try_divide(
                abs_residual, 2 * _weighted_mean(abs_residual, sum_over_category)
            )
        )
        history = fit_trend(
            history.withColumn("weight", recency_weight / (1 + scaled_residual**2))
        )
    return checkpointed(history)


def _weighted_mean(value: Column, sum_fn: Callable[[Column], Column]) -> Column:
    return zero_if_null(
        try_divide(sum_fn(col("weight") * value), sum_fn(col("weight")))
    )

"""Test that models train on the full history and give older observations less weight."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import make_df, collect_sorted_rows
from tillhouse.learning.buyers import Period, build_buyer_snapshots
from tillhouse.learning.forecasts import forecast

START = date(2025, 10, 1)


def test_forecast_uses_older_sales_and_is_robust_to_single_outlier(spark):
    sales_patterns = {
        "flat": lambda days_ago: 100,
        "grown": lambda days_ago: 50 if days_ago > 182 else 100,
        "spiked": lambda days_ago: 20_000 if days_ago == 3 else 100,
    }
    rows = [
        (
            category,
            START - timedelta(days_ago),
            Decimal(sales_fn(days_ago) + days_ago * 37 % 41 - 20),
        )
        for category, sales_fn in sales_patterns.items()
        for days_ago in range(1, 500)
    ]
    forecasts_df = forecast(
        make_df(spark, "category string, order_date date, sales decimal(38, 9)", rows),
        START,
    )
    mean_forecast = dict(
        forecasts_df.groupBy("category").avg("forecast_sales").collect()
    )
    assert (
        abs(mean_forecast["flat"] - 100) < 2 and abs(mean_forecast["spiked"] - 100) < 2
    )
    assert mean_forecast["grown"] > mean_forecast["flat"] + 5


def test_buyer_snapshots_cover_every_period_since_first_order(spark):
    rows = [("c", START - timedelta(days_ago), 1) for days_ago in (-3, 1, 10, 11, 55)]
    orders_df = make_df(spark, "customer_id string, order_date date, spend int", rows)
    snapshots_df = build_buyer_snapshots(
        orders_df, Period(START, START + timedelta(10))
    )
    expected = [(0, 4, 1), (1, 2, 2), (2, 1, 1), (3, 1, 0), (4, 1, 0), (5, 1, 0)]
    assert (
        collect_sorted_rows(
            snapshots_df.select("periods_back", "past_orders", "next_orders")
        )
        == expected
    )

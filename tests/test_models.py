"""Compare the six marts with manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows
from tillhouse import Warehouse
from tillhouse.models import marketing, operations
from tillhouse.plans.build import build, read_table
from tillhouse.plans.raw_layer import attach_raw_tables


@pytest.fixture(scope="module")
def shop(spark, small_shop_dir) -> Warehouse:
    warehouse = attach_raw_tables(Warehouse.fresh(spark), small_shop_dir)
    build(warehouse, tested=())
    return warehouse


def test_staging_normalizes_text(shop):
    customers_df = read_table(shop, "stg_customers").drop("signup_date")
    assert collect_sorted_rows(customers_df)[:2] == [
        ("C1", "Ada", "Lee", "ada@example.com", "US"),
        ("C2", "Bo", "Kim", "bo@example.com", "US"),
    ]


def test_order_facts(shop):
    orders_df = read_table(shop, "fct_orders").drop(
        "customer_id", "order_status", "order_date", "order_timestamp"
    )
    assert collect_sorted_rows(orders_df) == [
        ("O1", 1, 5, 500, 500, 0, 500, True),
        ("O2", 2, 3, 200, 200, 50, 150, True),
        ("O3", 1, 3, 150, 0, 0, 0, False),
        ("O4", 1, 1, 50, 0, 50, 0, False),
        ("O5", 0, 0, 0, 0, 0, 0, False),
        ("O6", 1, 1, 10, 0, 25, -15, False),
        ("O7", 0, 0, 0, 0, 0, 0, False),
    ]


def test_daily_revenue(shop):
    assert collect_sorted_rows(read_table(shop, "fct_daily_revenue")) == [
        (date(2024, 3, 1), 3, 3, 0, 0, 700, 650, Decimal("216.67")),
        (date(2024, 3, 2), 2, 0, 1, 1, 200, 0, None),
        (date(2024, 3, 3), 2, 1, 0, 0, 10, -15, -15),
    ]


def test_customer_history_and_tiers(shop):
    customers_df = read_table(shop, "dim_customers").drop(
        "first_name", "last_name", "email", "country", "signup_date"
    )
    assert collect_sorted_rows(customers_df) == [
        ("C1", date(2024, 3, 1), date(2024, 3, 1), 2, 500, 500, "VIP"),
        ("C2", date(2024, 3, 1), date(2024, 3, 2), 2, 250, 150, "Regular"),
        ("C3", date(2024, 3, 2), date(2024, 3, 3), 2, 150, 0, "Occasional"),
        ("C4", None, None, 0, 0, 0, "Prospect"),
        ("C5", None, None, 0, 0, 0, "Prospect"),
    ]


def test_lifetime_value(shop):
    assert collect_sorted_rows(read_table(shop, "fct_customer_lifetime_value")) == [
        ("2024-01", "US", 4, 3, 1, 650, Decimal("162.50"), Decimal("216.67")),
        ("2024-02", "DE", 1, 0, 0, 0, 0, None),
    ]


def test_margin_tiers(shop):
    products_df = read_table(shop, "dim_products")
    assert collect_sorted_rows(
        products_df.select(
            "product_id", "gross_margin_per_unit", "margin_percentage", "margin_tier"
        )
    ) == [
        ("P1", 50, 50, "High Margin"),
        ("P2", 15, 30, "Medium Margin"),
        ("P3", -1, None, "Standard Margin"),
        ("P4", Decimal("99.99"), 50, "High Margin"),
        ("P5", 101, Decimal("50.49"), "High Margin"),
    ]


def test_product_performance(shop):
    performance_df = read_table(shop, "fct_product_performance")
    assert collect_sorted_rows(
        performance_df.select(
            "product_id", *operations.SALES_COLUMNS, "return_rate_percentage"
        )
    ) == [
        ("P1", 6, 0, 600, 600, 0.0),
        ("P2", 6, 1, 300, 100, 16.67),
        ("P3", 0, 0, 0, 0, None),
        ("P4", 0, 0, 0, 0, None),
        ("P5", 0, 0, 0, 0, None),
    ]


def test_tier_thresholds_are_configurable(shop):
    inputs = read_table(shop, "stg_customers"), read_table(shop, "fct_orders")
    tiers_df = marketing.dim_customers(
        *inputs, vip_spend=501, regular_spend=151
    ).select("customer_id", "customer_tier")
    assert collect_sorted_rows(tiers_df)[:2] == [
        ("C1", "Regular"),
        ("C2", "Occasional"),
    ]
    products_df = operations.dim_products(
        read_table(shop, "stg_products"), high_percentage=51, medium_percentage=31
    )
    assert [
        tier
        for _, tier in collect_sorted_rows(
            products_df.select("product_id", "margin_tier")
        )[:2]
    ] == [
        "Medium Margin",
        "Standard Margin",
    ]

"""Test that a routine refresh updates only the orders and finance marts of a persistent warehouse."""

from tests import small_shop
from tests.support import write_tables
from tillhouse.functions.dates import utc
from tillhouse.plans import jobs
from tillhouse.plans.project import MART_TABLES

UPDATES = [
    (1, "O9", None, "Shipped", utc(2026, 1, 3), False, utc(2026, 1, 3)),
    (2, "O1", None, None, None, True, utc(2026, 1, 2)),
    (3, "O1", "C1", "completed", utc(2024, 3, 1), False, utc(2026, 1, 1)),
    (4, "O7", None, None, None, True, utc(2026, 1, 1)),
]


def test_refresh_updates_finance_marts_and_leaves_others_unchanged(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", {**small_shop.TABLES, "order_updates": UPDATES}
    )
    tables = {
        row.table_name: row
        for row in jobs.routine_refresh_run(spark, data_dir, warehouse).collect()
    }
    assert len(tables) == 16
    assert [
        tables[name].row_count
        for name in ("raw_orders", "stg_orders", "fct_orders", "stg_payments")
    ] == [6] * 4

    # dim_customers still reflects O1 and O2. The finance marts drop O1, keep O2 and O6, and add O9.
    assert tables["dim_customers"].net_total == 500 + 150
    assert (
        tables["fct_orders"].net_total
        == tables["fct_daily_revenue"].net_total
        == 150 - 15 + 900
    )
    assert tables["dim_products"].net_total is None
    assert [
        warehouse.table("marts", mart.name).current().number for mart in MART_TABLES
    ] == [2, 2, 1, 1, 1, 1]

    tests = [test for table in tables.values() for test in table.tests]
    assert len(tests) == 35
    assert [test for test in tests if test.status != "pass"] == [
        ("not_null_fct_orders_customer_id", "fail", 1)
    ]
    freshness = [
        tables[name].freshness_status
        for name in ("raw_orders", "raw_payments", "raw_order_items")
    ]
    assert freshness == ["pass", "error", None]

    assert tables["fct_daily_revenue"].key_column == "order_date"
    assert tables["fct_customer_lifetime_value"].key_column is None
    assert tables["dim_customers"].parents == ["fct_orders", "stg_customers"]
    assert all(
        bool(row.logic) == bool(row.parents) != name.startswith("raw_")
        for name, row in tables.items()
    )

"""Tests for loading, quarantining, generating and sampling raw tables."""

import json
import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import count_distinct

from tests.support import make_df, sort_rows, collect_sorted_rows
from tillhouse.functions.dates import utc
from tillhouse.ingest import cleaning, generator, jobs, loader
from tillhouse.ingest.generator import Shop
from tillhouse.ingest.records import select_valid_rows, parse_records
from tillhouse.sources.inputs import read_raw_tables
from tillhouse.sources.schemas import RAW_COLUMNS, RAW_TABLES

AS_OF = utc(2026, 1, 1)


def line_json(quantity="2", unit_price="1.5", order_id='"o"', extra="") -> str:
    id_fields = f'"order_item_id": "i", "order_id": {order_id}, "product_id": "p"'
    return f'{{"unit_price": {unit_price}, {id_fields}, "quantity": {quantity}{extra}}}'


def order_json(timestamp: str, order_id: str = "o") -> str:
    return json.dumps(
        {
            "order_id": order_id,
            "customer_id": "c",
            "order_status": " Café ",
            "order_timestamp": timestamp,
        }
    )


def records(spark, rows):
    """Build a DataFrame of export records with sequential IDs from (load ID, target table, payload) tuples."""
    return make_df(
        spark,
        "load_records",
        [
            (record_id, load_id, table, AS_OF, payload)
            for record_id, (load_id, table, payload) in enumerate(rows)
        ],
    )


def test_invalid_records_report_reason_and_column(spark):
    # Payloads deliberately corrupted for the test.
    cases = [
        (line_json(), None, None),
        (
            f" {line_json(unit_price='1e2', extra=', "more": {"a": [1], "a": 2}, "_seal": 1')}\n",
            None,
            None,
        ),
        (line_json() + " x", "malformed", None),
        (line_json() + "]", "malformed", None),
        (line_json() + "," + line_json(), "malformed", None),
        (line_json()[:-1], "malformed", None),
        (line_json().replace('"', "'"), "malformed", None),
        (line_json(unit_price="NaN"), "malformed", None),
        (line_json(extra=","), "malformed", None),
        (f"[{line_json()}]", "malformed", None),
        ("null", "malformed", None),
        ("7", "malformed", None),
        ('""', "malformed", None),
        ("", "malformed", None),
        ("{}", "missing_value", "order_item_id"),
        (line_json().replace("order_id", "ORDER_ID"), "missing_value", "order_id"),
        (line_json(order_id="5", unit_price="null"), "missing_value", "unit_price"),
        (line_json(order_id="5", quantity="1.5"), "wrong_type", "order_id"),
        (line_json(quantity='"2"'), "wrong_type", "quantity"),
        (line_json(quantity='""'), "wrong_type", "quantity"),
        (line_json(quantity=str(2**63)), "wrong_type", "quantity"),
        (line_json(unit_price='"1.5"'), "wrong_type", "unit_price"),
        (line_json(unit_price="true"), "wrong_type", "unit_price"),
    ]
    parsed_df = parse_records(
        records(spark, [(1, "raw_order_items", payload) for payload, _, _ in cases])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df.select("record_id", "payload", "reason", "column_name")
        )
    ] == cases


def test_timestamps_require_time_zone_and_valid_date(spark):
    cases = {
        "2024-02-29T23:30:00.000001-03:30": utc(2024, 3, 1, 3, 0, 0, 1),
        "2024-01-01T10:00Z": utc(2024, 1, 1, 10),
        "2024-01-01T10:00:00+0530": utc(2024, 1, 1, 4, 30),
        "20250101T000000Z": utc(2025, 1, 1),
        "20250101T0130+01": utc(2025, 1, 1, 0, 30),
        "2025-01-01T00:00:00,5Z": utc(2025, 1, 1, 0, 0, 0, 500_000),
        "20250132T000000Z": None,
        "2024-01-01T10:00:00": None,
        "2024-01-01 10:00:00Z": None,
        "2024-01-01T10:00:00Z\n": None,
        "2025-02-29T10:00:00Z": None,
        "2024-01-01": None,
    }
    parsed_df = parse_records(
        records(spark, [(1, "raw_orders", order_json(text)) for text in cases])
    )
    assert [
        timestamp
        for _, timestamp in collect_sorted_rows(
            parsed_df.select("record_id", "order_timestamp")
        )
    ] == list(cases.values())


def test_amounts_are_parsed_without_precision_loss(spark):
    price_text = "1234567890123456789.123456789"
    valid_df = select_valid_rows(
        records(spark, [(1, "raw_order_items", line_json(unit_price=price_text))]),
        "raw_order_items",
    )
    assert collect_sorted_rows(valid_df) == [("i", "o", "p", 2, Decimal(price_text))]


def test_amounts_in_scientific_notation_preserve_decimal_precision(spark):
    cases = {
        "1.234567890123456789E9": Decimal("1234567890.123456789"),
        "-5e-10": Decimal("-0.000000001"),
        "1e-999999999": Decimal(0),
        "1e19": None,
        "1e999999999": None,
    }
    parsed_df = parse_records(
        records(
            spark,
            [(1, "raw_order_items", line_json(unit_price=text)) for text in cases],
        )
    )
    assert [
        price
        for _, price in collect_sorted_rows(parsed_df.select("record_id", "unit_price"))
    ] == list(cases.values())


def test_load_overwrites_table_atomically(spark, warehouse):
    def make_order_record(load_id: int, order_id: str) -> tuple:
        return load_id, "raw_orders", order_json("2024-01-01T00:00:00Z", order_id)

    exports_df = records(
        spark,
        [
            make_order_record(1, "old"),
            make_order_record(2, "a"),
            make_order_record(2, "a"),
            make_order_record(3, "b"),
            (3, "raw_orders", "{"),
        ],
    )
    expected = [("a", "c", " Café ", utc(2024, 1, 1))] * 2
    for _ in range(2):
        assert collect_sorted_rows(loader.load_exports(warehouse, exports_df)) == [
            (1, "raw_orders", 1, 0, "replaced", 1),
            (2, "raw_orders", 2, 0, "current", 2),
            (3, "raw_orders", 2, 1, "rejected", 2),
        ]
        assert collect_sorted_rows(spark.table("ecommerce_raw.raw_orders")) == expected
    assert spark.table("ecommerce_raw.raw_payments").isEmpty()
    loader.load_exports(warehouse, exports_df.filter("load_id = 3"))
    assert collect_sorted_rows(warehouse.read("raw", "raw_orders")) == expected


def test_json_lines_round_trip_and_one_invalid_record_rejects_load(
    spark, warehouse, small_shop_dir, tmp_path
):
    payments_df = read_raw_tables(spark, small_shop_dir)["raw_payments"]
    export_dir = tmp_path / "export"
    payments_df.write.json(str(export_dir))
    assert collect_sorted_rows(
        loader.load_json_lines(warehouse, "raw_payments", str(export_dir))
    ) == collect_sorted_rows(payments_df)

    (export_dir / "more.json").write_text('\n{"payment_id": "Y7"}\n')
    with pytest.raises(loader.RejectedLoad, match="1 bad"):
        loader.load_json_lines(warehouse, "raw_payments", str(export_dir))
    assert collect_sorted_rows(
        warehouse.read("raw", "raw_payments")
    ) == collect_sorted_rows(payments_df)
    assert collect_sorted_rows(
        warehouse.read("quarantine", "load_records").select("payload")
    ) == [('{"payment_id": "Y7"}',)]


def test_valid_and_quarantined_rows_reconcile_with_input(spark):
    rows = [
        ("a", 1),
        ("b", 1),
        ("b", 1),
        ("b", 1),
        ("c", 1),
        ("c", 1),
        ("c", 2),
        ("d", 1),
        ("d", None),
        ("d", None),
    ]
    valid_df, quarantined_df = cleaning.split_clean(
        make_df(spark, "key string, value int", rows), "key"
    )
    assert collect_sorted_rows(valid_df) == [("a", 1), ("b", 1), ("d", 1)]
    quarantined_rows = collect_sorted_rows(quarantined_df)
    expected_counts = {
        ("conflicting", "c"): 2,
        ("incomplete", "d"): 2,
        ("repeated", "b"): 2,
        ("repeated", "c"): 1,
    }
    assert Counter(row[:2] for row in quarantined_rows) == expected_counts
    assert sort_rows(
        collect_sorted_rows(valid_df)
        + [tuple(json.loads(record).values()) for _, _, record in quarantined_rows]
    ) == sort_rows(rows)


@pytest.mark.parametrize("product_count", [1, 3, 4, 150])
def test_generated_tables_have_referential_integrity(spark, product_count):
    tables = Shop(AS_OF, products=product_count, customers=50, orders=600).tables(spark)
    assert {name: dict(df.dtypes) for name, df in tables.items()} == RAW_COLUMNS
    customers, products, orders, order_items, payments = (
        collect_sorted_rows(tables[name]) for name in RAW_TABLES
    )
    for rows in (customers, products, orders, order_items, payments):
        assert len({row[0] for row in rows}) == len(rows) and not any(
            None in row for row in rows
        )

    assert {order[1] for order in orders} <= {customer[0] for customer in customers}
    assert len({item[1:3] for item in order_items}) == len(order_items)
    assert set(Counter(item[1] for item in order_items).values()) == set(
        range(1, min(product_count, 4) + 1)
    )
    prices = {product[0]: product[3] for product in products}
    order_totals = Counter()
    for _, order_id, product_id, quantity, unit_price in order_items:
        assert unit_price == prices[product_id] and 1 <= quantity <= 3
        order_totals[order_id] += quantity * unit_price
    assert [(payment[1], *payment[3:]) for payment in payments] == [
        (
            order_id,
            order_totals[order_id],
            "refunded" if status == "returned" else "success",
            placed_at,
        )
        for order_id, _, status, placed_at in orders
        if status != "cancelled"
    ]


def test_generated_values_match_configured_ranges_and_weights(spark):
    shop_generator = Shop(AS_OF, customers=4000)
    year = timedelta(days=365)
    for _, _, _, price, cost, created_at in collect_sorted_rows(
        shop_generator.raw_products(spark)
    ):
        assert (
            5 <= cost <= 150
            and 1.299 < price / cost < 2.501
            and year <= AS_OF - created_at <= 2 * year
        )
    customers = collect_sorted_rows(shop_generator.raw_customers(spark))
    orders = collect_sorted_rows(shop_generator.raw_orders(spark))
    assert len({customer[3] for customer in customers}) == 4000
    assert all(AS_OF - year <= order[3] <= AS_OF for order in orders)
    for rows, column_index, weights in (
        (customers, 4, generator.COUNTRY_WEIGHTS),
        (orders, 2, generator.ORDER_STATUS_WEIGHTS),
    ):
        proportions = {
            value: count / len(rows)
            for value, count in Counter(row[column_index] for row in rows).items()
        }
        assert proportions == pytest.approx(
            {
                value: weight / sum(weights.values())
                for value, weight in weights.items()
            },
            abs=0.03,
        )


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    shop_generator = Shop(AS_OF, products=20_000, orders=300)
    order_items = collect_sorted_rows(shop_generator.raw_order_items(spark))
    assert max(len(item[2]) for item in order_items) == len("PROD-20000")
    monkeypatch.setattr(generator, "ROWS_PER_TASK", 7)
    assert collect_sorted_rows(shop_generator.raw_order_items(spark)) == order_items
    assert (
        collect_sorted_rows(replace(shop_generator, seed=43).raw_order_items(spark))
        != order_items
    )


def test_generated_tables_match_source_row_counts_and_are_deterministic(
    spark, small_shop_dir
):
    summary = collect_sorted_rows(jobs.generate_test_tables(spark, small_shop_dir))
    row_counts = {
        table: spark.table(f"ecommerce_generated_raw.{table}").count()
        for table in RAW_TABLES
    }
    assert {table: row_count for table, row_count, _ in summary} == row_counts
    assert (
        row_counts["raw_customers"],
        row_counts["raw_products"],
        row_counts["raw_orders"],
    ) == (5, 5, 7)
    assert (
        collect_sorted_rows(jobs.generate_test_tables(spark, small_shop_dir)) == summary
    )


@pytest.mark.parametrize("folder", ["untidy_dir", "larger_sample_dir"])
def test_sample_contains_exactly_the_rows_related_to_sampled_customers(
    spark, warehouse, request, folder
):
    data_dir = request.getfixturevalue(folder)
    report = collect_sorted_rows(jobs.sample_linked_tables(spark, data_dir, warehouse))
    raw_tables = read_raw_tables(spark, data_dir)
    customer_count = (
        raw_tables["raw_customers"].select(count_distinct("customer_id")).first()[0]
    )
    assert report and abs(len(report) - customer_count / 10) <= 1.5 * math.sqrt(
        customer_count
    )

    def read_and_check_sample(
        table: str, key_index: int, sampled_keys: set
    ) -> list[tuple]:
        rows = collect_sorted_rows(spark.table(f"ecommerce_sample_raw.{table}"))
        assert rows == [
            row
            for row in collect_sorted_rows(raw_tables[table])
            if row[key_index] in sampled_keys
        ]
        return rows

    customer_ids = {row[0] for row in report}
    customers = read_and_check_sample("raw_customers", 0, customer_ids)
    orders = read_and_check_sample("raw_orders", 1, customer_ids)
    order_items, payments = (
        read_and_check_sample(table, 1, {row[0] for row in orders})
        for table in ("raw_order_items", "raw_payments")
    )
    read_and_check_sample("raw_products", 0, {item[2] for item in order_items})
    for customer_id, *counts in report:
        order_ids = [order[0] for order in orders if order[1] == customer_id]
        child_counts = [
            sum(row[1] in order_ids for row in rows) for rows in (order_items, payments)
        ]
        assert counts == [
            sum(row[0] == customer_id for row in customers),
            len(order_ids),
            *child_counts,
        ]

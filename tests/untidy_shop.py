"""Generate small, synthetic test tables containing dirty but schema-valid random data.

Values have low cardinality, so ties, duplicate keys and boundary values are common. Most key columns
are skewed, with one hot key in a third of the rows. About 10% of values are null, and arrays contain
nulls and duplicates.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tillhouse.functions.dates import utc
from tillhouse.sources.schemas import RAW_COLUMNS

ORDER_STATUSES = ["completed"] * 4 + [
    "shipped",
    "shipped",
    "returned",
    "returned",
    "cancelled",
    "canceled",
    "",
]
PAYMENT_STATUSES = ["success"] * 4 + ["refunded", "refunded", "failed", "disputed", ""]
AMOUNTS = [
    "0",
    "0.005",
    "10",
    "10",
    "10",
    "33.333333333",
    "50",
    "75",
    "150",
    "499.999999999",
    "500",
    "-20.125",
]
DAYS = [
    utc(2024, 1, 1),
    utc(2024, 2, 29),
    utc(2024, 12, 30),
    utc(2025, 1, 1),
    utc(2025, 10, 1),
    utc(2025, 12, 1),
]
OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 10, 20, 30, -120, 360, 1440)
]
PADDING = ["", "", "", " ", "\t", "\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
COLUMN_NAMES = ["id", "ID", "email", "Email", "amount", " amount"]
NODE_COUNT = 90


def make_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    raw_tables = _make_raw_tables(rng)
    return {
        **raw_tables,
        "order_updates": _make_updates(rng),
        "load_records": _make_load_records(rng, raw_tables),
        **_make_metadata(rng),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def text(self, values: list[str]) -> str:
        change_case = self.choice([str, str, str.upper, str.title])
        return (
            self.choice(PADDING)
            + change_case(self.choice(values))
            + self.choice(PADDING)
        )

    def money(self) -> Decimal:
        return Decimal(self.choice(AMOUNTS))

    def time(self) -> datetime:
        return (
            self.choice(DAYS)
            + self.choice(OFFSETS)
            + timedelta(microseconds=self.choice([0, 0, 1, -1]))
        )

    def some(self, make_element, max_length: int) -> list | None:
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.randint(0, max_length))]
        )

    def redelivered(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def table(self, prefix: str, row_count: int, make_values) -> list[tuple]:
        keys = (
            f"{prefix}{index if self.random() < 0.9 else self.randrange(5)}"
            for index in range(row_count)
        )
        return self.redelivered(
            [(key, *map(self.maybe, make_values())) for key in keys]
        )


def _make_raw_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_customer():
        email = rng.text(
            [
                rng.key("émile", 25) + "@example.com",
                rng.key("jo", 5) + "@example.com",
                "",
            ]
        )
        return (
            rng.text(["Zoë", "ナミ"]),
            rng.text(["de la Tour"]),
            email,
            rng.text(["us", "na", ""]),
            rng.time(),
        )

    def make_product():
        return (
            rng.text(['A "B"\nC']),
            rng.text(["café", "toys", ""]),
            rng.money(),
            rng.money(),
            rng.time(),
        )

    def make_order():
        return rng.key("c", 45), rng.text(ORDER_STATUSES), rng.time()

    def make_order_item():
        return (
            rng.key("o", 160),
            rng.key("p", 33),
            rng.choice([1, 1, 1, 2, 3, 0, -1]),
            rng.money(),
        )

    def make_payment():
        method = rng.text(["card", "card", "wallet"])
        return (
            rng.key("o", 160),
            method,
            rng.money(),
            rng.text(PAYMENT_STATUSES),
            rng.time(),
        )

    return {
        "raw_customers": rng.table("c", 40, make_customer),
        "raw_products": rng.table("p", 30, make_product),
        "raw_orders": rng.table("o", 150, make_order),
        "raw_order_items": rng.table("i", 900, make_order_item),
        "raw_payments": rng.table("y", 600, make_payment),
    }


def _make_updates(rng: _RandomDataGenerator) -> list[tuple]:
    def make_update(update_id: int) -> tuple:
        order_values = map(
            rng.maybe, (rng.key("c", 45), rng.text(ORDER_STATUSES), rng.time())
        )
        return (
            update_id,
            rng.key("o", 170),
            *order_values,
            rng.random() < 0.2,
            rng.time(),
        )

    return rng.redelivered([make_update(update_id) for update_id in range(150)])


def _make_load_records(
    rng: _RandomDataGenerator, raw_tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate three loads from the raw tables: the first is valid and the others are partially corrupted on purpose."""

    def to_json_value(value):
        tz = timezone(timedelta(minutes=rng.choice([0, 330, -180])))
        return (
            float(value)
            if isinstance(value, Decimal)
            else value.astimezone(tz).isoformat()
        )

    def make_payload(table: str, row: tuple, is_valid: bool) -> str:
        fields = dict(zip(RAW_COLUMNS[table], row), extra={"via": [1]})
        if not is_valid and rng.random() < 0.2:
            fields[rng.choice(list(fields))] = rng.choice(
                [True, 1.5, 7, "7", [1], {}, "2025-02-30T00:00:00Z"]
            )
        payload = json.dumps(
            dict(rng.sample(list(fields.items()), len(fields))), default=to_json_value
        )
        malformed_payloads = [
            payload[:-1],
            payload + "x",
            payload + payload,
            f"[{payload}]",
            "",
            "null",
        ]
        return (
            payload
            if is_valid or rng.random() < 0.9
            else rng.choice(malformed_payloads)
        )

    records = [(3, "raw_coupons", "{}"), (3, "RAW_ORDERS", "[")]
    for load_id in (1, 2, 3):
        for table, rows in raw_tables.items():
            is_valid = load_id == 1 or (load_id, table) in [
                (2, "raw_orders"),
                (3, "raw_customers"),
            ]
            eligible_rows = [row for row in rows if not is_valid or None not in row]
            records += [
                (load_id, table, make_payload(table, row, is_valid))
                for row in rng.choices(eligible_rows[:60], k=50)
            ]
    rng.shuffle(records)
    return [
        (record_id, load_id, table, DAYS[0], payload)
        for record_id, (load_id, table, payload) in enumerate(records)
    ]


def _make_metadata(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_relation_name() -> str:
        index = rng.randrange(60)
        return f"{['a_raw.', 'a_marts.', 'b_raw', 'c.d_raw.'][index % 4]}t{index}"

    def make_common_fields() -> dict:
        return {
            "description": rng.choice([None, "Orders", "\N{NO-BREAK SPACE}"]),
            "materialized": rng.maybe("view"),
            "tags": rng.some(lambda: rng.choice("ab"), 3),
        }

    def make_doc_column() -> dict:
        name = rng.choice(COLUMN_NAMES)
        is_synthetic = rng.random() < 0.3
        return {
            "name": rng.maybe(name),
            "description": make_common_fields()["description"],
            "is_synthetic": rng.maybe(is_synthetic),
        }

    def make_physical_column() -> dict:
        name = rng.choice(COLUMN_NAMES)
        data_type = rng.choice(["INT", "TEXT"])
        return {
            "name": rng.maybe(name),
            "ordinal": rng.maybe(rng.randrange(5)),
            "data_type": rng.maybe(data_type),
        }

    def make_node(index: int) -> dict:
        return {
            "node_id": f"n{index}",
            "project": rng.key("project", 4),
            "resource_type": (
                "test" if index % 3 == 0 else rng.choice(["source", "model", "model"])
            ),
            "name": f"name{index}",
            "relation_name": rng.maybe(make_relation_name()),
            "depends_on": rng.some(
                lambda: f"n{index - rng.choice([1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 9, 0, -3])}",
                4,
            ),
            "doc_columns": rng.some(make_doc_column, 4),
            "test_kind": rng.maybe(rng.choice(["unique", "not_null"])),
            "test_column": rng.maybe(rng.choice(["id", "id", "ID"])),
            "warn_after_days": rng.choice([None, 0, 1, 2]),
            "error_after_days": rng.choice([None, 2, 300, 2**31 - 1]),
            **make_common_fields(),
        }

    def make_warehouse_table(name: str) -> tuple:
        return (
            name,
            "table",
            rng.maybe(rng.randrange(9)),
            rng.maybe(2**40),
            rng.some(make_physical_column, 4),
        )

    def make_run_result(result_id: int) -> tuple:
        status = rng.choice(
            ["success"] * 6
            + ["pass", "pass", "pass", "warn", "fail", "error", "skipped", "PASS"]
        )
        duration_ms = rng.maybe(rng.choice([0, 1, 2, 3, 4, 10]))
        check_metrics = rng.maybe(rng.randrange(5)), rng.maybe(rng.time())
        return (
            result_id,
            result_id // 50,
            rng.key("n", NODE_COUNT + 5),
            rng.time(),
            duration_ms,
            status,
            *check_metrics,
            None,
        )

    def make_lineage_event(event_id: int) -> tuple:
        return (
            event_id,
            rng.maybe(event_id // 9),
            rng.time(),
            rng.maybe(make_relation_name()),
            rng.some(make_relation_name, 3),
        )

    def make_catalog_entry(index: int) -> dict:
        return {
            "entry_id": f"n{index}",
            "entry_type": "model",
            "imported_at": rng.time(),
            **make_common_fields(),
        }

    cycle_edges = [
        ("a_raw.t0", "a_marts.t1"),
        ("a_marts.t1", "b_rawt2"),
        ("b_rawt2", "a_raw.t0"),
        ("x", "Y"),
        ("Y", "x"),
    ]
    cycle_events = [
        (-index, None, DAYS[0], target, [source])
        for index, (source, target) in enumerate(cycle_edges, start=1)
    ]
    return {
        "manifest_nodes": [make_node(index) for index in range(NODE_COUNT)],
        "warehouse_tables": [
            make_warehouse_table(name)
            for name in sorted({make_relation_name() for _ in range(70)})
        ],
        "run_results": rng.redelivered(
            [make_run_result(result_id) for result_id in range(1200)]
        ),
        "lineage_events": rng.redelivered(
            [make_lineage_event(event_id) for event_id in range(80)] + cycle_events
        ),
        "catalog_entries": [
            make_catalog_entry(index) for index in range(10, NODE_COUNT + 10)
        ],
    }

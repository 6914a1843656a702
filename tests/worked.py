"""Row factories for tests with hand-calculated results. Pass amounts as integers or strings."""

from datetime import datetime
from decimal import Decimal

from tillhouse.functions.dates import utc

NEW_YEAR = utc(2025, 1, 1)


def customer(
    id_: str,
    email: str | None = "e",
    signup: datetime | None = NEW_YEAR,
    country: str = "DE",
) -> tuple:
    return id_, "first", "last", email, country, signup


def product(id_: str, category: str | None = "toys", cost: int = 1) -> tuple:
    return id_, "name", category, Decimal(10), Decimal(cost), NEW_YEAR


def order(
    id_: str,
    status: str | None = "shipped",
    at: datetime | None = NEW_YEAR,
    by: str | None = "c",
) -> tuple:
    return id_, by, status, at


def line(
    order_id: str, price: int | str, product_id: str | None = "p", quantity: int = 1
) -> tuple:
    return f"{order_id}-{product_id}", order_id, product_id, quantity, Decimal(price)


def payment(
    order_id: str,
    amount: int | str,
    status: str = "success",
    at: datetime | None = NEW_YEAR,
    id_="y",
    method="card",
) -> tuple:
    return id_, order_id, method, Decimal(amount), status, at


def node(id_: str, resource_type: str, **fields) -> dict:
    return {
        "node_id": id_,
        "resource_type": resource_type,
        "project": "shop",
        "relation_name": id_,
        **fields,
    }


def result(id_: int, node_id: str, status: str, day: int, **fields) -> dict:
    started_at = utc(2025, 1, day)
    return {
        "result_id": id_,
        "run_id": day,
        "node_id": node_id,
        "status": status,
        "started_at": started_at,
        **fields,
    }

"""Staging models: normalise text, cast amounts to decimals and derive UTC dates, without dropping rows.

Each model is a list of SQL expressions, so batch DataFrames, streams and the persistent view share
one definition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import utc_day_sql
from tillhouse.functions.money import CENTS_TYPE, MONEY_TYPE, multiply_amount_sql
from tillhouse.functions.text import convert_case_sql, trim_white_space_sql
from tillhouse.sources.inputs import read_input

# Order statuses that count as revenue.
REALISED_STATUSES = ("completed", "shipped")


def _lower_trim_sql(column: str) -> str:
    return trim_white_space_sql(convert_case_sql("lower", column))


def _cast_money_sql(expression: str) -> str:
    return f"CAST({expression} AS {MONEY_TYPE})"


# The difference has precision 29, so Spark's decimal division yields a scale of exactly 9. Rounding
# the ratio to four decimal places gives a percentage with two.
_MARGIN = f"{_cast_money_sql('price')} - {_cast_money_sql('cost')}"
_MARGIN_PERCENTAGE = f"CAST(round(try_divide({_MARGIN}, {_cast_money_sql('price')}), 4) * 100 AS {CENTS_TYPE})"

EXPRESSIONS = {
    "stg_customers": {
        "customer_id": "customer_id",
        "first_name": trim_white_space_sql("first_name"),
        "last_name": trim_white_space_sql("last_name"),
        "email": _lower_trim_sql("email"),
        "country": trim_white_space_sql(convert_case_sql("upper", "country")),
        "signup_date": "signup_date",
    },
    "stg_products": {
        "product_id": "product_id",
        "product_name": trim_white_space_sql("product_name"),
        "category": trim_white_space_sql("category"),
        "price": _cast_money_sql("price"),
        "cost": _cast_money_sql("cost"),
        "gross_margin_per_unit": _cast_money_sql(_MARGIN),
        "margin_percentage": _MARGIN_PERCENTAGE,
        "created_at": "created_at",
    },
    "stg_orders": {
        "order_id": "order_id",
        "customer_id": "customer_id",
        "order_status": _lower_trim_sql("order_status"),
        "order_timestamp": "order_timestamp",
        "order_date": utc_day_sql("order_timestamp"),
    },
    "stg_order_items": {
        "order_item_id": "order_item_id",
        "order_id": "order_id",
        "product_id": "product_id",
        "quantity": "quantity",
        "unit_price": _cast_money_sql("unit_price"),
        "line_total": _cast_money_sql(multiply_amount_sql("unit_price", "quantity")),
    },
    "stg_payments": {
        "payment_id": "payment_id",
        "order_id": "order_id",
        "payment_method": _lower_trim_sql("payment_method"),
        "payment_amount": _cast_money_sql("amount"),
        "payment_status": _lower_trim_sql("payment_status"),
        "payment_timestamp": "payment_timestamp",
        "payment_date": utc_day_sql("payment_timestamp"),
    },
}


def select_list(model_name: str) -> list[str]:
    """Return a staging model's columns as ``expression AS name`` strings."""
    return [
        f"{expression} AS {name}"
        for name, expression in EXPRESSIONS[model_name].items()
    ]


def stg_customers(raw_df: DataFrame) -> DataFrame:
    """Stage customers with trimmed names, a lowercase email and an uppercase country."""
    return raw_df.selectExpr(*select_list("stg_customers"))


def stg_products(raw_df: DataFrame) -> DataFrame:
    """Stage products with trimmed text, unit margin and margin percentage (null when the price is 0)."""
    return raw_df.selectExpr(*select_list("stg_products"))


def stg_orders(raw_df: DataFrame) -> DataFrame:
    """Stage order headers with a lowercase status and the UTC order date."""
    return raw_df.selectExpr(*select_list("stg_orders"))


def stg_order_items(raw_df: DataFrame) -> DataFrame:
    """Stage line items with exact line totals."""
    return raw_df.selectExpr(*select_list("stg_order_items"))


def stg_payments(raw_df: DataFrame) -> DataFrame:
    """Stage payments with a lowercase method and status and the UTC payment date."""
    return raw_df.selectExpr(*select_list("stg_payments"))


def read_staged(spark: SparkSession, data_dir: str, *entities: str) -> list[DataFrame]:
    """Read and stage raw tables from a data directory, e.g. 'orders' applies ``stg_orders`` to ``raw_orders``."""
    return [
        read_input(spark, data_dir, f"raw_{name}").selectExpr(
            *select_list(f"stg_{name}")
        )
        for name in entities
    ]


def is_realised() -> Column:
    """Return whether a staged order counts as revenue, or null if its status is null."""
    return col("order_status").isin(*REALISED_STATUSES)

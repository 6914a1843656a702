"""Synthetic shop data of any size, generated on the executors.

Every value is derived from a hash of the seed, a label and a row number. The output is therefore
independent of partitioning and deterministic across task retries, and one table can recompute
another's values without a join, so no step requires a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from tillhouse.functions.dates import instant
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.text import quoted

# Categorical column values. Dicts map each value to its relative sampling weight.
CATEGORIES = (
    "Apparel",
    "Beauty & Health",
    "Books",
    "Electronics",
    "Home & Kitchen",
    "Sports & Outdoors",
)
COUNTRY_WEIGHTS = {"US": 50, "CA": 10, "GB": 10, "DE": 8, "FR": 8, "AU": 7, "JP": 7}
ORDER_STATUS_WEIGHTS = {"completed": 3, "shipped": 1, "cancelled": 1, "returned": 1}
PAYMENT_METHODS = ("apple_pay", "bank_transfer", "credit_card", "paypal")

# Inclusive ranges for generated numeric values.
COST_CENTS_RANGE = (500, 15_000)
PRICE_PER_MILLE_OF_COST = (1_300, 2_500)
MODEL_NUMBER_RANGE = (100, 999)
QUANTITY_RANGE = (1, 3)
MAX_LINES_PER_ORDER = 4

# Word lists for generated product and customer names.
PRODUCT_STYLES = (
    "Alpine",
    "Compact",
    "Everyday",
    "Foldable",
    "Heritage",
    "Rugged",
    "Slim",
    "Travel",
)
PRODUCT_KINDS = (
    "Bottle",
    "Charger",
    "Diary",
    "Jacket",
    "Lantern",
    "Pillow",
    "Razor",
    "Skillet",
    "Tripod",
)
FIRST_NAMES = (
    "Ada",
    "Bo",
    "Cleo",
    "Dev",
    "Eli",
    "Faye",
    "Gus",
    "Hana",
    "Ivo",
    "Jun",
    "Kai",
    "Lena",
    "Mika",
    "Noor",
)
LAST_NAMES = (
    "Alder",
    "Birch",
    "Cedar",
    "Elm",
    "Fir",
    "Hazel",
    "Larch",
    "Maple",
    "Oak",
    "Pine",
    "Rowan",
    "Willow",
)

ROWS_PER_TASK = 2_000_000
_YEAR = timedelta(days=365)


@dataclass(frozen=True)
class Shop:
    """Generator for five related raw tables. The same parameters always produce the same rows."""

    as_of: datetime
    products: int = 150
    customers: int = 1_000
    orders: int = 4_000
    seed: int = 42

    def __post_init__(self):
        if min(self.products, self.customers) < 1 or self.orders < 0:
            raise ValueError(
                "A shop needs at least one product and one customer, and no negative number of orders"
            )

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return all five raw tables, keyed by name."""
        return {
            "raw_customers": self.raw_customers(spark),
            "raw_products": self.raw_products(spark),
            "raw_orders": self.raw_orders(spark),
            "raw_order_items": self.raw_order_items(spark),
            "raw_payments": self.raw_payments(spark),
        }

    def raw_products(self, spark: SparkSession) -> DataFrame:
        """Generate products created one to two years before ``as_of``, each priced above its cost."""
        number = col("id")
        product_name = concat_ws(
            " ",
            self._choice("style", PRODUCT_STYLES, number),
            self._choice("kind", PRODUCT_KINDS, number),
            self._draw("model", *MODEL_NUMBER_RANGE, number).cast("string"),
        )
        return _id_range(spark, self.products).select(
            _product_id(number),
            product_name.alias("product_name"),
            self._choice("category", CATEGORIES, number).alias("category"),
            _cents_to_amount(self._price_cents(number)).alias("price"),
            _cents_to_amount(self._cost_cents(number)).alias("cost"),
            self._time_ago("created", _YEAR, 2 * _YEAR, number).alias("created_at"),
        )

    def raw_customers(self, spark: SparkSession) -> DataFrame:
        """Generate customers who signed up in the two years up to ``as_of``, with unique emails in a reserved domain."""
        number = col("id")
        first_name = self._choice("first", FIRST_NAMES, number)
        last_name = self._choice("last", LAST_NAMES, number)
        return _id_range(spark, self.customers).select(
            _customer_id(number),
            first_name.alias("first_name"),
            last_name.alias("last_name"),
            concat(
                lower(concat_ws(".", first_name, last_name, number)),
                lit("@example.com"),
            ).alias("email"),
            self._choice("country", COUNTRY_WEIGHTS, number).alias("country"),
            self._time_ago("signup", timedelta(0), 2 * _YEAR, number).alias(
                "signup_date"
            ),
        )

    def raw_orders(self, spark: SparkSession) -> DataFrame:
        """Generate orders placed in the year up to ``as_of``, each by a random customer."""
        return self._orders(spark).select(
            "order_id", "customer_id", "order_status", "order_timestamp"
        )

    def raw_order_items(self, spark: SparkSession) -> DataFrame:
        """Generate one to four line items per order, for distinct products at list price."""
        order_number = col("id")
        line_number = col("line")
        product_number = self._product(order_number, line_number)
        order_lines = self._orders(spark).withColumn(
            "line", explode(sequence(lit(1), self._line_count(order_number)))
        )
        return order_lines.select(
            _format_id(
                "ITEM", 7, (order_number - 1) * MAX_LINES_PER_ORDER + line_number
            ).alias("order_item_id"),
            "order_id",
            _product_id(product_number),
            self._quantity(order_number, line_number).alias("quantity"),
            _cents_to_amount(self._price_cents(product_number)).alias("unit_price"),
        )

    def raw_payments(self, spark: SparkSession) -> DataFrame:
        """Generate one payment for the total of each non-cancelled order, marked as refunded if it was returned."""
        number = col("id")
        status = col("order_status")
        total_cents = sum(
            self._line_cents(number, lit(line_number))
            for line_number in range(1, MAX_LINES_PER_ORDER + 1)
        )
        return (
            self._orders(spark)
            .filter(status != "cancelled")
            .select(
                _format_id("PAY", 6, number).alias("payment_id"),
                "order_id",
                self._choice("method", PAYMENT_METHODS, number).alias("payment_method"),
                _cents_to_amount(total_cents).alias("amount"),
                when(status == "returned", "refunded")
                .otherwise("success")
                .alias("payment_status"),
                col("order_timestamp").alias("payment_timestamp"),
            )
        )

    def _orders(self, spark: SparkSession) -> DataFrame:
        number = col("id")
        return _id_range(spark, self.orders).select(
            "id",
            _format_id("ORD", 6, number).alias("order_id"),
            _customer_id(self._draw("buyer", 1, self.customers, number)),
            self._choice("status", ORDER_STATUS_WEIGHTS, number).alias("order_status"),
            self._time_ago("placed", timedelta(0), _YEAR, number).alias(
                "order_timestamp"
            ),
        )

    def _line_count(self, order_number: Column) -> Column:
        return self._draw(
            "lines", 1, min(MAX_LINES_PER_ORDER, self.products), order_number
        )

    def _product(self, order_number: Column, line_number: Column) -> Column:
        """Pick a line's product from a random offset and stride, bounded so that no product repeats within an order."""
        stride = self._draw(
            "step", 1, max(self.products // MAX_LINES_PER_ORDER, 1), order_number
        )
        return (
            self._draw("first product", 1, self.products, order_number)
            + line_number * stride
        ) % self.products + 1

    def _quantity(self, order_number: Column, line_number: Column) -> Column:
        return self._draw(
            "quantity",
            *QUANTITY_RANGE,
            order_number * MAX_LINES_PER_ORDER + line_number,
        )

    def _line_cents(self, order_number: Column, line_number: Column) -> Column:
        cents = self._quantity(order_number, line_number) * self._price_cents(
            self._product(order_number, line_number)
        )
        return when(line_number <= self._line_count(order_number), cents).otherwise(0)

    def _cost_cents(self, product_number: Column) -> Column:
        return self._draw("cost", *COST_CENTS_RANGE, product_number)

    def _price_cents(self, product_number: Column) -> Column:
        markup = self._draw("markup", *PRICE_PER_MILLE_OF_COST, product_number)
        return call_function(
            "div", self._cost_cents(product_number) * markup + 500, lit(1000)
        )

    def _draw(
        self, label: str, min_value: int, max_value: int, number: Column
    ) -> Column:
        return min_value + pmod(
            xxhash64(lit(f"{self.seed} {label}"), number),
            lit(max_value - min_value + 1),
        )

    def _choice(
        self, label: str, values: Sequence[str] | Mapping[str, int], number: Column
    ) -> Column:
        if isinstance(values, Mapping):
            values = [value for value, weight in values.items() for _ in range(weight)]
        options = expr(f"array({', '.join(map(quoted, values))})")
        return element_at(
            options, self._draw(label, 1, len(values), number).cast("int")
        )

    def _time_ago(
        self, label: str, least: timedelta, most: timedelta, number: Column
    ) -> Column:
        offset_seconds = self._draw(
            label, int(least.total_seconds()), int(most.total_seconds()), number
        )
        return timestamp_seconds(unix_seconds(instant(self.as_of)) - offset_seconds)


def _id_range(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


def _format_id(kind: str, min_digits: int, number: Column) -> Column:
    digits = number.cast("string")
    return concat(
        lit(f"{kind}-"), lpad(digits, greatest(length(digits), lit(min_digits)), "0")
    )


def _product_id(number: Column) -> Column:
    return _format_id("PROD", 4, number).alias("product_id")


def _customer_id(number: Column) -> Column:
    return _format_id("CUST", 5, number).alias("customer_id")


def _cents_to_amount(cents: Column) -> Column:
    return (cents * expr("0.01")).cast(MONEY_TYPE)

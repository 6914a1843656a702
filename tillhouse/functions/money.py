"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale whenever a result would exceed 38 digits of precision. The functions
here cast their operands to a lower precision first to preserve all nine decimal places. An amount that
overflows its type fails the job under ANSI mode instead of being rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    lpad,
    regexp_extract_all,
    struct,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(28,9)"
TOTAL_TYPE = "decimal(38,9)"
CENTS_TYPE = "decimal(38,2)"

_MAX_SAFE_MULTIPLIER = 999_999_999


def multiply_amount_sql(amount: str, multiplier: str) -> str:
    """Return SQL that multiplies an amount by an integer of any size, producing a ``TOTAL_TYPE``.

    Multipliers of up to nine digits are applied directly. For larger ones, the amount's integer and
    fractional parts are multiplied separately to avoid precision loss.
    """
    decimal_amount = f"CAST({amount} AS {MONEY_TYPE})"
    integer_part = f"floor({decimal_amount})"
    fractional_part = f"CAST(pmod({decimal_amount}, 1) AS decimal(9,9))"
    return (
        f"CASE WHEN {multiplier} NOT BETWEEN -{_MAX_SAFE_MULTIPLIER} AND {_MAX_SAFE_MULTIPLIER}"
        f" THEN CAST({integer_part} * {multiplier} AS decimal(37,9)) + {fractional_part} * {multiplier}"
        f" ELSE {decimal_amount} * CAST({multiplier} AS decimal(9,0)) END"
    )


def multiply_amount(amount: str, multiplier: str) -> Column:
    """Multiply an amount column by an integer column, producing a ``TOTAL_TYPE``."""
    return expr(multiply_amount_sql(amount, multiplier))


def subtract_totals(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``, preserving nine decimal places."""
    return left.cast("decimal(37,9)") - right.cast("decimal(37,9)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    column = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(column if where is None else when(where, column)))


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places using HALF_UP (ties round away from zero)."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def average(amount: Column, count: Column) -> Column:
    """Divide a total by a count and round to cents (HALF_UP). Return null if the count is 0.

    Spark's division already rounds, which can push a value just below half a cent up to exactly half.
    Subtracting the remainder first truncates the quotient to three decimal places and avoids double rounding.
    """
    amount = amount.cast("decimal(37,9)")
    count = count.cast("decimal(19,0)")
    dividend = amount - try_mod(amount, count * expr("0.001"))
    return round_to_cents(try_divide(dividend, count))


def share(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Prorate as ``amount * weight / total_weight``, rounded to cents (HALF_UP), for ``0 < weight <= total_weight``.

    The product of two amounts can require 56 digits. Long division over the amount's digits, seven
    at a time, keeps every intermediate value within Spark's maximum precision of 38.
    """
    weight, total_weight = weight.cast(MONEY_TYPE), total_weight.cast(MONEY_TYPE)
    unscaled_amount = (F.abs(amount).cast("decimal(27,9)") * expr("1000000000BD")).cast(
        "decimal(28,0)"
    )
    digit_groups = regexp_extract_all(
        lpad(unscaled_amount.cast("string"), 28, "0"), lit(r"\d{7}"), 0
    )
    base = expr("10000000BD")

    def make_state(quotient: Column, remainder: Column) -> Column:
        return struct(
            quotient.cast("decimal(28,0)").alias("quotient"),
            remainder.cast(MONEY_TYPE).alias("remainder"),
        )

    def divide_step(acc: Column, digits: Column) -> Column:
        dividend = acc["remainder"] * base + weight * digits.cast("decimal(7,0)")
        return make_state(
            acc["quotient"] * base + call_function("div", dividend, total_weight),
            dividend % total_weight,
        )

    result = aggregate(digit_groups, make_state(lit(0), lit(0)), divide_step)
    signed_unit = when(amount < 0, expr("-0.000000001")).otherwise(expr("0.000000001"))
    return round_to_cents(result["quotient"] * signed_unit)

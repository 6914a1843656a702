"""Compare text, date and money expressions with exact results computed in Python."""

import itertools
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from tests.support import make_df, collect_sorted_rows, with_settings
from tillhouse.functions import money
from tillhouse.functions.dates import instant, month_label, utc, utc_day
from tillhouse.functions.text import (
    WHITE_SPACE,
    quoted,
    trim_white_space,
    trim_white_space_sql,
)
from tillhouse.models.staging import stg_products


def round_half_up(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(int(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return -magnitude if value < 0 else magnitude


def random_amount(rng: random.Random, max_digits: int) -> Decimal:
    return Decimal(f"{rng.randrange(1, 10 ** rng.randint(1, max_digits))}E-9")


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    trimmed = "\N{ZERO WIDTH SPACE}a \t b\x1f"
    input_df = make_df(
        spark,
        "id int, text string",
        [(1, WHITE_SPACE + trimmed + WHITE_SPACE), (2, WHITE_SPACE), (3, None)],
    )
    result_df = input_df.select(
        "id",
        trim_white_space(col("text")),
        expr(trim_white_space_sql("text")).alias("by_sql"),
    )
    assert collect_sorted_rows(result_df) == [
        (1, trimmed, trimmed),
        (2, "", ""),
        (3, None, None),
    ]


def test_quoted_string_round_trips_through_sql(spark):
    text = "it's a \\ path'; --"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_days_and_months_use_utc_regardless_of_session_time_zone(spark, zone):
    timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(1994, 12, 31, 12),
        utc(2024, 3, 1),
        utc(9999, 12, 31, 23),
    ]
    with with_settings(spark, {"spark.sql.session.timeZone": zone}):
        days_df = make_df(spark, "at timestamp", zip(timestamps)).select(
            utc_day("at"), month_label(utc_day("at"))
        )
        assert collect_sorted_rows(days_df) == [
            (timestamp.date(), f"{timestamp:%Y-%m}") for timestamp in timestamps
        ]
        literal_df = spark.range(1).select(instant(datetime(2024, 3, 1)).alias("at"))
        assert collect_sorted_rows(literal_df.select("at", utc_day("at"))) == [
            (utc(2024, 3, 1), date(2024, 3, 1))
        ]


def test_multiply_amount_preserves_nine_decimal_places_for_any_count(spark):
    amounts = [
        Decimal(text)
        for text in ("0.000000001", "-1.000000001", "123456789012.123456789")
    ]
    counts = [None, 0, 3, 10**9 - 1, -(10**9), 10**15 + 1]
    cases = [*itertools.product(amounts, counts), (amounts[1], 2**63 - 1)]
    totals_df = make_df(spark, "amount decimal(28,9), n bigint", cases).withColumn(
        "total", money.multiply_amount("amount", "n")
    )
    assert dict(totals_df.dtypes)["total"] == money.TOTAL_TYPE
    for amount, count, total in collect_sorted_rows(totals_df):
        assert total == (None if count is None else Fraction(amount) * count)


def test_average_avoids_double_rounding(spark):
    rng = random.Random(1)
    cases = [
        (Decimal("0.014999999"), 3),
        (Decimal("-0.014999999"), 3),
        (Decimal("-0.015"), 3),
    ]
    cases += [
        (random_amount(rng, 27), rng.randint(1, 10 ** rng.randint(0, 12)))
        for _ in range(500)
    ]
    input_df = make_df(
        spark, "total decimal(38,9), n bigint", [*cases, (Decimal(1), 0)]
    )
    for total, count, average in collect_sorted_rows(
        input_df.select("*", money.average(col("total"), col("n")))
    ):
        assert average == (round_half_up(Fraction(total) / count, 2) if count else None)


def test_share_is_exact_when_intermediate_product_exceeds_38_digits(spark):
    rng = random.Random(2)
    cases = [
        (Decimal("0.01"), Decimal(1), Decimal(2)),
        (Decimal("0.01"), Decimal("999.999999999"), Decimal(2000)),
    ]
    for _ in range(1000):
        numerator, denominator = sorted(random_amount(rng, 27) for _ in range(2))
        cases.append(
            (random_amount(rng, 27) * rng.choice([1, -1]), numerator, denominator)
        )
    input_df = make_df(
        spark, "amount decimal(38,9), part decimal(38,9), whole decimal(38,9)", cases
    )
    for amount, numerator, denominator, share in collect_sorted_rows(
        input_df.select("*", money.share(*map(col, input_df.columns)))
    ):
        assert share == round_half_up(
            Fraction(amount) * Fraction(numerator) / Fraction(denominator), 2
        )


def test_margin_is_rounded_to_nine_then_two_decimal_places(spark):
    rng = random.Random(3)
    boundary_cases = [
        (Decimal(1000), Decimal("500.05") + Decimal(step).scaleb(-9))
        for step in range(440, 560)
    ]
    cases = boundary_cases + [
        (random_amount(rng, 15), random_amount(rng, 15)) for _ in range(500)
    ]
    products_df = stg_products(
        make_df(
            spark,
            "raw_products",
            [{"price": price, "cost": cost} for price, cost in cases],
        )
    )
    for price, cost, margin in collect_sorted_rows(
        products_df.select("price", "cost", "margin_percentage")
    ):
        assert margin == round_half_up(
            100 * round_half_up(Fraction(price - cost) / Fraction(price), 9), 2
        )
